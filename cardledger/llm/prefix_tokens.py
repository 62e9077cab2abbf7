"""Exact token counts of every prefix of a text, for cutting texts to a token budget.

A word's tokens end in one that is determined by the text before it alone: it is the only
vocabulary entry at the word's end that byte-pair encoding keeps apart from the token before
it. So the count for a prefix is one more than that for the shorter prefix before its last
token, and one pass over the letters gives the counts of all prefixes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import byte_letters, load_tokenizer

ROWS_AT_ONCE = 1_000
REMEMBERED_WORDS = 400_000
# White space, and the pieces into which a word tokenizer splits a lower-case text.
SPACE = r"[\t-\r\x{85}\p{Z}]"
PIECE = rf"{SPACE}*(?:'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^\t-\r\x{{85}}\p{{Z}}\p{{L}}\p{{N}}]+)"
# Characters newer than the class tables of some of the libraries.
UNASSIGNED = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"


class PrefixCounter:
    """Counts the tokens of all prefixes by a word tokenizer: BPE with word ends, lower case."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        spec = json.loads(self.tokenizer.to_str())
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
        from tokenizers.models import BPE

        self.suffix = model["end_of_word_suffix"]
        self.inner = frozenset(model["vocab"])
        self.final = frozenset(t.removesuffix(self.suffix) for t in self.inner if t.endswith(self.suffix))
        self.whole = self.tokenizer.model
        self.open = BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(byte_letters())})
        self.first_bytes = frozenset(byte_letters()[:0x80] + byte_letters()[0xC0:])
        self.apart: tuple[dict[tuple[str, str], bool], ...] = ({}, {})
        self.steps: dict[str, bytes] = {"": b""}

    def _stay_apart(self, left: str, right: str, ends: bool) -> bool:
        """Whether encoding the two tokens' text gives these two tokens again."""
        tokens = [t.value for t in (self.whole if ends else self.open).tokenize(left + right)]
        return tokens == ([left] if left else []) + [right + self.suffix if ends else right]

    def _count_words(self, words: list[str]) -> None:
        """Remember, for each word, how the count changes with each of its characters.

        At each byte, the last token is looked for among the vocabulary's entries that end
        there, once as if the word went on and once as if it ended.
        """
        inner_tokens, final_tokens, inner_pairs, final_pairs = self.inner, self.final, *self.apart
        # Per byte: the last token if the word goes on, the tokens until then, whole characters, and the count.
        last, tokens, chars, counts, changes = [""], [0], [0], [0], bytearray()
        before = ""
        # In order, so that a word is begun where it first differs from the one before it.
        for letters, word in sorted((w.encode().decode("latin-1").translate(self.letters), w) for w in words):
            same = 0
            for a, b in zip(before, letters):
                if a != b:
                    break
                same += 1
            del last[same + 1:], tokens[same + 1:], chars[same + 1:], counts[same + 1:], changes[chars[same]:]
            size = len(letters)
            for end in range(same + 1, size + 1):
                inner, final = None, None if end == size or letters[end] in self.first_bytes else -1
                start = end
                while inner is None or final is None:
                    start -= 1
                    if start < 0:
                        raise ValueError(f"the vocabulary cannot write {letters[:end]!r}")
                    token = letters[start:end]
                    pair = (last[start], token)
                    if inner is None and token in inner_tokens:
                        fits = inner_pairs.get(pair)
                        if fits is None:
                            fits = inner_pairs[pair] = self._stay_apart(*pair, False)
                        if fits:
                            inner = start
                    if final is None and token in final_tokens:
                        fits = final_pairs.get(pair)
                        if fits is None:
                            fits = final_pairs[pair] = self._stay_apart(*pair, True)
                        if fits:
                            final = start
                last.append(letters[inner:end])
                tokens.append(tokens[inner] + 1)
                if final < 0:
                    chars.append(chars[-1])
                    counts.append(counts[-1])
                else:
                    chars.append(chars[-1] + 1)
                    changes.append(tokens[final] + 1 - counts[-1] & 255)
                    counts.append(tokens[final] + 1)
            before = letters
            self.steps[word] = bytes(changes)

    def _encode_each(self, text: str) -> bytes:
        """The changes for a short text, each prefix encoded anew."""
        found = self.tokenizer.encode_batch_fast([text[:k] for k in range(1, len(text) + 1)], add_special_tokens=False)
        return np.diff([0, *(len(e.ids) for e in found)]).astype(np.int8).tobytes()

    def _is_plain(self, text: str) -> bool:
        """Whether lower case and composition leave each character of the text in its place."""
        return text.isascii() and not self.special.search(text) or (
            unicodedata.is_normalized("NFC", text) and "\u0130" not in text and not self.special.search(text))

    def changes(self, texts: pa.Array) -> list[bytes]:
        """For each text, a signed byte for each character: by how much it changes the count."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        plain = np.array([self._is_plain(t) for t in texts.to_pylist()], bool)
        plain &= ~pc.match_substring_regex(texts, UNASSIGNED).to_numpy(zero_copy_only=False)
        out = np.empty(len(texts), object)
        out[plain] = self._plain_changes(texts.filter(pa.array(plain)))
        for k in np.flatnonzero(~plain).tolist():
            # No token reaches over white space, so only the runs between are looked at whole.
            runs = re.split(r"(\s+)", texts[k].as_py())
            odd = [not self._is_plain(r) or bool(re.search(r"[^\x00-\u024f]", r)) for r in runs]
            known = iter(self._plain_changes(pa.array([r for r, o in zip(runs, odd) if not o], pa.large_string())))
            out[k] = b"".join(self._encode_each(r) if o else next(known) for r, o in zip(runs, odd))
        return out.tolist()

    def _plain_changes(self, texts: pa.Array) -> list[bytes]:
        if not len(texts):
            return []
        lower = pc.replace_substring(pc.utf8_lower(texts), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(lower, PIECE, "\\0\n"), "\n")
        pieces = split.flatten().dictionary_encode()
        words = pc.replace_substring_regex(pieces.dictionary, rf"^{SPACE}+", "").to_pylist()
        if len(self.steps) > REMEMBERED_WORDS:
            self.steps = {"": b""}
        new = {w for w in words if w not in self.steps}
        short = {w for w in new if w[0] == "'" and len(w) > 1}  # such as 're, which 'r does not begin
        self.steps.update((w, self._encode_each(w)) for w in short)
        self._count_words(list(new - short))
        length = pc.utf8_length(pieces.dictionary).to_pylist()
        changes = np.empty(len(words), object)
        changes[:] = [self.steps[w].rjust(n, b"\0") for w, n in zip(words, length)]
        found = changes[pieces.indices.to_numpy()].tolist()
        ends = split.offsets.to_numpy().tolist()
        return [b"".join(found[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The worker's counter for a vocabulary file; what it learned outlasts a task."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token counts of all prefixes of every text.

    Returns a row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` of the whole text, and
    ``token_steps``, which has for each character by how much it changes the count. Their sum over
    the first k characters is the exact count for these alone; see ``tokens_in_prefix`` and
    ``characters_within``. Special tokens are not added, but their strings in a text count as
    one. A NULL text is empty; rows without an id, or that repeat one, are counted like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                steps = counter.changes(part.column(1))
                ends = np.cumsum([0, *map(len, steps)])
                values = np.frombuffer(b"".join(steps), np.int8)
                counts = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends]
                n_bytes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_bytes, pa.array(np.diff(counts)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    ["doc_id", "n_bytes", "n_tokens", "token_steps"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint, token_steps array<tinyint>")


def tokens_in_prefix(steps: Column | str, characters: int) -> Column:
    """The token count of a text's first ``characters`` characters."""
    return F.aggregate(F.slice(steps, 1, characters), F.lit(0).cast("bigint"), lambda n, step: n + step)


def characters_within(steps: Column | str, budget: int) -> Column:
    """Length of the longest prefix of a text that has at most ``budget`` tokens."""
    start = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("seen", "tokens", "fits")])
    return F.aggregate(
        steps, start,
        lambda s, step: F.struct(
            (s["seen"] + 1).alias("seen"), (s["tokens"] + step).alias("tokens"),
            F.when(s["tokens"] + step <= budget, s["seen"] + 1).otherwise(s["fits"]).alias("fits")),
        lambda s: s["fits"])
