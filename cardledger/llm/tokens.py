"""Token ids of whole texts by the byte-level BPE vocabularies of the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizers library's tokenizer of a file, kept to the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_letters() -> list[str]:
    """The visible letter by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for their own bytes; the others, in order, for the
    letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + others.index(b)) for b in range(256)]


class TokenEncoder:
    """Encodes texts to the ids that the tokenizers library gives, in about a third of its time.

    Special tokens are never added, but their strings in a text get their ids. A None text
    has no ids. Where the file holds a plain byte-level BPE whose ids follow its merges,
    tiktoken does the work on the same vocabulary; other files are left to the tokenizers
    library, as are texts with white space runs too long for tiktoken's split pattern.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.fast = self._same_vocabulary(json.loads(self.tokenizer.to_str()))

    def _same_vocabulary(self, spec: dict):
        import tiktoken

        model, split = spec["model"], spec["pre_tokenizer"] or {}
        vocab = model.get("vocab", {})
        if not (model["type"] == "BPE" and spec["normalizer"] is None and split.get("type") == "ByteLevel"
                and split["use_regex"] and not split["add_prefix_space"]
                and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix",
                                                   "end_of_word_suffix"))
                and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            return None
        made = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if any(a >= b for a, b in zip(made, made[1:])):
            return None
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocab.items() if token not in special}
        # The split pattern of byte-level BPE.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        return tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def _ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space beyond the pattern's reach
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (one more entry at the end)."""
        ids = [self._ids(text) for text in texts.to_pylist()]
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        return np.concatenate([np.empty(0, "<u4"), *ids]).astype("<u4", copy=False), bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a vocabulary file; it outlasts a task."""
    return TokenEncoder(path)
