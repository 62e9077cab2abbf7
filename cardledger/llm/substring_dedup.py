"""Removing passages that earlier documents already hold."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
BYTES_AT_ONCE = 3_000_000
BLOCK_CHARS = 12_000_000
HASH_BYTES = 7
NO_ID = np.iinfo(np.int64).max
NO_ID_MARK = np.iinfo(np.uint32).max

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Fixed random numbers: two for each byte value, for two hashes that know nothing of each other.
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, (2, 256), dtype=np.uint64)
_PLACE, _STEP, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def window_hashes(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every run of ``window`` words, with its text's number and its place there.

    A word's hash is the sum of a random number for each of its bytes at its place, so no
    pattern of letters makes two words alike.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    begins = np.flatnonzero(~space & np.r_[True, space[:-1]])
    nothing = np.empty(0, np.int64)
    if len(begins) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), nothing, nothing
    ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    visible = np.flatnonzero(~space)
    lengths = ends - begins
    within = np.arange(len(visible)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = within.astype(np.uint64) * _PLACE
    n = len(begins) - window + 1
    both = []
    for codes in _BYTE_CODES:
        words = _mixed(np.add.reduceat(_mixed(codes[data[visible]] + place), np.cumsum(lengths) - lengths))
        hashes = np.zeros(n, np.uint64)
        for i in range(window):
            hashes = hashes * _STEP + words[i:i + n]
        both.append(hashes)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, begins, side="right")
    inside = np.flatnonzero(owner[:n] == owner[window - 1:])
    first_word = np.searchsorted(begins, text_ends - np.array([len(t) + 1 for t in texts]))
    owner = owner[inside]
    return _mixed(both[0][inside]), _mixed(both[1][inside]), owner, inside - first_word[owner]


ENTRIES = "block bigint, hashes binary, ids binary, marks binary, counts binary, places binary"
FOUND = "part bigint, ids binary, marks binary, counts binary, places binary"


def _ranks(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The ids by which texts are compared: rows without an id come after all others."""
    return np.where(marks == NO_ID_MARK, NO_ID, ids)


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """The lower seven bytes of each hash: enough within a block."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack_hashes(data: bytes) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(packed, ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").reshape(-1)


def _pack_steps(steps: np.ndarray) -> bytes:
    """Numbers in one byte each where few are larger, else in two or four; the first byte tells."""
    large = steps >= 255
    if 4 * large.sum() < len(steps):
        return b"\1" + np.minimum(steps, 255).astype(np.uint8).tobytes() + steps[large].astype("<u4").tobytes()
    size = 2 if steps.max() < 1 << 16 else 4
    return bytes([size]) + steps.astype(f"<u{size}").tobytes()


def _unpack_steps(data: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(data, f"<u{data[0]}", count, 1).astype(np.int64)
    if data[0] == 1:
        steps[steps == 255] = np.frombuffer(data, "<u4", -1, 1 + count) if len(data) > 1 + count else []
    return steps


def _by_text(ids: np.ndarray, marks: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Places in runs of equal id and mark, which are stored once; each place as the step from the last.

    A step back begins a new run: there the same row occurs once more.
    """
    begins = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])
                                  | (places[1:] < places[:-1])])
    steps = np.diff(places, prepend=0)
    steps[begins] = places[begins]
    return (ids[begins].astype(np.int64).tobytes(), marks[begins].astype(np.uint32).tobytes(),
            np.diff(np.r_[begins, len(ids)]).astype(np.int32).tobytes(),
            _pack_steps(steps))


def _all_places(ids: bytes, marks: bytes, counts: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, marks and places that ``_by_text`` stored, one for each place."""
    counts = np.frombuffer(counts, np.int32)
    n = int(counts.sum())
    total = np.cumsum(_unpack_steps(places, n))
    before = np.r_[0, total][np.cumsum(counts) - counts]
    return (np.repeat(np.frombuffer(ids, np.int64), counts), np.repeat(np.frombuffer(marks, np.uint32), counts),
            (total - np.repeat(before, counts)).astype(np.int32))


def _windows_by_block(blocks: int, window: int):
    """Spread each batch's windows over the blocks of the phrase index.

    A phrase that several texts of a batch hold is sent once, for the smallest id; for the
    others it is known at once to be repeated, and they go along without a hash. So a
    phrase that a third of all documents hold loads its block with one entry a batch.
    """
    def entries(ids: list, marks: list, texts: list) -> list[tuple]:
        ids, marks = np.array(ids), np.array(marks)
        order = np.argsort(_ranks(ids, marks), kind="stable")
        ids, marks = ids[order], marks[order]
        ranks = _ranks(ids, marks)
        spread, hashes, owner, places = window_hashes([texts[i] for i in order], window)
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = ranks[owner] > ranks[owner[first]][group]
        out = []
        if repeated.any():
            known = owner[repeated]
            out.append((int(ids[0] % blocks), b"", *_by_text(ids[known], marks[known], places[repeated])))
        spread, hashes, owner, places = (x[~repeated] for x in (spread, hashes, owner, places))
        block = (spread % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(part):
                own = owner[part]
                out.append((int(block[part[0]]), _pack_hashes(hashes[part]), *_by_text(ids[own], marks[own], places[part])))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(held):
            rows = list(zip(*entries(*held))) or [[]] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), *[pa.array(c, pa.binary()) for c in rows[1:]]],
                ["block", "hashes", "ids", "marks", "counts", "places"])

        held, size = ([], [], []), 0
        for batch in batches:
            for doc_id, mark, text in zip(*[batch.column(i) for i in range(3)]):
                data = (text.as_py() or "").encode()
                for column, value in zip(held, (doc_id.as_py(), mark.as_py(), data)):
                    column.append(value)
                size += len(data)
                if size >= BYTES_AT_ONCE:
                    yield emit(held)
                    held, size = ([], [], []), 0
        if held[0]:
            yield emit(held)

    return run


def _repeated_in_block(parts: int):
    """Within a block of the index, mark each phrase that a smaller id holds too."""
    def run(table: pa.Table) -> pa.Table:
        hashes, indexed, known = [], [], []
        for r in table.to_pylist():
            places = _all_places(r["ids"], r["marks"], r["counts"], r["places"])
            (indexed if r["hashes"] else known).append(places)
            if r["hashes"]:
                hashes.append(_unpack_hashes(r["hashes"]))
        if hashes:
            h, columns = np.concatenate(hashes), [np.concatenate(c) for c in zip(*indexed)]
            order = np.argsort(h)
            h, i = h[order], _ranks(*columns[:2])[order]
            starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
            smallest = np.repeat(np.minimum.reduceat(i, starts), np.diff(np.r_[starts, len(h)]))
            found = order[i > smallest]
            known.append(tuple(c[found] for c in columns))
        ids, marks, places = (np.concatenate(c) for c in zip(*known))
        order = np.lexsort((places, marks, ids, ids % parts))
        ids, marks, places = ids[order], marks[order], places[order]
        part, out = ids % parts, []
        for at in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(part)) + 1):
            if len(at):
                out.append((int(part[at[0]]), *_by_text(ids[at], marks[at], places[at])))
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                        names=["part", "ids", "marks", "counts", "places"])

    return run


def _cut_texts(window: int):
    """Join the repeated phrases of each text to factors, and leave them out of the text."""
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        places: dict[tuple[int, int], list] = {}
        for r in found.to_pylist():
            cuts = np.cumsum(np.frombuffer(r["counts"], np.int32))[:-1]
            keys = np.frombuffer(r["ids"], np.int64).tolist(), np.frombuffer(r["marks"], np.uint32).tolist()
            pieces = np.split(_all_places(r["ids"], r["marks"], r["counts"], r["places"])[2], cuts)
            for text, piece in zip(zip(*keys), pieces):
                places.setdefault(text, []).append(piece)
        kept_text, n_words, spans = [], [], []
        keys = zip(texts["order"].to_pylist(), texts["mark"].to_pylist())
        for key, text in zip(keys, texts["text"]):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if key not in places:
                kept_text.append(b" ".join(words).decode())
                spans.append([])
                continue
            depth = np.zeros(len(words) + 1, np.int32)
            at = np.unique(np.concatenate(places[key]))
            depth[at] += 1
            depth[at + window] -= 1
            kept = np.cumsum(depth[:-1]) == 0
            edges = np.flatnonzero(np.diff(np.r_[True, kept, True]))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])])
            kept_text.append(b" ".join(compress(words, kept.tolist())).decode())
        return pa.table([texts["doc_id"], pa.array(n_words, pa.int64()), pa.array(kept_text, pa.string()),
                         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                        names=["doc_id", "n_words", "kept_text", "removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Leave out of each text every word in a ``window``-word phrase that a smaller id also holds.

    Returns ``doc_id``, ``n_words``, ``kept_text`` (words joined by one blank) and
    ``removed``: the left-out spans as word ``start`` and ``length``. Words are runs without
    ASCII white space. A NULL text has no words; a row without an id comes after all
    others; rows that repeat an id never remove from each other.

    Each text is parsed relative to all others in the way of relative Lempel-Ziv: the
    whole corpus is the reference, indexed by the hashes of its phrases and dealt over
    blocks, and a factor is a longest run of places whose phrases the index holds for a
    smaller id. Every phrase is looked up, also those that span the boundary of two
    factors, so the spans do not depend on how factors are chosen. Blocks and text groups
    are sized by the corpus's length; texts travel once, phrases as hashes. One hash chooses
    the block and another tells the phrases there apart. A block holds about two million
    phrases however large the corpus, so a phrase is taken for another about once in 10^10.
    """
    # The mark tells apart rows that repeat an id with another text. A row without an id has a mark
    # of its own, and a hash of its text for an id.
    text_hash = F.xxhash64(text_col)
    picked = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(id_col), text_hash).alias("order"),
        F.when(F.col(id_col).isNull(), NO_ID_MARK).otherwise(F.pmod(text_hash, F.lit(NO_ID_MARK))).alias("mark"),
        F.col(text_col).alias("text"))
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    found = (picked.select("order", "mark", "text").mapInArrow(_windows_by_block(blocks, window), ENTRIES)
             .groupBy("block").applyInArrow(_repeated_in_block(blocks), FOUND))
    texts = picked.withColumn("part", F.pmod("order", F.lit(blocks)))
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        _cut_texts(window), "doc_id bigint, n_words bigint, kept_text string, "
        "removed array<struct<start: bigint, length: bigint>>")
