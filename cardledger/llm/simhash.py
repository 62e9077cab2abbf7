"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.components import link_components
from cardledger.sources.locations import write_and_reread

SMALL_GROUP = 2048
ROWS_AT_ONCE = 200_000


def simhash(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, with A-Z lower-cased. Bit i is set if it is
    set in over half of the XXH64 hashes (seed 42) of all shingles, repeats included. A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], 42) for a, b in zip(starts, ends[words - 1:] or ends[-1:])],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    picked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root`` keeps every member on its set's first."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _unite_large(root: np.ndarray, first: int, prints: np.ndarray, max_bits: int) -> None:
    """Unite close fingerprints of one large group by trying every change of few bits.

    The members differ in some free bits only, so the tries are few and the work is in
    proportion to the group, not to its square.
    """
    free = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [np.uint64(1 << i) for i in range(64) if free >> i & 1]
    order = np.argsort(prints)
    ranked = prints[order]
    for n in range(1, max_bits + 1):
        for change in combinations(bits, n):
            other = prints ^ np.bitwise_or.reduce(np.array(change, dtype=np.uint64))
            at = np.minimum(np.searchsorted(ranked, other), len(ranked) - 1)
            hit = np.flatnonzero(ranked[at] == other)
            _unite(root, first + hit, first + order[at[hit]])


def common_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At how many of the 8 byte positions each pair of fingerprints agrees."""
    return np.count_nonzero((a ^ b).view(np.uint8).reshape(-1, 8) == 0, axis=1)


def group_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of each group: one for each member at most.

    ``groups`` numbers the groups and is sorted. Pairs of a group are kept if they share
    ``8 - max_bits`` bytes, and are close if they then differ in at most ``max_bits`` bits.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(groups))  # members from here to the end
    root = np.arange(len(groups))
    for first, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        _unite_large(root, first, prints[first:first + size], max_bits)
        left[first:first + size] = 0
    at, step = np.flatnonzero(left > 1), 1
    while len(at):
        kept = at[common_bytes(prints[at], prints[at + step]) >= 8 - max_bits]
        close = kept[np.bitwise_count(prints[kept] ^ prints[kept + step]) <= max_bits]
        _unite(root, close, close + step)
        step += 1
        at = at[left[at] > step]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Fingerprints this close agree in at least ``8 - max_bits`` of their 8 bytes. The
    inverted index lists fingerprints under every choice of one position less and the bytes
    there. For the pairs that meet in a list, the common bytes at all positions are counted,
    those that reach the guaranteed number are kept, and their bit distance is checked.
    Lists of single bytes would hold a 256th of all fingerprints each and pair them by the
    square.

    A list yields a link for each member at most, so that a large group of near copies
    is connected without naming all its pairs. A list's members differ in
    ``max_bits + 1`` bytes only, which bounds its length at any corpus size.
    """
    if not 0 < max_bits < 7:
        raise ValueError("max_bits must be from 1 to 6")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 7 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint"))
                                              for m in signed])).alias("place", "common"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            rows = np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], dtype=np.int64)
            waiting.append(rows)
            # The last list may go on in the next batch; it waits until another begins.
            ended = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            if sum(r.shape[1] for r in waiting) >= ROWS_AT_ONCE and len(ended):
                yield links_of(np.concatenate([*waiting[:-1], rows[:, :ended[-1] + 1]], axis=1))
                waiting = [rows[:, ended[-1] + 1:]]
        if waiting:
            yield links_of(np.concatenate(waiting, axis=1))

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
        a, b = group_links(np.cumsum(new), rows[2].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return (lists.select("place", "common", "fingerprint").repartition("place", "common")
            .sortWithinPartitions("place", "common").mapInArrow(run, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns a row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links. NULL and empty texts have
    fingerprint 0 and are linked like any other; rows with equal ids are both returned;
    a group whose ids are all NULL has a NULL component.
    """
    prints = write_and_reread(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = link_components(close_fingerprints(prints, max_bits))
    linked = classes.join(components, F.col("fingerprint") == F.col("node")).select(
        "fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    reached = linked.join(smallest, "component").select("fingerprint", "linked_id")
    ids = classes.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
