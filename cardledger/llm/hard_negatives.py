"""Hard negatives: rows of another label that score almost as high as a true match.

Scores are exact inner products of whole-number vectors. Several rows are multiplied at
once: their components, made positive by a constant, stand side by side in the bits of one
wide number, so that one product with an anchor's component serves them all and their sums
can be cut apart again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.sources.locations import write_and_reread

ROWS_AT_ONCE = 16_384
ANCHORS_AT_ONCE = 128
EXACT_BITS = 53  # whole numbers up to this size are exact in floating point
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, in a row for each vector; short ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy())
    return out


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows, both of whole numbers.

    Products beyond 64 bits become the nearest 64-bit number.
    """
    size = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (anchors, rows))
    a, r = (int(np.abs(m).max(initial=0)) for m in (anchors, rows))
    width = max(1, (4 * size * a * r).bit_length())
    small = width <= EXACT_BITS
    if not small:  # numbers of any width, which are slow but exact
        anchors, rows = (np.array([[int(x) for x in v] for v in m], object).reshape(m.shape) for m in (anchors, rows))
    fields = EXACT_BITS // width if small else 4
    packed = np.zeros((-(-len(rows) // fields), size), rows.dtype)
    for k in range(fields):
        own = rows[k::fields] + r
        packed[:len(own)] += own * (1 << width * k)
    product = (anchors + a) @ packed.T
    product = product.astype(np.int64) if small else product
    out = np.empty((len(anchors), len(rows)), np.int64 if small else object)
    for k in range(fields):
        own = out[:, k::fields]
        own[:] = (product >> width * k & (1 << width) - 1)[:, :own.shape[1]]
    # The constants' share: (x + a)(y + r) = xy + rx + ay + ar in every component.
    out -= (r * anchors.sum(axis=1)[:, None] + a * rows.sum(axis=1)[None, :] + size * a * r).astype(out.dtype)
    return out if small else np.clip(out, LEAST, MOST).astype(np.int64)


def best_in_bounds(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of each row's ``k`` highest allowed scores, smallest ids first among equals."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, LEAST), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _best_rows(rows: DataFrame, targets: DataFrame, same_label: bool, k: int, scale: int) -> DataFrame:
    """For each stored target, the ``k`` best rows within its bounds, of its label or of others.

    Every task reads the targets in blocks from the shared folder and keeps no more than one
    block and some thousand rows.
    """
    files = targets.inputFiles()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
            vectors = whole_vectors(part.column(2), scale)
            for path in files:
                system, inside = fs.FileSystem.from_uri(path)
                for block in pq.ParquetFile(system.open_input_file(inside)).iter_batches(ANCHORS_AT_ONCE):
                    block = {name: block.column(name) for name in block.schema.names}
                    own, label, lower, upper = (block[c].to_numpy() for c in ("anchor_id", "label", "lower", "upper"))
                    _, first, again = np.unique(own, return_index=True, return_inverse=True)
                    anchors = whole_vectors(block["vector"].take(pa.array(first)), scale)
                    scores = exact_products(anchors, vectors)[again]
                    allowed = ((labels == label[:, None]) == same_label) & (ids != own[:, None])
                    allowed &= (scores >= lower[:, None]) & (scores <= upper[:, None])
                    row, column = best_in_bounds(scores, allowed, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [*(block[c].take(pa.array(row)) for c in ("anchor_id", "positive_id", "positive_score")),
                         pa.array(ids[column]), pa.array(scores[row, column])],
                        ["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    found = rows.mapInArrow(run, "anchor_id bigint, positive_id bigint, positive_score bigint, row_id bigint, "
                                 "score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its best matches.

    Anchors are the rows whose id is divisible by ``anchor_every``. An anchor's positives are
    the ``positives`` rows of its label that score highest with it; a hard negative is a row
    of another label whose score lies between the two ``percent`` of the positive's. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``, at most ``negatives`` per pair; equal scores stand by ascending id.

    Components count as ``floor(scale * x)``. A row without id or label, without a vector, or
    with a missing or infinite component takes no part. Shorter vectors count as ending in
    zeros. Rows that repeat an id are single rows to others, and the greatest of them by
    label and vector is the anchor. A positive score below 0 leaves no room for negatives.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    anchors = (rows.where(F.col("id") % anchor_every == 0).groupBy(F.col("id").alias("anchor_id"))
               .agg(F.max(F.struct("label", "vector")).alias("own")).select("anchor_id", "own.*"))
    anchors = write_and_reread(anchors, "anchors")
    nothing = F.lit(None).cast("bigint")
    matches = _best_rows(rows, write_and_reread(anchors.select(
        "*", nothing.alias("positive_id"), nothing.alias("positive_score"),
        F.lit(LEAST).alias("lower"), F.lit(MOST).alias("upper")), "anchor-bounds"),
        True, positives, scale)
    low, high = percent
    bounds = matches.where("score >= 0").select(
        "anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({low} * score + 99) div 100").alias("lower"), F.expr(f"{high} * score div 100").alias("upper"))
    pairs = write_and_reread(anchors.join(bounds, "anchor_id").sortWithinPartitions("anchor_id"), "anchor-pairs")
    return _best_rows(rows, pairs, False, negatives, scale).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
