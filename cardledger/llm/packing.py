"""Packing examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import encoder

ROWS_AT_ONCE = 1_000
OPEN_PIECES = 4_096


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces, and tokens that bear loss.

    A low limit on pieces leaves padding where the examples are short.
    """

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


class SequencePacker:
    """Fills sequences with pieces of examples by the dot-product rule.

    The open sequence takes the waiting piece whose demand vector (tokens, one segment,
    loss-bearing tokens, each as a share of its limit) has the largest dot product with
    what is left of the limits. If none fits whole, the longest is cut to fit. So only a
    sequence that reached its segment or loss limit is shorter than the token limit. The
    last pieces go to sequences whose lengths are powers of two, which need no padding.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.scale = 1 / np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.examples = np.empty((0, 4), np.int64)  # number, start, length, loss-free tokens ahead
        self.sequence = 0

    def _demand(self, pieces: np.ndarray) -> np.ndarray:
        length, free = pieces[:, 2], pieces[:, 3]
        return np.stack([length, np.ones_like(length), length - np.minimum(length, free)], axis=1)

    def add(self, numbers: np.ndarray, lengths: np.ndarray, loss_free: np.ndarray) -> None:
        new = np.stack([numbers, np.zeros_like(lengths), lengths, loss_free], axis=1).astype(np.int64)
        self.examples = np.concatenate([self.examples, new[lengths > 0]])

    def fill(self, everything: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield number, start, length, sequence and offset; leave some pieces waiting for better company."""
        while len(self.examples) and (everything or len(self.examples) > OPEN_PIECES
                                      or self.examples[:, 2].max() >= self.limits.tokens):
            yield from self._one_sequence(everything)

    def _one_sequence(self, everything: bool) -> Iterator[tuple[int, int, int, int, int]]:
        pieces, demand = self.examples, self._demand(self.examples)
        target = self.limits.tokens
        if everything and (rest := int(pieces[:, 2].sum())) < target:
            target = 1 << rest.bit_length() - 1
        left = np.array([target, self.limits.segments, self.limits.loss_tokens], np.int64)
        value = demand * self.scale
        waiting, offset = np.ones(len(pieces), bool), 0
        while left.min() > 0 and waiting.any():
            fits = waiting & (demand <= left).all(axis=1)
            if fits.any():
                k = int(np.argmax(np.where(fits, value @ (left * self.scale), -1.0)))
                length = int(pieces[k, 2])
                waiting[k] = False
            else:
                k = int(np.argmax(np.where(waiting, pieces[:, 2], -1)))
                length = int(min(pieces[k, 2], left[0], min(pieces[k, 3], pieces[k, 2]) + left[2]))
            yield int(pieces[k, 0]), int(pieces[k, 1]), length, self.sequence, offset
            offset += length
            left -= [length, 1, length - min(length, int(pieces[k, 3]))]
            if waiting[k]:
                pieces[k] += [0, length, -length, -min(length, int(pieces[k, 3]))]
                if not pieces[k, 2]:
                    waiting[k] = False
                break
        self.examples = pieces[waiting]
        self.sequence += 1


PACKED = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences within ``limits``.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each id lies in exactly one piece. With ``prompt_col``, its text
    comes before the document's and bears no loss. A NULL or empty text is its end id alone.

    Every task packs the rows it reads, so no text is shuffled, and at most a few thousand
    short pieces wait for a place. The sequence number starts with the task's own, which a
    repeated task keeps.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_path).encode, SequencePacker(limits)
        task = TaskContext.get().partitionId() << 40
        held: dict[int, tuple] = {}
        seen = 0

        def rows(everything: bool) -> Iterator[pa.RecordBatch]:
            found = list(packer.fill(everything))
            for at in range(0, len(found), 4 * ROWS_AT_ONCE):
                out = [(held[n][0], start, length, held[n][1][4 * start:4 * (start + length)],
                        len(held[n][1]) // 4, task + sequence, offset)
                       for n, start, length, sequence, offset in found[at:at + 4 * ROWS_AT_ONCE]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*out))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            for number in held.keys() - set(packer.examples[:, 0].tolist()):
                del held[number]

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, bounds = encode(part.column(1))
                free, ahead = np.zeros(part.num_rows, np.int64), None
                if prompt_col:
                    ahead, ahead_bounds = encode(part.column(2))
                    free = np.diff(ahead_bounds)
                end = np.array([end_id], "<u4").tobytes()
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    data = ids[bounds[k]:bounds[k + 1]].tobytes() + end
                    if prompt_col:
                        data = ahead[ahead_bounds[k]:ahead_bounds[k + 1]].tobytes() + data
                    held[seen + k] = (doc_id, data)
                numbers = np.arange(seen, seen + part.num_rows)
                packer.add(numbers, np.array([len(held[n][1]) // 4 for n in numbers.tolist()]), free)
                seen += part.num_rows
                yield from rows(False)
        yield from rows(True)

    columns = [F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")]
    if prompt_col:
        columns.append(F.col(prompt_col).alias("prompt"))
    return docs.select(columns).mapInArrow(run, PACKED)
