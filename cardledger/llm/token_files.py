"""Token ids in files of fixed-width bit-packed blocks."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tokens import encoder
from cardledger.sources.locations import new_work_dir, write_and_reread

MAGIC = b"TIDS0001"
BLOCK_IDS = 1 << 16
ROWS_AT_ONCE = 1_000


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that tell all ids of a vocabulary apart."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits``, one after the other, lowest bit first, padded to eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits + 8), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = rows[:, k] << np.uint64(shift)
        for i in range((bits + shift + 7) // 8):
            out[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_bits``."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for i in range((bits + shift + 7) // 8):
            value |= rows[:, byte + i].astype(np.uint64) << np.uint64(8 * i)
        out[:, k] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[:count]


class TokenFileWriter:
    """Writes one file: packed blocks, then the block offsets and each document's id and length."""

    def __init__(self, path: str, bits: int):
        system, inside = fs.FileSystem.from_uri(path)
        system.create_dir(inside.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(inside)
        self.bits, self.waiting, self.offsets, self.docs = bits, [], [], []
        self.count = self.held = 0
        self.out.write(MAGIC)

    def add(self, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.extend(zip(doc_ids, lengths.tolist()))
        self.waiting.append(ids)
        self.count += len(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(ids[at:at + BLOCK_IDS])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.out.tell())
        self.out.write(pack_bits(ids, self.bits))

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        index = self.out.tell()
        known = np.array([d is not None for d, _ in self.docs], np.uint8)
        doc_ids = np.array([d or 0 for d, _ in self.docs], "<i8")
        lengths = np.array([n for _, n in self.docs], "<i8")
        for column in (np.array(self.offsets, "<i8"), doc_ids, lengths, known):
            self.out.write(column.tobytes())
        self.out.write(struct.pack("<QQQQQ", index, len(self.offsets), len(self.docs), self.count, self.bits))
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        system, inside = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inside)
        size = self.file.size()
        index, blocks, docs, self.count, self.bits = struct.unpack("<QQQQQ", self.file.read_at(40, size - 40))
        tail = self.file.read_at(size - 40 - index, index)
        self.offsets = np.append(np.frombuffer(tail, "<i8", blocks), index)
        self.doc_ids = np.frombuffer(tail, "<i8", docs, 8 * blocks)
        self.lengths = np.frombuffer(tail, "<i8", docs, 8 * (blocks + docs))
        self.known = np.frombuffer(tail, np.uint8, docs, 8 * (blocks + 2 * docs))

    def ids(self, start: int, count: int) -> np.ndarray:
        """Any range of ids: only the blocks that hold it are read."""
        if not count:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS
        parts = []
        for block in range(first, last + 1):
            at, end = int(self.offsets[block]), int(self.offsets[block + 1])
            held = min(BLOCK_IDS, self.count - block * BLOCK_IDS)
            parts.append(unpack_bits(self.file.read_at(end - at, at), self.bits, held))
        return np.concatenate(parts)[start - first * BLOCK_IDS:][:count]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all texts, each with ``end_id`` behind it, to token files in ascending id order.

    Returns the table of files: ``path``, ``place`` in the order, ``docs`` and ``start``, the ids
    in all files before it. A NULL or empty text is its end id alone; NULL ids come first;
    rows that repeat an id are all written, in any order. The files lie in a new folder under
    the shared root. A repeated task writes a new file, and only the one that it reported is
    in the table.
    """
    folder = new_work_dir(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, place = None, TaskContext.get().partitionId()
        encode = encoder(tokenizer_path)
        path = f"{folder}/{place:06d}-{uuid.uuid4().hex[:12]}.ids"
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                writer = writer or TokenFileWriter(path, bits_for(max(encode.vocabulary_size, end_id + 1)))
                ids, bounds = encode.encode(part.column(1))
                writer.add(part.column(0).to_pylist(), np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (path, place, len(writer.docs), writer.count)],
                ["path", "place", "docs", "tokens"])

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = write_and_reread(ordered.mapInArrow(run, "path string, place bigint, docs bigint, tokens bigint"),
                             "token-file-table")
    # One row for each file: a table as small as a folder listing.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "place", "docs", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in the files.

    ``ids`` are little-endian unsigned 32-bit.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                ends = np.cumsum(file.lengths)
                for at in range(0, len(ends), ROWS_AT_ONCE):
                    bounds = np.r_[ends[at] - file.lengths[at], ends[at:at + ROWS_AT_ONCE]]
                    ids = file.ids(int(bounds[0]), int(bounds[-1] - bounds[0])).astype("<u4").tobytes()
                    cut = (4 * (bounds - bounds[0])).tolist()
                    known = file.known[at:at + ROWS_AT_ONCE] == 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:at + ROWS_AT_ONCE], mask=known),
                         pa.array(start + bounds[:-1]),
                         pa.array([ids[a:b] for a, b in zip(cut, cut[1:])], pa.binary())],
                        ["doc_id", "start", "ids"])

    # A stated number of tasks, or adaptive execution would read all files in one.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, ids binary")
