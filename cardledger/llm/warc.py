"""Web captures in WARC archives: writing them, and assembling their records again."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.locations import new_work_dir, write_and_reread

LEAST_REVISIT_BYTES = 100
CAPTURE_DATE = "2024-01-01T00:00:00Z"
READ_BYTES = 1 << 20
ROWS_AT_ONCE = 200
HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page_id: int, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{page_id}')}>"


def _member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31, 8 if len(block) > 2000 else 2)
    return (packer.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode())
            + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush())


def _transaction(page_id: int, url: str | None, payload: bytes, digest: str, original: int | None) -> Iterator[bytes]:
    """The request, response (or revisit) and metadata records of one capture."""
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    answer = _record_id(page_id, "response")
    common = {"WARC-Date": CAPTURE_DATE, "WARC-Target-URI": target or None}
    path = "/" + target.partition("://")[2].partition("/")[2]
    yield _member({"WARC-Type": "request", "WARC-Record-ID": _record_id(page_id, "request"), **common,
                   "WARC-Concurrent-To": answer, "Content-Type": "application/http; msgtype=request"},
                  f"GET {path} HTTP/1.1\r\n\r\n".encode())
    headers = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": answer, **common,
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if original is not None:
        headers |= {"WARC-Refers-To": _record_id(original, "response"),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    yield _member(headers, HTTP_OK + (payload if original is None else b""))
    yield _member({"WARC-Type": "metadata", "WARC-Record-ID": _record_id(page_id, "metadata"), **common,
                   "WARC-Concurrent-To": answer, "Content-Type": "application/warc-fields"},
                  f"page-id: {page_id}\r\npayload-bytes: {len(payload)}\r\n".encode()
                  + (b"" if original is None else f"refers-to-page: {original}\r\n".encode()))


def write_warc(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write every page as a capture; returns the table of archives (``path``, ``captures``).

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the
    smallest id is a response and the others are revisits that refer to it. A NULL html is
    an empty payload. Rows without an id are not written: nothing could name them. Rows
    that repeat an id are written, and come back, as often as they are given; an id must
    not name two payloads.

    Only ids and digests are compared; each task writes the pages that it reads to one
    archive in a new folder under the shared root. A repeated task writes a new archive, and
    only the one that it reported is in the table.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    picked = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"),
        F.sha2(payload, 256).alias("digest"))
    digests = write_and_reread(picked.where(F.octet_length("html") >= least_revisit_bytes)
                               .select("page_id", F.unhex("digest").alias("digest")), "payload-digests")
    originals = (digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
                 .where("original < last").select("digest", "original"))
    # Two numbers for each revisit, stored first: Spark then knows their size, and moves the
    # payloads only if they are too many to send to every task.
    revisits = write_and_reread(digests.join(originals, "digest").where("page_id <> original")
                                .select("page_id", "original").distinct(), "revisits")
    folder = new_work_dir(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, written = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*[batch.column(i) for i in range(5)]):
                page_id, url, html, digest, original = (x.as_py() for x in row)
                if out is None:
                    system, inside = fs.FileSystem.from_uri(path)
                    system.create_dir(inside.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(inside)
                out.write(b"".join(_transaction(page_id, url, html.encode(), digest, original)))
                written += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([written])], ["path", "captures"])

    rows = picked.join(revisits, "page_id", "left").select("page_id", "url", "html", "digest", "original")
    return write_and_reread(rows.mapInArrow(run, "path string, captures bigint"), "warc-table")


def _records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive, read as a stream: headers in lower case, and the block."""
    system, inside = fs.FileSystem.from_uri(path)
    with system.open_input_stream(inside) as source:
        data = source.read(READ_BYTES)
        while data:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not data and not (data := source.read(READ_BYTES)):
                    raise ValueError(f"{path} ends within a record")
                parts.append(member.decompress(data))
                data = member.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
            headers = {k.lower(): v.strip() for k, _, v in lines}
            yield headers, rest[:int(headers["content-length"])]
            data = data or source.read(READ_BYTES)


RECORDS = ("type string, record_id string, concurrent_to string, refers_to string, url string, date string, "
           "payload_digest string, block binary")


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``; an archive is read by one task as a stream."""
    names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri",
             "warc-date", "warc-payload-digest"]
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 7 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for headers, block in _records(path):
                    rows.append((*[headers.get(n) for n in names], block))
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    # A stated number of tasks, or adaptive execution would read all archives in one.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` and ``metadata`` records that belong together.

    Requests and metadata name their response in ``concurrent_to``; they are joined on it. A
    response or revisit without one of them keeps its row with a NULL there. Records that
    name no response of these archives belong to no capture. A repeated record counts once.
    """
    fields = F.struct("record_id", "url", "date", "refers_to", "payload_digest", "type", "block")

    # Spark takes the records for as few as the archives that they are read from, and would send
    # all of them to every task; the hint has them sorted and merged instead.
    def of(kind: str) -> DataFrame:
        return (records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("capture"))
                .agg(F.min(F.struct("record_id", "block")).alias(kind)).hint("merge"))

    answers = (records.where(F.col("type").isin("response", "revisit"))
               .select(F.col("record_id").alias("capture"), fields.alias("response")))
    return answers.join(of("request"), "capture", "left").join(of("metadata"), "capture", "left")


def metadata_field(metadata_block: Column, name: str) -> Column:
    """A field of an ``application/warc-fields`` block; NULL if it is missing."""
    text = F.regexp_extract(F.decode(metadata_block, "UTF-8"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.nullif(text, F.lit(""))


def captured_pages(archives: DataFrame) -> DataFrame:
    """The pages that the archives hold.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``payload`` (NULL for a
    revisit), ``payload_bytes``, ``payload_digest`` (both of the full payload: computed from
    it, or for a revisit as recorded) and ``refers_to``, the page whose payload a revisit
    repeats.
    """
    captures = assemble_captures(read_records(archives))
    body = F.substring(F.col("response.block"), len(HTTP_OK) + 1, 2**31 - 1)
    pages = captures.select(
        "capture", metadata_field(F.col("metadata.block"), "page-id").cast("bigint").alias("page_id"),
        F.col("response.url").alias("url"), F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "response", body).alias("payload"),
        metadata_field(F.col("metadata.block"), "payload-bytes").cast("bigint").alias("stated_bytes"),
        F.regexp_replace("response.payload_digest", "^sha256:", "").alias("stated_digest"),
        metadata_field(F.col("metadata.block"), "refers-to-page").cast("bigint").alias("refers_to"))
    return pages.select(
        "page_id", "url", "record_type", "payload",
        F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "refers_to")
