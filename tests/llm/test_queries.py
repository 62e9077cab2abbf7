"""The columns, types and rows of every job over a whole folder of tables."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from cardledger.llm import queries, simhash
from cardledger.sources.locations import write_and_reread

COLUMNS = {
    "near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "toxic_documents": "doc_id bigint, held_out boolean, score double, predicted int, offending array<string>",
    "benchmark_leaks": "doc_id bigint, item_id bigint, shared int, containment double",
    "packed_sequences": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                        "sequence_id bigint, offset bigint",
    "token_file_contents": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    "benchmark_matches": "item_id bigint, rank int, doc_id bigint, score bigint",
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
}


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_rows(spark, odd, docs, name):
    found = getattr(queries, name)(spark, odd)
    assert ", ".join(f"{c} {t}" for c, t in found.dtypes) == COLUMNS[name]
    rows = found.collect()
    key = found.columns[0]
    if key == "page_id":
        assert sorted(r.page_id for r in rows) == sorted(
            r.page_id for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id").collect())
    elif key == "doc_id" and name != "benchmark_leaks":
        assert {r.doc_id for r in rows} == set(docs)
    if name == "token_counts":
        assert all(r.n_bytes == len(docs[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 2048) for r in rows)
    if name == "exact_copies":
        assert all(r.text_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest() for r in rows)


def test_pipeline_stages(spark, odd, docs):
    given = spark.read.parquet(f"{odd}/documents.parquet")
    # One more document for each stage to drop: an exact copy, a near copy and one with a benchmark item.
    clean = max(corpus_pipeline.drop_toxic(spark, given.where("length(text) > 3000"), odd).collect(), key=lambda r: r.doc_id)
    near = next(t for k in range(100) if (t := f"{clean.text} {'and so ' * k}on") and
                1 <= (simhash.simhash(t) ^ simhash.simhash(clean.text)).bit_count() <= 3)
    item = spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 100").first().text
    planted = {10**9: clean.text, 10**9 + 1: near, 10**9 + 2: f"Read this: {item} Well."}
    more = spark.createDataFrame([clean.asDict() | {"doc_id": i, "text": t} for i, t in planted.items()], given.schema)
    stage_docs = given.unionByName(more)
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = write_and_reread(stage(spark, stage_docs, odd), "stage-test")
        assert after.columns == given.columns and after.join(stage_docs, "doc_id", "left_anti").isEmpty(), name
        left.append({r.doc_id for r in after.select("doc_id").collect()})
        stage_docs = after
    assert set(planted) <= left[0] and len(docs) / 2 < len(left[-1]) < len(left[0]) < len(docs) + 3
    assert clean.doc_id not in left[1] and 10**9 in left[1]  # of exact copies, the last one stays
    assert {10**9, 10**9 + 1} <= left[1] and not {10**9, 10**9 + 1} <= left[2]
    assert 10**9 + 2 in left[2] and 10**9 + 2 not in left[3]
    texts = [r.text for r in stage_docs.select("text").collect()]
    assert len(set(texts)) == len(texts)


def test_whole_pipeline(spark, odd, docs):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    assert len(docs) / 2 < packed.select("doc_id").distinct().count() < len(docs)
