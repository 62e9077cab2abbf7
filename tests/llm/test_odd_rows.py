"""Every operator on rows that tables should not have, and on none. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from cardledger.llm import (contamination, exact_dedup, hard_negatives, html_text, packing, prefix_tokens, ranked_search,
                            simhash, substring_dedup, token_files, toxicity, url_filter, warc)
from cardledger.llm.tokens import default_tokenizer_path

LONG = "A very long text goes on. " * 40_000
ITEM = "the quick brown fox jumps over the lazy dog near the river"
# Missing and repeated ids, missing and empty texts, repeated rows, and columns named like the operators' own.
ROWS = [(i, t, "x", 1, "y", b"z", 0.5) for i, t in [
    (None, "no id"), (None, "no id"), (1, "twice"), (1, "twice"), (2, "one id"), (2, "two texts"), (3, None), (4, ""),
    (5, " \n\t "), (6, LONG), (7, ITEM), (7, f"<p>{ITEM}</p>"), (8, "\x00 ퟿ \U0010ffff")]]
SCHEMA = "doc_id bigint, text string, {url} string, start int, path string, ids binary, score double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA.format(url="fingerprint"))


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(ROWS, SCHEMA.format(url="url")).withColumnsRenamed({"doc_id": "page_id", "text": "html"})


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, ITEM), (3, "")], "item_id bigint, text string")


def _model(docs):
    labels = docs.sparkSession.createDataFrame([(i, i % 2) for i in range(1, 9)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    return toxicity.train(docs, labels)


ROW_BY_ROW = {
    "exact copies": lambda d: exact_dedup.text_copies(d),
    "near duplicates": lambda d: simhash.near_duplicates(d),
    "repeated passages": lambda d: substring_dedup.remove_repeated_passages(d),
    "toxicity": lambda d: toxicity.score_toxicity(d, _model(d)),
    "token counts": lambda d: prefix_tokens.count_tokens(d, default_tokenizer_path("word_bpe_49k.json")),
    "token files": lambda d: token_files.read_token_files(token_files.write_token_files(d, default_tokenizer_path())),
}


@pytest.mark.parametrize("name", sorted(ROW_BY_ROW))
def test_a_row_for_every_document(docs, name):
    got = ROW_BY_ROW[name](docs).select("doc_id").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in ROWS)


@pytest.mark.parametrize("name", sorted(set(ROW_BY_ROW) - {"toxicity"}))
def test_no_rows_for_an_empty_table(docs, name):
    assert ROW_BY_ROW[name](docs.limit(0)).count() == 0


def test_toxicity_of_an_empty_table(docs):
    assert toxicity.score_toxicity(docs.limit(0), _model(docs)).count() == 0


def test_packed_rows_hold_all_tokens(docs):
    packed = packing.pack_documents(docs, default_tokenizer_path())
    counted = token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer_path(), end_id=0))
    assert packed.agg({"length": "sum"}).first()[0] == counted.selectExpr("sum(octet_length(ids)) / 4").first()[0]


def test_pages_of_every_kind(pages):
    for rows in (html_text.extract_text(pages), url_filter.judge_urls(pages, [url_filter.Rule("block", "net", "/")])):
        assert Counter(r.page_id for r in rows.select("page_id").collect()) == Counter(r[0] for r in ROWS)
    assert html_text.extract_text(pages.limit(0)).count() == 0
    one_text_each = pages.where("html IS NULL OR html NOT IN ('one id') AND html NOT LIKE '<p>%'")
    captured = warc.captured_pages(warc.write_warc(one_text_each))
    assert {r.page_id for r in captured.select("page_id").collect()} == {r[0] for r in ROWS} - {None}


def test_items_in_and_ranks_of_odd_documents(docs, items):
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, items).collect()}
    assert (7, 1) in found and {d for d, _ in found} == {7}
    best = ranked_search.search_documents(docs, items).where("rank <= 2").collect()
    assert {(r.item_id, r.doc_id) for r in best} == {(1, 7), (None, 7)}


def test_vectors_with_repeated_ids(spark):
    rows = [(50, [1.0, 0.5], 1, "x"), (50, [1.0, 0.4], 1, "x"), (51, [1.0, 0.5], 1, "x"), (51, [1.0, 0.5], 1, "x"),
            (52, [0.7, 0.3], 2, "x"), (52, [0.7, 0.3], 2, "x")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int, anchor_id string"))
    assert {(r.anchor_id, r.positive_id, r.negative_id) for r in found.collect()} == {(50, 51, 52)}
