"""Prefix counts against the tokenizer on every prefix. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import prefix_tokens
from cardledger.llm.tokens import default_tokenizer_path

PATH = default_tokenizer_path("word_bpe_49k.json")
TEXTS = [
    "Don't we'll THEY'VE !'s ''s  it's 'r 'll'l 're're", "Café ÉCOLE naïve été é", "1234 5x6 ---- ==== ½ ②",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|", "İstanbul Σας ΣΑΣ ẞ ß Ǆ", "你好世界 한국어 한 ก็ที่นี่ 😀😀",
    "Ᲊabc xᲉ", "  lead\n\n\ttrail x y\u0085z  ", "\x00a\x01 b", "", None, " ", "counting" * 9]


@pytest.fixture(scope="module")
def counted(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(["th", "e", "in", "ion", "ä", "s", "er", "'", "Q"], k=rng.randint(1, 6))) for _ in range(150)]
    texts = [*TEXTS, " ".join(words)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7), (3, "again", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    return texts, prefix_tokens.count_tokens(docs, PATH)


def test_counts_of_all_prefixes(counted):
    texts, table = counted
    tokenizer = Tokenizer.from_file(PATH)
    got = table.collect()
    assert len(got) == len(texts) + 2
    by_id = {r.doc_id: r for r in got if r.doc_id != 3}
    for i, text in enumerate(texts):
        if i == 3:
            continue
        text, row, count = text or "", by_id[i], 0
        assert row.n_bytes == len(text.encode()) and len(row.token_steps) == len(text)
        for k, step in enumerate(row.token_steps, 1):
            count += step
            assert count == len(tokenizer.encode(text[:k], add_special_tokens=False).ids), text[:k]
        assert row.n_tokens == count
    special = next(r for r in got if r.doc_id == 3 and r.n_tokens > 5)
    assert sum(special.token_steps) == len(tokenizer.encode(TEXTS[3], add_special_tokens=False).ids)


def test_texts_are_cut_to_a_budget_from_the_counts_alone(counted):
    texts, table = counted
    tokenizer = Tokenizer.from_file(PATH)
    row = table.where(F.col("doc_id") == len(texts) - 1).select(
        prefix_tokens.characters_within("token_steps", 40).alias("fits"),
        prefix_tokens.tokens_in_prefix("token_steps", 100).alias("tokens")).first()
    sizes = [len(tokenizer.encode(texts[-1][:k], add_special_tokens=False).ids) for k in range(len(texts[-1]) + 1)]
    assert row.fits == max(k for k, n in enumerate(sizes) if n <= 40) and row.tokens == sizes[100]


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000), (2, "x" * 100_000)], "doc_id bigint, text string")
    sizes = {r.doc_id: r.n_tokens for r in prefix_tokens.count_tokens(docs, PATH).select("doc_id", "n_tokens").collect()}
    tokenizer = Tokenizer.from_file(PATH)
    assert sizes == {1: 200_000, 2: len(tokenizer.encode("x" * 100_000, add_special_tokens=False).ids)}
    assert prefix_tokens.count_tokens(docs.limit(0), PATH).count() == 0
