"""The jobs of this package over a folder of tables: each takes ``(spark, folder)``.

They apply an operator to a whole table and return its result, with long values such as
texts and token ids replaced by digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (contamination, exact_dedup, html_text, packing, prefix_tokens, ranked_search, simhash,
                            substring_dedup, token_files, toxicity, url_filter, warc)
from cardledger.llm.tokens import default_tokenizer_path

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash of three-word shingles, at most three bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), window=13)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["length"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among all of equal text."""
    return exact_dedup.text_copies(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return contamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer_path(),
                                    packing.Limits(tokens=1024), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written from all documents."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), default_tokenizer_path(), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    archives = warc.write_warc(_table(spark, folder, "pages"))
    return warc.captured_pages(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it is over 2048 tokens long."""
    counted = prefix_tokens.count_tokens(_table(spark, folder, "documents"),
                                         default_tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return ranked_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
