"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that its predecessor
kept, and returns the columns of ``documents``; the last returns packed sequences. A row
without an id cannot be named by a stage that compares documents, and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import contamination, exact_dedup, packing, simhash, toxicity
from cardledger.llm.tokens import default_tokenizer_path
from cardledger.sources.locations import write_and_reread


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``.

    The ids are stored first: Spark then knows their size, and moves the texts only if
    the ids are too many to send to every task.
    """
    return docs.join(write_and_reread(dropped.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti"
                     ).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not call toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the largest id."""
    return without(docs, exact_dedup.text_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return without(docs, simhash.near_duplicates(docs, words=3, max_bits=3).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, contamination.contained_items(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as token ids in sequences of at most 1024."""
    return packing.pack_documents(docs, default_tokenizer_path(), packing.Limits(tokens=1024), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_and_reread(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
