"""Benchmark items that occur inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.locations import write_and_reread

WORDS = 5
CONTAINMENT = 0.8
SMALL_INDEX_ROWS = 1_000_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _over_words(text: Column, body) -> Column:
    """``body(words, first, count)``: the text's words stand in ``words`` from place ``first`` on.

    Words are lower-cased runs of letters and digits.
    """
    def trimmed(w: Column) -> Column:
        # Only the first and the last piece of a split can be empty.
        first = F.when(F.get(w, F.lit(0)) == "", 2).otherwise(1)
        return body(w, first, F.size(w) - first + F.when(F.element_at(w, -1) == "", 0).otherwise(1))

    return _let(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), trimmed)


def _run_hashes(w: Column, first: Column, count: Column, words: int) -> Column:
    return F.transform(F.sequence(first, first + count - words),
                       lambda i: F.xxhash64(*[F.get(w, i - 1 + k) for k in range(words)]))


def item_shingles(text: Column) -> Column:
    """A 64-bit hash of every run of ``WORDS`` words of an item; a shorter item is one run.

    An item without words has none, and the result is NULL.
    """
    def runs(w: Column, first: Column, count: Column) -> Column:
        hashes = F.when(count >= WORDS, _run_hashes(w, first, count, WORDS))
        for n in range(1, WORDS):
            hashes = hashes.when(count == n, _run_hashes(w, first, count, n))
        return hashes

    return _over_words(text, runs)


def document_shingles(text: Column, lengths: list[int]) -> Column:
    """A 64-bit hash of every run of as many words as one of ``lengths`` says."""
    def runs(w: Column, first: Column, count: Column) -> Column:
        none = F.array().cast("array<bigint>")
        hashes = [F.when(count >= n, _run_hashes(w, first, count, n)).otherwise(none) for n in lengths]
        return F.concat(*hashes) if len(hashes) > 1 else hashes[0]

    return _over_words(text, runs)


def item_index(benchmark: DataFrame, id_col: str, text_col: str, containment: float) -> DataFrame:
    """Items with their distinct shingles, the words in each, and the MinHash signature of their size class.

    A document that contains ``needed`` of an item's ``n`` shingles must contain at least
    one of any ``n - needed + 1`` of them. The signature is that many of the smallest
    hashes, so its length follows the item's size and no contained item is missed.
    """
    needed = F.greatest(F.lit(1), F.ceil(F.size("shingles") * F.lit(containment) - 1e-9)).cast("int")
    texts = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    words = _over_words(F.col("text"), lambda w, first, count: F.least(count, F.lit(WORDS)))
    return (texts.select("item_id", words.alias("words"),
                         F.array_sort(F.array_distinct(item_shingles(F.col("text")))).alias("shingles"))
            .where("size(shingles) > 0").withColumn("needed", needed)
            .withColumn("signature", F.slice("shingles", 1, F.size("shingles") - F.col("needed") + 1)))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                    id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``containment``: the share of the
    item's distinct five-word shingles found in the document, at least the given one.
    Case and punctuation do not count. An item of fewer words is one shingle, found
    wherever a document has these words in a row. Texts without words match nothing. Rows that
    repeat an id count as one.

    Signatures stay small beside the documents; they are broadcast up to a million
    rows and joined by a shuffle beyond. Only the documents of candidate pairs are read
    again for the exact count.
    """
    items = write_and_reread(item_index(benchmark, item_id_col, item_text_col, containment), "benchmark-items")
    signature = write_and_reread(items.select("item_id", F.explode("signature").alias("hash")), "item-signatures")
    if signature.count() <= SMALL_INDEX_ROWS:
        signature = F.broadcast(signature)
    lengths = sorted(r.words for r in items.select("words").distinct().collect()) or [WORDS]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The outer form keeps Spark from computing the shingles twice to filter out empty lists.
    found = (texts.select("doc_id", F.explode_outer(document_shingles(F.col("text"), lengths)).alias("hash"))
             .join(signature, "hash").select("doc_id", "item_id").distinct())
    candidates = write_and_reread(found, "contamination-candidates")
    wanted = write_and_reread(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")),
                              "contaminated-documents")
    shared = F.size(F.array_intersect("doc_shingles", "shingles"))
    return (texts.join(wanted, "doc_id")
            .select("doc_id", F.array_distinct(document_shingles(F.col("text"), lengths)).alias("doc_shingles"),
                    F.explode_outer("item_ids").alias("item_id"))
            .join(items, "item_id")
            .withColumn("shared", shared).where("shared >= needed")
            .select("doc_id", "item_id", "shared", (F.col("shared") / F.size("shingles")).alias("containment"))
            .distinct())
