"""Ranked lexical search: the best documents for each query text, by exact integer scores.

Every document is weighed by a BM25-like sum over the query's terms. A task holds, for each
term, the list of its documents by falling impact, and reads the lists of a query from the
top. Each document met is looked up in all lists at once, which also marks its places there.
The best position of a list is the end of its unbroken run of marked places. No document
still unmet can score more than the impacts behind the best positions add up to, so reading
ends once that sum lies below the last score that would be returned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.sources.locations import write_and_reread

ROWS_AT_ONCE = 1_000
ENTRIES_AT_ONCE = 3_000_000
QUERIES_AT_ONCE = 5_000
FIRST_DEPTH = 32
NOT_IN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> set[str]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return set(re.split(NOT_IN_TERMS, lower)) - {""}


def index_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document its number of terms, and how often it holds each of ``terms`` (by their number)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                # Lower-cased before the cast: ascii_lower misreads the texts of a slice that was cast.
                texts = pc.ascii_lower(pc.fill_null(part.column(1), "")).cast(pa.large_string())
                split = pc.split_pattern_regex(texts, NOT_IN_TERMS)
                words = split.flatten().dictionary_encode()
                number = pc.fill_null(pc.index_in(words.dictionary, wanted), -1).to_numpy()[words.indices.to_numpy()]
                full = (pc.binary_length(words.dictionary).to_numpy() > 0)[words.indices.to_numpy()]
                row = np.repeat(np.arange(part.num_rows), np.diff(split.offsets.to_numpy()))
                pairs, times = np.unique((row * len(terms) + number)[number >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(row[full], minlength=part.num_rows)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % max(1, len(terms))).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(times))],
                    ["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, times array<bigint>")


class ImpactLists:
    """The documents of some rows in one list for each term, highest impact first."""

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids, self.starts, self.terms, self.impacts = doc_ids, starts, terms, impacts
        order = np.lexsort((-impacts, terms))
        self.docs = np.repeat(np.arange(len(doc_ids)), np.diff(starts))[order]
        self.falling = impacts[order]
        self.place = np.empty(len(order), np.int64)  # of each document's entries in the lists
        self.place[order] = np.arange(len(order))
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.seen, self.scored = np.zeros(len(order), bool), np.zeros(len(doc_ids), bool)

    def _look_up(self, docs: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents' whole scores, and their places in the lists of the terms asked for."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        counts = asked[self.terms[entries]]
        scores = np.concatenate([[0], np.cumsum(np.where(counts, self.impacts[entries], 0))])
        return scores[ends] - scores[ends - sizes], self.place[entries[counts]]

    def search(self, query: np.ndarray, asked: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of score and document id) brought up to date with these documents.

        ``query`` has the numbers of the query's terms, and ``asked`` marks them among all.
        """
        read, ends = self.bounds[query], self.bounds[query + 1]
        unbroken, depth = read.copy(), FIRST_DEPTH
        marked, met = [], []
        while (read < ends).any():
            docs = np.concatenate([self.docs[a:b] for a, b in zip(read, np.minimum(read + depth, ends))])
            read, depth = np.minimum(read + depth, ends), 2 * depth
            docs = np.unique(docs[~self.scored[docs]])
            if len(docs):
                self.scored[docs] = True
                scores, places = self._look_up(docs, asked)
                self.seen[places] = True
                met.append(docs)
                marked.append(places)
                found = np.stack([scores, self.doc_ids[docs]], axis=1)[scores > 0]
                best = first_rows(np.concatenate([best, found]), k)
            limit = 0
            for i, (at, end) in enumerate(zip(unbroken, ends)):
                ahead = self.seen[at:end]
                unbroken[i] = at + (len(ahead) if ahead.all() else int(np.argmin(ahead)))
                limit += int(self.falling[unbroken[i]]) if unbroken[i] < end else 0
            if len(best) == k and limit < best[-1, 0]:
                break
        for docs, places in zip(met, marked):
            self.scored[docs] = self.seen[places] = False
        return best


def first_rows(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of highest score, then smallest id."""
    if len(rows) > 4 * k:
        rows = rows[rows[:, 0] >= np.partition(rows[:, 0], -k)[-k]]
    return rows[np.lexsort((rows[:, 1], -rows[:, 0]))][:k]


def _search(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
            k: int) -> DataFrame:
    """The best rows of every task for every query (by its number)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 2), np.int64) for _ in queries]
        waiting, entries = [], 0

        def look() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            doc_ids, length, terms, times = (table.column(i).combine_chunks() for i in range(4))
            starts = np.cumsum(np.concatenate([[0], pc.list_value_length(terms).to_numpy()]))
            terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
            spread = 50 + 50 * length.to_numpy() * n_docs // max(1, n_terms)
            share = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(spread, np.diff(starts)))
            lists = ImpactLists(pc.fill_null(doc_ids, NO_ID).to_numpy(), starts, terms, weights[terms] * share,
                                len(weights))
            asked = np.zeros(len(weights), bool)
            for i, query in enumerate(queries):
                asked[query] = True
                best[i] = lists.search(query, asked, best[i], k)
                asked[query] = False

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                waiting.append(batch.slice(at, ROWS_AT_ONCE))
                entries += len(waiting[-1].column(2).flatten())
                if entries > ENTRIES_AT_ONCE:
                    look()
                    waiting, entries = [], 0
        if waiting:
            look()
        found = np.concatenate([np.empty((0, 2), np.int64), *best])
        number = np.repeat(np.arange(len(best)), [len(b) for b in best])
        task = np.full(len(found), TaskContext.get().partitionId() % 64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(found[:, 1], mask=found[:, 1] == NO_ID), pa.array(found[:, 0]), pa.array(task)],
            ["query", "doc_id", "score", "task"])

    return index.mapInArrow(run, "query bigint, doc_id bigint, score bigint, task bigint")


def _ranked(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for every query text, of those that score above 0.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores stand by ascending id,
    a document without an id last. Rows that repeat an id are ranked one by one. A term's
    weight falls with the number of documents that hold it, its count in a document levels
    off, and long documents weigh less. NULL and empty texts have no terms; queries without
    terms have no rows, and those of one id count as one text.

    The queries are taken in blocks of a few thousand, each held by all tasks. For each
    block, the documents' counts of its terms are stored, and every task returns its own
    best ``k`` documents, so nothing larger is ever brought together.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    parts = []
    for block in range(blocks):
        items: dict[object, set[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            items.setdefault(row.item_id, set()).update(terms_of(row.text))
        terms = sorted(set().union(*items.values()))
        number = {term: i for i, term in enumerate(terms)}
        index = write_and_reread(index_terms(rows, terms), "term-counts")
        n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.full(len(terms), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
        for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        numbers = [np.array(sorted(map(number.get, own)), np.int64) for own in items.values()]
        found = _search(index, numbers, weights, n_docs, n_terms, k)
        # First the best of a few tasks each, so that no task receives those of all.
        best = _ranked(_ranked(found, k, "query", "task"), k, "query")
        names = docs.sparkSession.createDataFrame(
            list(enumerate(items)), f"query bigint, item_id {asked.schema['item_id'].dataType.simpleString()}")
        parts.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, parts)
