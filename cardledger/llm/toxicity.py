"""Toxic documents and the sentences that make them so, learned from document labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 4_000
TRAINING_CHARS = 8_000_000
_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def sentence_features(sentence: str) -> set[str]:
    """The lower-cased words, and the first four letters of the longer ones for their inflected forms."""
    words = set(_WORD.findall(sentence.lower()))
    return words | {w[:4] + "-" for w in words if len(w) >= 4}


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence being toxic: a start value and a weight for each known feature."""

    start: float
    weights: dict[str, float]

    def sentence_odds(self, text: str) -> list[tuple[str, float]]:
        """The sentences that hold a known feature, with their log-odds; the others are no evidence."""
        scored, known = [], self.weights
        for sentence in _SENTENCE_END.split(text):
            found = known.keys() & sentence_features(sentence)
            if found:
                scored.append((sentence.strip(), self.start + sum(known[w] for w in found)))
        return scored

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The document's probability by noisy-or, and its sentences that are likelier toxic than not."""
        scored = self.sentence_odds(text or "")
        clean = sum(math.log1p(math.exp(min(z, 500.0))) for _, z in scored)
        return -math.expm1(-clean), [s for s, z in scored if z > 0]


def fit_sentences(texts: list[str], labels: list[int], rounds: int = 300, sparsity: float = 2e-4,
                  least_documents: int = 4) -> SentenceModel:
    """Train sentence scores of which only the documents' labels are known.

    A document is toxic if at least one sentence is: its probability is the noisy-or of
    its sentences'. The likelihood is climbed by Adam steps with a pull of all weights
    towards zero, so that only telling features keep one. Features of fewer than
    ``least_documents`` texts are left out. Without labels of both kinds nothing can be
    learned: no feature has a weight and every score is 0.
    """
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        return SentenceModel(0.0, {})
    parsed = [[sentence_features(s) for s in _SENTENCE_END.split(t) if s.strip()] for t in texts]
    spread = Counter(w for sentences in parsed for w in set().union(*sentences))
    names = sorted(w for w, n in spread.items() if n >= least_documents)
    number = {w: i for i, w in enumerate(names)}
    word, sentence, document = [], [], []
    for d, sentences in enumerate(parsed):
        for words in sentences:
            known = [number[w] for w in words if w in number]
            word.extend(known)
            sentence.extend([len(document)] * len(known))
            document.append(d)
    word, sentence, document = (np.array(x, np.int64) for x in (word, sentence, document))
    weight, first, second = (np.zeros(len(names) + 1) for _ in range(3))
    weight[-1] = -6.0  # the start value: most sentences are clean
    for t in range(1, rounds + 1):
        z = weight[-1] + np.bincount(sentence, weight[word], len(document))
        p = 0.5 * (1 + np.tanh(z / 2))
        clean = np.bincount(document, np.logaddexp(0, z), len(y)) + 1e-9
        pull = np.where(y == 1, -np.exp(-clean) / -np.expm1(-clean), 1.0)
        slope = pull[document] * p / len(y)
        gradient = np.r_[np.bincount(word, slope[sentence], len(names)), slope.sum()]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        size = 0.1 / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        weight -= size * first / (1 - 0.9 ** t)
        cut = np.minimum(size[:-1] * sparsity, 0.1)
        weight[:-1] = np.sign(weight[:-1]) * np.maximum(np.abs(weight[:-1]) - cut, 0)
    return SentenceModel(float(weight[-1]), {w: float(v) for w, v in zip(names, weight) if abs(v) > 0.05})


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id's text leaves no remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on at most ``documents`` labelled texts that are not held out, half of each label.

    The sample is the same in every run: the ids of smallest hash. It also ends at
    ``TRAINING_CHARS`` characters, so that what reaches the driver is bounded. All other
    columns of both tables are ignored, as are rows with a NULL id or label.
    """
    labelled = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.length(text_col).alias("chars"))
    sized = labelled.join(texts, "doc_id").where("chars > 0")
    chosen = []
    for label in (0, 1):
        rows = (sized.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(documents // 2).collect())
        room = TRAINING_CHARS // 2
        for r in rows:
            if r.chars <= room:
                room -= r.chars
                chosen.append((r.doc_id, label))
    spark = docs.sparkSession
    picked = spark.createDataFrame(chosen, "doc_id bigint, label int")
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(picked), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    return fit_sentences(sample["text"].tolist(), sample["label"].tolist())


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and the ``offending`` sentences of every row.

    An empty or NULL text has no sentence that could be toxic: its score is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([o for _, o in scored], pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    picked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, "doc_id bigint, score double, offending array<string>")


def drop_toxic(docs: DataFrame, model: SentenceModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [model.score(t.as_py())[0] < threshold for t in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
