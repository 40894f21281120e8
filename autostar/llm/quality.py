"""A text quality score by logistic regression over hashed word n-grams.

Weights are learnt online by follow-the-regularised-leader updates (McMahan et al., "Ad click
prediction", KDD 2013), one labelled text at a time, which keeps most of them at zero. A
score is the sparse dot product of a text's n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.llm.words import WORDS_AND_MARKS, blocks, mix, split_words

BITS = 18
SCALE = 50.0  # an n-gram that makes up a fiftieth of a text has the value 1
_AGAIN = np.uint64(0xA5A5_5A5A_1234_4321)  # stands for a word that repeats the one before


def ngram_slots(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of the words and word pairs of each row, and where each row begins.

    Runs of punctuation are words too, and a word that repeats its predecessor counts as one
    special word, so that shouting, symbol noise and repetition show whatever the vocabulary.
    """
    found = split_words(text, WORDS_AND_MARKS)
    word = found.hash.copy()
    word[1:][found.hash[1:] == found.hash[:-1]] = _AGAIN
    pair = np.empty_like(word)
    pair[:1] = 0
    pair[1:] = mix(word[:-1]) ^ word[1:]
    first = found.bounds[:-1][np.diff(found.bounds) > 0]
    pair[first] = word[first]  # no pair reaches into the row before
    both = np.stack([word, mix(pair)], axis=1).ravel() & np.uint64((1 << BITS) - 1)
    return both.astype(np.int64), 2 * found.bounds


class Learner:
    """Logistic regression with per-slot learning rates and an L1 penalty."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias = 0.0
        self.bias_n = 0.0

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, slots: np.ndarray, label: float) -> None:
        at, count = np.unique(slots, return_counts=True)
        x = SCALE * count / max(1, len(slots))
        w = self.weights(at)
        error = 1 / (1 + np.exp(-(w @ x + self.bias))) - label
        gradient = error * x
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[at] = grown
        self.bias_n += error * error
        self.bias -= 0.5 * error / (1 + np.sqrt(self.bias_n))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Weights, and the bias after them, from up to ``max_rows`` labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Which rows are used,
    and their order, follows from a hash of ``doc_id``. Null labels are left out. Without any
    labelled text all weights are zero, so every score is a half.
    """
    order = F.xxhash64("doc_id")
    drawn = labels.where("quality is not null").select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(max_rows)
    # At most max_rows short rows, so one side fits every executor.
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for part in blocks(iter([batch]), "text"):
                slots, bounds = ngram_slots(part.column("text"))
                for label, a, b in zip(part.column("quality").to_pylist(), bounds, bounds[1:]):
                    learner.learn(slots[a:b], label)
        yield pa.RecordBatch.from_arrays([pa.array([np.r_[learner.weights(), learner.bias].tobytes()])], ["weights"])

    one = rows.repartition(1).sortWithinPartitions(order, "doc_id", "text", "quality").select("text", "quality")
    found = one.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0][0]) if found else np.zeros((1 << BITS) + 1)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts get the score of the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value[:-1], shared.value[-1]
        for batch in blocks(batches, "text"):
            slots, bounds = ngram_slots(batch.column("text"))
            sums = np.add.reduceat(np.r_[table[slots], 0.0], bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
            size = np.diff(bounds)
            total = np.where(size > 0, SCALE * sums / np.maximum(size, 1), 0.0) + bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; a fifth of the ids (crc32 of the id as text, modulo 5, is 0) is never learnt from.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3 on).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = score(documents, train(documents, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
