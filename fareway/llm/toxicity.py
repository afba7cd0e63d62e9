"""Toxicity scores by logistic regression over hashed word n-grams.

The model is trained with FTRL-proximal updates: every weight has its own
learning rate, and an L1 penalty leaves only weights that matter, few enough
to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.labelled import fit_in_task, fold, labelled_sample
from fareway.llm.shingles import WordHashes, mixed, word_groups
from fareway.llm.shipping import ship_by_value
from fareway.workspace import read_table

HASH_BITS = 20
TRAINING_ROWS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 3.0, 0.1
STEM_LETTERS = (4, 5)  # beginnings of words stand for their inflected forms

NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class StemHashes(dict):
    """Hash of the first letters of each word (UTF-8 bytes)."""

    def __init__(self, letters):
        super().__init__()
        self.letters = letters
        self.hashes = WordHashes()

    def __missing__(self, word):
        if len(self) >= 500_000:
            self.clear()
        stem = word.decode("utf-8", "ignore")[: self.letters]
        value = self[word] = self.hashes[stem.encode() + b"*"]
        return value


class Features:
    """Slots of a text's words, stems, word pairs and pairs with one word between."""

    def __init__(self):
        self.words = WordHashes()
        self.stems = [StemHashes(letters) for letters in STEM_LETTERS]

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.translate(NORMAL).split()
        hashes = self.words.of(words)
        groups = [mixed(hashes), word_groups(hashes, 2), word_groups(hashes, 2, skip=2)]
        groups += [np.fromiter(map(s.__getitem__, words), np.uint64, len(words)) for s in self.stems]
        return (np.concatenate(groups) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(rows):
    """Bias and the non-zero weights (slots, values) learnt from (text, label) rows."""
    features = Features()
    data = [(np.unique(features(text)), label) for text, label in rows]
    # The last slot is the bias, which has no L1 penalty.
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)
    bias = np.array([1 << HASH_BITS])
    # Starting from the share of label 1 spares frequent words a first push.
    share = (sum(label for _, label in data) + 0.5) / (len(data) + 1)
    start = np.log(share / (1 - share))

    def weights(slots):
        size = np.where(slots == bias, 0, L1)
        shrunk = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - size, 0)
        return -shrunk / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for slots, label in data:
            slots = np.append(slots, bias)
            w = weights(slots)
            gradient = probability(start + w.sum()) - label
            step = (np.sqrt(n[slots] + gradient * gradient) - np.sqrt(n[slots])) / ALPHA
            z[slots] += gradient - step * w
            n[slots] += gradient * gradient
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[:-1])
    return float(start + w[-1]), kept, w[kept]


def scorer(model) -> Column:
    """A column function from UTF-8 text to the probability of label 1."""
    bias, kept, values = model or (0.0, np.zeros(0, np.int64), np.zeros(0))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features()
        weights = np.zeros(1 << HASH_BITS)
        weights[kept] = values
        for texts in batches:
            scores = []
            for text in texts:
                slots = features(text.as_py() or b"")
                slots = np.unique(slots[weights[slots] != 0])
                scores.append(probability(bias + weights[slots].sum()))
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Learns from ``toxic`` (0 or 1) in ``labels`` (doc_id, toxic), using at
    most ``training_rows`` of them; only texts enter the score.  A null text
    counts as empty, and an empty one gets the score of a text without known
    words.  Without any usable label every score is 0.5.  Existing columns
    named ``score`` or ``predicted`` are replaced; repeated rows get equal
    scores.
    """
    model = fit_in_task(labelled_sample(docs, labels, "toxic", training_rows), train)
    return docs.withColumn("score", scorer(model)(F.encode("text", "UTF-8"))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


ship_by_value(__name__)
