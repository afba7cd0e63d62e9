"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own look, that of its neighbours and
how readily labels change from line to line.  A document's score is the
probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.labelled import fit_in_task, fold, labelled_sample
from fareway.llm.shipping import ship_by_value
from fareway.workspace import read_table

ACCEPTED = 0.7
TRAINING_ROWS = 10_000
CHAIN_LINES = 32  # longer documents are learnt from in chains of this many lines
STEPS, RATE, PENALTY = 300, 0.1, 1e-3

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
MARKS = bytes(b for b in string.punctuation.encode() if b not in b".,;:'\"-()?")


def line_features(line: bytes) -> tuple[float, ...]:
    """The look of a line: size, capitals, digits, unusual marks, repeated and long words."""
    size = len(line) + 1
    words = line.split()
    count = len(words) + 1
    return (
        math.log(size),
        (size - 1 - len(line.translate(None, UPPER))) / size,
        (size - 1 - len(line.translate(None, DIGITS))) / size,
        (size - 1 - len(line.translate(None, MARKS))) / size,
        line.count(b"|") / count,
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count,
        min(size / count, 40) / 10,
    )


def chain(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of a text's lines, and their features beside those of both neighbours."""
    lines = text.split(b"\n")
    own = np.array([line_features(line) for line in lines])
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.array([len(line) + 1 for line in lines]), np.hstack([own, before, after])


def passed_on(odds, stay):
    """Log-odds that reach the neighbouring line, whose label agrees with weight ``stay``."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def marginals(lines, stay):
    """Log-odds of each line (first axis) being good, given the whole chain; also both messages."""
    forward, backward = np.zeros_like(lines), np.zeros_like(lines)
    for t in range(1, len(lines)):
        forward[t] = passed_on(lines[t - 1] + forward[t - 1], stay)
    for t in range(len(lines) - 2, -1, -1):
        backward[t] = passed_on(lines[t + 1] + backward[t + 1], stay)
    return lines + forward + backward, forward, backward


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(rows):
    """Weights of the line features (bias last) and of staying with a label."""
    chains = []
    for text, label in rows:
        _, features = chain(text)
        chains += [(features[k : k + CHAIN_LINES], label) for k in range(0, len(features), CHAIN_LINES)]
    longest = max(len(f) for f, _ in chains)
    x = np.zeros((longest, len(chains), chains[0][0].shape[1] + 1))
    there = np.zeros((longest, len(chains)))
    for d, (features, _) in enumerate(chains):
        x[: len(features), d, :-1] = features
        there[: len(features), d] = 1
    label = np.array([label for _, label in chains], float)
    flat = x[there > 0][:, :-1]
    mean, spread = flat.mean(axis=0), flat.std(axis=0) + 1e-6
    x[..., :-1] = (x[..., :-1] - mean) / spread
    x[..., -1] = 1
    x *= there[..., None]

    parameters = np.zeros(x.shape[2] + 1)  # the last one is the weight of staying
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    pairs = there[1:] * there[:-1]
    for step in range(1, STEPS + 1):
        stay = parameters[-1]
        lines = x @ parameters[:-1]  # a missing line has even odds and passes none on
        odds, forward, backward = marginals(lines, stay)
        missing = (label - sigmoid(odds)) * there
        # Probability that neighbouring lines agree.
        left, right = lines[:-1] + forward[:-1], lines[1:] + backward[1:]
        same = np.logaddexp(left + right, 0) + stay
        agree = sigmoid(same - np.logaddexp(left, right))
        gradient = np.append(np.einsum("td,tdf->f", missing, x), ((1 - agree) * pairs).sum()) / there.sum()
        gradient -= PENALTY * parameters
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        parameters += RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = parameters[:-2] / spread
    return np.append(weights, parameters[-2] - weights @ mean), float(parameters[-1])


def scorer(model) -> Column:
    """A column function from UTF-8 text to its share of good lines."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = []
            for text in texts:
                if model is None:
                    scores.append(0.5)
                    continue
                weights, stay = model
                lengths, features = chain(text.as_py() or b"")
                odds, _, _ = marginals(features @ weights[:-1] + weights[-1], stay)
                scores.append(float(sigmoid(odds) @ lengths / lengths.sum()))
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS):
    """The model for ``score_with``, or None without any usable label."""
    return fit_in_task(labelled_sample(docs, labels, "quality", training_rows), train)


def score_with(model, docs: DataFrame) -> DataFrame:
    """``docs`` with the ``score`` and ``predicted`` that a model gives them."""
    return docs.withColumn("score", scorer(model)(F.encode("text", "UTF-8"))).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7).

    Learns from ``quality`` (0 or 1) in ``labels`` (doc_id, quality), using at
    most ``training_rows`` of them; only texts enter the score.  A null text
    counts as empty, which is one line without words.  Without any usable
    label every score is 0.5.  Existing columns named ``score`` or
    ``predicted`` are replaced; repeated rows get equal scores.
    """
    return score_with(learn_quality(docs, labels, training_rows), docs)


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for evaluation."""
    labels = read_table(spark, root, "labels").where(fold("doc_id", 4) != 2)
    scored = score_quality(read_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


ship_by_value(__name__)
