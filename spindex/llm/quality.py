"""Quality of texts with naive Bayes features and a linear support vector machine.

A text is the set of its byte n-grams (one to three bytes, hashed). Each n-gram that
occurs is scaled by the log ratio of how common it is in good and in poor texts; a linear
model with hinge loss is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.inputs import class_shares, fold, labelled_sample, read

BUCKETS = 1 << 17
PIECE = 1 << 20  # bytes of a long text that are hashed at a time
COST = 1.0  # of a row inside the margin
EPOCHS = 20
GOOD_SCORE = 0.7


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of the n-grams that occur in a text, ascending."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found = np.zeros(BUCKETS, bool)
    for at in range(0, len(data), PIECE):
        part = data[at : at + PIECE + 2].astype(np.uint32)
        keys = part.copy()
        found[keys] = True  # single bytes keep the first 256 places
        for size in (2, 3):
            keys = keys[:-1] << np.uint32(8) | part[size - 1 :]
            mixed = (keys + np.uint32(size << 24)) * np.uint32(2654435761)
            found[256 + (mixed >> np.uint32(8)) % np.uint32(BUCKETS - 256)] = True
    return np.flatnonzero(found)


@dataclass
class QualityModel:
    ratios: np.ndarray  # log-count ratio of each n-gram
    weights: np.ndarray
    curve: tuple[float, float]  # slope and offset from margin to score

    def margin(self, text: str | None) -> float:
        found = self.ratios[grams := ngrams(text)]
        return float(found @ self.weights[grams] / max(np.sqrt(found @ found), 1e-9) + self.weights[-1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] * self.margin(text) + self.curve[1], -30, 30))))


def log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    counts = np.ones((2, BUCKETS))
    for grams, sign in zip(rows, signs):
        counts[int(sign > 0), grams] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights, the last one for the offset, by dual coordinate descent.

    Rows are visited in a random order that is the same in every run.
    """
    values = [ratios[g] / max(np.sqrt(ratios[g] @ ratios[g]), 1e-9) for g in rows]
    norms = np.array([v @ v + 1 for v in values])
    costs = COST * len(signs) / 2 / np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    weights, alphas = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gap = 1 - signs[i] * (values[i] @ weights[rows[i]] + weights[-1])
            alpha = min(max(alphas[i] + gap / norms[i], 0.0), costs[i])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                alphas[i] = alpha
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best."""
    x, w = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - good)) + 0.01 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        w = np.clip(w, -20, 20)
    return max(float(w[0]), 0.0), float(w[1])


def fit(sample: list[tuple[int, str]], shares: dict[int, float]) -> QualityModel:
    """Learn from (label, text) rows; ``shares`` are those of the labels among all rows.

    Three quarters of the rows fit the model, the rest its curve. Without rows of both
    labels every text gets the share of label 1.
    """
    rows = [ngrams(text) for _, text in sample]
    good = np.array([label for label, _ in sample], int)
    held = np.arange(len(good)) % 4 == 0
    signs = np.where(good[~held] == 1, 1.0, -1.0)
    if len(set(signs)) < 2 or len(set(good[held])) < 2:
        share = min(max(shares.get(1, 0.0), 1e-3), 1 - 1e-3)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS + 1), (0.0, float(np.log(share / (1 - share)))))
    train = [r for r, h in zip(rows, held) if not h]
    ratios = log_count_ratios(train, signs)
    model = QualityModel(ratios, fit_hinge(train, ratios, signs), (1.0, 0.0))
    margins = np.array([model.margin(text) for (_, text), h in zip(sample, held) if h])
    y = good[held]
    weight = len(y) * np.where(y == 1, shares[1] / (y == 1).sum(), shares[0] / (y == 0).sum())
    model.curve = fit_curve(margins, y, weight)
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000
) -> QualityModel:
    """Fit a model on at most ``per_class`` documents of each label (doc_id, label)."""
    picked = labelled_sample(docs, labels, per_class, max_chars)
    sample = picked.orderBy(F.xxhash64("doc_id"), "doc_id").select("label", "text").toPandas()
    return fit(list(zip(sample.label.astype(int), sample.text)), class_shares(labels))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """docs with ``quality``, from 0 to 1.

    docs needs a text column; other columns pass through, but for an older quality,
    which is replaced. A null or empty text has no n-grams and scores as the model's
    offset has it. Equal texts get equal scores.
    """
    from pyspark.sql.functions import arrow_udf

    from spindex.functions.text import ship_package

    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("quality", quality("text"))


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of every document; a quarter of the labels is held out."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = fold("doc_id", 4) == 2
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
