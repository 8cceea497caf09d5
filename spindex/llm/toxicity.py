"""Toxicity of texts from how well two zstandard dictionaries compress them.

One dictionary holds ordinary text. The other holds the same and, in addition, what
recurs in toxic texts and is clearly rarer in ordinary ones. Texts are cut into windows of about
``WINDOW`` bytes; a window that the toxic dictionary shortens by several bytes is likely toxic. A calibrated
logistic curve turns the shares of windows that save so many bytes into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.inputs import class_shares, fold, labelled_sample, read

WINDOW = 64
GRAM = 6
TIMES = 4  # stretches up to so many times as frequent in toxic texts tell nothing
CHANCE = 10  # standard deviations; many thousand stretches are tried, and noise fills the dictionary
ORDINARY_BYTES = 12_000
TOXIC_BYTES = 2_000
SAVED = np.arange(1, 10)
TOXIC_SCORE = 0.7
WINDOWS = re.compile(rb"\S[\s\S]{%d}\S{0,32}|\S[\s\S]*" % WINDOW)


def grams(data: bytes) -> np.ndarray:
    """Every run of ``GRAM`` bytes as a number."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    out = np.zeros(max(0, len(values) - GRAM + 1), np.uint64)
    for k in range(GRAM if len(out) else 0):
        out = out << np.uint64(8) | values[k : k + len(out)]
    return out


def telling_parts(texts: list[bytes], others: list[bytes]) -> list[bytes]:
    """The stretches of the texts that a larger share of them holds than of the others.

    Every ``GRAM`` bytes of a stretch stand in more than ``TIMES`` the share of texts that
    they have among the others, by more than chance. A text counts once, however often it
    repeats them, so a few quotations or wrong labels among the others leave a stretch in.
    """
    known, held = np.unique(np.concatenate([np.unique(grams(t)) for t in texts]), return_counts=True)
    if not len(known):
        return []
    elsewhere = np.zeros(len(known), np.int64)
    for other in others:
        own = np.unique(grams(other))
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        elsewhere[at[known[at] == own]] += 1
    expected = (elsewhere + 0.5) * len(texts) / len(others)
    margin = np.minimum(CHANCE * np.sqrt(expected), len(texts) / 10)  # few texts can't reach more
    telling = held > TIMES * expected + margin
    parts = []
    for text in texts:
        edges = np.flatnonzero(np.diff(telling[np.searchsorted(known, grams(text))], prepend=False, append=False))
        parts += [text[a : b + GRAM - 1] for a, b in zip(edges[::2], edges[1::2])]
    return parts


def dictionary(parts: list[bytes], size: int, segment: int) -> bytes:
    """The content of a dictionary trained on the parts; all of them if they are few."""
    if sum(map(len, parts)) <= size:
        return b"".join(parts)
    try:
        return zstandard.train_dictionary(size, parts, k=segment, d=GRAM).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on
        return b"".join(parts)[-size:]


def compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=WINDOW, dict_size=len(content),
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=prepared, compression_params=parameters).compress


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray  # of the features

    def scorer(self):
        """A function from a text to its score."""
        plain, toxic = compressor(self.ordinary), compressor(self.toxic + self.ordinary)

        def score(text: str | None) -> float:
            savings = window_savings(text, plain, toxic)
            return float(1 / (1 + np.exp(-features(savings) @ self.weights)))

        return score


def window_savings(text: str | None, plain, toxic) -> np.ndarray:
    windows = WINDOWS.findall((text or "").lower().encode("utf-8", "replace"))
    return np.array([len(plain(w)) - len(toxic(w)) for w in windows], np.int64)


def features(savings: np.ndarray) -> np.ndarray:
    """Share of the windows shortened by each of ``SAVED`` bytes, its root, and the length."""
    shares = (savings >= SAVED[:, None]).mean(1) if len(savings) else np.zeros(len(SAVED))
    return np.concatenate([5 * shares, 2 * np.sqrt(shares), [np.log1p(len(savings)) / 2, 1]])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a damped logistic regression."""
    w = np.zeros(x.shape[1])
    damping = np.full(len(w), 0.1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + damping * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(damping), gradient)
    return w


def fit(sample: list[tuple[int, str]], shares: dict[int, float]) -> ToxicityModel:
    """Learn from (label, text) rows; ``shares`` are those of the labels among all rows.

    Two thirds of the rows train the dictionaries, the rest calibrates the curve. Without rows of both labels every text gets the share of label 1.
    """
    rows = [(label, text.lower().encode("utf-8", "replace")) for label, text in sample]
    train = [r for i, r in enumerate(rows) if i % 3]
    ordinary, toxic = ([t for label, t in train if label == k] for k in (0, 1))
    held = [(label, text) for i, (label, text) in enumerate(sample) if i % 3 == 0]
    counts = {k: sum(label == k for label, _ in held) for k in (0, 1)}
    if not (ordinary and toxic and all(counts.values())):
        share = min(max(shares.get(1, 0.0), 1e-3), 1 - 1e-3)
        return ToxicityModel(b"", b"", np.append(np.zeros(2 * len(SAVED) + 1), np.log(share / (1 - share))))
    windows = [w for t in ordinary for w in WINDOWS.findall(t)]
    common = dictionary(windows[:: 1 + len(windows) // 100_000], ORDINARY_BYTES, 64)
    marks = dictionary(telling_parts(toxic, ordinary), TOXIC_BYTES, 16)
    plain, marked = compressor(common), compressor(marks + common)
    x = np.array([features(window_savings(text, plain, marked)) for _, text in held])
    y = np.array([label for label, _ in held])
    weight = np.where(y == 1, shares[1] / counts[1], shares[0] / counts[0]) * len(y)
    return ToxicityModel(common, marks, fit_logistic(x, y, weight))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``per_class`` documents of each label (doc_id, label)."""
    picked = labelled_sample(docs, labels, per_class, max_chars)
    sample = picked.orderBy(F.xxhash64("doc_id"), "doc_id").select("label", "text").toPandas()
    return fit(list(zip(sample.label.astype(int), sample.text)), class_shares(labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with ``toxicity``, from 0 to 1.

    docs needs a text column; other columns pass through, but for an older toxicity,
    which is replaced. A null, empty or blank text has no windows and scores as the
    calibration has it for texts without toxic windows. Equal texts get equal scores.
    """
    from pyspark.sql.functions import arrow_udf

    from spindex.functions.text import ship_package

    ship_package(docs.sparkSession)
    kept: list = []

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(model.scorer())
        return pa.array([kept[0](t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("toxicity", toxicity("text"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a third of the labels is held out from learning."""
    docs = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold("doc_id", 3) == 1
    model = learn_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
