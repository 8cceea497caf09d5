"""Near-duplicate texts by consistent weighted sampling of their word shingles.

A text is its set of ``SHINGLE`` consecutive words, each weighted by how often it occurs
in the text and how rare it is in the corpus. Improved consistent weighted sampling
draws from each set, so that two texts draw the same with the probability of their
weighted Jaccard similarity. Draws are banded into buckets, and texts that share a bucket
are verified with their exact similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.components import components
from spindex.llm.inputs import map_arrow, read
from spindex.llm.words import SLICE_BYTES, hash_words, mix, run_hashes, text_slices
from spindex.sources.scratch import materialize

SHINGLE = 5
BANDS, ROWS = 14, 5
FREQUENT = 0.01  # a shingle in a smaller share of the texts weighs as if in this share
COUNTERS = 1 << 18
TURNS = 3  # members of a bucket's largest group that other texts are compared with

# Quantiles of the distributions that consistent weighted sampling draws from.
_random = np.random.default_rng(9)
GAMMA = (-np.log(_random.random((2, 1 << 16)) + 1e-12).sum(0)).astype(np.float32)
LOG_GAMMA = np.log(-np.log(_random.random((2, 1 << 16)) + 1e-12).sum(0)).astype(np.float32)
SEEDS = _random.integers(1, 1 << 62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """(text, shingle, count) of all distinct shingles, by text; and the texts' words.

    A text of fewer words than a shingle is one shingle, a text without words none.
    """
    words = hash_words(texts)
    sizes = np.diff(words.first)
    each = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), each)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + words.first[owner]
    ends = np.minimum(starts + SHINGLE, words.first[owner + 1])
    hashes = run_hashes(words.hashes, starts, ends)
    bits = np.uint64(max(1, len(texts).bit_length()))
    keys = owner.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    order = order[firsts]
    return owner[order], hashes[order], np.diff(np.append(firsts, len(keys))), words


class Weights:
    """Weight of shingles: (1 + ln count in the text) * (1 + ln 1 / share of the texts)."""

    def __init__(self, frequent: np.ndarray, shares: np.ndarray):
        order = np.argsort(frequent)
        self.frequent = np.append(frequent[order], np.uint64(0))
        self.rarity = np.append(1 - np.log(np.maximum(shares[order], FREQUENT)), 1.0)

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.frequent[:-1], hashes)
        known = self.frequent[at] == hashes
        return (1 + np.log(counts)) * np.where(known, self.rarity[at], 1 - np.log(FREQUENT))


def bucket_counts(batches):
    """How many texts hold a shingle of each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, part in text_slices(batch.column(0)):
            counts += np.bincount((shingles(part)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["key", "n"])


def shingle_weights(texts: DataFrame) -> Weights:
    """Exact document frequencies of the shingles in at least ``FREQUENT`` of the texts.

    A first pass counts in a fixed number of counters; only shingles of full counters can
    be frequent and are counted one by one in a second pass. At most the mean number of
    shingles of a text divided by ``FREQUENT`` reach the result, at any corpus size.
    """
    total = texts.count()
    least = max(1, total * FREQUENT)
    full = (
        map_arrow(texts, bucket_counts, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .toPandas()
    )
    marked = np.zeros(COUNTERS, bool)
    marked[full.key.to_numpy(np.int64)] = True

    def count(batches):
        for batch in batches:
            found = [shingles(part)[1] for _, part in text_slices(batch.column(0))]
            hashes = np.concatenate(found or [np.zeros(0, np.uint64)])
            keys, counts = np.unique(hashes[marked[hashes % np.uint64(COUNTERS)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    frequent = (
        map_arrow(texts, count, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .toPandas()
    )
    return Weights(frequent.key.to_numpy(np.int64).view(np.uint64), frequent.n.to_numpy(float) / max(total, 1))


def sample(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Band keys of each text that has shingles (rows), by consistent weighted sampling."""
    firsts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    text = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(owner))))
    logs = np.log(weights).astype(np.float32)
    keys = np.zeros((len(firsts), BANDS), np.uint64)
    for draw, seed in enumerate(SEEDS):
        bits = hashes * seed
        bits ^= bits >> np.uint64(31)
        r = GAMMA[(bits & np.uint64(0xFFFF)).view(np.int64)]
        shift = ((bits >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.float32) + 0.5) / 65536
        step = np.floor(logs / r + shift)
        rank = LOG_GAMMA[(bits >> np.uint64(32) & np.uint64(0xFFFF)).view(np.int64)] - r * (step - shift + 1)
        lowest = np.flatnonzero(rank == np.minimum.reduceat(rank, firsts)[text])
        lowest = lowest[np.concatenate([[True], text[lowest[1:]] != text[lowest[:-1]]])]
        drawn = mix(hashes[lowest] + step[lowest].astype(np.int64).view(np.uint64) * SEEDS[0])
        band = draw // ROWS
        keys[:, band] = mix(keys[:, band] * SEEDS[1] + drawn + np.uint64(band))
    return keys


def sign_texts(weights: Weights):
    def run(batches):
        for batch in batches:
            for at, part in text_slices(batch.column(1)):
                owner, hashes, counts, words = shingles(part)
                if not len(owner):
                    continue
                keys = sample(owner, hashes, weights.of(hashes, counts))
                rows = np.unique(owner)
                starts, ends = words.first[rows], words.first[rows + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)).take(pa.array(rows)),
                        pa.array(run_hashes(words.hashes, starts, ends).view(np.int64)),
                        pa.array(run_hashes(mix(~words.hashes), starts, ends).view(np.int64)),
                        pa.ListArray.from_arrays(
                            np.arange(len(rows) + 1, dtype=np.int32) * BANDS, keys.reshape(-1).view(np.int64)
                        ),
                    ],
                    names=["doc_id", "copy1", "copy2", "bands"],
                )

    return run


def similarities(weights: Weights):
    """Weighted Jaccard similarity of pairs of texts."""

    def run(batches):
        for batch in batches:
            sizes = np.cumsum([len(a) + len(b) for a, b in zip(*(batch.column(k).to_pylist() for k in (2, 3)))])
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
                part, n = batch.slice(at, end - at), end - at
                owner, hashes, counts, _ = shingles(pa.concat_arrays([part.column(2), part.column(3)]))
                weight, pair = weights.of(hashes, counts), owner % n
                order = np.lexsort((hashes, pair))
                hashes, weight, pair = hashes[order], weight[order], pair[order]
                both = np.flatnonzero((hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1]))
                shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), n)
                total = np.bincount(pair, weight, n) - shared
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(shared / np.maximum(total, 1e-9))],
                    names=["a", "b", "similarity"],
                )
                at = end

    return run


def link_texts(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id, kept) of every document; a group's id is its smallest doc_id.

    docs needs doc_id (a whole number) and text; other columns are ignored. Texts of the
    same words are copies, whatever case and punctuation; other texts link where their
    similarity reaches the limit, and links chain into groups. Texts without words, null
    and empty ones are alone. Rows without a doc_id are left out, rows that repeat one
    are one document.

    Copies collapse to one text before any comparison. In a bucket all texts are first
    compared with the smallest id. Where that leaves several groups, texts outside the
    largest group are then compared with one member of it after another, which joins most
    that belong to it. Only pairs that are still in different groups, and whose distances to
    the smallest id allow a link (the distance is a metric), are compared one by one. So
    large buckets of like texts take linear work, and no link between groups is missed.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("text is not null")
    weights = shingle_weights(texts.select("text"))
    signed = materialize(
        map_arrow(texts, sign_texts(weights), "doc_id long, copy1 long, copy2 long, bands array<long>")
    )
    first = signed.groupBy("copy1", "copy2").agg(F.min("doc_id").alias("text_id"))
    copies = materialize(signed.join(first, ["copy1", "copy2"]).select("doc_id", "text_id", "bands"))
    placed = copies.where("doc_id = text_id").select("text_id", F.explode("bands").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.min("text_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(placed.join(shared.drop("n"), "bucket"))
    involved = materialize(
        texts.join(buckets.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    )

    def compare(pairs: DataFrame) -> DataFrame:
        sides = [involved.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in ("a", "b")]
        texts_of = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
        return materialize(map_arrow(texts_of, similarities(weights), "a long, b long, similarity double"))

    def grouped(links: DataFrame) -> DataFrame:
        found = components(links.where(F.col("similarity") >= similarity).select("a", "b"))
        return found.select(F.col("id").alias("text_id"), "component")

    def still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows of buckets that hold several groups."""
        own = F.coalesce("component", "text_id").alias("group")
        rows = materialize(rows.drop("group").join(groups, "text_id", "left").select(*rows.drop("group").columns, own))
        mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
        return materialize(rows.join(mixed.where("low != high").select("bucket"), "bucket"))

    leaders = buckets.where("text_id != leader").select(F.col("text_id").alias("a"), F.col("leader").alias("b"))
    near = compare(leaders.distinct())
    distance = near.select(
        F.col("a").alias("text_id"), F.col("b").alias("leader"), (1 - F.col("similarity")).alias("distance")
    )
    links = near
    rows = still_apart(
        buckets.join(distance, ["text_id", "leader"], "left").fillna(0.0, ["distance"]), grouped(links)
    )

    reach = 1 - similarity + 1e-9
    for turn in range(TURNS):
        by_chance = F.xxhash64("text_id", F.lit(turn))
        groups = rows.groupBy("bucket", "group").agg(
            F.count("*").alias("n"), F.min_by(F.struct("text_id", "distance"), by_chance).alias("member")
        )
        largest = groups.groupBy("bucket").agg(F.max(F.struct("n", "group", "member")).alias("largest"))
        pairs = (
            rows.join(largest, "bucket")
            .where(F.col("group") != F.col("largest.group"))
            .where(F.abs(F.col("distance") - F.col("largest.member.distance")) <= reach)
            .select(F.col("text_id").alias("a"), F.col("largest.member.text_id").alias("b"))
        )
        links = links.unionByName(compare(pairs.distinct()))
        rows = still_apart(rows, grouped(links))

    # One side of every pair left is outside the group of the bucket's leader.
    home = rows.where("text_id = leader").select("bucket", F.col("group").alias("home"))
    away = rows.join(home, "bucket").where(F.col("group") != F.col("home"))
    a, b = away.alias("a"), rows.alias("b")
    pairs = a.join(b, F.col("a.bucket") == F.col("b.bucket")).where(
        (F.col("a.group") != F.col("b.group")) & (F.abs(F.col("a.distance") - F.col("b.distance")) <= reach)
    )
    rest = pairs.select(
        F.greatest("a.text_id", "b.text_id").alias("a"), F.least("a.text_id", "b.text_id").alias("b")
    ).distinct()
    links = links.unionByName(compare(rest.join(links.select("a", "b"), ["a", "b"], "left_anti")))

    group = F.coalesce("component", "text_id", "doc_id")
    return (
        docs.select("doc_id")
        .distinct()
        .join(copies.select("doc_id", "text_id").distinct(), "doc_id", "left")
        .join(grouped(links), "text_id", "left")
        .select("doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_texts(read(spark, base_dir, "documents"))
