"""Vocabulary and similarity analytics over the stored indexes: spelling
suggestions, near-duplicate articles, co-occurring terms and topic clusters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.sources.scratch import materialize
from spindex.functions.text import ship_package, stop_words
from spindex.operators.search import query_term_set
from spindex.plans.corpus_jobs import default_index
from spindex.plans.indexing import full_index
from spindex.plans.search_jobs import requests

MAX_EDIT_DISTANCE = 2


def _deletions(col: str) -> str:
    """SQL: every string obtained from ``col`` by deleting one character."""
    return (
        f"IF(char_length({col}) = 0, array(), transform(sequence(1, char_length({col})), "
        f"i -> concat(substring({col}, 1, i - 1), substring({col}, i + 1))))"
    )


def deletion_neighbourhood(terms: DataFrame, col: str = "term") -> DataFrame:
    """(col, variant) for every variant reachable by at most two deletions.

    Two strings within Levenshtein distance 2 always share such a variant, so
    joining on variants finds every close pair without comparing all pairs.
    """
    one = F.expr(_deletions(col))
    staged = terms.select(col, one.alias("d1"))
    variants = staged.select(
        col,
        F.array_distinct(
            F.concat(F.array(F.col(col)), F.col("d1"), F.expr(f"flatten(transform(d1, x -> {_deletions('x')}))"))
        ).alias("variants"),
    )
    return variants.select(col, F.explode("variants").alias("variant"))


def suggest_known_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest known term (distance <= 2, then larger df, then smaller term) for
    every query term that the default index does not know."""
    stops = stop_words(spark)
    index = default_index(spark, base_dir)
    known = index.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("term") != "")
    phrases = requests(spark, base_dir).select("phrase").distinct()
    qterms = phrases.select(F.explode(query_term_set(F.col("phrase"), stops)).alias("term")).distinct()
    unknown = qterms.join(index.select("term").distinct(), "term", "left_anti")
    left = deletion_neighbourhood(unknown).withColumnRenamed("term", "unknown")
    right = deletion_neighbourhood(known.select("term")).withColumnRenamed("term", "known")
    pairs = left.join(right, "variant").select("unknown", "known").distinct()
    scored = (
        pairs.select("unknown", "known", F.levenshtein("unknown", "known", MAX_EDIT_DISTANCE).alias("distance"))
        .where((F.col("distance") >= 0) & (F.col("distance") <= MAX_EDIT_DISTANCE))
        .join(known.withColumnRenamed("term", "known"), "known")
    )
    best = scored.groupBy("unknown").agg(
        F.min_by(F.struct("known", "distance", "df"), F.struct("distance", -F.col("df"), "known")).alias("b")
    )
    return best.select(
        F.col("unknown").alias("term"),
        F.col("b.known").alias("suggestion"),
        F.col("b.distance").cast("int").alias("distance"),
        F.col("b.df").alias("df"),
    )


SKETCH_WORDS = 8


def term_sketch(terms: str) -> Column:
    """64 * SKETCH_WORDS bits, each telling whether an odd number of the terms hash to it."""
    places = F.transform(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(64 * SKETCH_WORDS)).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(SKETCH_WORDS - 1)), lambda w: F.aggregate(
        F.filter(places, lambda p: F.shiftright(p, 6) == w), F.lit(0).cast("long"),
        lambda bits, p: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), p.bitwiseAND(63)))))


def most_similar(a: str, b: str) -> Column:
    """The largest Jaccard index that two term sets of these sizes (n) and sketches can have.

    Every bit in which the sketches differ takes a term that only one set holds.
    """
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    apart = F.greatest(differing, F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")))
    return (both - apart) / (both + apart)


def near_duplicate_articles(spark: SparkSession, base_dir: str, threshold: float = 0.7,
                            bands: int = 16, rows_per_band: int = 4) -> DataFrame:
    """Pairs of articles whose term sets have Jaccard similarity >= threshold.

    Articles with exactly the same term set are first collapsed to one
    representative (the smallest article_id), so a stub copied many times is
    signed and compared once. MinHash signatures (bands x rows_per_band hashes per
    distinct set) are banded; sets sharing a band bucket become candidates, and
    every candidate's exact Jaccard index is computed from the two term sets. With
    16 bands of 4, a pair of similarity 0.9 becomes a candidate with probability
    > 0.9999. Sets in one bucket whose sizes and sketches rule out the threshold are dropped
    there, so only pairs that may be similar meet with their terms. Finally the representatives are expanded back to their members:
    members of one set pair up with similarity 1, members of two similar sets
    pair up with the sets' similarity. Those rows are the result itself.
    """
    n = bands * rows_per_band
    per_article = full_index(spark, base_dir).groupBy("article_id").agg(
        F.array_sort(F.collect_set("term")).alias("terms"))
    members = per_article.join(
        per_article.groupBy("terms").agg(F.min("article_id").alias("rep")), "terms"
    ).select("rep", "article_id").checkpoint()
    sets = per_article.join(members.where(F.col("rep") == F.col("article_id")).select("article_id"), "article_id")
    sets = sets.select(F.col("article_id").alias("rep"), "terms").checkpoint()
    seeds = F.sequence(F.lit(1), F.lit(n))
    signature = F.transform(seeds, lambda s: F.array_min(F.transform("terms", lambda t: F.xxhash64(t, s))))
    buckets = sets.select("rep", F.size("terms").alias("n"), term_sketch("terms").alias("sketch"), signature.alias("sig")).select(
        "rep", "n", "sketch",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                        lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)))
        ).alias("band", "bucket"),
    )
    a, b = buckets.alias("a"), buckets.alias("b")
    met = (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.rep") < F.col("b.rep"))
    candidates = a.join(b, met & (most_similar("a", "b") >= F.lit(threshold))).select(
        F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b")).distinct()
    ta = sets.select(F.col("rep").alias("rep_a"), F.col("terms").alias("ta"))
    tb = sets.select(F.col("rep").alias("rep_b"), F.col("terms").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    similar = (
        candidates.join(ta, "rep_a").join(tb, "rep_b")
        .select("rep_a", "rep_b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    ma = members.select(F.col("rep").alias("rep_a"), F.col("article_id").alias("x"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col("article_id").alias("y"))
    across = similar.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("x", "y").alias("article_a"), F.greatest("x", "y").alias("article_b"), "similarity")
    within = (
        ma.join(members.select(F.col("rep").alias("rep_a"), F.col("article_id").alias("y")), "rep_a")
        .where(F.col("x") < F.col("y"))
        .select(F.col("x").alias("article_a"), F.col("y").alias("article_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)


def article_keywords(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The terms that best set each article apart from the corpus, by tf * ln(N / df)."""
    index = full_index(spark, base_dir).where("term != ''")
    n_articles = index.select("article_id").distinct().count()
    df = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.log(F.lit(n_articles) / F.col("df")), 6)
    best = Window.partitionBy("article_id").orderBy(F.col("score").desc(), "term")
    return (
        index.join(df, "term")
        .select("article_id", "term", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("article_id", "rank", "term", "score")
    )


# Terms are dealt into chunks of about CHUNK_TERMS, so that the counts of all pairs of two
# chunks fit a task. At least MIN_CHUNKS spread the work over many tasks.
CHUNK_TERMS, MIN_CHUNKS = 4096, 8
# Terms of one article that are paired with others at a time.
PAIR_BLOCK_TERMS = 1000
PAIRS = "chunk_a int, place_a int, chunk_b int, place_b int, n_articles long"


def frequent_pairs(m: int, block: int) -> Callable:
    """Counts, for two chunks of terms, the articles (places_a, places_b) that hold each pair."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_a, chunk_b, n_a, n_b = (k.as_py() for k in key)
        counts = np.zeros((n_a, n_b), np.int32)
        for batch in batches:
            lists = [batch.column(name) for name in ("places_a", "places_b")]
            (of_a, a), (of_b, b) = ((x.offsets.to_numpy(), x.values.to_numpy()) for x in lists)
            for i in range(batch.num_rows):
                for at in range(of_a[i], of_a[i + 1], block):
                    counts[a[at:min(at + block, of_a[i + 1]), None], b[of_b[i]:of_b[i + 1]]] += 1
        if chunk_a == chunk_b:
            counts = np.triu(counts, 1)
        for first in range(0, n_a, 256):
            a, b = np.nonzero(counts[first:first + 256] >= m)
            a += first
            columns = [np.full(len(a), chunk_a), a, np.full(len(a), chunk_b), b, counts[a, b]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(t)) for c, t in zip(columns, ["i4"] * 4 + ["i8"])],
                ["chunk_a", "place_a", "chunk_b", "place_b", "n_articles"])

    return count


def cooccurring_terms(spark: SparkSession, base_dir: str, m: int = 50) -> DataFrame:
    """Pairs of non-empty terms held together by at least m articles.

    A pair can only reach m articles if both terms do, so only terms with df >= m
    are paired (a-priori pruning). These are dealt into chunks, and every article goes to
    each two chunks that it holds terms of. There, its pairs are counted in place: what
    moves are lists of terms, not pairs, and pairs of fewer than m articles never leave.
    """
    ship_package(spark)
    index = full_index(spark, base_dir).where(F.col("term") != "").select("term", "article_id")
    frequent = materialize(index.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= m).select("term"))
    chunks = max(MIN_CHUNKS, -(-frequent.count() // CHUNK_TERMS))
    of_chunk = Window.partitionBy("chunk")
    terms = materialize(
        frequent.withColumn("chunk", F.pmod(F.xxhash64("term"), F.lit(chunks)).cast("int"))
        .withColumn("place", F.row_number().over(of_chunk.orderBy("term")) - 1)
        .withColumn("n", F.count(F.lit(1)).over(of_chunk).cast("int")))
    held = (
        index.join(terms, "term").groupBy("article_id", "chunk", "n").agg(F.collect_list("place").alias("places"))
        .groupBy("article_id").agg(F.collect_list(F.struct("chunk", "n", "places")).alias("parts"))
    )
    both = held.select("parts", F.explode("parts").alias("a")).select(
        "a", F.explode(F.filter("parts", lambda p: p["chunk"] >= F.col("a.chunk"))).alias("b"))
    pairs = both.select(*[F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in ("chunk", "n", "places")]).groupBy(
        "chunk_a", "chunk_b", "n_a", "n_b").applyInArrow(frequent_pairs(m, PAIR_BLOCK_TERMS), PAIRS)
    for x in "ab":
        named = terms.select(F.col("chunk").alias(f"chunk_{x}"), F.col("place").alias(f"place_{x}"), F.col("term").alias(x))
        pairs = pairs.join(named, [f"chunk_{x}", f"place_{x}"])
    return pairs.select(F.least("a", "b").alias("term_a"), F.greatest("a", "b").alias("term_b"), "n_articles")


def article_topic_clusters(spark: SparkSession, base_dir: str, k: int = 20, top_n: int = 5,
                           seed: int = 7, features: int = 1 << 18) -> DataFrame:
    """Cluster articles by their TF-IDF term vectors with k-means.

    All terms count; they are hashed to ``features`` dimensions, so the centres stay
    small whatever the vocabulary. Returns (article_id, topic, topic_terms): the
    article's cluster and the terms that mark it most, as a label for browsing.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    index = full_index(spark, base_dir).where(F.col("term") != "").select("term", "article_id")
    docs = index.groupBy("article_id").agg(F.collect_list("term").alias("terms"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=features).transform(docs)
    tfidf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    unit = Normalizer(inputCol="tfidf", outputCol="features").transform(tfidf)
    n_docs = unit.count()
    model = KMeans(k=max(1, min(k, n_docs)), seed=seed, featuresCol="features", predictionCol="topic").fit(unit)
    topics = materialize(model.transform(unit).select("article_id", F.col("topic").cast("int").alias("topic")))
    # A term labels the topic whose articles hold it far more often than all articles do.
    spread = index.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("n") * F.log(F.lit(n_docs + 1) / F.col("df"))
    ranked = (
        index.join(topics, "article_id").groupBy("topic", "term").agg(F.count("*").alias("n")).join(spread, "term")
        .withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(weight.desc(), "term")))
        .where(F.col("rank") <= top_n)
    )
    labels = ranked.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda r: r["term"]).alias("topic_terms"))
    return topics.join(F.broadcast(labels), "topic", "left").select("article_id", "topic", "topic_terms")
