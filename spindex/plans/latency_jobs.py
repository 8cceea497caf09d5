"""Latency experiments: how search time grows with query length and index size.

Each experiment searches whole batches drawn from the tables (all sweep prefixes, all
distinct phrases). The clock covers the analysis of the phrases, the index read and the
matching; indexes are built before it starts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.operators.search import n_articles
from spindex.plans.indexing import DEFAULT_SIZE, ensure_indexes, requested_sizes
from spindex.plans.search_jobs import phrase_search, query_prefixes
from spindex.sources.scratch import materialize
from spindex.sources.tables import read_table


def total_matches(keyed: DataFrame, matches: DataFrame) -> DataFrame:
    """(n): matches of all phrases. They are counted per query first, so that no match moves."""
    per_query = matches.groupBy("qid").agg(F.sum(n_articles()).alias("n"))
    return keyed.join(per_query, "qid").agg(F.sum("n").alias("n"))


def _timed_search(spark: SparkSession, base_dir: str, phrases: DataFrame, size: int, key: str) -> tuple[int, float]:
    """Matches of all phrases in one index, and the seconds that the search took."""
    start = time.perf_counter()
    keyed, _, matches = phrase_search(spark, base_dir, phrases, key_col=key, sizes=[size])
    n = total_matches(keyed, matches).first()[0] or 0
    return n, time.perf_counter() - start


def latency_by_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """(min_length, max_length, n_queries, n_matches, seconds): every sweep prefix is
    searched in the default index, those of 1, 2, 3-4, 5-8, ... words as one batch each."""
    ensure_indexes(spark, base_dir, [DEFAULT_SIZE])
    prefixes = materialize(query_prefixes(spark, base_dir))
    longest = prefixes.agg(F.max("length")).first()[0] or 0
    rows, low, high = [], 1, 1
    while low <= longest:
        batch = prefixes.where(F.col("length").between(low, high)).select(
            F.struct("sweep_id", "length").alias("k"), F.col("prefix").alias("phrase"))
        n_matches, seconds = _timed_search(spark, base_dir, batch, DEFAULT_SIZE, "k")
        rows.append((low, min(high, longest), batch.count(), n_matches, seconds))
        low, high = high + 1, 2 * high
    return spark.createDataFrame(
        rows, "min_length int, max_length int, n_queries long, n_matches long, seconds double")


def latency_by_index_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """(size, n_phrases, n_matches, seconds): every distinct request phrase searched
    against one cataloged index at a time."""
    sizes, _ = requested_sizes(spark, base_dir)
    ensure_indexes(spark, base_dir, sizes)
    phrases = materialize(
        read_table(spark, base_dir, "search_requests", ["phrase"]).where(F.col("phrase").isNotNull()).distinct())
    n_phrases = phrases.count()
    rows = [(size, n_phrases, *_timed_search(spark, base_dir, phrases, size, "phrase")) for size in sizes]
    return spark.createDataFrame(rows, "size long, n_phrases long, n_matches long, seconds double")
