"""Request-log jobs: deduplication, quarantine, timing and popularity reports."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import WHITESPACE_CHARS, normal_form
from spindex.plans.indexing import requested_sizes
from spindex.plans.search_jobs import requests, utc_day
from spindex.sources.store import new_folder
from spindex.sources.tables import read_table

REQUEST_COLUMNS = ["request_id", "client_id", "phrase", "index_size", "issued_at", "received_at"]


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(spark, base_dir).select(*REQUEST_COLUMNS)


def quarantine_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(request_id, n_copies, reason); quarantined requests go to their own table and
    answerable ones, unchanged, to another."""
    valid, _ = requested_sizes(spark, base_dir)
    log = read_table(spark, base_dir, "search_requests")
    blank = F.rtrim(F.col("phrase"), F.lit(WHITESPACE_CHARS)) == F.lit("")
    reason = (
        F.when(F.col("phrase").isNull(), "null_phrase")
        .when(blank, "blank_phrase")
        .when(F.col("index_size").isNotNull() & ~F.col("index_size").isin(valid), "unknown_index")
    )
    checked = log.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first(F.struct(*[c for c in REQUEST_COLUMNS if c != "request_id"])).alias("r"),
    ).select("request_id", "n_copies", "r.*").withColumn("reason", reason)
    checked = checked.checkpoint() if spark.sparkContext.getCheckpointDir() else checked
    root = out_dir or new_folder(spark, base_dir, "requests")
    checked.where(F.col("reason").isNotNull()).select(*REQUEST_COLUMNS, "reason").write.mode("overwrite").parquet(
        os.path.join(root, "quarantined_requests"))
    checked.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS).write.mode("overwrite").parquet(
        os.path.join(root, "answerable_requests"))
    return checked.select("request_id", "n_copies", "reason")


def arrival_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of issue: request count and approximate delay quantiles.

    ``percentile_approx`` keeps a bounded summary per day (relative rank error
    about 1/accuracy), merged map-side, so a busy day is never one big group.
    """
    reqs = requests(spark, base_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("issued_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return reqs.groupBy(utc_day(F.col("issued_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), q.alias("q")
    ).select("day", "n_requests", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
             F.col("q")[2].alias("p99_seconds"))


def approx_popular_phrases(spark: SparkSession, base_dir: str, s: float = 0.01) -> DataFrame:
    """Normal forms requested by at least a share s of requests, with approximate counts.

    A frequent-items sketch keeps at most ``tracked`` forms per task, whatever the
    vocabulary. Its estimates are never too low, and too high by less than 4 / tracked
    of all requests, so no form that reaches the share is missed.
    """
    reqs = requests(spark, base_dir).select(normal_form(F.col("phrase")).alias("phrase")).where(
        F.col("phrase").isNotNull())
    most = math.ceil(2 / s)  # no more forms can reach half the share
    tracked = max(10_000, 10 * most)
    sketch = reqs.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(phrase, {most}, {tracked})").alias("top"))
    return (
        sketch.select("total", F.inline("top").alias("phrase", "n_requests_estimate"))
        .where(F.col("n_requests_estimate") >= F.lit(s) * F.col("total"))
        .select("phrase", "n_requests_estimate")
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# Plain-SQL statements of what some of the jobs above return, over the input
# tables registered as views under their names. Tests compare the jobs with them.

DEDUPE_REQUESTS_SQL = """
SELECT DISTINCT request_id, client_id, phrase, index_size, issued_at, received_at FROM search_requests
"""

QUARANTINE_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, count(*) AS n_copies, any_value(phrase) AS phrase, any_value(index_size) AS index_size
  FROM search_requests GROUP BY request_id
)
SELECT request_id, n_copies,
  CASE
    WHEN phrase IS NULL THEN 'null_phrase'
    WHEN rtrim(phrase, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank_phrase'
    WHEN index_size IS NOT NULL AND index_size NOT IN (SELECT size FROM slice_sizes WHERE size >= 1)
      THEN 'unknown_index'
  END AS reason
FROM r
"""
