"""Streams over the request log and the change feed that report how search is used.

Late rows always count, so no watermark drops them. Instead, what a stream has seen lies
in a table by day of the event, and a micro-batch looks up only the days that it touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import normal_form
from spindex.operators.search import BITS, BLOCKS_SCHEMA, block_of, has_article
from spindex.operators.sessions import sessions
from spindex.plans.indexing import DEFAULT_SIZE, ensure_indexes, requested_sizes
from spindex.plans.search_jobs import RequestSearch, utc_day
from spindex.sources.merged import BucketTable
from spindex.sources.scratch import shared_dir
from spindex.sources.store import path_exists, store_root
from spindex.streaming.jobs import read_stream, run_stream, scope

SKETCH_SIZE = 14  # log2 of a sketch's counters: a standard error of 0.8 %


class EventTable:
    """Distinct events by day; each micro-batch adds files of its own.

    ``key`` identifies an event, ``at`` is its time. Copies of an event have the same time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, at: str, schema: str):
        self.spark, self.path, self.key, self.at, self.schema = spark, path, key, at, schema

    def read(self) -> DataFrame:
        schema = f"{self.schema}, day date, batch_id long"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def add(self, batch: DataFrame, batch_id: int, prepare: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``prepare`` of the batch's new events.

        A batch that is run again after a stop finds the same new events and replaces its files.
        """
        rows = batch.dropDuplicates([self.key]).withColumn("day", utc_day(F.col(self.at))).checkpoint()
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        seen = self.read().where(F.col("day").isin(days) & (F.col("batch_id") != batch_id)).select(self.key)
        fresh = rows.join(seen, self.key, "left_anti").checkpoint()
        (
            prepare(fresh).withColumn("day", utc_day(F.col(self.at))).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id").parquet(self.path)
        )


def hourly_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC hour of issue: logged within an hour of it (n_on_time), or later (n_late)."""
    name = scope(base_dir, "hourly_requests")
    table = EventTable(spark, os.path.join(store_root(spark), name), "request_id", "issued_at",
                       "request_id long, issued_at timestamp, received_at timestamp")
    shared_dir(spark)
    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name,
               lambda batch, batch_id: table.add(batch.select("request_id", "issued_at", "received_at"), batch_id, lambda r: r))
    on_time = F.unix_micros("received_at") - F.unix_micros("issued_at") <= F.lit(3_600_000_000)
    return table.read().groupBy(F.window("issued_at", "1 hour").start.alias("window_start")).agg(
        F.count_if(on_time).alias("n_on_time"), F.count_if(~on_time).alias("n_late"))


def search_sessions(spark: SparkSession, base_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each client's search sessions, and how many of their requests found something.

    A request is answered once, when it is first seen. One that is logged late may join two
    sessions into one, so sessions are formed from the stored requests.
    """
    name = scope(base_dir, "sessions")
    table = EventTable(spark, os.path.join(store_root(spark), name), "request_id", "issued_at",
                       "request_id long, client_id long, issued_at timestamp, form string, found boolean")
    sizes, _ = requested_sizes(spark, base_dir)
    ensure_indexes(spark, base_dir, sorted({*sizes, DEFAULT_SIZE}))

    def answered(fresh: DataFrame) -> DataFrame:
        found = RequestSearch(spark, base_dir, logged=fresh).match_counts().select("request_id", F.lit(True).alias("found"))
        return fresh.join(found, "request_id", "left").select(
            "request_id", "client_id", "issued_at", normal_form(F.col("phrase")).alias("form"),
            F.coalesce("found", F.lit(False)).alias("found"))

    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name,
               lambda batch, batch_id: table.add(batch, batch_id, answered))
    return sessions(table.read(), pause_minutes)


def near_in_time(answers: DataFrame, edits: DataFrame, minutes: int) -> DataFrame:
    """(request_id, edit_id, article_id) of answers and edits of one article at most so far apart.

    answers: (request_id, issued_at) with the articles of each request in blocks. An edit meets
    the blocks of its article. Time is cut into cells of the given length, so a partner lies in
    the same or the next cell.
    """
    reach = minutes * 60_000_000
    issued, edited = F.unix_micros("issued_at"), F.unix_micros("edited_at")
    cell = F.floor(edited / F.lit(reach))
    around = edits.select(
        "edit_id", "article_id", block_of("article_id").alias("block"), edited.alias("edited"),
        F.explode(F.sequence(cell - 1, cell + 1)).alias("cell"))
    asked = answers.select("request_id", "block", *BITS, issued.alias("issued"), F.floor(issued / F.lit(reach)).alias("cell"))
    return (
        asked.join(around, ["block", "cell"])
        .where((F.abs(F.col("issued") - F.col("edited")) <= reach) & has_article("article_id"))
        .select("request_id", "edit_id", "article_id")
    )


def searches_near_edits(spark: SparkSession, base_dir: str, minutes: int = 60) -> DataFrame:
    """Answers given within an hour of an edit to an article that they returned.

    Both tables are streams; a row finds its partners however late either comes. Answers are
    computed once per request and kept in blocks of articles, so that later edits meet them.
    """
    name = scope(base_dir, "near_edit_blocks")
    root = os.path.join(store_root(spark), name)
    answers = EventTable(spark, root + "-answers", "request_id", "issued_at",
                         f"request_id long, issued_at timestamp, {BLOCKS_SCHEMA}")
    edits = EventTable(spark, root + "-edits", "edit_id", "edited_at", "edit_id long, article_id long, edited_at timestamp")
    sizes, _ = requested_sizes(spark, base_dir)
    ensure_indexes(spark, base_dir, sorted({*sizes, DEFAULT_SIZE}))

    def answered(fresh: DataFrame) -> DataFrame:
        found = RequestSearch(spark, base_dir, logged=fresh).answer_blocks()
        return fresh.select("request_id", "issued_at").join(found, "request_id")

    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name + "-requests",
               lambda batch, batch_id: answers.add(batch, batch_id, answered))
    run_stream(read_stream(spark, base_dir, "article_edits"), spark, name + "-edits",
               lambda batch, batch_id: edits.add(batch.select("edit_id", "article_id", "edited_at"), batch_id, lambda r: r))
    return near_in_time(answers.read(), edits.read(), minutes)


def client_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """(day, clients): a mergeable sketch of each UTC day's clients, stored and brought up to date.

    New deliveries of the log are merged into the stored sketches. Merging a client twice changes
    nothing, so neither repeated rows nor a batch that is run again do.
    """
    name = scope(base_dir, "active_clients")
    table = BucketTable(spark, os.path.join(store_root(spark), name), "day", "day date, clients binary")

    def merged(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))

    def add(batch: DataFrame, batch_id: int) -> None:
        sketch = F.hll_sketch_agg("client_id", F.lit(SKETCH_SIZE)).alias("clients")
        table.merge(batch.groupBy(utc_day(F.col("issued_at")).alias("day")).agg(sketch), merged)

    shared_dir(spark)
    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name, add)
    return table.read().select("day", "clients")


def distinct_clients(summaries: DataFrame, first, last) -> int:
    """About how many distinct clients were active from the first day to the last one."""
    union = F.hll_sketch_estimate(F.hll_union_agg("clients"))
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(union).first()[0] or 0


def active_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clients of each day, and of the 7 and 28 days that end with it."""
    summaries = client_summaries(spark, base_dir)
    later = F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ago")
    counted = summaries.select("day", "clients", later).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "clients")
    spans = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("clients")))).alias(f"clients_{days}d")
        for days in (1, 7, 28)
    ]
    return counted.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*spans)


# -- reference SQL (DuckDB) ------------------------------------------------------
# The final result of hourly_request_counts over the whole request log, with the
# input tables registered as views under their names. Tests compare the job with it.

HOURLY_REQUEST_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, issued_at, received_at FROM search_requests)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', issued_at))) AS window_start,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(issued_at) <= 3600000000) AS n_on_time,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(issued_at) > 3600000000) AS n_late
FROM r GROUP BY 1
"""
