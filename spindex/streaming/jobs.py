"""Structured Streaming jobs over the corpus deliveries, change feed and request log.

Every stream reads its table with the declared schema, keeps its progress in a
checkpoint folder under ``spark.checkpoint.dir`` and lands results through
``foreachBatch`` in stored tables, of which a micro-batch reads and rewrites only the
buckets it touches (``sources.merged``). Re-running a batch after a failure recomputes
the same merge, so restarts neither lose nor double-apply rows.

The jobs run with ``Trigger.AvailableNow`` (process everything available, then
stop) and return the stored table; a scheduler can start them again at any time
to pick up new files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import stop_words
from spindex.operators.corpus import latest_rows
from spindex.operators.postings import postings
from spindex.operators.search import BLOCKS_SCHEMA, articles
from spindex.plans.edit_jobs import CORPUS_STATE, deciding_events, delivery_events, edit_events
from spindex.plans.indexing import DEFAULT_SIZE, ensure_indexes, requested_sizes
from spindex.plans.search_jobs import RequestSearch
from spindex.sources.merged import BucketTable, buckets_for
from spindex.sources.scratch import materialize
from spindex.sources.store import is_folder, store_root
from spindex.sources.tables import SCHEMAS, table_path


# -- plumbing -------------------------------------------------------------------

def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stream checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scope(base_dir: str, name: str) -> str:
    """A stable folder name per (job, source folder), so restarts resume."""
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return f"{name}-{digest}"


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream one input table with its schema.

    The table is ``<name>.parquet``, a file or a folder of part files; files that are
    added to the folder later are read by the next run."""
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, table_path(base_dir, name)):
        return stream.parquet(table_path(base_dir, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)  # a stream reads folders only


def run_stream(stream: DataFrame, spark: SparkSession, name: str, handler, output_mode: str = "append") -> None:
    location = os.path.join(checkpoint_root(spark), "streams", name)
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- corpus deliveries --------------------------------------------------------------

def ingest_article_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land deliveries in a stored corpus table holding each article's latest text
    (largest load_seq); copies and out-of-order rows change nothing."""
    name = scope(base_dir, "ingest_articles")
    table = BucketTable(spark, os.path.join(store_root(spark), name),
                        "article_id", "article_id long, revision_id long, load_seq long, text string",
                        buckets_for(spark, table_path(base_dir, "articles")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select("article_id", "revision_id", "load_seq", "text"))
        table.merge(
            latest.select("article_id", "revision_id", "load_seq", "text"),
            lambda old, new: latest_rows(old.unionByName(new)).select(
                "article_id", "revision_id", "load_seq", "text"),
        )

    checkpoint_root(spark)
    run_stream(read_stream(spark, base_dir, "articles"), spark, name, upsert)
    return table.read()


# -- request log -----------------------------------------------------------------

REQUEST_DDL = ("request_id long, client_id long, phrase string, index_size long, "
               "issued_at timestamp, received_at timestamp")


def stream_requests_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the request log in a stored table with one row per request_id."""
    name = scope(base_dir, "requests_table")
    table = BucketTable(spark, os.path.join(store_root(spark), name), "request_id", REQUEST_DDL,
                        buckets_for(spark, table_path(base_dir, "search_requests")))

    def insert_new(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"])
        table.merge(fresh, lambda old, new: old.unionByName(new.join(old, "request_id", "left_anti")))

    checkpoint_root(spark)
    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name, insert_new)
    return table.read()


def streaming_search_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer requests as they are logged, each request_id once, and append the
    answers to a stored table keyed by request_id.

    The table keeps a request's articles in blocks, which become rows when it is read.
    """
    name = scope(base_dir, "search_answer_blocks")
    root = store_root(spark)
    answered = BucketTable(spark, os.path.join(root, name + "-answered"), "request_id", "request_id long")
    answers = BucketTable(spark, os.path.join(root, name), "request_id", "request_id long, " + BLOCKS_SCHEMA)
    sizes, _ = requested_sizes(spark, base_dir)
    ensure_indexes(spark, base_dir, sorted({*sizes, DEFAULT_SIZE}))

    def answer(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"]).join(
            answered.read().select("request_id"), "request_id", "left_anti").checkpoint()
        found = RequestSearch(spark, base_dir, logged=fresh).answer_blocks()
        # A batch that is run again after a stop replaces what it stored.
        answers.merge(found, lambda old, new: old.join(fresh.select("request_id"), "request_id", "left_anti").unionByName(new))
        answered.merge(fresh.select("request_id"), lambda old, new: old.unionByName(new).distinct())

    checkpoint_root(spark)
    run_stream(read_stream(spark, base_dir, "search_requests"), spark, name, answer)
    return articles(answers.read())


# -- change feed -----------------------------------------------------------------

def incremental_index_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the whole-corpus index current from deliveries and the change feed.

    Both are streams. A stored corpus keeps what decides each article's text: its last
    edit by (edited_at, edit_id), or else its latest delivery. Each micro-batch merges its
    rows into that corpus, then replaces all postings of the articles it touched.
    """
    name = scope(base_dir, "live_index")
    root = store_root(spark)
    stops = stop_words(spark)
    buckets = buckets_for(spark, table_path(base_dir, "articles"))
    index = BucketTable(spark, os.path.join(root, name), "article_id", "term string, article_id long, tf long", buckets)
    corpus = BucketTable(spark, os.path.join(root, name + "-corpus"), "article_id", CORPUS_STATE, buckets)

    def replace_postings(old: DataFrame, new: DataFrame) -> DataFrame:
        kept = old.join(new.select("article_id").distinct(), "article_id", "left_anti")
        return kept.unionByName(new.where("term is not null"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = materialize(deciding_events(batch))
        corpus.merge(events, lambda old, new: deciding_events(old.unionByName(new)))
        current = corpus.read().join(events.select("article_id"), "article_id", "left_semi")
        fresh = postings(current.where("not is_deleted").select("article_id", "text"), stops)
        # A row without a term marks an article whose old postings go, even if it has no new ones.
        touched = events.select(F.lit(None).cast("string").alias("term"), "article_id", F.lit(None).cast("long").alias("tf"))
        index.merge(fresh.select("term", "article_id", "tf").unionByName(touched), replace_postings)

    checkpoint_root(spark)
    run_stream(delivery_events(read_stream(spark, base_dir, "articles")), spark, name + "-articles", apply)
    run_stream(edit_events(read_stream(spark, base_dir, "article_edits")), spark, name + "-edits", apply)
    return index.read()
