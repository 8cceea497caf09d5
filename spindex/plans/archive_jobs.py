"""Monthly archives of the index, so that earlier states of the corpus stay searchable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import stop_words
from spindex.operators.postings import postings
from spindex.plans.edit_jobs import edits
from spindex.plans.indexing import corpus_fingerprint
from spindex.plans.search_jobs import utc_day
from spindex.sources.scratch import materialize
from spindex.sources.store import INDEX_PREFIX, IndexStore
from spindex.sources.tables import read_table

MONTH_PREFIX = INDEX_PREFIX + "month_"


def month_of(ts: str) -> Column:
    """First day of the UTC month of a timestamp column."""
    return F.trunc(utc_day(F.col(ts)), "month")


def monthly_texts(articles: DataFrame, changes: DataFrame, months: list[date]) -> DataFrame:
    """(month, article_id, source): what holds each article's text at the end of each month.

    The source is a delivered revision, or the last edit by (edited_at, edit_id) where
    there is one; an article whose last edit deletes it has no row. Events are reduced
    to one per article and month before they meet the months, a list that is broadcast.
    """
    delivered = articles.groupBy("article_id", month_of("fetched_at").alias("since")).agg(
        F.max(F.struct("load_seq", "revision_id")).alias("delivery"))
    edited = changes.groupBy("article_id", month_of("edited_at").alias("since")).agg(
        F.max(F.struct("edited_at", "edit_id", "op")).alias("edit"))
    events = delivered.unionByName(edited, allowMissingColumns=True)
    ends = articles.sparkSession.createDataFrame([(m,) for m in months], "month date")
    last = (
        events.join(F.broadcast(ends), F.col("since") <= F.col("month"))
        .groupBy("month", "article_id")
        .agg(F.max("delivery").alias("delivery"), F.max("edit").alias("edit"))
        .where("edit is null or edit.op = 'upsert'")
    )
    source = F.when(F.col("edit").isNull(), F.concat(F.lit("revision "), "delivery.revision_id")).otherwise(
        F.concat(F.lit("edit "), "edit.edit_id"))
    return last.select("month", "article_id", source.alias("source"))


def archive_monthly_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one whole-corpus index for each month with a delivery or an edit.

    Returns (month, term, article_id, tf) read back from the store. Each text is
    analyzed once, however many months it lasts.
    """
    articles, changes = read_table(spark, base_dir, "articles"), edits(spark, base_dir)
    active = articles.select(month_of("fetched_at").alias("month")).union(changes.select(month_of("edited_at")))
    months = [r["month"] for r in active.where("month is not null").distinct().orderBy("month").collect()]
    states = materialize(monthly_texts(articles, changes, months))
    texts = (
        articles.select(F.concat(F.lit("revision "), "revision_id").alias("source"), "text")
        .union(changes.select(F.concat(F.lit("edit "), "edit_id"), "text"))
        .join(states.select("source").distinct(), "source", "left_semi")
        .groupBy("source")
        .agg(F.first("text").alias("text"))
    )
    built = states.join(postings(texts, stop_words(spark), key="source"), "source")
    name = F.concat(F.lit(MONTH_PREFIX), F.date_format("month", "yyyy-MM"))
    store = IndexStore(spark, base_dir)
    names = [f"{MONTH_PREFIX}{m:%Y-%m}" for m in months]
    store.write(built.withColumn("index_name", name), names, corpus_fingerprint(spark, base_dir))
    month = F.to_date(F.concat(F.substring("index_name", len(MONTH_PREFIX) + 1, 7), F.lit("-01")))
    return store.read_named(names).select(month.alias("month"), "term", "article_id", "tf")


def month_index(spark: SparkSession, base_dir: str, month: date) -> DataFrame:
    """The stored index (term, article_id, tf) of one month; a month not stored is an error."""
    return IndexStore(spark, base_dir).read(f"{MONTH_PREFIX}{month:%Y-%m}")
