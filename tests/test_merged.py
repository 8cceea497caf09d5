"""Stored tables that a second run merges new rows into."""

import os
from datetime import timedelta

import pytest
from test_store import DAY, article, corpus, found, write

from spindex.plans import search_jobs
from spindex.sources.merged import BucketTable
from spindex.streaming import jobs as streaming_jobs

HOUR = timedelta(hours=1)


def texts(df):
    return {r.article_id: r.text for r in df.collect()}


def add(old, new):
    return old.unionByName(new)


def table_of(spark, path):
    return BucketTable(spark, str(path), "k", "k long, v string", buckets=4)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = table_of(spark, tmp_path)
    assert table.read().collect() == [] and not table.exists()
    table.merge(spark.range(100).selectExpr("id as k", "'a' as v"), add)
    before = table._state()
    opened = table.read()
    table.merge(spark.createDataFrame([(7, "b")], "k long, v string"), lambda old, new: old.where("k != 7").unionByName(new))
    after = table._state()
    assert len(before) == 4 and sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.v for r in table.read().collect()} == {k: "b" if k == 7 else "a" for k in range(100)}
    assert {r.v for r in opened.collect()} == {"a"}  # what a reader opened stays as it was
    table.merge(spark.createDataFrame([], "k long, v string"), add)
    assert table._state() == after
    table.replace(spark.createDataFrame([], "k long, v string"))
    assert table.exists() and table.read().collect() == []


def test_a_merge_that_stops_is_never_seen(spark, tmp_path):
    table = table_of(spark, tmp_path)
    os.makedirs(tmp_path / "data" / "run=stopped" / "bucket=0")
    os.makedirs(tmp_path / "records" / f"{1:012d}" / "_temporary")
    assert not table.exists()
    table.merge(spark.createDataFrame([(1, "a")], "k long, v string"), add)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


@pytest.fixture
def feed(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears", "plums"])
    write(spark, base, "article_edits", [
        (1, 1, "upsert", "figs", DAY + 5 * HOUR, DAY), (2, 2, " Delete", None, DAY + HOUR, DAY)])
    return base


def later_rows(spark, base):
    """A late edit, an edit after a deletion, an edit known before, and two deliveries."""
    write(spark, base, "article_edits", [
        (3, 1, "upsert", "late", DAY + 2 * HOUR, DAY), (4, 2, "upsert", "limes", DAY + 3 * HOUR, DAY),
        (1, 1, "upsert", "figs", DAY + 5 * HOUR, DAY)], "append")
    write(spark, base, "articles", [article(7, "melons"), (8, 3, 8, None, None, "dates", DAY)], "append")


def test_the_live_index_takes_in_later_deliveries(spark, feed):
    assert found(streaming_jobs.incremental_index_update(spark, feed)) == {("fig", 1), ("plum", 3)}
    later_rows(spark, feed)
    index = streaming_jobs.incremental_index_update(spark, feed)
    assert found(index) == {("fig", 1), ("lime", 2), ("date", 3), ("melon", 7)}


def test_the_newest_cache_of_popular_results_counts(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears"])
    for n, phrase in enumerate(("apples", "pears", "Pears")):
        write(spark, base, "search_requests", [(n, 1, phrase, None, DAY, DAY)], "append" if n else "overwrite")
        cache = search_jobs.cache_popular_results(spark, base)
    true = {(1, "pears", 2), (2, "apples", 1)}
    assert {tuple(r) for r in cache.collect()} == true
    assert {tuple(r) for r in search_jobs.popular_results_cache(spark, base).read().collect()} == true
