"""Indexes and streams over small corpora that the tests write themselves."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from spindex.plans import corpus_jobs, indexing
from spindex.sources.tables import SCHEMAS
from spindex.streaming import jobs as streaming_jobs

DAY = datetime(2026, 1, 1)


def article(n, text):
    return (n, n, n, None, None, text, DAY)


def write(spark, folder, name, rows, mode="overwrite"):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def corpus(spark, folder, texts):
    write(spark, folder, "articles", [article(i + 1, t) for i, t in enumerate(texts)])
    write(spark, folder, "slice_sizes", [(1, "s1"), (2, "s2")])
    return str(folder)


def found(df):
    return {(r.term, r.article_id) for r in df.select("term", "article_id").collect()}


def test_an_empty_slice_replaces_a_full_one(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears"])
    assert found(indexing.build_index(spark, base, 1)) == {("appl", 1)}
    corpus(spark, tmp_path, [None, "pears"])
    assert found(indexing.build_index(spark, base, 1)) == set()
    assert found(indexing.index_scan(spark, base, 1)) == set()


def test_writers_in_parallel_keep_every_index_whole(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears"])
    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(lambda n: found(indexing.index_write(spark, base, n)), [1, 2] * 4))
    assert results == [{("appl", 1)}, {("appl", 1), ("pear", 2)}] * 4


def test_results_stay_readable_after_a_run_on_another_corpus(spark, tmp_path):
    first, second = (corpus(spark, tmp_path / k, [t]) for k, t in (("a", "apples"), ("b", "pears")))
    index, dump = indexing.build_index(spark, first, 1), corpus_jobs.export_corpus_json(spark, first)
    assert found(indexing.build_index(spark, second, 1)) == {("pear", 1)}
    corpus_jobs.export_corpus_json(spark, second)
    assert found(index) == {("appl", 1)} and [r.text for r in dump.collect()] == ["apples"]


def test_streams_read_folders_and_files_added_later(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears"])
    assert {r.text for r in streaming_jobs.ingest_article_stream(spark, base).collect()} == {"apples", "pears"}
    write(spark, base, "articles", [article(3, "plums"), (4, 1, 9, None, None, "grapes", DAY)], "append")
    texts = {r.article_id: r.text for r in streaming_jobs.ingest_article_stream(spark, base).collect()}
    assert texts == {1: "grapes", 2: "pears", 3: "plums"}


def test_postings_of_deleted_articles_go(spark, tmp_path):
    base = corpus(spark, tmp_path, ["apples", "pears"])
    write(spark, base, "article_edits", [(1, 2, "delete\t", None, DAY, DAY)])
    assert found(streaming_jobs.incremental_index_update(spark, base)) == {("appl", 1)}
    write(spark, base, "article_edits", [(2, 1, "upsert", "plums", DAY, DAY), (3, 1, " Delete", None, DAY, DAY)], "append")
    assert found(streaming_jobs.incremental_index_update(spark, base)) == set()
