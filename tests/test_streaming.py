"""Streaming jobs end in the same state as their batch counterparts, and running
a stream again (a restart over the same checkpoint) changes nothing."""

from collections import Counter

import brute

from spindex.operators.search import blocks
from spindex.plans import corpus_jobs, request_jobs, search_jobs
from spindex.streaming import jobs as streaming_jobs


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_index_equals_index_of_merged_corpus(spark, tables, stops):
    merged = brute.apply_edits(brute.load(tables, "articles"), brute.load(tables, "article_edits"))
    expected = Counter()
    for article_id, text in merged.items():
        for term in brute.analyze(text, stops):
            expected[(term, article_id)] += 1
    cols = ["term", "article_id", "tf"]
    first = rows(streaming_jobs.incremental_index_update(spark, tables), cols)
    assert first == Counter({(t, a, n): 1 for (t, a), n in expected.items()})
    assert rows(streaming_jobs.incremental_index_update(spark, tables), cols) == first


def test_ingested_corpus_equals_latest_per_article(spark, tables):
    cols = ["article_id", "revision_id", "load_seq", "text"]
    expected = rows(corpus_jobs.latest_per_article(spark, tables), cols)
    assert rows(streaming_jobs.ingest_article_stream(spark, tables), cols) == expected
    assert rows(streaming_jobs.ingest_article_stream(spark, tables), cols) == expected


def test_landed_requests_equal_deduplicated_log(spark, tables):
    cols = ["request_id", "client_id", "phrase", "index_size", "issued_at", "received_at"]
    expected = rows(request_jobs.dedupe_requests(spark, tables), cols)
    assert rows(streaming_jobs.stream_requests_to_table(spark, tables), cols) == expected
    assert rows(streaming_jobs.stream_requests_to_table(spark, tables), cols) == expected


def test_streaming_answers_equal_batch_answers(spark, tables):
    cols = ["request_id", "article_id"]
    expected = rows(search_jobs.search_batch(spark, tables), cols)
    assert rows(streaming_jobs.streaming_search_answers(spark, tables), cols) == expected
    assert rows(streaming_jobs.streaming_search_answers(spark, tables), cols) == expected


def test_streamed_answers_are_stored_in_blocks(spark, monkeypatch):
    stored = []
    merge = streaming_jobs.BucketTable.merge

    def keep(table, changes, combine):
        stored.append((changes.columns, changes.count()))
        merge(table, changes, combine)

    monkeypatch.setattr(streaming_jobs.BucketTable, "merge", keep)
    index = spark.createDataFrame([(1, a) for a in range(600)], "request_id long, article_id long")
    monkeypatch.setattr(streaming_jobs, "scope", lambda base_dir, name: f"{name}-blocks-test")
    monkeypatch.setattr(streaming_jobs.RequestSearch, "answer_blocks", lambda search: blocks(index, ["request_id"]))
    answers = streaming_jobs.streaming_search_answers(spark, brute.data_dir("sf0.001"))
    assert rows(answers, ["request_id", "article_id"]) == rows(index, ["request_id", "article_id"])
    assert stored[0][1] == 2 and "article_id" not in stored[0][0]
