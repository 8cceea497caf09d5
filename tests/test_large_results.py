"""Jobs whose intermediate results must not outgrow a task or the disk."""

import random
from collections import defaultdict

import pytest
from brute import data_dir
from pyspark.sql import functions as F

from spindex.operators import search
from spindex.operators.postings import postings
from spindex.plans import analytics_jobs, latency_jobs, search_jobs
from spindex.sources import store
from spindex.sources.scratch import materialize


def plan(df):
    return df._jdf.queryExecution().toString()


def test_terms_are_counted_within_their_text(spark, stops):
    texts = spark.createDataFrame(
        [(1, "Goal, goals, 7 policy"), (2, ""), (3, None), (4, "of the"), (5, "policies")], "article_id long, text string")
    index = postings(texts, sorted(stops))
    assert {tuple(r) for r in index.collect()} == {("goal", 1, 2), ("", 1, 1), ("polici", 1, 1), ("", 2, 1), ("polici", 5, 1)}
    assert "Aggregate" not in plan(index) and "Exchange" not in plan(index)


@pytest.fixture
def fixed_plans(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_results_of_a_popular_query_come_from_many_tasks(spark, fixed_plans, monkeypatch):
    monkeypatch.setattr(search, "REQUESTS_PER_PART", 10)
    asked = spark.createDataFrame([(i, 1 if i < 200 else i) for i in range(220)], "request_id long, qid long")
    found = spark.createDataFrame([(q, a) for q in (1, 200, 201, 999) for a in (5, 6, 7)], "qid long, article_id long")
    got = search.join_requests(asked, found, ["qid"]).select("qid", "request_id", "article_id", F.spark_partition_id().alias("task"))
    rows = got.collect()
    assert sorted(r[:3] for r in rows) == sorted(tuple(r) for r in asked.join(found, "qid").collect())
    assert len({r.task for r in rows if r.qid == 1}) > 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hits_are_counted_without_a_row_for_every_answer(spark, name):
    tables = data_dir(name)
    clients = {r.request_id: r.client_id for r in search_jobs.requests(spark, tables).collect()}
    by_article = defaultdict(set)
    for r in search_jobs.search_batch(spark, tables).collect():
        by_article[r.article_id].add(r.request_id)
    hits = search_jobs.article_result_hits(spark, tables)
    assert {tuple(r) for r in hits.collect()} == {
        (a, len(ids), len({clients[i] for i in ids})) for a, ids in by_article.items()}
    assert "Expand" not in plan(hits)


def test_sketches_rule_out_unlike_sets_only(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    pairs = []
    for kept in (0, 20, 60, 90, 97, 100):
        a = rng.sample(words, 100)
        pairs.append((kept, a, a[:kept] + rng.sample([w for w in words if w not in a], 100 - kept)))
    sides = spark.createDataFrame(pairs, "kept int, a array<string>, b array<string>").select("kept", *(
        F.struct(F.size(c).alias("n"), analytics_jobs.term_sketch(c).alias("sketch")).alias(c) for c in "ab"))
    bound = {r.kept: r.most for r in sides.select("kept", analytics_jobs.most_similar("a", "b").alias("most")).collect()}
    assert all(bound[k] >= k / (200 - k) for k in bound) and bound[100] == 1
    assert bound[0] < 0.7 and bound[20] < 0.7


def test_titles_are_stored_before_answers_are_joined(spark, monkeypatch):
    stored = []

    def keep(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(search_jobs, "materialize", keep)
    got = search_jobs.search_results_with_titles(spark, data_dir("sf0.001")).select("article_id", "title", "url").distinct().collect()
    (titles,) = [{tuple(r) for r in t.collect()} for t in stored if "title" in t.columns]
    assert got and {tuple(r) for r in got} <= titles


def steps(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_blocks_keep_every_article(spark):
    ids = [-513, -512, -1, 0, 63, 64, 511, 512, 5000, 1 << 40]
    found = spark.createDataFrame([(k, i) for k in "ab" for i in ids[k == "b":]], "term string, article_id long")
    kept = search.blocks(found, ["term"])
    assert sorted(map(tuple, search.articles(kept).collect())) == sorted(map(tuple, found.collect()))
    assert {r.term: r.n for r in kept.groupBy("term").agg(F.sum(search.n_articles()).alias("n")).collect()} == {"a": 10, "b": 9}
    assert kept.where("term = 'a'").count() == 6
    alone = search.blocks(found.withColumn("id", found.article_id), ["id"])
    assert {r.id: r.first for r in alone.select("id", search.first_article().alias("first")).collect()} == {i: i for i in ids}
    assert kept.groupBy("term").agg(F.min(search.first_article()).alias("first")).where("term = 'b'").first().first == -512


def test_pairs_of_terms_are_counted_where_they_are_made(spark, fixed_plans):
    pairs = steps(analytics_jobs.cooccurring_terms(spark, data_dir("sf0.001"), 5))
    assert "chunk_a" in pairs and "Aggregate" not in pairs.partition("FlatMapGroupsInArrow")[0]


def test_tasks_combine_a_bounded_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCKS_PER_TASK", 10)
    index = spark.createDataFrame([(t, 512 * a) for t in "xyz" for a in range(20)], "term string, article_id long")
    qterms = spark.createDataFrame([(q, t) for q in range(30) for t in "xy"], "qid long, term string")
    known, matches = search.matching_blocks(qterms, index, ["qid"], [])
    assert {tuple(r) for r in known.collect()} == {(q, 2, 2) for q in range(30)}
    assert {tuple(r) for r in search.articles(matches).collect()} == {(q, 512 * a) for q in range(30) for a in range(20)}
    assert matches.rdd.getNumPartitions() >= 60


def test_tasks_write_a_bounded_number_of_postings(spark, monkeypatch):
    monkeypatch.setattr(store, "POSTINGS_PER_TASK", 50)
    kept = store.IndexStore(spark, data_dir("sf0.001") + "/not-a-corpus")
    rows = spark.range(2000).selectExpr("'generated_index_7' index_name", "concat('t', id % 90) term", "id article_id", "1L tf")
    kept.write(rows, ["generated_index_7"])
    stored = kept.read("generated_index_7")
    assert stored.count() == 2000
    assert len(stored.inputFiles()) > 30


def test_matches_are_counted_before_they_move(spark, fixed_plans):
    found = spark.createDataFrame([(q, a) for q in (1, 2) for a in range(0, 3000, 7)], "qid long, article_id long")
    keyed = spark.createDataFrame([("a", 1), ("A", 1), ("b", 2), ("the", None)], "phrase string, qid long")
    total = latency_jobs.total_matches(keyed, materialize(search.blocks(found, ["qid"])))
    assert total.first().n == 3 * 429
    moved = [line.split("Exchange")[1] + below for line, below in zip(steps(total).splitlines(), steps(total).splitlines()[1:]) if "Exchange" in line]
    assert any("partial_sum" in m and "bit_count" in m for m in moved)
    assert not any("FileScan" in m or "Project" in m and "bits0" in m for m in moved)
