import brute
import pytest
from pyspark.sql import functions as F

from spindex.operators.corpus import corpus_head, latest_per_article, load_order_cutoffs
from spindex.plans import corpus_jobs


def test_cutoffs_match_sorted_order(spark):
    # Made-up rows: load_seq with gaps and an exact copy at 7.
    seqs = [1, 2, 3, 7, 7, 9, 40, 41, 1000, 1001]
    df = spark.createDataFrame([(s,) for s in seqs], "load_seq long")
    cuts = load_order_cutoffs(df, [1, 4, 5, 6, 10, 11], buckets=4)
    assert cuts[4].value == 7 and cuts[4].copies == 1
    assert cuts[5].value == 7 and cuts[5].copies == 2
    assert cuts[6].value == 9
    assert cuts[10].value == 1001
    assert cuts[11].value is None
    assert cuts[1].value == 1


def test_head_counts_copies_as_rows(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, 11, "b"), (2, 11, "b"), (3, 12, "c")],
                               "load_seq long, article_id long, text string")
    assert sorted(r.load_seq for r in corpus_head(df, 3).collect()) == [1, 2, 2]
    assert corpus_head(df, 2).count() == 2
    assert corpus_head(df, 99).count() == 4


def test_size_below_one_is_rejected(spark, tables):
    with pytest.raises(ValueError):
        corpus_jobs.corpus_head(spark, tables, 0)


def test_latest_per_article_matches_brute_force(spark, tables):
    rows = brute.load(tables, "articles")
    expected = {a: (r["revision_id"], r["text"]) for a, r in brute.latest(rows).items()}
    got = {r.article_id: (r.revision_id, r.text) for r in corpus_jobs.latest_per_article(spark, tables).collect()}
    assert got == expected


def test_n_deliveries_counts_copies_once(spark):
    df = spark.createDataFrame([(1, 5, 1, "x"), (1, 5, 1, "x"), (2, 5, 2, "y")],
                               "revision_id long, article_id long, load_seq long, text string")
    row = latest_per_article(df).first()
    assert row.n_deliveries == 2 and row.text == "y"


def test_head_of_table_matches_brute_force(spark, tables):
    rows = brute.load(tables, "articles")
    got = sorted(r.load_seq for r in corpus_jobs.corpus_head(spark, tables, 100).collect())
    assert got == [r["load_seq"] for r in brute.head(rows, 100)]


def test_validate_articles_flags_null_and_blank(spark, tables):
    got = corpus_jobs.validate_articles(spark, tables)
    rows = {r["revision_id"]: r for r in brute.load(tables, "articles")}
    for r in got.collect():
        text = rows[r.revision_id]["text"]
        expected = "null_text" if text is None else ("blank_text" if text.strip(" \t\n\x0b\f\r") == "" else None)
        assert r.reason == expected and r.valid == (expected is None)
