"""Ranked results, exact phrases, snippets, recoveries, keywords, monthly indexes and stem
pairs against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import brute
import pytest
from brute import data_dir

from spindex.functions.stemmer import stem
from spindex.plans import analytics_jobs, archive_jobs, corpus_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def world(small, stops):
    """Articles, distinct requests with their index size, and all (request, article) answers."""
    articles, log = brute.load(small, "articles"), brute.load(small, "search_requests")
    sizes = [r["size"] for r in brute.load(small, "slice_sizes")]
    requests = {r["request_id"]: r | {"size": 1100 if r["index_size"] is None else r["index_size"]} for r in log}
    answers = defaultdict(set)
    for request_id, article_id in brute.search_batch(log, articles, sizes, stops):
        answers[request_id].add(article_id)
    texts = {s: {a: r["text"] for a, r in brute.latest(brute.head(articles, s)).items()}
             for s in {requests[r]["size"] for r in answers}}
    return articles, requests, answers, texts


def assert_ranked(got, expected):
    """got: rows (rank, item, score) per key; expected: (score, item) in order, per key.

    Where two scores differ by no more than their rounding, either order is right.
    """
    assert got.keys() == expected.keys()
    for key, rows in got.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, len(expected[key]) + 1))
        for (_, item, score), (wanted, other) in zip(rows, expected[key]):
            assert score == pytest.approx(wanted, abs=2e-6)
            assert item == other or any(abs(s - score) <= 2e-6 for s, i in expected[key] if i != other)


def test_article_keywords(spark, small, stops):
    index = {k: tf for k, tf in brute.index(brute.load(small, "articles"), stops).items() if k[0]}
    df = Counter(t for t, _ in index)
    n = len({a for _, a in index})
    scores = defaultdict(list)
    for (term, a), tf in index.items():
        scores[a].append((round(tf * math.log(n / df[term]), 6), term))
    expected = {a: sorted(s, key=lambda r: (-r[0], r[1]))[:10] for a, s in scores.items()}
    got = defaultdict(list)
    for r in analytics_jobs.article_keywords(spark, small).collect():
        got[r.article_id].append((r.rank, r.term, r.score))
    assert got
    assert_ranked(got, expected)


def test_monthly_indexes(spark, small, stops):
    articles, edits = brute.load(small, "articles"), brute.load(small, "article_edits")
    times = [r["fetched_at"] for r in articles] + [e["edited_at"] for e in edits]
    expected = {}
    for year, month in {(t.year, t.month) for t in times}:
        until = [t for t in times if (t.year, t.month) <= (year, month)]
        for a, text in brute.corpus_as_of(articles, edits, max(until)).items():
            for term, tf in Counter(brute.analyze(text, stops)).items():
                expected[date(year, month, 1), term, a] = tf
    rows = archive_jobs.archive_monthly_indexes(spark, small).collect()
    assert {(r.month, r.term, r.article_id): r.tf for r in rows} == expected
    assert len(rows) == len(expected)
    month = max(m for m, _, _ in expected)
    assert archive_jobs.month_index(spark, small, month).count() == sum(m == month for m, _, _ in expected)
    with pytest.raises(FileNotFoundError):
        archive_jobs.month_index(spark, small, date(1999, 1, 1))


def test_stem_vocabulary_pairs(spark, small):
    pairs = {r["pair_id"]: r for r in brute.load(small, "stem_pairs")}
    rows = corpus_jobs.stem_vocabulary_pairs(spark, small).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        word, claim = pairs[r.pair_id]["word"], pairs[r.pair_id]["stem"]
        term = None if word is None else stem(brute.CLEAN.sub("", word).strip(" \t\n\x0b\f\r").lower())
        agrees = None if word is None or claim is None else claim == term
        assert (r.word, r.stem, r.term, r.agrees) == (word, claim, term, agrees)
