"""The steps of a search, one by one, against plain Python over sf0.001 and the odd tables."""

from collections import Counter

import brute
import pytest
from brute import data_dir

from spindex.functions.stemmer import stem
from spindex.plans import corpus_jobs, indexing, search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def world(small, stops):
    """Distinct requests, their terms by phrase, and the index of every size."""
    articles = brute.load(small, "articles")
    requests = {r["request_id"]: r for r in brute.load(small, "search_requests")}
    sizes = {r["size"] for r in brute.load(small, "slice_sizes") if r["size"] and r["size"] > 0}
    terms = {r["phrase"]: set(brute.analyze(r["phrase"], stops)) for r in requests.values()}
    return requests, terms, {s: brute.index(articles, stops, s) for s in sizes | {1100}}, sizes


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_analyze_queries(spark, small, world):
    requests, terms, _, _ = world
    expected = Counter((i, t) for i, r in requests.items() for t in terms[r["phrase"]])
    assert rows(search_jobs.analyze_queries(spark, small).select("request_id", "term")) == expected


def test_term_lookup(spark, small, world):
    requests, terms, indexes, sizes = world
    by_term = {s: {} for s in indexes}
    for size, index in indexes.items():
        for (term, article_id), tf in index.items():
            by_term[size].setdefault(term, []).append((article_id, tf))
    expected = Counter()
    for i, r in requests.items():
        if r["index_size"] is None or r["index_size"] in sizes:
            for t in terms[r["phrase"]]:
                expected.update((i, t, a, tf) for a, tf in by_term[r["index_size"] or 1100].get(t, ()))
    assert expected
    assert rows(search_jobs.term_lookup(spark, small).select("request_id", "term", "article_id", "tf")) == expected


def test_intersections_and_sizes(spark, small, world):
    _, terms, indexes, sizes = world
    by_term = {s: brute.postings_by_term(index) for s, index in indexes.items()}
    phrases = [p for p in terms if p is not None]
    expected = Counter((p, a) for p in phrases for a in brute.search(terms[p], by_term[1100]))
    assert rows(search_jobs.intersect_postings(spark, small).select("phrase", "article_id")) == expected
    counts = Counter(
        (p, s, sum(t in by_term[s] for t in terms[p]), len(brute.search(terms[p], by_term[s]))) for p in phrases for s in sizes
    )
    found = search_jobs.search_by_index_size(spark, small).select("phrase", "size", "n_known", "n_matches")
    assert rows(found) == counts


def test_catalog_scan(spark, small, world):
    _, _, indexes, sizes = world
    expected = Counter((s, t, a, tf) for s in sizes for (t, a), tf in indexes[s].items())
    assert rows(indexing.catalog_scan(spark, small).select("size", "term", "article_id", "tf")) == expected


def test_text_steps(spark, small, stops):
    revisions = {r["revision_id"]: brute.tokenize(r["text"]) for r in brute.load(small, "articles")}
    assert {r.revision_id: r.words for r in corpus_jobs.tokenize_text(spark, small).collect()} == revisions
    kept = {i: [w for w in words if w not in stops] for i, words in revisions.items()}
    assert {r.revision_id: r.words for r in corpus_jobs.remove_stopwords(spark, small).collect()} == kept


def test_terms_and_stems_of_current_texts(spark, small, stops):
    texts = {a: r["text"] for a, r in brute.latest(brute.load(small, "articles")).items()}
    occurrences = Counter((a, t) for a, text in texts.items() for t in brute.analyze(text, stops))
    assert rows(corpus_jobs.explode_tokens(spark, small).select("article_id", "term")) == occurrences
    words = {w for text in texts.values() for w in brute.tokenize(text)} - stops
    assert rows(corpus_jobs.stem_vocabulary(spark, small).select("word", "term")) == Counter((w, stem(w)) for w in words)
