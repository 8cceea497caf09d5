import brute
import pytest

from spindex.plans import search_jobs


def test_request_index_coverage_matches_brute_force(spark, tables, stops):
    articles = brute.load(tables, "articles")
    sizes = sorted({r["size"] for r in brute.load(tables, "slice_sizes") if r["size"] is not None and r["size"] >= 1})
    phrases = {r["request_id"]: r["phrase"] for r in brute.load(tables, "search_requests")}
    terms = {rid: set(brute.analyze(p, stops)) for rid, p in phrases.items()}
    all_terms = set().union(*terms.values())
    n_requests = sum(1 for t in terms.values() if t)
    got = {r.size: r for r in search_jobs.request_index_coverage(spark, tables).collect()}
    assert sorted(got) == sizes
    for size in sizes:
        vocab = {t for (t, _) in brute.index(articles, stops, size)}
        row = got[size]
        assert row.n_query_terms == len(all_terms)
        assert row.n_known_terms == len(all_terms & vocab)
        assert row.known_share == pytest.approx(len(all_terms & vocab) / len(all_terms))
        assert row.n_requests == n_requests
        assert row.n_answerable == sum(1 for t in terms.values() if t & vocab)


def test_prefix_term_growth_matches_brute_force(spark, tables, stops):
    vocab = {t for (t, _) in brute.index(brute.load(tables, "articles"), stops, 1100)}
    prefixes = {(r.sweep_id, r.length): r.prefix for r in search_jobs.query_prefixes(spark, tables).collect()}
    got = {(r.sweep_id, r.length): (r.n_terms, r.n_known)
           for r in search_jobs.search_prefix_term_growth(spark, tables).collect()}
    expected = {}
    for key, prefix in prefixes.items():
        terms = set(brute.analyze(prefix, stops))
        expected[key] = (len(terms), len(terms & vocab))
    assert got == expected
