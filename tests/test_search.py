import brute
import pytest
from pyspark.sql import functions as F

from spindex.plans import search_jobs


@pytest.fixture(scope="module")
def world(spark, tables, stops):
    arts = brute.load(tables, "articles")
    reqs = brute.load(tables, "search_requests")
    sizes = [r["size"] for r in brute.load(tables, "slice_sizes")]
    valid = sorted({s for s in sizes if s is not None and s >= 1})
    indexes = {s: brute.postings_by_term(brute.index(arts, stops, s)) for s in set(valid) | {1100}}
    requests = list({r["request_id"]: r for r in reqs}.values())
    return dict(arts=arts, reqs=reqs, sizes=sizes, valid=valid, indexes=indexes, requests=requests)


def test_search_batch_matches_brute_force(spark, tables, stops, world):
    got = {(r.request_id, r.article_id) for r in search_jobs.search_batch(spark, tables).collect()}
    assert got == brute.search_batch(world["reqs"], world["arts"], world["sizes"], stops)


def test_strict_and_drop_empty_variants(spark, tables, stops, world):
    strict = {(r.request_id, r.article_id) for r in search_jobs.search_batch_require_all(spark, tables).collect()}
    assert strict == brute.search_batch(world["reqs"], world["arts"], world["sizes"], stops, require_all=True)
    dropped = {(r.request_id, r.article_id) for r in search_jobs.search_batch_drop_empty(spark, tables).collect()}
    assert dropped == brute.search_batch(world["reqs"], world["arts"], world["sizes"], stops, drop_empty=True)


def expected_status(r, stops, world):
    terms = set(brute.analyze(r["phrase"], stops))
    if not terms:
        return "no_terms", 0, 0
    if r["index_size"] is not None and r["index_size"] not in world["valid"]:
        return "unknown_index", len(terms), 0
    idx = world["indexes"][1100 if r["index_size"] is None else r["index_size"]]
    known = sum(1 for t in terms if t in idx)
    return ("ok" if known else "no_known_terms"), len(terms), known


def test_query_status(spark, tables, stops, world):
    got = {r.request_id: (r.status, r.n_terms, r.n_known) for r in search_jobs.query_status(spark, tables).collect()}
    assert got == {r["request_id"]: expected_status(r, stops, world) for r in world["requests"]}


def test_query_relaxation_matches_drop_loop(spark, tables, stops, world):
    expected = {}
    for r in world["requests"]:
        status, _, _ = expected_status(r, stops, world)
        if status != "ok":
            continue
        idx = world["indexes"][1100 if r["index_size"] is None else r["index_size"]]
        terms = set(brute.analyze(r["phrase"], stops))
        if brute.search(terms, idx):
            continue
        kept = sorted(t for t in terms if t in idx)
        dropped = 0
        while True:
            rarest = min(kept, key=lambda t: (len(idx[t]), [-ord(c) for c in t] + [1]))
            kept.remove(rarest)
            dropped += 1
            found = brute.search(kept, idx)
            if found:
                expected[r["request_id"]] = (dropped, sorted(kept), len(found))
                break
    got = {r.request_id: (r.n_dropped, r.kept_terms, r.n_matches) for r in search_jobs.query_relaxation(spark, tables).collect()}
    assert got == expected


def test_search_prefixes_counts_zeros(spark, tables, stops, world):
    idx = world["indexes"][1100]
    got = {(r.sweep_id, r.length): r.n_matches for r in search_jobs.search_prefixes(spark, tables).collect()}
    expected = {}
    for s in brute.load(tables, "phrase_sweeps"):
        words = (s["phrase"] or "").split()
        limit = len(words) if s["max_length"] is None else s["max_length"]
        if not words:
            continue
        for length in range(1, limit + 1):
            prefix = " ".join(words[:length])
            expected[(s["sweep_id"], length)] = len(brute.search(set(brute.analyze(prefix, stops)), idx))
    assert got == expected


def test_reports_obey_their_laws(spark, tables):
    rate = search_jobs.client_zero_result_rate(spark, tables)
    assert rate.where((F.col("n_with_results") > F.col("n_ok")) | (F.col("n_ok") > F.col("n_requests"))).count() == 0
    total = rate.agg(F.sum("n_requests")).first()[0]
    assert total == search_jobs.requests(spark, tables).count()
    top = search_jobs.popular_phrases(spark, tables).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
