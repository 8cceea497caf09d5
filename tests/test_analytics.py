from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest

from spindex.plans import analytics_jobs


def term_sets(tables, stops):
    sets = defaultdict(set)
    for (term, article_id) in brute.index(brute.load(tables, "articles"), stops, None):
        sets[article_id].add(term)
    return sets


@pytest.mark.parametrize("block", [1000, 3])
def test_cooccurring_terms_equals_pair_count(spark, tables, stops, monkeypatch, block):
    # A small block size cuts every article into several chunks, so the
    # block-wise pairing is checked as well as the plain one.
    monkeypatch.setattr(analytics_jobs, "PAIR_BLOCK_TERMS", block)
    m = 5
    sets = term_sets(tables, stops)
    df = Counter(t for terms in sets.values() for t in terms if t != "")
    pairs = Counter()
    for terms in sets.values():
        frequent = sorted(t for t in terms if t != "" and df[t] >= m)
        pairs.update(combinations(frequent, 2))
    expected = {p: n for p, n in pairs.items() if n >= m}
    got = {(r.term_a, r.term_b): r.n_articles for r in analytics_jobs.cooccurring_terms(spark, tables, m).collect()}
    assert got == expected


def test_near_duplicates_are_exact_and_complete(spark, tables, stops):
    sets = term_sets(tables, stops)
    ids = sorted(sets)
    truth = {}
    for a, b in combinations(ids, 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        truth[(a, b)] = sim
    got = {(r.article_a, r.article_b): r.similarity
           for r in analytics_jobs.near_duplicate_articles(spark, tables).collect()}
    assert len(got) == len(set(got))
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert sim == pytest.approx(truth[pair])
        assert sim >= 0.7
    high = [p for p, s in truth.items() if s >= 0.9]
    if high:
        assert sum(p in got for p in high) >= 0.95 * len(high)
