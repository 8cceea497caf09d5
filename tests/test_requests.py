from collections import Counter

import brute
import pytest
from brute import data_dir

from spindex.plans import request_jobs


@pytest.mark.parametrize("tables_of", ["sf0.01", "odd"])
@pytest.mark.parametrize("share", [0.01, 0.004])
def test_approx_popular_phrases_keep_their_error_bounds(spark, tables_of, share):
    small = data_dir(tables_of)
    phrases = {r["request_id"]: r["phrase"] for r in brute.load(small, "search_requests")}
    true = Counter(form for p in phrases.values() if (form := " ".join((p or "").lower().split())))
    total = sum(true.values())
    got = {r.phrase: r.n_requests_estimate for r in request_jobs.approx_popular_phrases(spark, small, share).collect()}
    assert got and {p for p, n in true.items() if n >= share * total} <= got.keys()
    for phrase, estimate in got.items():
        assert true[phrase] >= share * total / 2
        assert abs(estimate - true[phrase]) <= 0.001 * total
