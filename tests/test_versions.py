"""Version history and surviving words against plain Python."""

import random
from collections import defaultdict

import brute
import pytest
from brute import data_dir

from spindex.operators.survival import kept_words, surviving_words


def plain_kept(older, newer):
    """Table of common lengths, then the first newer positions and their first older ones."""
    n, m = len(newer), len(older)
    length = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            same = newer[i] == older[j]
            length[i][j] = 1 + length[i + 1][j + 1] if same else max(length[i + 1][j], length[i][j + 1])
    found, j = [-1] * n, 0
    for i in range(n):
        for k in range(j, m):
            if newer[i] == older[k] and length[i + 1][k + 1] + 1 == length[i][j]:
                found[i], j = k, k + 1
                break
    return found


def plain_versions(base_dir):
    """{article_id: [(edit_id, text, is_deleted, valid_from)]} in order."""
    found = defaultdict(list)
    for article, row in brute.latest(brute.load(base_dir, "articles")).items():
        found[article].append((None, row["text"], False, None))
    edits = {e["edit_id"]: e for e in brute.load(base_dir, "article_edits")}
    for e in sorted(edits.values(), key=lambda e: (e["edited_at"], e["edit_id"])):
        gone = e["op"].strip().lower() == "delete"
        found[e["article_id"]].append((e["edit_id"], None if gone else e["text"], gone, e["edited_at"]))
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    return data_dir(request.param)


def test_kept_words_equal_the_plain_table():
    pick = random.Random(3)
    for _ in range(3000):
        older, newer = (pick.choices("abcde"[: pick.randint(1, 5)], k=pick.randint(0, 14)) for _ in range(2))
        assert kept_words(older, newer) == plain_kept(older, newer), (older, newer)


def test_many_versions_merge_over_several_levels(spark):
    rows = [(1, v, " ".join(f"w{k}" for k in range(v + 1))) for v in range(600)]  # one more word each time
    rows += [(2, 1, "a b"), (2, 2, None), (2, 3, "b"), (3, 0, "")]
    out = {(r.article_id, r.version): (r.n_added, r.n_surviving) for r in surviving_words(
        spark.createDataFrame(rows, "article_id long, version int, text string")).collect()}
    assert all(out[1, v] == (1, 1) for v in range(600))
    assert [out[2, v] for v in (1, 2, 3)] == [(2, 0), (0, 0), (1, 1)] and out[3, 0] == (0, 0)
