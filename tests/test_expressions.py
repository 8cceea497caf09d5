"""Boolean search and proximity search against plain-Python versions."""

import itertools
import re

import brute
import pytest
from brute import data_dir

from spindex.functions.stemmer import stem
from spindex.operators.expressions import postfix
from spindex.plans import search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    return data_dir(request.param)


def tokens_of(phrase, stops):
    out = []
    for piece in re.findall("[()]|[^() \t\n\x0b\f\r]+", phrase or ""):
        word = brute.CLEAN.sub("", piece).lower()
        if piece in "()" or piece.lower() in ("and", "or", "not"):
            out.append(piece.lower())
        elif word and word not in stops:
            out.append("term " + stem(word))
    return out


def matching(tokens, by_term, everyone):
    """Recursive descent over sets of articles; ValueError if malformed."""
    rest = [*tokens, "end"]

    def atom():
        token = rest.pop(0)
        if token == "not":
            return everyone - atom()
        if token == "(":
            found = either()
            if rest.pop(0) != ")":
                raise ValueError
            return found
        if not token.startswith("term "):
            raise ValueError
        return by_term.get(token[5:], set())

    def all_of():
        found = atom()
        while rest[0] not in ("or", ")", "end"):
            if rest[0] == "and":
                rest.pop(0)
            found = found & atom()
        return found

    def either():
        found = all_of()
        while rest[0] == "or":
            rest.pop(0)
            found = found | all_of()
        return found

    found = either()
    if rest != ["end"]:
        raise ValueError
    return found


def test_all_short_expressions(stops):
    articles = {i: {t for k, t in enumerate("abc") if i >> k & 1} for i in range(8)}
    by_term = {t: {i for i, held in articles.items() if t in held} for t in "abc"}
    marks = {"and": "&", "or": "|", "not": "!"}
    from spindex.operators.expressions import holds

    for size in range(6):
        for tokens in itertools.product(["term a", "term b", "and", "or", "not", "(", ")"], repeat=size):
            rule = postfix([marks.get(t, t.removeprefix("term ")) for t in tokens])
            try:
                expected = matching(tokens, by_term, set(articles))
            except ValueError:
                assert rule is None, tokens
            else:
                assert {i for i, held in articles.items() if holds(rule, held)} == expected, tokens


def test_boolean_search(spark, small, stops):
    articles, log = brute.load(small, "articles"), brute.load(small, "search_requests")
    words = [w for r in articles[:40] for w in (r["text"] or "").split()[:3]]
    # Requests made up for the test, since few logged phrases use operators on purpose.
    shapes = ["{} OR {}", "not {}", "({} or {}) AND not {}", "{} (not ({} {}))", "{} or", "({}", "()", "the", "NOT unheardof",
              "{} or unheardof", "not not {}", "unheardof {}", "and {}", "(the) {}", "{}, and {}"]
    made = [
        {"request_id": -1 - i, "phrase": shape.format(*words[i % 90 :]), "index_size": size}
        for i, (shape, size) in enumerate(itertools.product(shapes, [None, 100, 600, 7]))
    ]
    rows = list({r["request_id"]: r for r in [*log, *made]}.values())
    sizes = {r["size"] for r in brute.load(small, "slice_sizes") if r["size"] and r["size"] > 0}
    indexes = {s: brute.postings_by_term(brute.index(articles, stops, s)) for s in sizes | {1100}}
    expected = set()
    for r in rows:
        if r["index_size"] is None or r["index_size"] in sizes:
            by_term = indexes[r["index_size"] or 1100]
            try:
                found = matching(tokens_of(r["phrase"], stops), by_term, set().union(*by_term.values()))
            except ValueError:
                continue
            expected |= {(r["request_id"], a) for a in found}
    table = spark.createDataFrame([(r["request_id"], r["phrase"], r["index_size"]) for r in rows],
                                  "request_id long, phrase string, index_size long")
    got = [tuple(r) for r in search_jobs.boolean_search(spark, small, table).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    of_log = {pair for pair in expected if pair[0] >= 0}
    assert {tuple(r) for r in search_jobs.boolean_search(spark, small).collect()} == of_log
