"""Plain-Python versions of the library's semantics, written for clarity rather than
speed, used by the tests as an independent check of the Spark jobs on small tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spindex.functions.stemmer import stem

PUNCT = re.escape('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')
CLEAN = re.compile(f"[{PUNCT}]|\\d")
SPLIT = re.compile("[ \t\n\x0b\f\r]")


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def tokenize(text):
    if text is None:
        return []
    s = CLEAN.sub("", text).lower()
    if s == "":
        return [""]
    parts = SPLIT.split(s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def analyze(text, stops):
    return [stem(w) for w in tokenize(text) if w not in stops]


def latest(rows):
    best = {}
    for r in rows:
        a = r["article_id"]
        if a not in best or r["load_seq"] > best[a]["load_seq"]:
            best[a] = r
    return best


def head(rows, n):
    ordered = sorted(rows, key=lambda r: r["load_seq"])
    return ordered if n is None else ordered[:n]


def index(rows, stops, n=None):
    """{(term, article_id): tf} of the first n rows."""
    out = {}
    for a, r in latest(head(rows, n)).items():
        for term, tf in Counter(analyze(r["text"], stops)).items():
            out[(term, a)] = tf
    return out


def postings_by_term(idx):
    by_term = defaultdict(set)
    for term, a in idx:
        by_term[term].add(a)
    return by_term


def search(terms, by_term, require_all=False):
    terms = set(terms)
    known = [t for t in terms if t in by_term]
    if not terms or not known or (require_all and len(known) < len(terms)):
        return set()
    result = set(by_term[known[0]])
    for t in known[1:]:
        result &= by_term[t]
    return result


def search_batch(requests, articles, sizes, stops, drop_empty=False, require_all=False, default=1100):
    valid = sorted({s for s in sizes if s is not None and s >= 1})
    indexes = {s: postings_by_term(index(articles, stops, s)) for s in set(valid) | {default}}
    seen, out = set(), set()
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        size = default if r["index_size"] is None else r["index_size"]
        if r["index_size"] is not None and r["index_size"] not in valid:
            continue
        terms = set(analyze(r["phrase"], stops))
        if drop_empty:
            terms.discard("")
        for a in search(terms, indexes[size], require_all):
            out.add((r["request_id"], a))
    return out


def apply_edits(articles, edits):
    state = {a: r["text"] for a, r in latest(articles).items()}
    distinct = {e["edit_id"]: e for e in edits}.values()
    for e in sorted(distinct, key=lambda e: (e["edited_at"], e["edit_id"])):
        op = e["op"].strip().lower()
        if op == "upsert":
            state[e["article_id"]] = e["text"]
        elif op == "delete":
            state.pop(e["article_id"], None)
    return state


def corpus_as_of(articles, edits, t):
    base = [r for r in articles if r["fetched_at"] <= t]
    return apply_edits(base, [e for e in edits if e["edited_at"] <= t])
