"""Sessions, edits near searches, active clients, completions and paths against plain Python.

The log also comes in several files, shuffled and with late rows, over several runs.
"""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import data_dir

from spindex.operators.search import blocks
from spindex.plans import phrase_jobs
from spindex.streaming import usage_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd", "busy"])
def small(request, tmp_path_factory):
    if request.param != "busy":
        return data_dir(request.param)
    # Made up for the test: the same tables, but few clients and phrases in few days.
    source, folder = data_dir("sf0.001"), tmp_path_factory.mktemp("busy")
    for name in ("articles", "slice_sizes", "search_requests", "article_edits"):
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        start = min((r.get("issued_at") or r.get("edited_at") or r["fetched_at"] for r in rows), default=None) if "size" not in rows[0] else None
        phrases = [r["phrase"] for r in rows[:40]] if "phrase" in rows[0] else []
        for r in rows:
            for time in ("issued_at", "edited_at"):
                if time in r:
                    r[time] = start + (r[time] - start) / 40
            if phrases:
                r["client_id"] %= 7
                r["phrase"] = phrases[r["request_id"] ** 2 % 40]
        pq.write_table(pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def log(small):
    rows = {r["request_id"]: r for r in brute.load(small, "search_requests")}
    return [r | {"form": " ".join((r["phrase"] or "").lower().split()) or None} for r in rows.values()]


@pytest.fixture(scope="module")
def answers(small, stops):
    sizes = [r["size"] for r in brute.load(small, "slice_sizes")]
    return brute.search_batch(brute.load(small, "search_requests"), brute.load(small, "articles"), sizes, stops)


@pytest.fixture(scope="module")
def deliveries(small, tmp_path_factory):
    """A copy of the tables whose streams come in shuffled parts; call it to deliver the next parts."""
    folder = tmp_path_factory.mktemp("deliveries")
    parts = {}
    for name in ("articles", "slice_sizes", "search_requests", "article_edits"):
        table = pq.read_table(f"{small}/{name}.parquet")
        if name in ("articles", "slice_sizes"):
            pq.write_table(table, folder / f"{name}.parquet")
            continue
        rows = list(range(len(table)))
        random.Random(1).shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        parts[name] = [table.take(rows[k::4]) for k in range(4)]

    def deliver():
        for name, left in parts.items():
            for _ in range(2):
                if left:
                    pq.write_table(left.pop(), folder / f"{name}.parquet" / f"part-{len(left)}.parquet")
        return str(folder)

    return deliver


@pytest.fixture(scope="module")
def folders(spark, small, deliveries):
    """The tables as given, and as delivered in two runs of every stream."""
    half = deliveries()
    for job in (usage_jobs.hourly_request_counts, usage_jobs.search_sessions, usage_jobs.searches_near_edits, usage_jobs.active_clients):
        job(spark, half).count()
    return [small, deliveries()]


def test_hourly_counts(spark, folders, log):
    expected = defaultdict(lambda: [0, 0])
    for r in log:
        expected[r["issued_at"].replace(minute=0, second=0, microsecond=0)][r["received_at"] - r["issued_at"] > timedelta(hours=1)] += 1
    for folder in folders:
        rows = usage_jobs.hourly_request_counts(spark, folder).selectExpr("unix_micros(window_start) at", "n_on_time", "n_late").collect()
        assert {r.at: [r.n_on_time, r.n_late] for r in rows} == {micros(k): v for k, v in expected.items()}


def micros(at):
    return round(at.timestamp()) * 1_000_000 if not at.microsecond else int(at.timestamp()) * 1_000_000 + at.microsecond


def test_sessions(spark, small, folders, log, answers):
    found = {r for r, _ in answers}
    expected, by_client = {}, defaultdict(list)
    for r in log:
        by_client[r["client_id"]].append(r)
    for client, rows in by_client.items():
        rows.sort(key=lambda r: r["issued_at"])
        start = 0
        for i, r in enumerate(rows, 1):
            if i == len(rows) or rows[i]["issued_at"] - r["issued_at"] > timedelta(minutes=30):
                own = rows[start:i]
                expected[client, micros(own[0]["issued_at"])] = (
                    micros(r["issued_at"]), len(own), len({o["form"] for o in own} - {None}), sum(o["request_id"] in found for o in own))
                start = i
    assert "busy" not in small or max(n for _, n, _, _ in expected.values()) > 3
    for folder in folders:
        rows = usage_jobs.search_sessions(spark, folder).selectExpr(
            "client_id", "unix_micros(session_start) a", "unix_micros(session_end) z", "n_requests", "n_phrases", "n_with_results").collect()
        assert len(rows) == len(expected)
        assert {(r.client_id, r.a): (r.z, r.n_requests, r.n_phrases, r.n_with_results) for r in rows} == expected


def test_searches_near_edits(spark, small, folders, log, answers):
    issued = {r["request_id"]: r["issued_at"] for r in log}
    edits = {e["edit_id"]: e for e in brute.load(small, "article_edits")}
    by_article = defaultdict(list)
    for e in edits.values():
        by_article[e["article_id"]].append(e)
    expected = {(r, e["edit_id"], a) for r, a in answers for e in by_article[a] if abs(issued[r] - e["edited_at"]) <= timedelta(hours=1)}
    assert "busy" not in small or len(expected) > 5
    for folder in folders:
        rows = usage_jobs.searches_near_edits(spark, folder).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_active_clients(spark, folders, log):
    days = defaultdict(set)
    for r in log:
        days[r["issued_at"].date()].add(r["client_id"])

    def true(last, length):
        return len(set().union(*(days.get(last - timedelta(days=k), set()) for k in range(length))))

    for folder in folders:
        rows = usage_jobs.active_clients(spark, folder).collect()
        assert {r.day for r in rows} == set(days) and len(rows) == len(days)
        for r in rows:
            for length, got in ((1, r.clients_1d), (7, r.clients_7d), (28, r.clients_28d)):
                assert abs(got - true(r.day, length)) <= max(1, 0.05 * true(r.day, length))
        summaries = usage_jobs.client_summaries(spark, folder)
        assert summaries.count() == len(days)
        last = max(days)
        got = usage_jobs.distinct_clients(summaries, last - timedelta(days=99), last)
        assert abs(got - true(last, 100)) <= max(1, 0.05 * true(last, 100))


def test_completions(spark, small, log):
    counts = Counter(r["form"] for r in log if r["form"])
    expected = defaultdict(list)
    for phrase in sorted(counts, key=lambda p: (-counts[p], p)):
        for k in range(1, len(phrase)):
            if len(expected[phrase[:k]]) < 10:
                expected[phrase[:k]].append((phrase, counts[phrase]))
    rows = phrase_jobs.phrase_completions(spark, small).collect()
    got = {(r.prefix, r["rank"]): (r.phrase, r.n_requests) for r in rows}
    assert len(got) == len(rows)
    assert got == {(p, k): row for p, found in expected.items() for k, row in enumerate(found, 1)}


@pytest.mark.parametrize("least", [None, 3])
def test_paths(spark, small, log, least):
    days, clients = defaultdict(list), set()
    for r in log:
        if r["form"]:
            days[r["client_id"], r["issued_at"].date()].append((r["issued_at"], r["request_id"], r["form"]))
            clients.add(r["client_id"])
    followed = defaultdict(set)
    for (client, _), rows in days.items():
        forms = [form for _, _, form in sorted(rows)]
        for size in range(2, 5):
            for path in set(combinations(forms, size)):
                if len(set(path)) == size:
                    followed[path].add(client)
    needed = least or max(2, -(-len(clients) // 1000))
    expected = {path: len(c) for path, c in followed.items() if len(c) >= needed}
    assert "busy" not in small or any(len(path) > 2 for path in expected)
    rows = phrase_jobs.search_paths(spark, small, least).collect()
    assert {tuple(r.path): r.n_clients for r in rows if len(r.path) < 5} == expected
    assert len({tuple(r.path) for r in rows}) == len(rows)


def test_edits_meet_blocks_of_answers(spark):
    hour = 3_600_000_000
    answers = [(r, a, r * hour // 2) for r in range(12) for a in (-3, 5, 63, 64, 511, 512, 9000 + r)]
    edits = [(e, a, e * hour // 3) for e in range(18) for a in [(-3, 5, 6, 63, 511, 512, 9004)[e % 7]]]
    stored = blocks(spark.createDataFrame(answers, "request_id long, article_id long, at long"), ["request_id", "at"])
    changed = spark.createDataFrame(edits, "edit_id long, article_id long, at long")
    near = usage_jobs.near_in_time(
        stored.selectExpr("*", "timestamp_micros(at) issued_at"), changed.selectExpr("*", "timestamp_micros(at) edited_at"), 60)
    assert stored.count() < len(answers)
    assert sorted(map(tuple, near.collect())) == sorted(
        (r, e, a) for r, a, at in answers for e, b, then in edits if a == b and abs(at - then) <= hour)
