"""Decontamination, line and text duplicates and vector links against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from spindex.llm.components import components
from spindex.llm.decontamination import contamination
from spindex.llm.embeddings import link_vectors
from spindex.llm.line_dedup import remove_repeated_lines
from spindex.llm.near_duplicates import link_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def made_text(pick, n):
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


def test_contamination_equals_brute_force(spark, docs, odd_docs, base_dir):
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet").select("item_id", "text")
    some = [r.text for r in items.limit(3).collect()]
    extra = [(9001, some[0] + " " + some[0]), (9002, "x " + some[1][: len(some[1]) // 2]), (9003, "a a a a a")]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    items = items.union(spark.createDataFrame([(7001, "a a"), (7002, ""), (7003, None), (None, "a")], items.schema))
    windows = {}
    for item_id, text in items.collect():
        w = words(text)
        for k in range(max(1, len(w) - 12) if w and item_id is not None else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: r for r in contamination(table, items).collect()}
    for doc_id, text in table.collect():
        w, hit, ids = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    ids |= windows[tuple(w[k : k + size])]
                    hit.update(range(k, k + size))
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert sum(r.contaminated for r in found.values()) > 3


def test_contamination_of_odd_tables(odd_docs, no_docs):
    items = odd_docs.select(F.lit("i").alias("item_id"), F.lit(None).cast("string").alias("text"))
    assert contamination(no_docs, items).count() == 0
    rows = contamination(odd_docs, items.limit(0)).collect()
    assert len(rows) == odd_docs.count() and not any(r.contaminated for r in rows)


def test_repeated_passages_go_and_first_ones_stay(spark):
    pick = random.Random(1)
    passage = "\n".join(made_text(pick, 15) for _ in range(5))
    own = ["\n".join(made_text(pick, 12) for _ in range(6)) for _ in range(6)]
    rows = [(i, f"{text}\n{passage}\n{text[::-1]}" if i % 2 else text) for i, text in enumerate(own)]
    rows += [(20, None), (21, ""), (None, passage), (22, "one line only")]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    cut = {r.doc_id: r for r in out.where("doc_id is not null").collect()}
    middle = passage.split("\n")[2]
    assert cut[1].text == dict(rows)[1] and middle in cut[1].text
    for i, text in enumerate(own):
        assert text.split("\n")[0] in cut[i].text
        assert i < 2 or middle not in cut[i].text
    assert cut[20].text is None and cut[21].text == "" and cut[22].text == "one line only"


def test_lone_repeated_sentences_stay_and_long_passages_go(spark):
    pick = random.Random(5)
    sentence, passage = made_text(pick, 27), made_text(pick, 70)
    short = "\n".join(made_text(pick, 6) for _ in range(4))
    rows = []
    for i, shared in enumerate([sentence, passage, short] * 2):
        rows.append((i, f"{made_text(pick, 30)}\n{shared}\n{made_text(pick, 30)}"))
    out = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(4):  # first occurrences, and a sentence that repeats alone
        assert out[i].text == rows[i][1] and out[i].removed_windows == 0
    assert passage[150:250] not in out[4].text and out[4].removed_windows > 0
    assert short.split("\n")[1] not in out[5].text and out[5].removed_windows > 0


def test_short_lines_equal_plain_window_search(spark):
    pick = random.Random(8)
    menu = ["Home", "About us", "Contact", "Log in", "Help"]
    lines = [made_text(pick, pick.randint(1, 6)) for _ in range(60)]
    rows = [(k, [*menu, *pick.choices(lines, k=3)] if k < 4 else []) for k in range(60)]
    for _, own in rows[4:]:
        for _ in range(4):
            at = pick.randrange(56)
            own += lines[at : at + pick.randint(1, 5)]
    table = spark.createDataFrame([(k, "\n".join(own)) for k, own in rows], "doc_id long, text string").repartition(6)
    cut = {r.doc_id: r.text for r in remove_repeated_lines(table).collect()}
    seen = set()
    for k, own in rows:
        covered = set()
        for at in range(len(own) - 2):
            window = tuple(own[at : at + 3])
            if window in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(window)
        assert cut[k].rstrip("\n") == "\n".join(line for at, line in enumerate(own) if at not in covered), k
    assert cut[0].startswith("Home") and "About" not in cut[1]


def test_line_dedup_of_odd_tables(odd_docs, no_docs):
    assert remove_repeated_lines(no_docs).count() == 0
    out = remove_repeated_lines(odd_docs)
    assert out.count() == odd_docs.count() and set(odd_docs.columns) <= set(out.columns)
    texts = {r.doc_id: r.text for r in out.collect()}
    again = remove_repeated_lines(odd_docs.where("doc_id = 6").union(odd_docs.where("doc_id = 6")))
    assert [len(r.text) for r in again.collect()] == [len(texts[6])] * 2  # a repeated row is no repeat
    assert len(texts[6]) > 10_000 and len(texts[7]) < len(texts[6]) / 10  # 7 is a copy of 6


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(70, 70), (50, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 51)}, 70: 70}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_join_groups(spark, odd_docs, no_docs):
    pick, rows = random.Random(2), []
    for group in range(6):
        base = made_text(pick, 300).split()
        for copy in range(12):
            changed = list(base)
            for _ in range(copy % 4):  # each change touches five shingles
                changed[pick.randrange(300)] = "changed"
            rows.append((100 * group + copy, " ".join(changed).upper() if copy == 5 else " ".join(changed)))
    rows += [(1000 + i, made_text(pick, 200)) for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (None, "a")]
    out = {r.doc_id: r for r in link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(out) == len(rows) - 1
    for doc_id, row in out.items():
        assert row.group_id == (doc_id // 100 * 100 if doc_id < 600 else doc_id)
        assert row.kept == (row.group_id == doc_id)
    assert link_texts(no_docs).count() == 0
    odd = {r.doc_id: r.group_id for r in link_texts(odd_docs).collect()}
    assert odd[7] == 6 and odd[0] == 0 and odd[1] == 1 and odd[3] == 3 and len(odd) == 16


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(4)
    centres = random_.standard_normal((40, 24))
    vectors = np.concatenate([centres[random_.integers(0, 40, 1500)] + 0.12 * random_.standard_normal((1500, 24)), np.repeat(centres[:1], 1100, 0)])
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] * 24, 1), (5004, [], 1), (None, [1.0], 1)]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>, n_links int")
    out = {r.vec_id: r for r in link_vectors(table, 0.95).collect()}
    assert len(out) == len(rows) + 5
    assert all(out[i].n_links == 0 and out[i].component_id == i and out[i].kept for i in range(5000, 5005))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = unit @ unit.T
    true = (cosines >= 0.95).sum(1) - 1
    got = np.array([out[i].n_links for i in range(len(rows))])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert link_vectors(table.limit(0)).count() == 0


def test_vectors_of_different_length_link_across_batches(spark):
    random_ = np.random.default_rng(5)
    short = random_.standard_normal((40, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(short)] + [(100 + i, [*v.tolist(), 0.0, 0.0]) for i, v in enumerate(short)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        out = {r.vec_id: r.component_id for r in link_vectors(table, 0.99).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(out[100 + i] == out[i] for i in range(40))


def test_equal_vectors_count_as_often_as_they_occur(spark):
    near, far = [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(10, 5010)] + [(5, near), (6, near), (7, far), (8, [1.0, None]), (9, [1.0])]
    rows += [(1, None), (2, None), (3, [])]
    out = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(out) == len(rows)
    assert all((out[i].n_links, out[i].component_id) == (5002, 5) for i in [5, 6, 9, *range(10, 5010)])
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i in (1, 2, 3, 7, 8))
