"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from spindex.llm import spelling
from spindex.llm.spelling import spelling_variants, text_words


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words, letters=6, least=5, times=5):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= letters and c >= least}
    out = {}
    for w in n:
        around = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        form = around[0] if around and n[around[0]] >= times * n[w] else None
        out[w] = [n[w], len(around), form, n.get(form)]
    for w, row in out.items():
        root = w
        while out[root][2]:
            root = out[root][2]
        row.append(root)
    return {w: tuple(row) for w, row in out.items()}


def made_words(pick):
    words = []
    for _ in range(60):
        base = "".join(pick.choices("abcdé", k=pick.randint(5, 9)))
        count = 400
        while count >= 1:
            words += [base] * count
            at = pick.randrange(len(base))
            base = base[:at] + pick.choice(["", "x", base[at] * 2]) + base[at + 1 :]
            count = count // pick.choice([2, 5, 6])
    words += ["z" * 5000] * 6 + ["z" * 4999] * 30 + ["ÀÉÎõüÿ"] * 5 + ["short"] * 50 + [None] * 9
    return words


def test_variants_equal_brute_force(spark, monkeypatch):
    words = made_words(random.Random(3))
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    true = expected(words)
    assert sum(row[2] is not None for row in true.values()) > 50 and any(row[4] != row[2] and row[2] for row in true.values())
    for block in (spelling.BLOCK, 7):  # the second one cuts keys into many blocks
        monkeypatch.setattr(spelling, "BLOCK", block)
        rows = spelling_variants(table).collect()
        assert len(rows) == len(true)
        assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == true


def test_words_of_texts(odd_docs, no_docs):
    got = Counter((r.doc_id, r.word) for r in text_words(odd_docs).collect())
    upper = {c: c + 32 for c in range(65, 91)}
    true = Counter(
        (r.doc_id, w.translate(upper)) for r in odd_docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]{6,}", r.text or "")
    )
    assert got == true
    assert text_words(no_docs).count() == 0
    assert spelling_variants(text_words(no_docs)).count() == 0
    lone = odd_docs.select(F.lit("lonely").alias("word"), "doc_id")
    assert [tuple(r) for r in spelling_variants(lone).select("word", "n", "n_near", "form", "root").collect()] == [
        ("lonely", odd_docs.count(), 0, None, "lonely")
    ]
