"""Held-out accuracy of the text classifiers, and odd texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindex.llm import language, quality, toxicity

SYLLABLES = {"en": "the ing tion er on an re".split(), "de": "ung keit sch ein ver ge".split(), "fr": "eau oux ment ée le qu".split()}


def text(pick, lang, words, marks=(), every=8):
    made = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words)]
    for i in range(0, words if marks else 0, every):
        made[i] = pick.choice(marks)
    return " ".join(made)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts; made-up insults mark the toxic ones, signs and capitals the poor ones."""
    pick, rows = random.Random(6), []
    for i in range(900):
        lang, kind = ("en", "de", "fr")[i % 3], i % 5
        marks = {1: ("blockhead", "nitwit", "dunderpate")}.get(kind, ())
        body = text(pick, lang, pick.randint(30, 300), marks)
        rows.append((i, body.upper().replace(" ", "!! ") if kind == 2 else body, lang, int(kind == 1), int(kind != 2)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")


def halves(labelled, label):
    classes = labelled.where("doc_id % 2 = 0").select("doc_id", F.col(label).alias("label"))
    return labelled.select("doc_id", "text"), classes, labelled.where("doc_id % 2 = 1")


def test_toxicity_of_held_out_texts(labelled, odd_docs, no_docs):
    docs, classes, held_out = halves(labelled, "toxic")
    model = toxicity.learn_toxicity(docs, classes)
    rows = toxicity.score_toxicity(held_out, model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) >= 0.95 * len(rows)
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.toxicity <= 1 for r in odd)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    unlearned = toxicity.learn_toxicity(docs, classes.limit(0))
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(odd_docs, unlearned).collect())


def test_insults_quoted_in_ordinary_texts_stay_toxic(spark, labelled):
    docs, classes, held_out = halves(labelled, "toxic")
    pick = random.Random(8)  # invented ordinary texts, each with one of the made-up insults
    quotes = [(10_000 + i, text(pick, "en", 60, [w], 60)) for i, w in enumerate(("blockhead", "nitwit", "dunderpate") * 2)]
    docs = docs.union(spark.createDataFrame(quotes, docs.schema))
    classes = classes.union(spark.createDataFrame([(i, 0) for i, _ in quotes], classes.schema))
    model = toxicity.learn_toxicity(docs, classes)
    assert all(w in model.toxic for w in (b"blockhead", b"nitwit", b"dunderpate"))
    rows = toxicity.score_toxicity(held_out, model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) >= 0.95 * len(rows)


def test_quality_of_held_out_texts(labelled, odd_docs, no_docs):
    docs, classes, held_out = halves(labelled, "good")
    model = quality.learn_quality(docs, classes)
    rows = quality.score_quality(held_out, model).collect()
    assert sum((r.quality >= 0.5) == r.good for r in rows) >= 0.97 * len(rows)
    odd = quality.score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.quality <= 1 for r in odd)
    assert quality.score_quality(no_docs, model).count() == 0
    assert quality.score_quality(odd_docs, quality.learn_quality(docs, classes.limit(0))).count() == len(odd)


def test_a_class_of_long_texts_only_is_learned(labelled):
    for label, learn, score in (
        ("toxic", toxicity.learn_toxicity, toxicity.score_toxicity), ("good", quality.learn_quality, quality.score_quality)
    ):
        longer = F.when(F.col(label) == 1, F.expr("repeat(text || ' ', int(25000 / length(text)) + 1)")).otherwise(F.col("text"))
        docs, classes, held_out = halves(labelled.withColumn("text", longer), label)
        scored = score(held_out, learn(docs, classes))
        column = next(c for c in scored.columns if c not in held_out.columns)
        means = dict(scored.groupBy(label).agg(F.avg(column)).collect())
        assert means[1] > means[0] + 0.5, label


def test_language_of_held_out_texts(labelled, odd_docs, no_docs):
    docs, classes, held_out = halves(labelled, "lang")
    learned = language.learn_languages(docs, classes)
    assert set(learned) == {"en", "de", "fr"}
    rows = language.predict_languages(held_out, learned).collect()
    assert sum(r.language.lang == r.lang for r in rows) >= 0.99 * len(rows)
    odd = {r.doc_id: r.language for r in language.predict_languages(odd_docs, learned).collect()}
    assert [odd[i].lang for i in (0, 1, 2, 4)] == ["und"] * 4 and odd[3].lang != "und"
    assert all(0 <= v.score <= 1 for v in odd.values())
    assert language.predict_languages(no_docs, learned).count() == 0
    none = language.predict_languages(odd_docs, language.learn_languages(docs, classes.limit(0)))
    assert {r.language.lang for r in none.collect()} == {"und"}


def test_languages_of_long_texts_only_are_learned(spark, labelled):
    docs, classes, held_out = halves(labelled, "lang")
    pick = random.Random(9)
    numbers = " 12.5" * 3000  # invented books that open with tables
    books = [(i, numbers + text(pick, "de", 3000)) for i in range(20_000, 20_003)]
    docs = docs.union(spark.createDataFrame(books, docs.schema))
    classes = classes.where("label != 'de'").union(spark.createDataFrame([(i, "de") for i, _ in books], classes.schema))
    learned = language.learn_languages(docs, classes)
    assert set(learned) == {"en", "de", "fr"}
    rows = language.predict_languages(held_out, learned).collect()
    assert sum(r.language.lang == r.lang for r in rows) >= 0.99 * len(rows)


def test_languages_are_learned_from_behind_common_openings(spark):
    pick = random.Random(10)  # invented texts; those in two languages open with an English notice
    notice = text(pick, "en", 40)
    rows = [(i, ("" if i % 3 == 0 else notice + " ") + text(pick, ("en", "de", "fr")[i % 3], 200)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = docs.select("doc_id", F.expr("element_at(array('en', 'de', 'fr'), int(doc_id % 3) + 1)").alias("label"))
    learned = language.learn_languages(docs, classes)
    bodies = [(i, text(pick, ("en", "de", "fr")[i % 3], 60)) for i in range(90)]
    found = language.predict_languages(spark.createDataFrame(bodies, docs.schema), learned).collect()
    assert all(r.language.lang == ("en", "de", "fr")[r.doc_id % 3] for r in found)


def test_automaton_finds_exactly_the_substrings():
    pick = random.Random(7)
    labelled = bytes(pick.choices(b"abc", k=200))
    moves = language.suffix_automaton(labelled)
    for _ in range(2000):
        probe, state = bytes(pick.choices(b"abc", k=pick.randint(1, 8))), 0
        for symbol in probe:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (probe in labelled)


def test_letters_of_rare_scripts_are_letters():
    texts = pa.array(["ⵜⴰⵎⴰ — ⵣⵖ", "ⲁⲃ", "…“—” ⸺ → 12", "a–b"])
    data, at = language.letters(texts)
    found = [data[a:b].tobytes().decode() for a, b in zip(at, at[1:])]
    assert [f.split() for f in found] == [["ⵜⴰⵎⴰ", "ⵣⵖ"], ["ⲁⲃ"], [], ["a", "b"]]
