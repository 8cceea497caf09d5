import pytest
from pyspark.sql import functions as F

from spindex.functions.text import analyze, normal_form, raw_words, stop_words, strip_digits, strip_punctuation, tokenize

CASES = [
    ("", [""]),
    (" ", []),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("a  b", ["a", "", "b"]),
    ("a\n\nb", ["a", "", "b"]),
    ("a b", ["a b"]),
    ("Well-known 1999 MP3", ["wellknown", "", "mp"]),
    ("x\t\u000b\fy\r", ["x", "", "", "y"]),
    (None, []),
]


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.w for r in df.select("i", tokenize(F.col("text")).alias("w")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_cleaning_keeps_non_ascii_marks(spark):
    # Arabic-Indic and full-width digits are decimal digits; dashes and curly quotes stay.
    df = spark.createDataFrame([("doesn't — ’x’ ٣٤ ７６ mp3!",)], "text string")
    row = df.select(strip_punctuation(F.col("text")).alias("p"), strip_digits(F.col("text")).alias("d")).first()
    assert row.p == "doesnt — ’x’ ٣٤ ７６ mp3"
    assert row.d == "doesn't — ’x’   mp!"


def test_analyze_drops_stop_words_and_stems(spark):
    stops = stop_words(spark)
    df = spark.createDataFrame([("Goal, goal, GOAL!",), ("It is the",), ("Common goals of public policy.",)], "text string")
    got = [r.t for r in df.select(analyze(F.col("text"), stops).alias("t")).collect()]
    assert got == [["goal", "goal", "goal"], [], ["common", "goal", "public", "polici"]]


def test_raw_words_and_normal_form(spark):
    df = spark.createDataFrame([("  The  Goal\n of X ",), ("   ",), (None,)], "text string")
    rows = df.select(raw_words(F.col("text")).alias("w"), normal_form(F.col("text")).alias("n")).collect()
    assert rows[0].w == ["The", "Goal", "of", "X"]
    assert rows[0].n == "the goal of x"
    assert rows[1].n is None and rows[2].n is None


def test_stop_word_list_is_sparks_default(spark):
    stops = stop_words(spark)
    assert len(stops) == 181 and "the" in stops and "doesn't" in stops
