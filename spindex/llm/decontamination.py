"""Benchmark passages in training documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (shorter items
are one window). The words of a window are ordered by how rare they are in the corpus.
A document that holds a window holds all its words, so the prefix that has to be joined
is the rarest word alone. Its place in the document gives the only place where the window
can start; it must lie within the document. What remains is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.inputs import read
from spindex.sources.scratch import materialize

WINDOW = 13
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; no other letter changes."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), 0)


def item_windows(items: DataFrame) -> DataFrame:
    """(window_id, words, item_ids): each distinct window of the benchmark items."""
    words = items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return materialize(windows.select(F.monotonically_increasing_id().alias("window_id"), "words", "item_ids"))


def split_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, spaced, n_words): the words of each text with single spaces between them.

    Stored, since finding words costs more than cutting at spaces; a string takes less
    memory and shuffles smaller than a list of words.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    return materialize(words.select("doc_id", F.array_join("words", " ").alias("spaced"), F.size("words").alias("n_words")))


def rarest_words(windows: DataFrame, split: DataFrame) -> DataFrame:
    """(word, window_id, offset, length): the rarest word of each window that can occur at all."""
    placed = windows.select("window_id", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    # Counting comes before any join, so each task sends a frequent word on once.
    counts = split.where("n_words > 0").select(F.explode(F.split("spaced", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    found = placed.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.min(F.struct("n", "word", "offset", "length")).alias("r")
    return materialize(found.groupBy("window_id").agg(rarest).where("r.n > 0").select("window_id", "r.word", "r.offset", "r.length"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document lies inside windows of benchmark items.

    docs needs doc_id and text, items need item_id and text; other columns are ignored.
    Returns one row per document row: n_words, n_hit (words inside any window found),
    n_items, item_ids (as sorted strings) and contaminated (a twentieth of the words or
    more are hit). A null or empty text has no words and is never contaminated; items
    without an id or words match nothing; an empty item table contaminates nothing. Rows
    that repeat a doc_id must repeat its text.
    """
    split = split_texts(docs)
    distinct = split.where("doc_id is not null")
    windows = item_windows(items)
    start = F.col("at") - F.col("offset")
    found = materialize(
        distinct.where("n_words > 0").select("doc_id", "n_words", F.posexplode(F.split("spaced", " ")).alias("at", "word"))
        .join(rarest_words(windows, distinct), "word")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("doc_id", "window_id", start.alias("start"))
    )
    candidates = (
        found.join(windows, "window_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "words", "item_ids")).alias("candidates"))
    )
    # Going over a list of one cuts each text once, not anew for each candidate.
    same = F.transform(
        F.array(F.split("spaced", " ")),
        lambda words: F.filter("candidates", lambda c: F.slice(words, c["start"] + 1, F.size(c["words"])) == c["words"]),
    )[0]
    matched = materialize(
        distinct.select("doc_id", "spaced").join(candidates, "doc_id").select("doc_id", same.alias("matches"))
    )
    spans = F.array_sort(
        F.transform("matches", lambda m: F.struct(m["start"], (m["start"] + F.size(m["words"])).alias("end")))
    )
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(
        spans,
        nothing,
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
        lambda done: done["hit"],
    )
    ids = F.array_sort(
        F.transform(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"]))), lambda i: i.cast("string"))
    )
    hits = matched.select("doc_id", covered.alias("n_hit"), ids.alias("item_ids")).dropDuplicates(["doc_id"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        split.select("doc_id", F.col("n_words").cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, the items as a checksum."""
    report = contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    joined = F.array_join("item_ids", ",")
    return report.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(joined, 256).alias("items_sha256"), "contaminated"
    )
