"""From texts to postings: the inverted index as flat (term, article_id, tf) rows.

Posting rows are grouped by (term, article_id), never by term alone, so a term held
by most articles never becomes one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import analyze, stem_word, tokenize
from spindex.operators.corpus import Cutoff, latest_rows, one_row_each


def term_lists(texts: DataFrame, stops: list[str], key: str = "article_id") -> DataFrame:
    """(key, terms): the ordered term list of every text."""
    return texts.select(key, analyze(F.col("text"), stops).alias("terms"))


def occurrences(texts: DataFrame, stops: list[str], key: str = "article_id") -> DataFrame:
    """(key, term): one row per term occurrence, stop words removed, stems applied."""
    words = texts.select(key, F.explode(tokenize(F.col("text"))).alias("word"))
    return words.where(~F.col("word").isin(stops)).select(key, stem_word(F.col("word")).alias("term"))


def postings(texts: DataFrame, stops: list[str], key: str = "article_id") -> DataFrame:
    """(term, key, tf) for texts (key, text), one text for each key.

    Terms are counted within their text: in the sorted term list, a term occurs as often
    as there are places until the next one starts. So no task holds more than one batch
    of texts at a time, however many it reads.
    """
    runs = texts.select(key, F.sort_array(analyze(F.col("text"), stops)).alias("terms")).select(
        key, "terms",
        F.expr("filter(sequence(0, size(terms)), i -> i = 0 or i = size(terms) or terms[i] != terms[i - 1])").alias("starts"),
    ).where(F.size("terms") > 0)
    # The last start is the end of the list.
    counted = F.expr("transform(slice(starts, 1, size(starts) - 1), (at, i) -> struct(terms[at] as term, starts[i + 1] - at as tf))")
    return runs.select(key, F.explode(counted).alias("run")).select("run.term", key, F.col("run.tf").cast("long").alias("tf"))


def slice_postings(rows: DataFrame, stops: list[str]) -> DataFrame:
    """Index of a corpus slice: latest text per article, analyzed into postings."""
    return postings(latest_rows(rows, ("revision_id", "load_seq", "text")), stops)


def slice_revisions(rows: DataFrame, cutoffs: dict[int, Cutoff]) -> DataFrame:
    """(size, article_id, revision_id): the latest revision of each article in every slice.

    The size list is tiny (one row per requested size), so it is broadcast.
    """
    bounds = rows.sparkSession.createDataFrame(
        [(int(s), c.value) for s, c in cutoffs.items()], "size long, cutoff long"
    )
    pairs = rows.select("article_id", "revision_id", "load_seq").join(
        F.broadcast(bounds),
        F.col("cutoff").isNull() | (F.col("load_seq") <= F.col("cutoff")),
    )
    return pairs.groupBy("size", "article_id").agg(F.max_by("revision_id", "load_seq").alias("revision_id"))


def revision_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(revision_id, text) of the revisions in ``wanted``, one row each."""
    seen = rows.select("revision_id", "text").join(wanted.select("revision_id").distinct(), "revision_id", "left_semi")
    return one_row_each(seen, ["revision_id"])


def series_postings(rows: DataFrame, cutoffs: dict[int, Cutoff], stops: list[str]) -> DataFrame:
    """(size, term, article_id, tf) for several nested load-order slices at once.

    Each distinct revision text is analyzed once, whatever the number of sizes:
    the slices only decide which revision is an article's latest, and those
    (size, article_id, revision_id) choices are joined to per-revision postings.
    """
    finite = [c.value for c in cutoffs.values() if c.value is not None]
    scoped = rows
    if finite and len(finite) == len(cutoffs):
        scoped = rows.where(F.col("load_seq") <= F.lit(max(finite)))
    winners = slice_revisions(scoped, cutoffs)
    per_revision = postings(revision_texts(scoped, winners), stops, key="revision_id")
    return winners.join(per_revision, "revision_id").select("size", "term", "article_id", "tf")


def posting_lists(index: DataFrame) -> DataFrame:
    """(term, article_ids): each id repeated tf times, sorted. For export only: the
    array of a common term grows with the corpus, so searches use flat postings."""
    return index.groupBy("term").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("article_id", F.col("tf").cast("int"))))).alias(
            "article_ids"
        )
    )


def distinct_postings(lists: DataFrame) -> DataFrame:
    """(term, article_id, tf) back from posting lists."""
    return (
        lists.select("term", F.explode("article_ids").alias("article_id"))
        .groupBy("term", "article_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
