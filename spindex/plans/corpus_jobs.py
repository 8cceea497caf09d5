"""Corpus jobs: scans, slices, text-analysis steps and whole-corpus term statistics.

Each job takes the SparkSession and the folder holding the input tables and
returns a DataFrame; jobs that must persist something write it to the store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.functions.text import (
    WHITESPACE_CHARS,
    clean,
    drop_stop_words,
    stem_word,
    stem_words,
    stop_words,
    strip_digits as strip_digits_expr,
    strip_punctuation as strip_punctuation_expr,
    tokenize,
)
from spindex.operators.corpus import corpus_head as head_rows
from spindex.operators.corpus import corpus_scan as scan_rows
from spindex.operators.corpus import latest_per_article as latest_with_counts
from spindex.operators.corpus import latest_rows, validate_size
from spindex.operators.postings import distinct_postings as postings_from_lists
from spindex.operators.postings import posting_lists as lists_of
from spindex.operators.postings import term_lists
from spindex.plans.indexing import DEFAULT_SIZE, ensure_indexes, full_index
from spindex.sources.store import index_name, new_folder
from spindex.sources.tables import read_table

log = logging.getLogger(__name__)


def articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles")


def revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct revision_id (exact copies collapsed)."""
    return (
        articles(spark, base_dir)
        .select("revision_id", "article_id", "text")
        .groupBy("revision_id")
        .agg(F.first("article_id").alias("article_id"), F.first("text").alias("text"))
    )


def latest_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(article_id, revision_id, load_seq, text) of every article's latest delivery."""
    return latest_rows(articles(spark, base_dir))


# -- scans and slices -----------------------------------------------------------

def corpus_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_rows(articles(spark, base_dir))


def corpus_head(spark: SparkSession, base_dir: str, n: int | None = DEFAULT_SIZE) -> DataFrame:
    validate_size(n)
    return head_rows(corpus_scan(spark, base_dir), n)


def latest_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_with_counts(articles(spark, base_dir))


def export_corpus_json(spark: SparkSession, base_dir: str, n: int = 1000,
                       out_dir: str | None = None) -> DataFrame:
    """Raw text of the articles among the first n rows as JSON Lines; returns the rows."""
    rows = corpus_head(spark, base_dir, n)
    dump = latest_rows(rows, ("revision_id", "load_seq", "text")).select("article_id", "text")
    out_dir = out_dir or new_folder(spark, base_dir, "corpus_json")
    dump.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)
    return spark.read.schema("article_id long, text string").json(out_dir)


def validate_articles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag rows that cannot contribute terms; quarantine them; one row per revision."""
    blank = F.rtrim(F.col("text"), F.lit(WHITESPACE_CHARS)) == F.lit("")
    reason = F.when(F.col("text").isNull(), "null_text").when(blank, "blank_text")
    checked = (
        articles(spark, base_dir)
        .groupBy("revision_id")
        .agg(
            F.first("article_id").alias("article_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.first("text").alias("text"),
        )
        .select("revision_id", "article_id", "n_copies", reason.alias("reason"))
        .select("revision_id", "article_id", "n_copies", F.col("reason").isNull().alias("valid"), "reason")
    )
    out_dir = out_dir or new_folder(spark, base_dir, "quarantine_articles")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(out_dir)
    counts = checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_revisions"))
    for row in counts.collect():  # one per reason
        log.info("%d revisions: %s", row["n_revisions"], row["reason"] or "valid")
    return checked


def article_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = articles(spark, base_dir)
    return rows.groupBy("article_id").agg(
        F.count_distinct("revision_id").alias("n_revisions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by("revision_id", "load_seq").alias("current_revision_id"),
    )


def duplicate_article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles whose latest text equals another article's; grouped by a text hash.

    Grouping by (hash, text) keeps equal texts together without shipping a group's
    members anywhere: sizes and smallest ids are aggregates joined back per text.
    """
    texts = latest_texts(spark, base_dir).where(
        F.col("text").isNotNull() & (F.rtrim(F.col("text"), F.lit(WHITESPACE_CHARS)) != F.lit(""))
    ).select("article_id", F.xxhash64("text").alias("h"), "text")
    groups = (
        texts.groupBy("h", "text")
        .agg(F.min("article_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return texts.join(groups, ["h", "text"]).select("article_id", "group_id", "group_size")


# -- text steps -----------------------------------------------------------------

def strip_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    return revisions(spark, base_dir).select("revision_id", strip_punctuation_expr(F.col("text")).alias("cleaned"))


def strip_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    return revisions(spark, base_dir).select("revision_id", strip_digits_expr(F.col("text")).alias("cleaned"))


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return revisions(spark, base_dir).select("revision_id", tokenize(F.col("text")).alias("words"))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = stop_words(spark)
    return revisions(spark, base_dir).select(
        "revision_id", drop_stop_words(tokenize(F.col("text")), stops).alias("words")
    )


def analyze_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return term_lists(latest_texts(spark, base_dir), stop_words(spark))


def explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyze_articles(spark, base_dir).select("article_id", F.explode("terms").alias("term"))


def corpus_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-stop words of the latest texts."""
    stops = stop_words(spark)
    words = latest_texts(spark, base_dir).select(F.explode(tokenize(F.col("text"))).alias("word"))
    return words.where(~F.col("word").isin(stops)).distinct()


def stem_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, term) over the distinct corpus words: each word is stemmed once."""
    return corpus_words(spark, base_dir).select("word", stem_word(F.col("word")).alias("term"))


def stem_vocabulary_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the stemmer with an outside list of words and the stems claimed for them.

    ``agrees`` is null where the word or the claimed stem is null.
    """
    stop_words(spark)  # makes the stemmer available to the executors
    pairs = read_table(spark, base_dir, "stem_pairs").dropDuplicates(["pair_id"])
    word = F.lower(F.trim(clean(F.col("word")), F.lit(WHITESPACE_CHARS)))
    return pairs.select("pair_id", "word", "stem", stem_word(word).alias("term")).withColumn(
        "agrees", F.col("stem") == F.col("term"))


def stem_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = stem_vocabulary(spark, base_dir)
    return (
        vocab.groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_words"), F.array_sort(F.collect_list("word")).alias("words"))
        .where(F.col("n_words") >= 2)
    )


def article_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = stop_words(spark)
    words = tokenize(F.col("text"))
    staged = latest_texts(spark, base_dir).select(
        "article_id", words.alias("words"), drop_stop_words(words, stops).alias("kept")
    )
    terms = stem_words(F.col("kept"))
    return staged.select(
        "article_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("kept").cast("long").alias("n_terms"),
        F.size(F.array_distinct(terms)).cast("long").alias("n_distinct_terms"),
    )


# -- index views ----------------------------------------------------------------

def default_index(spark: SparkSession, base_dir: str, size: int = DEFAULT_SIZE) -> DataFrame:
    return ensure_indexes(spark, base_dir, [size]).read(index_name(size))


def posting_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return lists_of(default_index(spark, base_dir))


def distinct_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return postings_from_lists(posting_lists(spark, base_dir))


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_index(spark, base_dir).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )


def top_terms(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k terms with the largest df. ``orderBy().limit()`` plans a top-k that
    keeps only k rows per task, so no task sees more than k candidates."""
    top = term_document_frequency(spark, base_dir).orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("df").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).alias("rank"), "term", "df")


def empty_term_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_index(spark, base_dir).where(F.col("term") == "").select("article_id", F.col("tf").alias("n_empty"))


def index_slice_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per size of the series: articles in the slice, terms, postings, occurrences."""
    from spindex.operators.corpus import load_order_cutoffs
    from spindex.plans.indexing import corpus_rows, requested_sizes

    sizes, _ = requested_sizes(spark, base_dir)
    store = ensure_indexes(spark, base_dir, sizes)
    idx = store.read_sizes(sizes)
    stats = idx.groupBy("size").agg(
        F.count_distinct("term").alias("n_terms"),
        F.count(F.lit(1)).alias("n_postings"),
        F.sum("tf").alias("total_tf"),
    )
    rows = corpus_rows(spark, base_dir)
    cutoffs = load_order_cutoffs(rows, sizes)
    bounds = spark.createDataFrame([(s, c.value) for s, c in cutoffs.items()], "size long, cutoff long")
    n_articles = (
        rows.select("article_id", "load_seq")
        .join(F.broadcast(bounds), F.col("cutoff").isNull() | (F.col("load_seq") <= F.col("cutoff")))
        .groupBy("size")
        .agg(F.count_distinct("article_id").alias("n_articles"))
    )
    return (
        n_articles.join(stats, "size", "left")
        .select(
            "size",
            "n_articles",
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
            F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
            F.coalesce("total_tf", F.lit(0)).cast("long").alias("total_tf"),
        )
    )


def approx_distinct_terms_by_size(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct terms of every series index."""
    from spindex.plans.indexing import requested_sizes

    sizes, _ = requested_sizes(spark, base_dir)
    idx = ensure_indexes(spark, base_dir, sizes).read_sizes(sizes)
    return idx.groupBy("size").agg(F.approx_count_distinct("term", rsd).alias("n_terms_estimate"))


# -- reference SQL (DuckDB) ------------------------------------------------------
# Plain-SQL statements of what some of the jobs above return, over the input
# tables registered as views under their names. Tests compare the jobs with them.

CORPUS_SCAN_SQL = """
SELECT revision_id, article_id, load_seq, text FROM articles
"""

CORPUS_HEAD_SQL = """
SELECT revision_id, article_id, load_seq, text FROM articles ORDER BY load_seq LIMIT 1100
"""

LATEST_PER_ARTICLE_SQL = """
WITH last AS (
  SELECT article_id, max(load_seq) AS load_seq, count(DISTINCT load_seq) AS n_deliveries
  FROM articles GROUP BY article_id
)
SELECT DISTINCT a.article_id, a.revision_id, a.load_seq, a.text, last.n_deliveries
FROM articles a JOIN last ON a.article_id = last.article_id AND a.load_seq = last.load_seq
"""

ARTICLE_REVISION_HISTORY_SQL = """
WITH h AS (
  SELECT article_id, count(DISTINCT revision_id) AS n_revisions, min(fetched_at) AS first_fetched,
         max(fetched_at) AS last_fetched, max(load_seq) AS last_seq
  FROM articles GROUP BY article_id
)
SELECT DISTINCT h.article_id, h.n_revisions, h.first_fetched, h.last_fetched, a.revision_id AS current_revision_id
FROM h JOIN articles a ON a.article_id = h.article_id AND a.load_seq = h.last_seq
"""

# Blank means empty after removing trailing space, tab, newline, vertical tab,
# form feed and carriage return.
DUPLICATE_ARTICLE_TEXTS_SQL = """
WITH last AS (SELECT article_id, max(load_seq) AS load_seq FROM articles GROUP BY article_id),
latest AS (
  SELECT DISTINCT a.article_id, a.text
  FROM articles a JOIN last ON a.article_id = last.article_id AND a.load_seq = last.load_seq
),
texts AS (
  SELECT article_id, text FROM latest
  WHERE text IS NOT NULL AND rtrim(text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
groups AS (
  SELECT text, min(article_id) AS group_id, count(*) AS group_size FROM texts GROUP BY text HAVING count(*) > 1
)
SELECT t.article_id, g.group_id, g.group_size FROM texts t JOIN groups g ON t.text = g.text
"""

STRIP_PUNCTUATION_SQL = """
SELECT DISTINCT revision_id, regexp_replace(text, '[[:punct:]]', '', 'g') AS cleaned FROM articles
"""

STRIP_DIGITS_SQL = """
SELECT DISTINCT revision_id, regexp_replace(text, '\\p{Nd}', '', 'g') AS cleaned FROM articles
"""
