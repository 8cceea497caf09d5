"""Boolean AND search as relational division over flat postings.

A query matches an article when the article holds every *known* query term, a
known term being one present in the searched index; unknown terms are ignored.

Requests are first reduced to their distinct (size, term set) keys, so the many
copies of a popular phrase are searched once and joined back at the end. The articles
of a term are kept as bits, in blocks of neighbouring ids, and those of a query's terms are
combined block by block. Matches stay in blocks, too, until a job needs a row for each.
The lookup first semi-joins the index with the distinct query terms, so only postings of
queried terms move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import analyze
from spindex.sources.scratch import materialize

DEFAULT_SIZE = 1100
REQUESTS_PER_PART = 10_000
BLOCKS_PER_TASK = 250_000  # that one task combines
WORDS = 8  # 64-bit numbers in a block of article ids
BITS = [f"bits{i}" for i in range(WORDS)]
BLOCKS_SCHEMA = "block long, " + ", ".join(f"{b} long" for b in BITS)


def query_term_set(phrase, stops: list[str], drop_empty: bool = False):
    """Sorted distinct terms of a phrase, analyzed like article texts."""
    terms = F.array_sort(F.array_distinct(analyze(phrase, stops)))
    if drop_empty:
        terms = F.array_remove(terms, "")
    return terms


def with_query_terms(rows: DataFrame, stops: list[str], drop_empty: bool = False,
                     phrase: str = "phrase") -> DataFrame:
    """rows plus a ``terms`` column (their phrase's query term set).

    A request log repeats popular phrases many times, so each distinct phrase is
    analyzed once: the (phrase, terms) table is materialized, which also keeps the
    stemming UDF from running again in later filters and joins, and is joined back
    on the phrase, null-safe. A phrase that is hot in the log makes one skewed join
    partition, which AQE's skew-join handling splits; a small table is broadcast.
    """
    distinct = rows.select(F.col(phrase).alias("_phrase")).distinct()
    mapping = materialize(distinct.select(
        "_phrase", query_term_set(F.col("_phrase"), stops, drop_empty).alias("terms")
    ))
    return rows.join(mapping, rows[phrase].eqNullSafe(mapping["_phrase"])).drop("_phrase")


def key_terms(keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key_cols..., term) from keys carrying a ``terms`` array."""
    return keys.select(*key_cols, F.explode("terms").alias("term"))


def lookup(qterms: DataFrame, index: DataFrame, on: list[str]) -> DataFrame:
    """Postings (on..., term, article_id, tf) of the terms that some query uses."""
    wanted = qterms.select(*on, "term").distinct()
    return index.join(wanted, on + ["term"], "left_semi")


def join_requests(asked: DataFrame, found: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of requests (request_id, on...) with what was found for their keys.

    The requests of a popular key are cut into parts of about REQUESTS_PER_PART, each with a
    copy of the key's rows in ``found``, so that its results come from many tasks.
    """
    popular = asked.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REQUESTS_PER_PART).select(
        *on, F.ceil(F.col("n") / REQUESTS_PER_PART).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    left = asked.join(popular, on, "left").withColumn("part", F.pmod(F.xxhash64("request_id"), parts)).drop("parts")
    right = found.join(popular, on, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return left.join(right, [*on, "part"]).drop("part")


def n_articles() -> Column:
    """How many articles the bits of a row stand for."""
    return sum((F.bit_count(b) for b in BITS[1:]), F.bit_count(BITS[0])).cast("long")


def first_article() -> Column:
    """The smallest article id of a row's bits; null if none is set."""
    def at(i: int, b: str) -> Column:
        # The zeros behind the lowest set bit. The sign bit alone has no predecessor.
        zeros = F.coalesce(F.expr(f"bit_count(try_subtract({b}, 1L) & ~{b})"), F.lit(63))
        return F.when(F.col(b) != 0, (F.col("block") * WORDS + i) * 64 + zeros)

    return F.coalesce(*[at(i, b) for i, b in enumerate(BITS)])


def block_of(article_id: str) -> Column:
    return F.floor(F.col(article_id) / (64 * WORDS))


def has_article(article_id: str) -> Column:
    """Whether the bit of an article of the row's block is set."""
    word = F.array(*BITS)[F.shiftright(article_id, 6).bitwiseAND(WORDS - 1).cast("int")]
    return F.call_function("shiftright", word, F.col(article_id).bitwiseAND(63).cast("int")).bitwiseAND(1) == 1


def blocks(found: DataFrame, key: list[str]) -> DataFrame:
    """(key..., block, bits...): the article ids of every key, one bit each.

    A row takes 64 * WORDS neighbouring ids, so there are never more rows than ids.
    """
    word = F.shiftright("article_id", 6).bitwiseAND(WORDS - 1)
    bit = F.expr("shiftleft(1L, cast(article_id & 63 as int))")
    return found.groupBy(*key, block_of("article_id").alias("block")).agg(
        *[F.bit_or(F.when(word == i, bit).otherwise(0)).alias(b) for i, b in enumerate(BITS)])


def articles(found: DataFrame) -> DataFrame:
    """found with a row for each article_id in place of its blocks."""
    kept = [c for c in found.columns if c not in ("block", *BITS)]
    words = found.select(*kept, "block", F.posexplode(F.array(*BITS)).alias("_word", "_bits")).where("_bits != 0")
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_at")).where("shiftright(_bits, _at) & 1 = 1")
    return places.select(*kept, ((F.col("block") * WORDS + F.col("_word")) * 64 + F.col("_at")).alias("article_id"))


def matching_blocks(qterms: DataFrame, index: DataFrame, key_cols: list[str], on: list[str],
                    require_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """``divide`` with its matches as blocks (key_cols..., block, bits...).

    Only blocks with an article that holds the key's rarest known term (smallest df, ties by
    term) are looked at, so a common term never multiplies the work by its posting list.
    In them, an article matches if its bit is set for all known terms.
    """
    # Stored, the terms' blocks are of known size, and small ones are sent to the keys.
    found = materialize(blocks(lookup(qterms, index, on), [*on, "term"]))
    df = found.groupBy(*on, "term").agg(F.sum(n_articles()).alias("df"), F.count(F.lit(1)).alias("n_blocks"))
    with_df = materialize(qterms.join(df, on + ["term"], "left"))
    known = with_df.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count("df").alias("n_known"),
        F.min(F.when(F.col("df").isNotNull(), F.struct("df", "term", "n_blocks"))).alias("rarest"),
        F.collect_list(F.when(F.col("df").isNotNull(), F.col("term"))).alias("terms"),
    )
    usable = known.where(F.col("n_known") > 0)
    if require_all:
        usable = usable.where(F.col("n_known") == F.col("n_terms"))
    usable = materialize(usable.select(*key_cols, "rarest.term", "rarest.n_blocks", "terms", "n_known"))
    single = usable.where("n_known = 1").join(found, on + ["term"]).select(*key_cols, "block", *BITS)
    several = usable.where("n_known > 1")
    # A few bytes of a key become many blocks, so tasks are cut by the number of blocks.
    n_blocks = several.agg(F.sum("n_blocks")).first()[0] or 0
    tasks = max(found.sparkSession.sparkContext.defaultParallelism, -(-n_blocks // BLOCKS_PER_TASK))
    several = (
        several.repartition(tasks, *key_cols).join(found.select(*on, "term", "block"), on + ["term"])
        .select(*key_cols, "n_known", "block", F.explode("terms").alias("term"))
        .join(found, on + ["term", "block"])
        .groupBy(*key_cols, "block", "n_known")
        .agg(F.count(F.lit(1)).alias("n_hit"), *[F.bit_and(b).alias(b) for b in BITS])
        .where((F.col("n_hit") == F.col("n_known")) & (n_articles() > 0))
        .select(*key_cols, "block", *BITS)
    )
    return known.select(*key_cols, "n_terms", "n_known"), single.unionByName(several)


def divide(qterms: DataFrame, index: DataFrame, key_cols: list[str], on: list[str],
           require_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Match keys against an index.

    qterms: (key_cols..., term), distinct; ``on`` ⊆ key_cols names the columns the
    index shares (e.g. size). index: (on..., term, article_id, tf).
    Returns (known, matches): known = (key_cols..., n_terms, n_known) for every
    key with terms; matches = (key_cols..., article_id).
    """
    known, matches = matching_blocks(qterms, index, key_cols, on, require_all)
    return known, articles(matches)
