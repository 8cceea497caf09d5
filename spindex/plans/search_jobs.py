"""Search jobs over the stored indexes: batches of logged requests, single phrases,
prefix sweeps, index-size sweeps and the reports built on their answers.

All request jobs share ``RequestSearch``: requests are deduplicated by request_id,
assigned their target index (index_size, or the default index when null), and
reduced to distinct (size, term set) keys before touching the index.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.functions.text import normal_form, raw_words, stop_words
from spindex.operators.expressions import expression, match_expressions
from spindex.operators.search import (
    BITS, articles, divide, join_requests, key_terms, lookup, matching_blocks, n_articles, with_query_terms)
from spindex.plans.indexing import DEFAULT_SIZE, ensure_indexes, requested_sizes
from spindex.sources.scratch import materialize
from spindex.sources.merged import BucketTable
from spindex.sources.store import IndexStore, corpus_folder, new_folder
from spindex.sources.tables import read_table

KEY = ["size", "terms"]


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct request_id (log copies are identical)."""
    return read_table(spark, base_dir, "search_requests").dropDuplicates(["request_id"])


def request_status(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Requests with their status, for the number of known terms (n_known) of each (size, terms)."""
    joined = asked.join(known.select(*KEY, "n_known"), KEY, "left")
    n_terms = F.size("terms").cast("long")
    status = (
        F.when(n_terms == 0, "no_terms")
        .when(~F.col("index_ok"), "unknown_index")
        .when(F.coalesce("n_known", F.lit(0)) == 0, "no_known_terms")
        .otherwise("ok")
    )
    n_known = F.when(F.col("index_ok") & (n_terms > 0), F.coalesce("n_known", F.lit(0))).otherwise(0)
    return joined.select(
        "request_id", "client_id", "issued_at", "size", "index_size", "terms",
        status.alias("status"), n_terms.alias("n_terms"), n_known.cast("long").alias("n_known"),
    )


class RequestSearch:
    """Answers of every logged request against its requested index."""

    def __init__(self, spark: SparkSession, base_dir: str, drop_empty: bool = False,
                 require_all: bool = False, logged: DataFrame | None = None):
        self.spark = spark
        self.valid_sizes, _ = requested_sizes(spark, base_dir)
        self.sizes = sorted(set(self.valid_sizes) | {DEFAULT_SIZE})
        self.store = ensure_indexes(spark, base_dir, self.sizes)
        self.index = self.store.read_sizes(self.sizes)
        stops = stop_words(spark)
        size = F.coalesce(F.col("index_size"), F.lit(DEFAULT_SIZE).cast("long"))
        index_ok = F.col("index_size").isNull() | F.col("index_size").isin(self.valid_sizes)
        logged = requests(spark, base_dir) if logged is None else logged
        logged = logged.select("request_id", "client_id", "phrase", "index_size", "issued_at")
        self.requests = with_query_terms(logged, stops, drop_empty).select(
            "request_id", "client_id", "phrase", "index_size", "issued_at",
            size.alias("size"), index_ok.alias("index_ok"), "terms",
        )
        routed = self.requests.where(F.col("index_ok") & (F.size("terms") > 0))
        # Each distinct (size, term set) key gets a numeric id, materialized so that
        # the id is stable. The search groups and joins on (qid, size) instead of
        # on the term array, which would be hashed, compared and shuffled with
        # every candidate row.
        keys = materialize(routed.select(*KEY).distinct().withColumn("qid", F.monotonically_increasing_id()))
        self.routed = routed.select("request_id", "client_id", *KEY).join(keys, KEY)
        self.qterms = key_terms(keys, ["qid", *KEY])
        known, matches = matching_blocks(self.qterms.select("qid", "size", "term"), self.index, ["qid", "size"],
                                         ["size"], require_all)
        self.known = keys.join(known.drop("size"), "qid")
        # The matching articles of every key, in blocks and as (qid, article_id).
        self.key_blocks = matches.drop("size")
        self.key_matches = articles(self.key_blocks)

    def answers(self) -> DataFrame:
        """(request_id, article_id) for every request and matching article."""
        return articles(self.answer_blocks())

    def answer_blocks(self) -> DataFrame:
        """``answers`` in blocks (request_id, block, bits...)."""
        found = join_requests(self.routed.select("request_id", "qid"), self.key_blocks, ["qid"])
        return found.select("request_id", "block", *BITS)

    def status(self) -> DataFrame:
        """(request_id, status, n_terms, n_known) with the documented precedence."""
        return request_status(self.requests, self.known)

    def match_counts(self) -> DataFrame:
        """(request_id, n_matches) for requests with at least one match."""
        per_key = self.key_blocks.groupBy("qid").agg(F.sum(n_articles()).alias("n_matches"))
        return self.routed.join(per_key, "qid").select("request_id", "n_matches")


def _write_table(df: DataFrame, spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = new_folder(spark, base_dir, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# -- batch answers ------------------------------------------------------------------

def search_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    answers = RequestSearch(spark, base_dir).answers()
    return _write_table(answers, spark, base_dir, "search_answers")


def search_batch_require_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return RequestSearch(spark, base_dir, require_all=True).answers()


def search_batch_drop_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return RequestSearch(spark, base_dir, drop_empty=True).answers()


def boolean_search(spark: SparkSession, base_dir: str, logged: DataFrame | None = None) -> DataFrame:
    """(request_id, article_id): every request answered as a Boolean expression.

    and, or and not in any case are operators, words side by side must all be held, and
    parentheses group. Malformed expressions and those without terms match nothing.
    Each distinct phrase is read once, each distinct expression answered once per index.
    """
    sizes, _ = requested_sizes(spark, base_dir)
    index = ensure_indexes(spark, base_dir, sorted({*sizes, DEFAULT_SIZE})).read_sizes(sorted({*sizes, DEFAULT_SIZE}))
    logged = requests(spark, base_dir) if logged is None else logged
    routed = logged.where(F.col("index_size").isNull() | F.col("index_size").isin(sizes)).select(
        "request_id", "phrase", F.coalesce("index_size", F.lit(DEFAULT_SIZE).cast("long")).alias("size"))
    phrases = routed.select("phrase").distinct()
    rules = materialize(phrases.select("phrase", expression(F.col("phrase"), stop_words(spark)).alias("rule")))
    asked = routed.join(rules.where("rule is not null"), "phrase").select("request_id", "size", "rule")
    keys = materialize(asked.select("size", "rule").distinct().withColumn("qid", F.monotonically_increasing_id()))
    return asked.join(keys, ["size", "rule"]).join(match_expressions(keys, index), "qid").select("request_id", "article_id")


def analyze_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = stop_words(spark)
    reqs = requests(spark, base_dir).select("request_id", "phrase")
    return with_query_terms(reqs, stops).select("request_id", F.explode("terms").alias("term"))


def query_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request_id, status, n_terms, n_known) of every request.

    Only which terms an index knows matters here, so its postings are reduced to distinct
    terms where they are read, and no articles are looked up.
    """
    valid, _ = requested_sizes(spark, base_dir)
    sizes = sorted({*valid, DEFAULT_SIZE})
    index = ensure_indexes(spark, base_dir, sizes).read_sizes(sizes)
    asked = with_query_terms(requests(spark, base_dir), stop_words(spark)).select(
        "request_id", "client_id", "issued_at", "index_size", "terms",
        F.coalesce("index_size", F.lit(DEFAULT_SIZE).cast("long")).alias("size"),
        (F.col("index_size").isNull() | F.col("index_size").isin(valid)).alias("index_ok"),
    )
    qterms = key_terms(asked.where("index_ok").select(*KEY).distinct(), KEY)
    terms = index.select("size", "term").join(qterms.select("size", "term").distinct(), ["size", "term"], "left_semi").distinct()
    known = qterms.join(terms, ["size", "term"]).groupBy(*KEY).agg(F.count("*").alias("n_known"))
    return request_status(asked, known).select("request_id", "status", "n_terms", "n_known")


def term_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    s = RequestSearch(spark, base_dir)
    req_terms = s.routed.select("request_id", "size", F.explode("terms").alias("term"))
    found = lookup(s.qterms.select("size", "term"), s.index, ["size"])
    return join_requests(req_terms, found, ["size", "term"]).select("request_id", "term", "article_id", "tf")


def request_index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each index of the series covers what users search for.

    Per valid slice size: n_query_terms distinct terms over all logged request
    phrases, n_known_terms of them present in that index, and known_share; plus
    n_requests (distinct requests with at least one term) and n_answerable, those
    with at least one term the index knows. Shows which slice sizes are worth
    keeping: beyond some size, more articles add few of the terms users ask for.
    """
    sizes, _ = requested_sizes(spark, base_dir)
    stops = stop_words(spark)
    store = ensure_indexes(spark, base_dir, sizes)
    index = store.read_sizes(sizes)
    reqs = with_query_terms(requests(spark, base_dir).select("request_id", "phrase"), stops)
    req_terms = reqs.select("request_id", F.explode("terms").alias("term"))
    qterms = req_terms.select("term").distinct()
    size_list = F.explode(F.array(*[F.lit(s).cast("long") for s in sizes])).alias("size")
    wanted = qterms.select(size_list, "term")
    known = lookup(wanted, index, ["size"]).select("size", "term").distinct()
    term_counts = wanted.join(known.withColumn("known", F.lit(1)), ["size", "term"], "left").groupBy("size").agg(
        F.count(F.lit(1)).alias("n_query_terms"), F.count("known").alias("n_known_terms"))
    n_requests = reqs.where(F.size("terms") > 0).count()
    answerable = (
        req_terms.join(known, "term").select("size", "request_id").distinct()
        .groupBy("size").agg(F.count(F.lit(1)).alias("n_answerable"))
    )
    every_size = spark.createDataFrame([(s,) for s in sizes], "size long")
    return (
        every_size.join(term_counts, "size", "left").join(answerable, "size", "left")
        .select(
            "size",
            F.coalesce("n_query_terms", F.lit(0)).cast("long").alias("n_query_terms"),
            F.coalesce("n_known_terms", F.lit(0)).cast("long").alias("n_known_terms"),
            (F.coalesce("n_known_terms", F.lit(0)) / F.col("n_query_terms")).alias("known_share"),
            F.lit(n_requests).cast("long").alias("n_requests"),
            F.coalesce("n_answerable", F.lit(0)).cast("long").alias("n_answerable"),
        )
    )


def search_results_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    from spindex.operators.corpus import latest_rows

    s = RequestSearch(spark, base_dir)
    arts = read_table(spark, base_dir, "articles", ["article_id", "load_seq", "title", "url", "revision_id"])
    # Only indexed articles need titles. Stored, their size is known before the answers are
    # joined, which then need not be moved if it is small.
    indexed = arts.join(s.index.select("article_id").distinct(), "article_id", "left_semi")
    titles = materialize(latest_rows(indexed, ("load_seq", "title", "url")).select("article_id", "title", "url"))
    return _write_table(s.answers().join(titles, "article_id", "left").select(
        "request_id", "article_id", "title", "url"), spark, base_dir, "search_results_with_titles")


def unknown_query_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    s = RequestSearch(spark, base_dir)
    vocab = lookup(s.qterms, s.index, ["size"]).select("size", "term").distinct()
    unknown = s.qterms.join(vocab, ["size", "term"], "left_anti")
    per_key = s.routed.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
    return unknown.join(per_key, "qid").groupBy("term").agg(F.sum("n").cast("long").alias("n_requests"))


def client_zero_result_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    s = RequestSearch(spark, base_dir)
    status = s.status()
    hits = s.match_counts()
    joined = status.join(hits, "request_id", "left")
    agg = joined.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("n_matches") > 0, 1)).alias("n_with_results"),
    )
    return agg.select(
        "client_id", "n_requests", "n_ok", "n_with_results",
        ((F.col("n_requests") - F.col("n_with_results")) / F.col("n_requests")).alias("zero_result_share"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def zero_result_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s = RequestSearch(spark, base_dir)
    joined = s.status().join(s.match_counts(), "request_id", "left")
    agg = joined.groupBy(utc_day(F.col("issued_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "no_terms", 1)).alias("n_no_terms"),
        F.count(F.when(F.col("status") == "unknown_index", 1)).alias("n_unknown_index"),
        F.count(F.when(F.col("status") == "no_known_terms", 1)).alias("n_no_known_terms"),
        F.count(F.when((F.col("status") == "ok") & F.col("n_matches").isNull(), 1)).alias("n_empty_ok"),
    )
    zero = F.col("n_no_terms") + F.col("n_unknown_index") + F.col("n_no_known_terms") + F.col("n_empty_ok")
    return agg.withColumn("zero_share", zero / F.col("n_requests"))


def match_count_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    s = RequestSearch(spark, base_dir)
    joined = s.requests.where("index_ok").select("request_id", "size").join(
        s.match_counts(), "request_id", "left")
    agg = joined.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("n_matches").alias("n_matched"),
        F.coalesce(F.sum("n_matches"), F.lit(0)).cast("long").alias("total_matches"),
    )
    return agg.withColumn("mean_matches", F.col("total_matches") / F.col("n_requests"))


def article_result_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(article_id, n_requests, n_clients): how many requests and clients got each article.

    Requests are counted per distinct query before its matches are joined. Clients are kept as
    bits, 64 neighbouring ids in a number, which can be combined in any order.
    """
    s = RequestSearch(spark, base_dir)
    asked = s.routed.groupBy("qid", F.shiftright("client_id", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_or(shiftleft(1L, cast(client_id & 63 as int)))").alias("clients"))
    per_block = s.key_matches.join(asked, "qid").groupBy("article_id", "block").agg(
        F.sum("n").alias("n"), F.bit_or("clients").alias("clients"))
    return per_block.groupBy("article_id").agg(
        F.sum("n").alias("n_requests"),
        F.coalesce(F.sum(F.bit_count("clients")), F.lit(0)).cast("long").alias("n_clients"),
    )


def query_relaxation(spark: SparkSession, base_dir: str) -> DataFrame:
    """For answerable requests without matches, drop the rarest known terms one at
    a time until some article matches.

    Known terms get a drop rank (df ascending, then term descending). After j
    drops the kept terms are those ranked above j, and the rarest of them (rank
    j + 1) supplies the candidates, which are checked against the other kept terms.
    Round j only processes the keys still without matches, so the loop runs at
    most (longest query - 1) rounds, each over a shrinking set.
    """
    s = RequestSearch(spark, base_dir)
    found = lookup(s.qterms, s.index, ["size"]).select("size", "term", "article_id")
    df = found.groupBy("size", "term").agg(F.count(F.lit(1)).alias("df"))
    has_match = s.key_blocks.select("qid").distinct()
    empty_keys = s.known.where(F.col("n_known") > 0).join(has_match, "qid", "left_anti").select(*KEY, "n_known")
    ranked = (
        s.qterms.join(empty_keys, KEY)
        .join(df, ["size", "term"])
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*KEY).orderBy(F.col("df").asc(), F.col("term").desc())),
        )
        .select(*KEY, "term", "rank", "n_known")
        .checkpoint()
    )
    pending = empty_keys.checkpoint()
    found = found.join(ranked.select("size", "term").distinct(), ["size", "term"], "left_semi").checkpoint()
    solved = []
    level = 1
    while not pending.isEmpty():
        lead = ranked.join(pending.select(*KEY), KEY).where(F.col("rank") == level + 1)
        candidates = lead.join(found, ["size", "term"]).select(*KEY, "article_id", "n_known")
        rest = ranked.where(F.col("rank") > level + 1).select(*KEY, "term")
        checked = (
            candidates.join(rest, KEY, "left")
            .join(found.withColumn("held", F.lit(1)), ["size", "term", "article_id"], "left")
            .groupBy(*KEY, "article_id", "n_known")
            .agg(F.count("held").alias("n_hit"))
            .where(F.col("n_hit") == F.col("n_known") - level - 1)
        )
        hits = checked.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_matches")).withColumn(
            "n_dropped", F.lit(level)).checkpoint()
        solved.append(hits)
        pending = pending.join(hits.select(*KEY), KEY, "left_anti").checkpoint()
        level += 1
    if not solved:
        return spark.createDataFrame([], "request_id long, n_dropped int, kept_terms array<string>, n_matches long")
    per_key = solved[0]
    for more in solved[1:]:
        per_key = per_key.unionByName(more)
    kept = ranked.join(per_key.select(*KEY, "n_dropped"), KEY).where(F.col("rank") > F.col("n_dropped")).groupBy(
        *KEY).agg(F.array_sort(F.collect_list("term")).alias("kept_terms"))
    # Routed requests with known terms are exactly the requests of status ok.
    return (
        s.routed.join(per_key.join(kept, KEY), KEY)
        .select("request_id", F.col("n_dropped").cast("int"), "kept_terms", "n_matches")
    )


# -- single phrases and sweeps ----------------------------------------------------------

def phrase_search(spark: SparkSession, base_dir: str, phrases: DataFrame, key_col: str = "phrase",
                  sizes: list[int] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keyed search: phrases (key_col, phrase) against the index of every size.

    Returns keyed = (key_col, terms, qid), where phrases of equal terms share a qid and those
    without terms have none; known = (qid, size, n_terms, n_known); and the matching
    articles of every (qid, size) in blocks.
    """
    sizes = sizes or [DEFAULT_SIZE]
    index = ensure_indexes(spark, base_dir, sizes).read_sizes(sizes)
    keyed = with_query_terms(phrases.select(*{key_col, "phrase"}), stop_words(spark)).select(key_col, "terms")
    keys = materialize(
        keyed.where(F.size("terms") > 0).select("terms").distinct().withColumn("qid", F.monotonically_increasing_id()))
    qterms = each_size(key_terms(keys, ["qid"]), sizes)
    known, matches = matching_blocks(qterms, index, ["qid", "size"], ["size"])
    return keyed.join(keys, "terms", "left").select(key_col, "terms", "qid"), known, matches


def each_size(rows: DataFrame, sizes: list[int]) -> DataFrame:
    return rows.withColumn("size", F.explode(F.array(*[F.lit(s).cast("long") for s in sizes])))


def opening_words(spark: SparkSession, base_dir: str, n: int = 4) -> str:
    """The first words of the first article in load order that has any."""
    texts = read_table(spark, base_dir, "articles", ["load_seq", "text"])
    first = texts.where(F.size(raw_words(F.col("text"))) > 0).agg(F.min_by("text", "load_seq")).first()[0]
    return " ".join((first or "").split()[:n])


def search_phrase(spark: SparkSession, base_dir: str, phrase: str | None = None,
                  size: int = DEFAULT_SIZE) -> DataFrame:
    """Articles holding every known term of one phrase in the index of one size.

    Without a phrase, the corpus is searched for its own opening words. The default
    index and those of the series are built on first use; any other size must have
    been built before, else it is an error. The phrase's few terms go into the index
    scan as a literal list, so Parquet statistics skip all row groups without them.
    """
    sizes, _ = requested_sizes(spark, base_dir)
    if size in {*sizes, DEFAULT_SIZE}:
        ensure_indexes(spark, base_dir, [size])
    index = IndexStore(spark, base_dir).read_sizes([size])
    phrase = opening_words(spark, base_dir) if phrase is None else phrase
    one = spark.createDataFrame([(phrase, size)], "phrase string, size long")
    keys = with_query_terms(one, stop_words(spark)).select("size", "terms")
    terms = keys.first()["terms"] or []
    index = index.where(F.col("term").isin(terms))
    _, matches = divide(key_terms(keys, KEY), index, KEY, ["size"])
    return matches.select("article_id")


def query_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    sweeps = read_table(spark, base_dir, "phrase_sweeps")
    return prefixes_of(sweeps)


def prefixes_of(sweeps: DataFrame) -> DataFrame:
    """(sweep_id, length, prefix) for length 1..max_length of every sweep phrase."""
    words = raw_words(F.col("phrase"))
    staged = sweeps.select(
        "sweep_id", words.alias("words"),
        F.coalesce(F.col("max_length"), F.size(words).cast("long")).alias("L"),
    ).where((F.size("words") > 0) & (F.col("L") >= 1))
    lengths = staged.select("sweep_id", "words", F.explode(F.sequence(F.lit(1).cast("long"), F.col("L"))).alias("length"))
    prefix = F.array_join(F.slice("words", 1, F.least(F.col("length"), F.size("words").cast("long")).cast("int")), " ")
    return lengths.select("sweep_id", F.col("length").cast("int").alias("length"), prefix.alias("prefix"))


def search_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    prefixes = query_prefixes(spark, base_dir).select(
        F.struct("sweep_id", "length").alias("k"), F.col("prefix").alias("phrase"))
    keyed, _, matches = phrase_search(spark, base_dir, prefixes, key_col="k")
    counts = matches.groupBy("qid").agg(F.sum(n_articles()).alias("n_matches"))
    return keyed.join(counts, "qid", "left").select(
        F.col("k.sweep_id").alias("sweep_id"), F.col("k.length").alias("length"),
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"))


def search_prefix_term_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sweep_id, length, n_terms, n_known) for every word prefix of every sweep
    phrase: its distinct query terms and how many of them the default index knows.

    Read next to search_prefixes, it shows why match counts stop shrinking as a
    prefix grows: added words that are stop words or unknown terms do not narrow
    the search.
    """
    prefixes = query_prefixes(spark, base_dir).select(
        F.struct("sweep_id", "length").alias("k"), F.col("prefix").alias("phrase"))
    keyed, known, _ = phrase_search(spark, base_dir, prefixes, key_col="k")
    return keyed.join(known.select("qid", "n_known"), "qid", "left").select(
        F.col("k.sweep_id").alias("sweep_id"), F.col("k.length").alias("length"),
        F.size("terms").cast("long").alias("n_terms"),
        F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"))


def _phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests", ["phrase"]).where(F.col("phrase").isNotNull()).distinct()


def search_by_index_size(spark: SparkSession, base_dir: str) -> DataFrame:
    sizes, _ = requested_sizes(spark, base_dir)
    keyed, known, matches = phrase_search(spark, base_dir, _phrases(spark, base_dir), sizes=sizes)
    counts = matches.groupBy("qid", "size").agg(F.sum(n_articles()).alias("n_matches"))
    return (
        each_size(keyed.select("phrase", "qid"), sizes)
        .join(known.join(counts, ["qid", "size"], "left"), ["qid", "size"], "left")
        .select(
            "phrase", "size",
            F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"),
            F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        )
    )


def match_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    """(phrase, size, article_id, next_size): matches that the next larger index doesn't give.

    The matches of two indexes are compared block by block; only articles that differ
    become rows.
    """
    sizes, _ = requested_sizes(spark, base_dir)
    if len(sizes) < 2:
        return spark.createDataFrame([], "phrase string, size long, article_id long, next_size long")
    keyed, _, matches = phrase_search(spark, base_dir, _phrases(spark, base_dir), sizes=sizes)
    matches = materialize(matches)
    nxt = F.create_map(*[F.lit(x).cast("long") for pair in zip(sizes, sizes[1:]) for x in pair])
    now = matches.where(F.col("size") < sizes[-1]).withColumn("next_size", nxt[F.col("size")])
    later = matches.select("qid", F.col("size").alias("next_size"), "block", *[F.col(b).alias(f"next_{b}") for b in BITS])
    gone = [F.col(b).bitwiseAND(F.bitwise_not(F.coalesce(f"next_{b}", F.lit(0)))).alias(b) for b in BITS]
    lost = now.join(later, ["qid", "next_size", "block"], "left").select("qid", "size", "next_size", "block", *gone)
    return articles(keyed.select("phrase", "qid").join(lost.where(n_articles() > 0), "qid")).select(
        "phrase", "size", "article_id", "next_size")


def intersect_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    keyed, _, matches = phrase_search(spark, base_dir, _phrases(spark, base_dir))
    return articles(keyed.select("phrase", "qid").join(matches, "qid")).select("phrase", "article_id")


# -- phrase popularity --------------------------------------------------------------

def normalized_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(spark, base_dir).select(
        "request_id", "client_id", "issued_at", normal_form(F.col("phrase")).alias("norm"))


def popular_phrases(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    counts = (
        normalized_requests(spark, base_dir)
        .where(F.col("norm").isNotNull())
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    top = counts.orderBy(F.col("n_requests").desc(), F.col("norm").asc()).limit(k)
    w = Window.orderBy(F.col("n_requests").desc(), F.col("norm").asc())
    return top.select(F.row_number().over(w).alias("rank"), F.col("norm").alias("phrase"), "n_requests")


def popular_results_cache(spark: SparkSession, base_dir: str) -> BucketTable:
    """The stored cache; its read() gives the results of the last finished run."""
    path = f"{corpus_folder(spark, base_dir)}/popular_results_cache"
    return BucketTable(spark, path, "rank", "rank int, phrase string, article_id long", buckets=1)


def cache_popular_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the most requested phrases and replace the stored cache with the results."""
    popular = popular_phrases(spark, base_dir)
    keyed, _, matches = phrase_search(spark, base_dir, popular, key_col="rank")
    names = popular.select("rank", "phrase")
    cache = articles(keyed.select("rank", "qid").join(matches, "qid")).join(names, "rank").select(F.col("rank").cast("int"), "phrase", "article_id")
    table = popular_results_cache(spark, base_dir)
    table.replace(cache)
    return table.read()


def client_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_requests(spark, base_dir).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("norm").alias("n_phrases"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# Plain-SQL statements of what some of the jobs above return, over the input
# tables registered as views under their names. Tests compare the jobs with them.
# A raw word is a run of characters that are not whitespace in Python's sense.
# Lower-casing follows Spark's (Java's) rules, which turn a capital sigma that ends
# a word into the final form; DuckDB's lower() does not, so the SQL does it first.

POPULAR_PHRASES_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, phrase FROM search_requests),
n AS (
  SELECT NULLIF(lower(regexp_replace(array_to_string(regexp_extract_all(phrase,
    '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
    ' '), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '') AS phrase
  FROM r
),
c AS (SELECT phrase, count(*) AS n_requests FROM n WHERE phrase IS NOT NULL GROUP BY phrase)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, phrase) AS INTEGER) AS rank, phrase, n_requests
FROM c ORDER BY rank LIMIT 20
"""

CLIENT_ACTIVITY_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, client_id, phrase, issued_at FROM search_requests)
SELECT client_id, count(*) AS n_requests,
  count(DISTINCT NULLIF(lower(regexp_replace(array_to_string(regexp_extract_all(phrase,
    '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
    ' '), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '')) AS n_phrases,
  min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM r GROUP BY client_id
"""

QUERY_PREFIXES_SQL = r"""
WITH w AS (
  SELECT sweep_id, max_length, regexp_extract_all(phrase,
    '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words
  FROM phrase_sweeps
),
s AS (
  SELECT sweep_id, words, coalesce(max_length, len(words)) AS l FROM w
  WHERE words IS NOT NULL AND len(words) > 0 AND coalesce(max_length, len(words)) >= 1
),
e AS (SELECT sweep_id, words, unnest(generate_series(1, l)) AS length FROM s)
SELECT sweep_id, CAST(length AS INTEGER) AS length,
  array_to_string(words[1:least(length, len(words))], ' ') AS prefix
FROM e
"""
