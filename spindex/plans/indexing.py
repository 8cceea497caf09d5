"""Index building jobs: one slice, the whole corpus, a series of slice sizes.

Every job reads the corpus with its declared schema, stores what it builds in the
index store (``spindex.sources.store``) and returns the stored rows read back.
``ensure_indexes`` is the shared entry for search jobs: it reuses stored indexes
built from the same corpus files and builds only the missing ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import stop_words
from spindex.operators.corpus import load_order_cutoffs, validate_size
from spindex.operators.postings import postings, series_postings
from spindex.operators.corpus import latest_rows
from spindex.sources.store import (
    FULL_INDEX_NAME,
    IndexStore,
    index_name,
    source_fingerprint,
)
from spindex.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_SIZE = 1100
# Bump when the analysis changes, so that stored indexes are rebuilt.
ANALYSIS_VERSION = "porter2-v1"


def corpus_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles", ["revision_id", "article_id", "load_seq", "text"])


def corpus_fingerprint(spark: SparkSession, base_dir: str) -> str:
    return ANALYSIS_VERSION + "|" + source_fingerprint(spark, table_path(base_dir, "articles"))


def requested_sizes(spark: SparkSession, base_dir: str) -> tuple[list[int], list]:
    """(valid distinct sizes, rejected values) of the slice_sizes table.

    The table holds one row per requested index, so the list is small.
    """
    rows = read_table(spark, base_dir, "slice_sizes", ["size"]).distinct().collect()
    values = [r["size"] for r in rows]
    valid = sorted(v for v in values if v is not None and v >= 1)
    rejected = sorted((v for v in values if v is None or v < 1), key=lambda v: (v is not None, v))
    return valid, rejected


def _with_names(size_postings: DataFrame, sizes: list[int]) -> DataFrame:
    name = F.concat(F.lit("generated_index_"), F.col("size").cast("string"))
    return size_postings.select(name.alias("index_name"), "term", "article_id", "tf")


def build_sizes(spark: SparkSession, base_dir: str, sizes: list[int],
                store: IndexStore | None = None) -> IndexStore:
    """Build and store the indexes of the given slice sizes in one job."""
    for s in sizes:
        validate_size(s)
    store = store or IndexStore(spark, base_dir)
    if not sizes:
        return store
    rows = corpus_rows(spark, base_dir)
    cutoffs = load_order_cutoffs(rows, sizes)
    stops = stop_words(spark)
    if len(sizes) == 1:
        (size,) = sizes
        cut = cutoffs[size]
        sliced = rows if cut.value is None else rows.where(F.col("load_seq") <= F.lit(cut.value))
        built = postings(latest_rows(sliced), stops).withColumn("size", F.lit(size).cast("long"))
    else:
        built = series_postings(rows, cutoffs, stops)
    store.write(_with_names(built, sizes), [index_name(s) for s in sizes],
                corpus_fingerprint(spark, base_dir))
    return store


def complete_sizes(spark: SparkSession, base_dir: str, sizes: list[int],
                   store: IndexStore) -> set[int]:
    """Sizes whose stored index is complete, intact and built from the current corpus."""
    intact = store.intact(corpus_fingerprint(spark, base_dir))
    return {s for s in sizes if index_name(s) in intact}


def ensure_indexes(spark: SparkSession, base_dir: str, sizes: list[int]) -> IndexStore:
    """Make sure the indexes of these sizes are stored; build only what is missing."""
    store = IndexStore(spark, base_dir)
    have = complete_sizes(spark, base_dir, sizes, store)
    missing = [s for s in sizes if s not in have]
    if missing:
        build_sizes(spark, base_dir, missing, store)
    return store


# -- jobs ---------------------------------------------------------------------

def build_index(spark: SparkSession, base_dir: str, n: int | None = DEFAULT_SIZE) -> DataFrame:
    """Inverted index of the first n corpus rows (all rows when n is None), stored
    as ``generated_index_<n>`` and returned as (term, article_id, tf)."""
    validate_size(n)
    if n is None:
        return build_full_index(spark, base_dir)
    store = build_sizes(spark, base_dir, [n])
    return store.read(index_name(n))


def build_full_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of the whole corpus, stored as ``generated_index_all``."""
    store = IndexStore(spark, base_dir)
    rows = corpus_rows(spark, base_dir)
    built = postings(latest_rows(rows), stop_words(spark))
    store.write(built.withColumn("index_name", F.lit(FULL_INDEX_NAME)), [FULL_INDEX_NAME],
                corpus_fingerprint(spark, base_dir))
    return store.read(FULL_INDEX_NAME)


def full_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored whole-corpus index, built first if missing or stale."""
    store = IndexStore(spark, base_dir)
    if FULL_INDEX_NAME in store.intact(corpus_fingerprint(spark, base_dir)):
        return store.read(FULL_INDEX_NAME)
    return build_full_index(spark, base_dir)


def build_index_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build every valid size of slice_sizes, then write the catalog.

    Rejected sizes (below 1 or null) are logged.
    Returns (size, term, article_id, tf) over all built sizes.
    """
    sizes, rejected = requested_sizes(spark, base_dir)
    if rejected:
        log.warning("rejected slice sizes (must be at least 1): %s", rejected)
    store = build_sizes(spark, base_dir, sizes)
    store.write_catalog(sizes)
    return store.read_sizes(sizes)


def resume_index_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish an interrupted series build: keep complete indexes, rebuild the rest
    (missing, partial or built from another corpus), then write the catalog.
    Returns (size, rebuilt)."""
    sizes, rejected = requested_sizes(spark, base_dir)
    if rejected:
        log.warning("rejected slice sizes (must be at least 1): %s", rejected)
    store = IndexStore(spark, base_dir)
    have = complete_sizes(spark, base_dir, sizes, store)
    missing = [s for s in sizes if s not in have]
    build_sizes(spark, base_dir, missing, store)
    store.write_catalog(sizes)
    return spark.createDataFrame([(s, s in missing) for s in sizes], "size long, rebuilt boolean")


def write_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalog of the series once all its indexes exist; return it."""
    sizes, _ = requested_sizes(spark, base_dir)
    store = ensure_indexes(spark, base_dir, sizes)
    store.write_catalog(sizes)
    return store.read_catalog()


def catalog_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cataloged index as one table (size, term, article_id, tf)."""
    write_catalog(spark, base_dir)
    store = IndexStore(spark, base_dir)
    return store.read_sizes([r["size"] for r in store.read_catalog().collect()])


def index_scan(spark: SparkSession, base_dir: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """One stored index by corpus size; a size that is not in the series is an error."""
    sizes, _ = requested_sizes(spark, base_dir)
    if size not in sizes and size != DEFAULT_SIZE:
        raise ValueError(f"no index of size {size} in the series {sizes}")
    store = ensure_indexes(spark, base_dir, [size])
    return store.read(index_name(size))


def index_write(spark: SparkSession, base_dir: str, n: int = DEFAULT_SIZE) -> DataFrame:
    """Store the index of the first n rows under its size; return it read back."""
    validate_size(n)
    store = build_sizes(spark, base_dir, [n])
    return store.read_sizes([n])
