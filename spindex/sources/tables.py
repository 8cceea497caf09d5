"""Declared schemas of the input tables and schema-checked readers.

Every job reads its inputs through ``read_table`` so that a file that lacks a
declared column or stores it with another type fails the job instead of quietly
yielding nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLES = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("article_id", LongType()),
        StructField("load_seq", LongType()),
        StructField("title", StringType()),
        StructField("url", StringType()),
        StructField("text", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

ARTICLE_EDITS = StructType(
    [
        StructField("edit_id", LongType()),
        StructField("article_id", LongType()),
        StructField("op", StringType()),
        StructField("text", StringType()),
        StructField("edited_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
    ]
)

SEARCH_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("client_id", LongType()),
        StructField("phrase", StringType()),
        StructField("index_size", LongType()),
        StructField("issued_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

PHRASE_SWEEPS = StructType(
    [
        StructField("sweep_id", LongType()),
        StructField("phrase", StringType()),
        StructField("max_length", LongType()),
    ]
)

SLICE_SIZES = StructType(
    [
        StructField("size", LongType()),
        StructField("label", StringType()),
    ]
)

STEM_PAIRS = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("word", StringType()),
        StructField("stem", StringType()),
    ]
)

SCHEMAS = {
    "articles": ARTICLES,
    "article_edits": ARTICLE_EDITS,
    "search_requests": SEARCH_REQUESTS,
    "phrase_sweeps": PHRASE_SWEEPS,
    "slice_sizes": SLICE_SIZES,
    "stem_pairs": STEM_PAIRS,
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read one input table with its declared schema, failing on a mismatch.

    The footer schema is checked first (a metadata-only read); the data is then
    read with the declared schema so that column pruning and filter pushdown reach
    the Parquet scan.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    check_schema(spark.read.parquet(path).schema, declared, path)
    df = spark.read.schema(declared).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df
