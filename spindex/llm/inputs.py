"""Readers and bounded training samples shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import ship_package


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, classes: DataFrame, per_class: int, max_chars: int
) -> DataFrame:
    """(doc_id, label, text) of at most ``per_class`` documents of every class.

    Null and blank texts are not picked. Of a text longer than ``max_chars``, pieces from all
    over it are taken, which bounds the sample in bytes.
    """
    usable = F.col("text").isNotNull() & (F.length(F.trim("text")) > 0)
    return pick_labelled(docs.where(usable), classes, per_class).withColumn("text", excerpt(F.col("text"), max_chars))


def pick_labelled(usable: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, label, text) of at most ``per_class`` of the usable documents of every class.

    ``classes`` holds (doc_id, label). Documents are picked by a hash of their id, so
    the pick does not depend on row order or partitioning, and only the picked ids meet
    the texts.
    """
    usable = usable.select("doc_id", "text")
    known = classes.where(F.col("label").isNotNull()).select("doc_id", "label").distinct()
    ids = usable.select("doc_id").join(known, "doc_id")
    labels = [r[0] for r in known.select("label").distinct().orderBy("label").collect()]
    picked = None
    for label in labels:  # a top-k per class: nothing but k ids per task is kept
        part = (
            ids.where(F.col("label") == F.lit(label))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return usable.join(known, "doc_id").select("doc_id", "label", "text").limit(0)
    return usable.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")


def excerpt(text: Column, max_chars: int, places: int = 10) -> Column:
    """The text or, if it is longer than ``max_chars``, pieces from places all over it."""
    step = F.length(text) / places
    pieces = [text.substr((step * k).cast("int") + 1, F.lit(max_chars // places)) for k in range(places)]
    return F.when(F.length(text) <= max_chars, text).otherwise(F.concat_ws(" ", *pieces))


def class_shares(classes: DataFrame) -> dict:
    """The share of each label among all labelled rows."""
    counts = dict(classes.where(F.col("label").isNotNull()).groupBy("label").count().collect())
    return {label: n / sum(counts.values()) for label, n in counts.items()}
