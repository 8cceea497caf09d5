"""Prepares documents for language model training, stage by stage.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the documents table
and sf_dir is the folder of the input tables, and returns the documents it keeps. The last
stage returns training sequences. ``run`` applies the stages one after the other and
stores the result of each, so a lost executor or a later failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.decontamination import contamination
from spindex.llm.inputs import fold, read
from spindex.llm.line_dedup import remove_repeated_lines
from spindex.llm.near_duplicates import link_texts
from spindex.llm.packing import pack_documents
from spindex.llm.toxicity import TOXIC_SCORE, learn_toxicity, score_toxicity
from spindex.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the limit of toxicity."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that earlier ones hold; n_chars is brought up to date.

    A document of which nothing is left, such as a copy, goes.
    """
    cut = remove_repeated_lines(docs).where(F.expr(r"coalesce(removed_windows, 0) = 0 or text rlike '\\S'"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("removed_windows") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id."""
    dropped = link_texts(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not hold passages of the benchmark."""
    report = contamination(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
