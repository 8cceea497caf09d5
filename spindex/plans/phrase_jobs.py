"""What users type: completions of phrases, and phrases searched one after another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.plans.search_jobs import normalized_requests, utc_day
from spindex.sources.scratch import materialize


def phrase_completions(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """(prefix, rank, phrase, n_requests): the most requested phrases that begin with each prefix.

    Requests are counted per phrase first. Each task then passes on only its best
    completions of a prefix, so a prefix of most phrases is a small group, too.
    """
    counts = materialize(
        normalized_requests(spark, base_dir).where("norm is not null").groupBy(F.col("norm").alias("phrase"))
        .agg(F.count("*").alias("n_requests"))
    )
    lengths = F.explode(F.sequence(F.lit(1), F.length("phrase") - 1)).alias("length")
    typed = counts.where(F.length("phrase") > 1).select("phrase", "n_requests", lengths).select(
        F.col("phrase").substr(F.lit(1), F.col("length")).alias("prefix"), "phrase", "n_requests")
    best = Window.partitionBy("prefix").orderBy(F.desc("n_requests"), "phrase")
    return typed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "prefix", "rank", "phrase", "n_requests")


def search_paths(spark: SparkSession, base_dir: str, least: int | None = None) -> DataFrame:
    """(path, n_clients): sequences of different phrases that many clients follow within a day.

    ``least`` is the number of clients that a path needs: by default a thousandth of all
    clients, at least 2. Paths grow by a phrase a round, and only from paths that enough
    clients follow. For a client's day, a path is known by the earliest time at which it can
    end; a phrase extends it if it was requested after that.
    """
    log = materialize(normalized_requests(spark, base_dir).where("norm is not null"))
    if least is None:
        least = max(2, math.ceil(log.select("client_id").distinct().count() / 1000))
    frequent = (
        log.groupBy("norm").agg(F.count_distinct("client_id").alias("n")).where(F.col("n") >= least)
        .select("norm", F.monotonically_increasing_id().alias("phrase"))
    )
    phrases = materialize(frequent)
    at = F.struct(F.unix_micros("issued_at").alias("at"), "request_id")
    visits = materialize(
        log.join(phrases, "norm").groupBy("client_id", utc_day(F.col("issued_at")).alias("day"), "phrase")
        .agg(F.array_sort(F.collect_list(at)).alias("times"))
    )
    ends = visits.select("client_id", "day", F.array("phrase").alias("path"), F.col("times")[0].alias("end"))
    found = []
    while True:
        after = F.filter("times", lambda t: t > F.col("end"))
        longer = materialize(
            ends.join(visits, ["client_id", "day"])
            .where((F.element_at("times", -1) > F.col("end")) & ~F.array_contains("path", F.col("phrase")))
            .select("client_id", "day", F.concat("path", F.array("phrase")).alias("path"), after[0].alias("end"))
        )
        followed = materialize(
            longer.groupBy("path").agg(F.count_distinct("client_id").alias("n_clients")).where(F.col("n_clients") >= least)
        )
        if followed.isEmpty():
            break
        found.append(followed)
        ends = longer.join(followed.select("path"), "path")
    if not found:
        return spark.createDataFrame([], "path array<string>, n_clients long")
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    steps = paths.select("path", "n_clients", F.posexplode("path").alias("step", "phrase")).join(phrases, "phrase")
    return steps.groupBy("path", "n_clients").agg(F.array_sort(F.collect_list(F.struct("step", "norm"))).alias("steps")).select(
        F.col("steps.norm").alias("path"), "n_clients")
