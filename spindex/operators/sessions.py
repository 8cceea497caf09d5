"""Search sessions: requests of a client with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per (client_id, session_start) for (client_id, issued_at, form, found) rows.

    Time is cut into cells as long as the pause. Requests of a client in one cell always
    belong together, so only cells, not requests, are put in order for each client; a
    client that sends most requests is no larger a group than any other.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("issued_at")
    rows = requests.select("client_id", "form", "found", at.alias("at"), F.floor(at / F.lit(pause)).alias("cell"))
    cells = rows.groupBy("client_id", "cell").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.count_if("found").alias("n_found")
    )
    by_time = Window.partitionBy("client_id").orderBy("cell")
    paused = F.coalesce(F.col("first") - F.lag("last").over(by_time) > pause, F.lit(True))
    started = cells.withColumn("start", F.when(paused, F.col("first"))).withColumn(
        "start", F.last("start", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    phrases = (
        rows.where("form is not null").select("client_id", "cell", "form").distinct()
        .join(started.select("client_id", "cell", "start"), ["client_id", "cell"])
        .groupBy("client_id", "start")
        .agg(F.count_distinct("form").alias("n_phrases"))
    )
    return (
        started.groupBy("client_id", "start")
        .agg(F.max("last").alias("end"), F.sum("n").alias("n_requests"), F.sum("n_found").alias("n_with_results"))
        .join(phrases, ["client_id", "start"], "left")
        .select(
            "client_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
            "n_requests", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"), "n_with_results",
        )
    )
