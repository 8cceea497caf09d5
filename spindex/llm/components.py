"""Connected components of links between whole-number ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.sources.scratch import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat_ws(",", "a", "b").cast("binary")))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is its smallest id.

    Alternates two steps until all links point to the smallest id of their component:
    each id's larger neighbours, then its smaller ones, are linked to its smallest
    neighbour. Each step keeps or lowers the number of links and aggregates before it
    shuffles, so an id with very many links is no bottleneck. Self-links are ignored
    except that their id gets a row.
    """
    alone = links.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    links = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(
            links.join(smallest, "a")
            .where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b")))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return (
        links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        .unionByName(roots)
        .unionByName(alone)
        .groupBy("id")
        .agg(F.min("component").alias("component"))
    )
