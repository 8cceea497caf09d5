"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Unit vectors are projected on random Gaussian directions; each projection is shifted and
cut into steps of ``STEP``. A table combines several of them into one bucket per vector.
Vectors that share a bucket in any table are compared exactly. The number of projections
follows from the number of vectors, so that few unlike vectors meet, and the number of
tables from the share of links that must be found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.components import components
from spindex.llm.inputs import map_arrow, read
from spindex.sources.scratch import materialize

STEP = 2.0
BLOCK = 1_024  # vectors of a bucket that are compared with as many others in one go


def same_step(distance: float) -> float:
    """Probability that two points at a distance fall into one step of a projection."""
    t = STEP / distance
    tail = 0.5 * math.erfc(t / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, and tables, for links at exactly the given cosine."""
    unlike = same_step(math.sqrt(2))
    projections = max(4, math.ceil(math.log(10 * max(vectors, 1)) / -math.log(unlike)))
    hit = same_step(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - hit))


def usable(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a finite vector other than zero, and these as unit vectors of a width."""
    lists = vectors.to_pylist() if vectors.null_count or vectors.flatten().null_count else None
    if lists is None:
        ends = np.diff(vectors.offsets.to_numpy())
        if len(ends) and (ends == width).all():
            values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(ends), -1)
            rows = np.arange(len(ends))
        else:
            lists = vectors.to_pylist()
    if lists is not None:
        rows = np.array([i for i, v in enumerate(lists) if v and None not in v], np.int64)
        if not len(rows):
            return rows, np.zeros((0, width))
        values = np.array([lists[i] + [0.0] * (width - len(lists[i])) for i in rows], np.float64)
    with np.errstate(all="ignore"):
        values = values / np.abs(values).max(1, keepdims=True)
        norms = np.sqrt((values * values).sum(1))
        good = np.isfinite(norms) & (norms > 0)
        return rows[good], values[good] / norms[good, None]


def hash_vectors(projections: int, tables: int, width: int):
    def run(batches):
        for batch in batches:
            rows, units = usable(batch.column(1), width)
            if not len(rows):
                continue
            random = np.random.default_rng(8)
            directions = random.standard_normal((projections * tables, units.shape[1]))
            shifts = random.random(projections * tables) * STEP
            steps = np.floor((units @ directions.T + shifts) / STEP).astype(np.int64)
            factors = random.integers(1, 1 << 62, projections) * 2 + 1
            with np.errstate(over="ignore"):
                keys = (steps.reshape(len(rows), tables, projections) * factors).sum(2)
                keys = (keys ^ keys >> 29) * 6364136223846793005 + np.arange(tables)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * tables, keys.reshape(-1)),
                    pa.ListArray.from_arrays(
                        np.arange(len(rows) + 1, dtype=np.int32) * units.shape[1], units.reshape(-1)
                    ),
                    batch.column(2).take(pa.array(rows)),
                ],
                names=["vec_id", "keys", "unit", "copies"],
            )

    return run


def sorted_groups(batches, keys: int):
    """Runs of rows that agree in the first ``keys`` columns, from a sorted stream."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        marks = np.stack([rest.column(k).to_numpy() for k in range(keys)])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
        if len(cuts):
            whole = rest.slice(0, cuts[-1]).combine_chunks()
            for a, b in zip(np.concatenate([[0], cuts[:-1]]), cuts):
                yield whole.slice(a, b - a)
            rest = rest.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def matrix(column) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def compare_blocks(cosine: float):
    """Links within each pair of blocks: how many per vector, and a root for each."""

    def run(batches):
        out: list[list] = [[], [], []]
        for group in sorted_groups(batches, 4):
            table, ids = group.column("table")[0].as_py(), group.column("vec_id").to_numpy()
            units, keys, own = matrix(group.column("unit")), matrix(group.column("keys")), group.column("own").to_numpy()
            left, right = group.column("left")[0].as_py(), group.column("right")[0].as_py()
            i, j = np.nonzero(units[own == left] @ units[own == right].T >= cosine)
            i, j = np.flatnonzero(own == left)[i], np.flatnonzero(own == right)[j]
            if left == right:
                i, j = i[i < j], j[i < j]
            for earlier in range(table):  # a pair counts in the first table that it shares
                new = keys[i, earlier] != keys[j, earlier]
                i, j = i[new], j[new]
            if not len(i):
                continue
            copies = group.column("copies").to_numpy()
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = ids.copy()
            while True:
                low = np.minimum(root[i], root[j])
                if (low == root[i]).all() and (low == root[j]).all():
                    break
                np.minimum.at(root, i, low)
                np.minimum.at(root, j, low)
            linked = np.flatnonzero(links)
            for column, values in zip(out, (ids[linked], root[linked], links[linked])):
                column.append(values)
            if len(out[0]) >= 1000:
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in out], names=["a", "b", "n"])
                out = [[], [], []]
        if out[0]:
            yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in out], names=["a", "b", "n"])

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    vectors needs vec_id (a whole number) and embedding (an array of numbers); other
    columns are ignored. Vectors link where their cosine is at least ``cosine``; of
    links at exactly that cosine at least ``recall`` are expected to be found, of closer
    ones more. Null, zero and non-finite vectors link with nothing. Rows without a
    vec_id are left out; of rows that repeat one, the smallest vector counts. Shorter
    vectors are filled up with zeros.

    Equal vectors are compared as one, which counts as often as it occurs. A bucket of
    any size is cut into blocks, each pair of which is a group of its own.
    Only counts and one root per vector leave a group, never its pairs.
    """
    rows = materialize(
        vectors.where("vec_id is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        # Hashes pass over nulls in an array, hence its size.
        .withColumns({"hash1": F.xxhash64("embedding"), "hash2": F.xxhash64(F.size("embedding"), "embedding")})
    )
    first = rows.groupBy("hash1", "hash2").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    members = materialize(
        rows.select("vec_id", "hash1", "hash2").join(first, ["hash1", "hash2"]).select("vec_id", "first_id", "copies")
    )
    different = rows.join(members.where("vec_id = first_id"), "vec_id").select("vec_id", "embedding", "copies")
    count, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    projections, tables = table_sizes(count, cosine, recall)
    hashing = hash_vectors(projections, tables, max(width or 0, 1))
    hashed = materialize(
        map_arrow(different, hashing, "vec_id long, keys array<long>, unit array<double>, copies long")
    )
    placed = hashed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    shared = (
        placed.groupBy("table", "key")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    )
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    blocks = (
        placed.join(shared, ["table", "key"])
        .select("vec_id", "table", "key", own.alias("own"), other)
        .join(hashed, "vec_id")
        .select(
            "table", "key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
            "own", "vec_id", "unit", "keys", "copies",
        )
    )
    group = ["table", "key", "left", "right"]
    found = materialize(
        map_arrow(
            blocks.repartition(*group).sortWithinPartitions(*group), compare_blocks(cosine), "a long, b long, n long"
        )
    )
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    links = F.when(F.col("usable"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    component = F.when(F.col("usable"), F.coalesce("component", "first_id")).otherwise(F.col("vec_id"))
    return (
        members.join(hashed.select(F.col("vec_id").alias("first_id"), F.lit(True).alias("usable")), "first_id", "left")
        .join(counts, "first_id", "left")
        .join(components(found.select("a", "b")).withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "vec_id",
            links.cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and survivor of all embeddings at a cosine of 0.95 or more."""
    return link_vectors(read(spark, base_dir, "embeddings"))
