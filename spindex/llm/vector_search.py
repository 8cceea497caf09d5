"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. For a block of vectors, the index holds one bitmap
for each bit of each component (a slice). The scores of a query against a whole block are
sums of slices, added with bitmap arithmetic: three bitmaps of one weight give one of that
weight and one of twice the weight. From the slices of the scores, the best rows are picked
from the most significant slice downwards; rows that tie at the boundary are picked by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.llm.inputs import map_arrow, read
from spindex.sources.scratch import materialize

SCALE = 1024
BLOCK = 1 << 14  # vectors of a block of the index
QUERIES = 256  # that meet a block at once
LARGEST = 1 << 62  # a whole number beyond this fits no slice


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, values): floor(scale * x) of every component, for vectors that have them all."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return (
        vectors.where("vec_id is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .where(F.col("embedding").isNotNull() & fits)
        .select("vec_id", whole.alias("values"))
    )


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def build_slices(width: int, low: int, bits: int):
    """Index blocks: sorted ids, and the bitmaps of every bit of every component less ``low``."""

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        for block in np.unique(table.column("block").to_numpy()):
            part = table.filter(pc.equal(table.column("block"), int(block))).sort_by("vec_id").combine_chunks()
            values = (matrix(part.column("values").combine_chunks(), width) - low).view(np.uint64)
            padded = np.zeros((-(-len(values) // 64) * 64, width), np.uint64)
            padded[: len(values)] = values
            slices = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool).T, 1, "little") for b in range(bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([part.column("vec_id").to_numpy().tobytes()]), pa.array([np.stack(slices).tobytes()])],
                names=["block", "ids", "slices"],
            )

    return run


def add_slices(columns: list[list[np.ndarray]]) -> np.ndarray:
    """Sum of bitmaps, columns[p] holding those of weight 2**p, as one slice a weight."""
    out = []
    p = 0
    while p < len(columns):
        stack = np.concatenate(columns[p]) if any(map(len, columns[p])) else None
        carries = []
        while stack is not None and len(stack) > 1:
            n = len(stack) // 3
            if n:
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                either = a ^ b
                carries.append((a & b) | (either & c))
                stack = np.concatenate([either ^ c, stack[3 * n :]])
            else:
                carries.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        if carries:
            if p + 1 == len(columns):
                columns.append([])
            columns[p + 1] += carries
        out.append(stack)
        p += 1
    words = next(s.shape[1] for s in out if s is not None)
    return np.stack([np.zeros(words, np.uint64) if s is None else s[0] for s in out])


def score_slices(query: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Slices of a score that grows with the inner product, for all rows of a block.

    A negative weight counts the complement of a component's slices instead.
    """
    flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))
    signed = slices ^ flip[:, None]
    weights = np.abs(query)
    columns: list[list[np.ndarray]] = [[] for _ in range(int(weights.max()).bit_length() + len(slices))]
    for t in range(int(weights.max()).bit_length()):
        used = weights >> t & 1 == 1
        for b in range(len(slices)):
            columns[b + t].append(signed[b, used])
    return add_slices(columns)


def best_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The k allowed rows of the highest scores, of equal ones those that come first."""
    sure, open_ = np.zeros_like(allowed), allowed.copy()
    for level in scores[::-1]:
        high = open_ & level
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            open_ = high
        else:
            sure |= high
            open_ &= ~level
            if n == k:
                break
    rows = [np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")) for bits in (sure, open_)]
    return np.concatenate([rows[0], rows[1][: k - len(rows[0])]])


def search_blocks(k: int, width: int, low: int, bits: int):
    def run(batches):
        for batch in batches:
            for r in range(len(batch)):
                ids = np.frombuffer(batch.column(0)[r].as_py(), np.int64)
                slices = np.frombuffer(batch.column(1)[r].as_py(), np.uint64).reshape(bits, width, -1)
                asked = batch.column(2).slice(r, 1).flatten()
                weights = matrix(asked.field("values"), width)
                everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                found: list[list] = [[], [], []]
                for query_id, query in zip(asked.field("vec_id").to_numpy(), weights):
                    allowed = everyone.copy()
                    own = np.searchsorted(ids, query_id)
                    if own < len(ids) and ids[own] == query_id:
                        allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                    scores = score_slices(query, slices) if query.any() else np.zeros((1, len(allowed)), np.uint64)
                    rows = best_rows(scores, allowed, k)
                    # The exact inner product: sum the picked rows' bits, then undo the shifts.
                    picked = (scores[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
                    shift = int(query.sum()) * low + int(query[query < 0].sum()) * ((1 << bits) - 1)
                    total = (picked[:64] << np.arange(len(picked[:64]))[:, None]).sum(0)
                    found[0].append(np.full(len(rows), query_id))
                    found[1].append(ids[rows])
                    found[2].append(total + np.array([shift & (1 << 64) - 1], np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in found], names=["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of the highest inner product with each query.

    Both tables need vec_id (a whole number) and embedding (an array of numbers); other
    columns are ignored. Components count as floor(scale * x). A query doesn't find the
    vector of its own id. Of equal scores the smaller vec_id comes first. Null vectors
    and those that hold null, non-finite or huge components take no part, nor do rows without
    a vec_id; of rows that repeat one, the smallest vector counts. Shorter vectors are
    filled up with zeros. Fewer than k other vectors give fewer rows. Scores must fit a long.

    Every block of the index meets every block of queries; the best k of a block are exact, so
    the best of all blocks are, too.
    """
    whole = materialize(quantise(vectors, scale))
    asked = materialize(quantise(queries, scale))
    span = whole.agg(
        F.count("*").alias("n"), F.max(F.size("values")).alias("width"),
        F.min(F.array_min("values")).alias("low"), F.max(F.array_max("values")).alias("high"),
    ).first()
    width = max(span.width or 0, asked.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    low, high = min(span.low or 0, 0), max(span.high or 0, 0)  # missing components are zeros
    bits = max(1, (high - low).bit_length())
    blocks, chunks = -(-span.n // BLOCK) or 1, -(-asked.count() // QUERIES) or 1

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("long")

    index = materialize(
        map_arrow(
            whole.withColumn("block", dealt(blocks)).repartition(blocks, "block"),
            build_slices(width, low, bits), "block long, ids binary, slices binary",
        )
    )
    groups = asked.groupBy(dealt(chunks).alias("chunk")).agg(F.collect_list(F.struct("vec_id", "values")).alias("asked"))
    every_chunk, every_block = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (chunks, blocks))
    pairs = index.withColumn("chunk", every_chunk).join(groups.withColumn("block", every_block), ["block", "chunk"])
    found = map_arrow(
        pairs.select("ids", "slices", "asked"), search_blocks(k, width, low, bits), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def matches_of_every_hundredth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of the embeddings whose vec_id is divisible by 100."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))
