"""Which version of an article brought in each word of its current text.

Neighbouring versions are compared pair by pair, each pair on its own. The comparison
gives for every word of the newer text its position in the older one, or the newer version
itself if the word is new. Such maps can be chained in any grouping, so runs of them are
merged level by level, and an article with very many versions is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import WHITESPACE_CHARS, ship_package
from spindex.sources.scratch import materialize

RUN = 16  # neighbouring maps that are merged in one go

SPACES = str.maketrans(dict.fromkeys(WHITESPACE_CHARS, " "))


def words_of(text: str | None) -> list[str]:
    return [word for word in (text or "").translate(SPACES).split(" ") if word]


def kept_words(older: list[str], newer: list[str]) -> list[int]:
    """For each newer word its position in ``older`` along their longest common subsequence, or -1.

    Of several longest ones it is the one with the first positions in ``newer``, then in
    ``older``. A row of the table of lengths is one whole number: its lowest k bits hold a
    zero for every word that the last k older words have in common with the newer ones from
    there on. Only every so many rows are kept, and those between are made again when needed.
    """
    start = 0
    while start < min(len(older), len(newer)) and older[start] == newer[start]:
        start += 1
    found = list(range(start)) + [-1] * (len(newer) - start)
    older, newer = older[start:], newer[start:]
    if not older or not newer:
        return found
    size, full = len(older), (1 << len(older)) - 1
    places, masks = defaultdict(list), defaultdict(int)
    for at, word in enumerate(older):
        places[word].append(at)
    for word in places.keys() & set(newer):
        bits = bytearray(size // 8 + 1)
        for at in places[word]:
            bits[(size - 1 - at) >> 3] |= 1 << ((size - 1 - at) & 7)
        masks[word] = int.from_bytes(bits, "little")

    def row_before(row: int, word: str) -> int:
        same = row & masks.get(word, 0)
        return (row + same | row - same) & full

    step = isqrt(len(newer)) + 1
    row, stored = full, {len(newer): full}
    for i in range(len(newer) - 1, -1, -1):
        row = row_before(row, newer[i])
        if i % step == 0:
            stored[i] = row
    left, j = size - row.bit_count(), 0
    for first in range(0, len(newer), step):
        end = min(first + step, len(newer))
        rows = [stored[end]]
        for i in range(end - 1, first, -1):
            rows.append(row_before(rows[-1], newer[i]))
        for i in range(first, end):
            after = rows.pop()
            at = places.get(newer[i], ())
            k = bisect_left(at, j)
            if not left or k == len(at):
                continue
            rest = size - at[k] - 1
            if rest - (after & ((1 << rest) - 1)).bit_count() == left - 1:
                found[start + i] = start + at[k]
                left, j = left - 1, at[k] + 1
    return found


def compare_versions(batches):
    for batch in batches:
        article, version, older, newer = (column.to_pylist() for column in batch.columns)
        maps = [
            [at if at >= 0 else -1 - own for at in kept_words(words_of(a), words_of(b))]
            for own, a, b in zip(version, older, newer)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(article, pa.int64()), pa.array(version, pa.int32()), pa.array(maps, pa.list_(pa.int32()))],
            names=["article_id", "version", "origin"],
        )


def surviving_words(versions: DataFrame) -> DataFrame:
    """(article_id, version, n_added, n_surviving) of every version.

    versions needs article_id, version (consecutive whole numbers from 0 or 1) and text. Words
    are what stands between whitespace; a null text has none. ``n_added`` counts the
    words that the version before lacks, ``n_surviving`` those of them that are still in the
    last version.
    """
    ship_package(versions.sparkSession)
    newer = versions.select("article_id", "version", F.col("text").alias("newer"))
    older = versions.select("article_id", (F.col("version") + 1).alias("version"), F.col("text").alias("older"))
    pairs = newer.join(older, ["article_id", "version"], "left").select("article_id", "version", "older", "newer")
    maps = materialize(pairs.mapInArrow(compare_versions, "article_id long, version int, origin array<int>"))
    added = maps.select("article_id", "version", F.size(F.filter("origin", lambda at: at < 0)).alias("n_added"))

    def chain(before, after):
        return F.transform(after["origin"], lambda at: F.when(at < 0, at).otherwise(F.get(before, at)))

    while maps.agg(F.max("version")).first()[0]:
        run = F.array_sort(F.collect_list(F.struct("version", "origin")))
        runs = maps.groupBy("article_id", F.floor(F.col("version") / RUN).cast("int").alias("run")).agg(run.alias("maps"))
        merged = F.aggregate(F.slice("maps", 2, RUN), F.col("maps")[0]["origin"], chain)
        maps = materialize(runs.select("article_id", F.col("run").alias("version"), merged.alias("origin")))
    surviving = (
        maps.select("article_id", F.explode("origin").alias("origin"))
        .withColumn("version", -1 - F.col("origin"))
        .groupBy("article_id", "version")
        .agg(F.count("*").alias("n_surviving"))
    )
    return added.join(surviving, ["article_id", "version"], "left").select(
        "article_id", "version", F.col("n_added").cast("long"), F.coalesce("n_surviving", F.lit(0)).alias("n_surviving")
    )
