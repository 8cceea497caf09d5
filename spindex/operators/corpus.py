"""Corpus operators: projections, load-order slices and the latest text per article.

"The first N rows in load order" is a selection problem. Sorting the whole corpus
or ranking it with an unpartitioned window would funnel every row through one
task, so ``load_order_cutoffs`` finds the load_seq of the N-th row with a few
histogram passes instead: each pass counts rows per value bucket (a tiny,
bounded result), keeps the bucket holding the N-th row and splits it again. The
slice is then a plain ``load_seq <= cutoff`` filter that reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMN = "load_seq"
HISTOGRAM_BUCKETS = 4096

CORPUS_COLUMNS = ("revision_id", "article_id", "load_seq", "text")


@dataclass(frozen=True)
class Cutoff:
    """The N-th row in load order has order value ``value``; ``copies`` of the rows
    holding exactly that value belong to the first N rows. ``value`` is None when
    the table has fewer than N rows, so the slice is the whole table."""

    value: int | None
    copies: int = 0


def validate_size(n) -> None:
    if n is not None and n < 1:
        raise ValueError(f"corpus size must be at least 1, got {n}")


def corpus_scan(articles: DataFrame) -> DataFrame:
    return articles.select(*CORPUS_COLUMNS)


def load_order_cutoffs(rows: DataFrame, sizes, order_col: str = ORDER_COLUMN,
                       buckets: int = HISTOGRAM_BUCKETS) -> dict[int, Cutoff]:
    """Cutoff of the first n rows in ascending ``order_col`` for every n in sizes.

    Repeated rows count as rows. Runs one small aggregation per refinement pass,
    shared by all sizes; only per-bucket counts reach the driver.
    """
    for n in sizes:
        validate_size(n)
    col = F.col(order_col)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")
    ).first()
    result: dict[int, Cutoff] = {}
    pending: dict[int, tuple[int, int, int]] = {}
    for n in sorted(set(sizes)):
        if n > stats["n"]:
            result[n] = Cutoff(None)
        else:
            pending[n] = (stats["lo"], stats["hi"], n)
    while pending:
        ranges = sorted({(lo, hi) for lo, hi, _ in pending.values()})
        widths = {r: max(1, -(-(r[1] - r[0] + 1) // buckets)) for r in ranges}
        range_id: Column | None = None
        bucket: Column | None = None
        in_any: Column | None = None
        for i, (lo, hi) in enumerate(ranges):
            inside = (col >= F.lit(lo)) & (col <= F.lit(hi))
            b = F.floor((col - F.lit(lo)) / F.lit(widths[(lo, hi)])).cast("long")
            range_id = F.when(inside, F.lit(i)) if range_id is None else range_id.when(inside, F.lit(i))
            bucket = F.when(inside, b) if bucket is None else bucket.when(inside, b)
            in_any = inside if in_any is None else (in_any | inside)
        hist = (
            rows.where(in_any)
            .groupBy(range_id.alias("r"), bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in hist:
            counts.setdefault(row["r"], []).append((row["b"], row["c"]))
        next_pending = {}
        for n, (lo, hi, rank) in pending.items():
            rid = ranges.index((lo, hi))
            width = widths[(lo, hi)]
            seen = 0
            for b, c in sorted(counts.get(rid, [])):
                if seen + c >= rank:
                    b_lo = lo + b * width
                    b_hi = min(hi, b_lo + width - 1)
                    if width == 1:
                        result[n] = Cutoff(b_lo, rank - seen)
                    else:
                        next_pending[n] = (b_lo, b_hi, rank - seen)
                    break
                seen += c
        pending = next_pending
    return result


def load_order_slice(rows: DataFrame, cutoff: Cutoff, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Rows up to and including the cutoff value (all copies of the last row).

    Exact copies share load_seq, so keeping every copy of the boundary row does not
    change any article's latest text or the set of articles.
    """
    if cutoff.value is None:
        return rows
    return rows.where(F.col(order_col) <= F.lit(cutoff.value))


def corpus_head(rows: DataFrame, n: int | None, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Exactly the first n rows in load order, repeated copies counted as rows."""
    if n is None:
        return rows
    cutoff = load_order_cutoffs(rows, [n], order_col)[n]
    if cutoff.value is None:
        return rows
    col = F.col(order_col)
    before = rows.where(col < F.lit(cutoff.value))
    boundary = rows.where(col == F.lit(cutoff.value)).limit(cutoff.copies)
    return before.unionByName(boundary)


def one_row_each(rows: DataFrame, key: list[str]) -> DataFrame:
    """Any one of the rows of every key.

    Rows are spread over tasks by key before copies are dropped. A task that reads a large
    file would else sort all its texts at once.
    """
    others = [c for c in rows.columns if c not in key]
    spread = rows.repartition(*key).groupBy(*key).agg(F.first(F.struct(*others)).alias("_row"))
    return spread.select(*[c if c in key else F.col("_row")[c].alias(c) for c in rows.columns])


def latest_rows(rows: DataFrame, columns=("revision_id", "load_seq", "text"),
                order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per article_id: the columns of its row with the largest load_seq.

    That row is found by ids alone. Only its text moves then, so neither an article with
    very many deliveries nor a large file fills a task with texts.
    """
    by = ["article_id", order_col]
    newest = rows.groupBy("article_id").agg(F.max(order_col).alias(order_col))
    held = rows.select(*dict.fromkeys([*by, *columns])).join(newest, by, "left_semi")
    return one_row_each(held, by).select("article_id", *columns)


def latest_per_article(rows: DataFrame) -> DataFrame:
    """Latest delivery per article plus the number of distinct deliveries.

    The deliveries are counted without their texts, which only the latest-text
    aggregation shuffles, one per article and task."""
    counts = rows.groupBy("article_id").agg(F.count_distinct("load_seq").alias("n_deliveries"))
    return latest_rows(rows, ("revision_id", "load_seq", "text")).join(counts, "article_id").select(
        "article_id", "revision_id", "load_seq", "text", "n_deliveries"
    )
