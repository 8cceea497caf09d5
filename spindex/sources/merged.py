"""Stored tables that later runs merge their changes into.

A table lies in buckets by a hash of its key. A change writes the buckets that it touches
to a folder of its own, then publishes the table's new state with one small record. Readers
take every bucket from the folder that the newest record names. So a merge rewrites only
what it must, one that stopped is never seen, and what a reader opened stays readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.sources.scratch import materialize
from spindex.sources.store import folder_bytes, list_names

BUCKETS = 16
BUCKET_BYTES = 256 << 20


def buckets_for(spark: SparkSession, path: str) -> int:
    """How many buckets suit a table made from the files in ``path``."""
    return max(BUCKETS, folder_bytes(spark, path) // BUCKET_BYTES)


class BucketTable:
    """A Parquet table partitioned by ``bucket`` = hash(key) mod n, merged by bucket.

    One job at a time may write; of two that publish the same state, the second fails.
    ``buckets`` counts for a new table only, an existing one keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets

    def _state(self) -> dict[int, str | None]:
        """The folder of every bucket (None for an empty one), from the newest finished record."""
        for name in sorted(list_names(self.spark, f"{self.path}/records"), reverse=True):
            record = f"{self.path}/records/{name}"
            if any(n[0] not in "._" for n in list_names(self.spark, record)):
                return {r.bucket: r.run for r in self.spark.read.schema("bucket int, run string").json(record).collect()}
        return {}

    def _rows(self, state: dict[int, str | None], buckets) -> DataFrame:
        folders = [f"{self.path}/data/run={state[b]}/bucket={b}" for b in buckets if state.get(b)]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _publish(self, rows: DataFrame, state: dict[int, str | None]) -> None:
        """Store rows as the new content of the buckets that ``state`` maps to an empty name."""
        run = uuid.uuid4().hex
        columns = self.spark.createDataFrame([], self.schema).columns
        (
            rows.select(*columns, self._bucket(len(state)).alias("bucket"))
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
            .parquet(f"{self.path}/data/run={run}")
        )
        filled = set(list_names(self.spark, f"{self.path}/data/run={run}"))
        new = [(b, (run if f"bucket={b}" in filled else None) if old == "" else old) for b, old in state.items()]
        last = max(map(int, list_names(self.spark, f"{self.path}/records")), default=0)
        record = self.spark.createDataFrame(new, "bucket int, run string").coalesce(1)
        record.write.option("ignoreNullFields", False).json(f"{self.path}/records/{last + 1:012d}")

    def exists(self) -> bool:
        return bool(self._state())

    def read(self) -> DataFrame:
        """The table as last published; without rows if it never was."""
        state = self._state()
        return self._rows(state, state)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""
        self._publish(rows, dict.fromkeys(range(len(self._state()) or self.buckets), ""))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Rewrite the buckets that hold keys of ``changes``: combine(old_rows, changes) is
        their new content."""
        state = self._state()
        if not state:
            return self.replace(combine(self._rows(state, ()), changes))
        changes = materialize(changes)
        touched = [r[0] for r in changes.select(self._bucket(len(state))).distinct().collect()]
        if touched:
            self._publish(combine(self._rows(state, touched), changes), state | dict.fromkeys(touched, ""))
