"""Stored indexes, their publication records and the catalog.

Everything derived from one corpus lies in a folder of its own under the store root
(``spindex.store.dir``, else ``<warehouse>/spindex``):

``builds/run=<id>/index_name=generated_index_<N>/``
    Each build writes its indexes to a new folder, which never changes afterwards.
    Rows are range-partitioned and sorted by (term, article_id), so Parquet min/max
    statistics let term lookups skip row groups and a very common term is spread
    over many files.
``records/<id>/``
    One small JSON file per finished build, under a path that no other job writes
    to. Readers find an index through its newest record only. So an index is
    replaced whole, a build that stopped is never seen, jobs may build and read at
    the same time, and what a reader opened stays readable.
``catalogs/<id>/``
    Catalogs (size, index_name), written after every index of a series; the newest
    counts.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spindex.sources.scratch import shared_dir

STORE_CONF = "spindex.store.dir"
POSTINGS_PER_TASK = 1_000_000  # that one task sorts and writes
INDEX_PREFIX = "generated_index_"
FULL_INDEX_NAME = INDEX_PREFIX + "all"

POSTINGS = StructType(
    [
        StructField("term", StringType()),
        StructField("article_id", LongType()),
        StructField("tf", LongType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("index_name", StringType()),
        StructField("n_postings", LongType()),
        StructField("n_bytes", LongType()),
        StructField("fingerprint", StringType()),
        StructField("run_id", StringType()),
        StructField("written_at_ms", LongType()),
    ]
)

CATALOG = StructType(
    [
        StructField("size", LongType()),
        StructField("index_name", StringType()),
        StructField("run_id", StringType()),
        StructField("written_at_ms", LongType()),
    ]
)


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "spindex")


def index_name(size: int | None) -> str:
    return FULL_INDEX_NAME if size is None else f"{INDEX_PREFIX}{size}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    p, fs = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of an input table: qualified path, bytes, file count and mtime."""
    p, fs = _hadoop_path(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return "|".join(
        str(x)
        for x in (
            fs.makeQualified(p).toString(),
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        )
    )


def corpus_folder(spark: SparkSession, base_dir: str) -> str:
    """The folder of everything stored for the corpus in ``base_dir``."""
    p, fs = _hadoop_path(spark, base_dir)
    digest = hashlib.sha1(fs.makeQualified(p).toString().encode()).hexdigest()[:16]
    return f"{store_root(spark)}/corpus-{digest}"


def new_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """A path for one result of one run, which no other run writes to."""
    return f"{corpus_folder(spark, base_dir)}/{name}/{uuid.uuid4().hex}"


class IndexStore:
    """Reads and writes the stored indexes of one corpus."""

    def __init__(self, spark: SparkSession, base_dir: str):
        shared_dir(spark)
        self.spark = spark
        self.root = corpus_folder(spark, base_dir)
        self.builds_path = f"{self.root}/builds"

    # -- records --------------------------------------------------------------
    def _publish(self, kind: str, run_id: str, rows: list[tuple], schema: StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{self.root}/{kind}/{run_id}")

    def _published(self, kind: str, schema: StructType) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(f"{self.root}/{kind}/*")

    def _newest(self, fingerprint: str | None = None) -> dict:
        """The newest record of every index, by name: at most a row per index size."""
        newest = (
            self._published("records", MANIFEST)
            .groupBy("index_name")
            .agg(F.max_by(F.struct("n_postings", "n_bytes", "fingerprint", "run_id"),
                          F.struct("written_at_ms", "run_id")).alias("m"))
            .select("index_name", "m.*")
        )
        rows = {r["index_name"]: r for r in newest.collect()}
        return {n: r for n, r in rows.items() if fingerprint in (None, r["fingerprint"])}

    def completed(self, fingerprint: str | None = None) -> dict[str, int]:
        """index_name -> row count of every published index."""
        return {n: r["n_postings"] for n, r in self._newest(fingerprint).items()}

    def _folder(self, name: str, run_id: str) -> str:
        return f"{self.builds_path}/run={run_id}/index_name={name}"

    def _folder_bytes(self, name: str, run_id: str) -> int | None:
        p, fs = _hadoop_path(self.spark, self._folder(name, run_id))
        return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else None

    def intact(self, fingerprint: str | None = None) -> set[str]:
        """Names of the published indexes whose folder still holds the recorded bytes,
        a metadata-only check that needs no scan."""
        return {
            n for n, r in self._newest(fingerprint).items() if self._folder_bytes(n, r["run_id"]) == r["n_bytes"]
        }

    # -- indexes --------------------------------------------------------------
    def write(self, postings: DataFrame, names: list[str], fingerprint: str = "") -> None:
        """Store postings (index_name, term, article_id, tf) as the named indexes.

        A named index without postings is published as empty.
        """
        run_id = uuid.uuid4().hex
        # Range partitioning samples its input in a job of its own; materializing
        # the postings first keeps that sample (and the row counts below) from
        # re-running the text analysis that produced them.
        built = postings.select("index_name", "term", "article_id", "tf").checkpoint()
        counts = dict(built.groupBy("index_name").count().collect())
        # Postings take few bytes when they move, so tasks are cut by their number instead.
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-sum(counts.values()) // POSTINGS_PER_TASK))
        (
            built.repartitionByRange(tasks, "index_name", "term", "article_id")
            .sortWithinPartitions("index_name", "term", "article_id")
            .write.partitionBy("index_name")
            .parquet(f"{self.builds_path}/run={run_id}")
        )
        now = int(time.time() * 1000)
        self._publish("records", run_id, [
            (n, counts.get(n, 0), self._folder_bytes(n, run_id), fingerprint, run_id, now) for n in names
        ], MANIFEST)

    def read_named(self, names: list[str]) -> DataFrame:
        """(index_name, term, article_id, tf) of the named indexes; one never published is an error."""
        newest = self._newest()
        missing = [n for n in names if n not in newest]
        if missing:
            raise FileNotFoundError(f"no stored index {', '.join(missing)} under {self.root}")
        schema = StructType(POSTINGS.fields + [StructField("index_name", StringType()), StructField("run", StringType())])
        folders = [self._folder(n, newest[n]["run_id"]) for n in names if newest[n]["n_postings"]]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("run")
        return self.spark.read.schema(schema).option("basePath", self.builds_path).parquet(*folders).drop("run")

    def read(self, name: str) -> DataFrame:
        """One stored index (term, article_id, tf)."""
        return self.read_named([name]).select("term", "article_id", "tf")

    def read_sizes(self, sizes: list[int]) -> DataFrame:
        """Several stored indexes as one table (size, term, article_id, tf)."""
        size = F.substring("index_name", F.lit(len(INDEX_PREFIX) + 1), F.lit(20)).cast("long")
        return self.read_named([index_name(s) for s in sizes]).select(size.alias("size"), "term", "article_id", "tf")

    # -- catalog --------------------------------------------------------------
    def write_catalog(self, sizes: list[int]) -> None:
        run_id, now = uuid.uuid4().hex, int(time.time() * 1000)
        self._publish("catalogs", run_id, [(s, index_name(s), run_id, now) for s in sizes], CATALOG)

    def read_catalog(self) -> DataFrame:
        catalogs = self._published("catalogs", CATALOG)
        newest = catalogs.agg(F.max_by("run_id", F.struct("written_at_ms", "run_id"))).first()[0]
        if newest is None:
            raise FileNotFoundError(f"no catalog under {self.root}")
        return catalogs.where(F.col("run_id") == newest).select("size", "index_name")
