"""Token files in canonical, length-limited Huffman code.

The code comes from the counts of all ids, so frequent ids take few bits. Ids are coded
in blocks of ``BLOCK`` ids. A document stores the bit offset of each of its blocks, so
blocks are decoded independently of each other, many at a time, by one table lookup per
id: the next ``limit`` bits of a block select the id and the length of its code.

Layout of a token file set (a folder):

``code/``       one row: the code length of every id and the bit limit
``documents/``  one row per document, sorted by doc_id within and across parts: doc_id,
                part, first (tokens before it in its part), tokens, checkpoints, payload
``parts/``      tokens of each part, from which a document's global start follows
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.llm.inputs import map_arrow, read
from spindex.llm.tokens import encoded, worker_encoder
from spindex.sources.scratch import materialized, shared_dir

BLOCK = 512
LIMIT = 18


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit in codes of {limit} bits")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used].astype(np.float64)
    leaves = len(used)
    weight, levels = coins, []
    for _ in range(limit - 1):
        pairs = weight[: len(weight) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([coins, pairs])
        order = np.argsort(merged, kind="stable")
        levels.append(order)
        weight = merged[order]
    taken = 2 * leaves - 2
    for order in reversed(levels):  # leaves among the cheapest items lengthen by a bit
        chosen = order[:taken]
        leaf = chosen[chosen < leaves]
        lengths[used[leaf]] += 1
        taken = 2 * (taken - len(leaf))
    lengths[used[:taken]] += 1
    return lengths


class Codec:
    """Encoder and decoder for one set of code lengths."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT):
        self.lengths, self.limit = lengths.astype(np.uint64), limit
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        widths = lengths[order].astype(np.int64)
        spans = np.int64(1) << (limit - widths)  # table entries of each code, in order
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (limit - widths)
        self.ids = np.zeros(1 << limit, np.uint32)
        self.widths = np.ones(1 << limit, np.uint8)
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(order, spans)
        self.widths[:filled] = np.repeat(widths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed codes, and the bit offset of every block."""
        widths = self.lengths[ids]
        ends = np.cumsum(widths)
        at = ends - widths
        word = (at >> np.uint64(5)).astype(np.int64)
        shifted = self.codes[ids] << (np.uint64(64) - widths - (at & np.uint64(31)))
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(shifted, firsts) if len(ids) else shifted
        out = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint64)
        out[word[firsts]] += sums >> np.uint64(32)
        out[word[firsts] + 1] += sums & np.uint64(0xFFFFFFFF)
        size = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        return out.astype(">u4").tobytes()[:size], at[::BLOCK].astype(np.int64)

    def decode(self, payloads: list[bytes], checkpoints: list, tokens: list[int]) -> list[np.ndarray]:
        """The ids of many documents, all their blocks side by side."""
        if not payloads:
            return []
        bases = np.cumsum([0] + [8 * len(p) for p in payloads])
        joined = b"".join(payloads)
        joined += bytes(16 - len(joined) % 4)
        words = np.frombuffer(joined, ">u4").astype(np.uint64)
        words = (words[:-1] << np.uint64(32)) | words[1:]
        per_doc = [-(-n // BLOCK) for n in tokens]
        at = np.concatenate([b + np.asarray(c, np.int64) for b, c in zip(bases, checkpoints)] or [[]])
        sizes = np.full(len(at), BLOCK)
        last = np.cumsum(per_doc) - 1
        for i, n in zip(last, tokens):
            if n % BLOCK:
                sizes[i] = n % BLOCK
        order = np.argsort(-sizes, kind="stable")  # blocks that end first drop off the end
        at, alive = at[order].astype(np.int64), np.searchsorted(-sizes[order], -np.arange(BLOCK), "left")
        out = np.zeros((BLOCK, len(at)), np.uint32)
        shift, mask = 64 - self.limit, (1 << self.limit) - 1
        for step in range(BLOCK):
            n = alive[step]
            if not n:
                break
            now = at[:n]
            window = (words[now >> 5] >> (shift - (now & 31)).astype(np.uint64)).astype(np.int64) & mask
            out[step, :n] = self.ids[window]
            now += self.widths[window]
        back = np.empty(len(at), np.int64)
        back[order] = np.arange(len(at))
        rows = np.ascontiguousarray(out.T)[back].reshape(-1)
        starts = (np.cumsum(per_doc) - per_doc) * BLOCK
        return [rows[s : s + n] for s, n in zip(starts, tokens)]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, vocabulary: int) -> DataFrame:
    """(doc_id, ids): each whole text's ids and the end id, in two or four bytes each."""
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def run(batches):
        encoder = worker_encoder(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [
                np.frombuffer(i + end, "<u4").astype(width).tobytes()
                for i in encoded(encoder, batch.column(1).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"]
            )

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary")


def count_ids(tokenized: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents; the result is as long as the vocabulary."""
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def run(batches):
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    rows = tokenized.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, limit: int = LIMIT
) -> None:
    """Write the ids of all documents to a token file set at ``path``, a new folder.

    docs needs doc_id and text; other columns are ignored. A null or empty text is stored
    as the end id alone, an empty table as a set without documents. Rows that repeat a
    doc_id are all stored, one after the other.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    with materialized(tokenize(docs, tokenizer_path, end_id, vocabulary)) as tokenized:
        lengths = code_lengths(count_ids(tokenized, vocabulary), limit)
        spark.createDataFrame(
            [(limit, bytearray(lengths.tobytes()))], "limit int, lengths binary"
        ).coalesce(1).write.parquet(f"{path}/code")

        def code(batches):
            codec = Codec(lengths, limit)
            part, before = TaskContext.get().partitionId(), 0
            for batch in batches:
                ids = [np.frombuffer(i.as_buffer(), width) for i in batch.column(1)]
                coded = [codec.encode(i) for i in ids]
                tokens = np.array([len(i) for i in ids], np.int64)
                first = before + np.cumsum(tokens) - tokens
                before += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(first),
                        batch.column(0),
                        pa.array(tokens),
                        pa.array([c[1] for c in coded], pa.list_(pa.int64())),
                        pa.array([c[0] for c in coded], pa.binary()),
                    ],
                    names=["part", "first", "doc_id", "tokens", "checkpoints", "payload"],
                )

        columns = "part int, first long, doc_id long, tokens long, checkpoints array<long>, payload binary"
        (
            tokenized.repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(code, columns)
            .write.option("compression", "none")
            .parquet(f"{path}/documents")
        )
    stored = spark.read.parquet(f"{path}/documents")
    stored.groupBy("part").agg(F.sum("tokens").alias("tokens")).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, tokens, ids) of a token file set; ids are little-endian unsigned 32-bit.

    ``start`` counts the ids of all documents before this one in doc_id order.
    """
    limit, lengths = spark.read.parquet(f"{path}/code").select("limit", "lengths").first()
    lengths = np.frombuffer(bytes(lengths), np.uint8)

    def run(batches):
        codec = Codec(lengths, limit)
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                payloads = [p.as_py() for p in rows.column(4)]
                points = [np.asarray(c.values) for c in rows.column(3)]
                ids = codec.decode(payloads, points, rows.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     rows.column(5)],
                    names=["doc_id", "first", "tokens", "ids", "part"],
                )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{path}/parts").select(  # one row per part file
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")
    )
    documents = spark.read.parquet(f"{path}/documents").select(
        "doc_id", "first", "tokens", "checkpoints", "payload", "part"
    )
    return (
        map_arrow(documents, run, "doc_id long, first long, tokens long, ids binary, part int")
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("base") + F.col("first")).alias("start"), "tokens", "ids")
    )


def coded_token_checksums(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Huffman-coded token files and report what the files hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{shared_dir(spark)}/tokens-{os.urandom(8).hex()}"
    write_tokens(read(spark, base_dir, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", F.col("tokens").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
