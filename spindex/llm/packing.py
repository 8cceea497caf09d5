"""Training sequences without padding: documents cut into power-of-two pieces.

A document of n tokens becomes n // max_length full pieces and one piece for each
binary digit of the rest, longest first. Every piece is a sequence of its own, so no
sequence crosses documents and none holds padding; sequences of one length form a
bucket, from which a trainer draws batches.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.inputs import map_arrow, read
from spindex.llm.tokens import encoded, worker_encoder

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [
        1 << bit for bit in reversed(range(max_length.bit_length())) if rest >> bit & 1
    ]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, max_length: int = 2048
) -> DataFrame:
    """One row per sequence of the documents' tokens.

    docs needs doc_id and text; other columns are ignored. Each document's tokens are
    those of its whole text and then ``end_id``, so a null or empty text gives one
    sequence with the end id alone. A repeated row gives its sequences again, under
    other sequence ids. ``ids`` holds little-endian unsigned 32-bit token ids.

    The bucket is the high part of ``sequence_id``, then comes the task, so the ids of a
    bucket are adjacent and no shuffle is needed to number them. Like other ids that
    Spark makes per task they are unique, not gapless, and fixed once written.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pieces(batches):
        encoder = worker_encoder(tokenizer_path)
        task = TaskContext.get().partitionId() << 33
        made = [0] * max_length.bit_length()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            columns = [[] for _ in range(7)]
            add = [c.append for c in columns]
            texts = batch.column(1).to_pylist()
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(encoder, texts)):
                ids += end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, max_length):
                    bucket = length.bit_length() - 1
                    sequence = (bucket << 57) + task + made[bucket]
                    made[bucket] += 1
                    row = (doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens, sequence, 0)
                    for put, value in zip(add, row):
                        put(value)
                    start += length
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), pieces, PIECES)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store the sequences with one folder per length, as trainers read them."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2,048 tokens; ids as checksums."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    sequences = pack_documents(read(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
