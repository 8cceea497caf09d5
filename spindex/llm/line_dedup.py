"""Removal of passages that were already seen in the corpus.

To find repeats, every line is a piece, and long lines are cut into pieces of at least four
words, at points that depend on the neighbouring words only, so a passage is cut alike
wherever it stands. Every window of three consecutive pieces is hashed. Where a
window occurs more than once, all occurrences but the first in (doc_id, position) order
are covered; overlapping windows are merged into one covered stretch. A stretch is removed
if it holds three whole lines or about ``PASSAGE`` words, so a lone sentence that other texts
also have stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.llm.inputs import map_arrow, read
from spindex.llm.words import hash_words, mix, run_hashes, text_slices

LINES = 3
PIECES = 3  # of a window
PASSAGE = 40  # words that are a passage, however few lines they stand in
MISSED = 6  # words that a covered stretch lacks, on average, at an end within a line
BLANK = np.isin(np.arange(256), (9, 10, 13, 32))
REACH = 3  # a piece ends at the strongest of the gaps this many words around it


def line_starts(words) -> np.ndarray:
    """Indexes of the words that begin a line or a text, and the end."""
    newline = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    return np.unique(np.concatenate([newline, words.first]))


def piece_starts(words) -> np.ndarray:
    """Indexes of the words that begin a piece."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    gap = np.zeros(n + 2 * REACH, np.uint64)
    own = gap[REACH : REACH + n]
    own[1:] = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) | np.uint64(1 << 63)
    newline = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    own[newline[newline < n]] >>= np.uint64(1)  # stronger than any gap without a newline
    texts = words.first[:-1][words.first[:-1] < words.first[1:]]
    own[texts] = 0
    begins = np.ones(n, bool)
    for k in range(1, REACH + 1):
        begins &= own < gap[REACH - k : REACH - k + n]
        begins &= own <= gap[REACH + k : REACH + k + n]
    begins[newline[newline < n]] = True  # a line is never joined to the next one, however short
    begins[texts] = True
    return np.flatnonzero(begins)


def text_pieces(words) -> tuple[np.ndarray, np.ndarray]:
    """First words of all pieces, and for each text the index of its first piece."""
    pieces = piece_starts(words)
    return pieces, np.searchsorted(pieces, words.first)


def hash_windows(batches):
    """(window, check, doc_id, piece, sure) of every window of three pieces.

    Of a window that a slice of texts holds several times, all but the first are repeats for
    ``sure``. They get a window of their own, so a passage in most texts is no large group.
    """
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        for at, texts in text_slices(batch.column(1)):
            words = hash_words(texts)
            pieces, first = text_pieces(words)
            ends = np.append(pieces[1:], len(words.hashes))
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            whole = np.flatnonzero(text[: 1 - PIECES] == text[PIECES - 1 :])  # windows within a text
            starts, stops = pieces[whole], ends[whole + PIECES - 1]
            window = run_hashes(words.hashes, starts, stops).view(np.int64)
            check = run_hashes(mix(~words.hashes), starts, stops).astype(np.uint32).view(np.int32)
            doc_id, piece = doc_ids[at + text[whole]], (whole - first[text[whole]]).astype(np.int32)
            order = np.lexsort((piece, doc_id, check, window))
            window, check, doc_id, piece = (c[order] for c in (window, check, doc_id, piece))
            new = np.ones(len(order), bool)
            new[1:] = (window[1:] != window[:-1]) | (check[1:] != check[:-1])
            lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            sure = (doc_id != doc_id[lead]) | (piece != piece[lead])  # a repeated row is no repeat
            window[sure] = mix(mix(doc_id[sure].view(np.uint64)) + piece[sure].astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (window, check, doc_id, piece, sure)],
                names=["window", "check", "doc_id", "piece", "sure"],
            )


def cut_passages(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """The texts without the passages covered by the windows that start at the given pieces.

    Also returns how many of the windows were in removed passages. Texts without such
    windows are handed back as they are.
    """
    repeats = np.flatnonzero(windows.is_valid().to_numpy(zero_copy_only=False))
    places = np.zeros(len(texts), np.int64)
    places[repeats] = np.arange(len(repeats)) + len(texts)
    places[places == 0] = np.flatnonzero(places == 0)
    cut, removed = cut_repeats(texts.take(pa.array(repeats)), windows.take(pa.array(repeats)))
    counts = np.zeros(len(texts), np.int32)
    counts[repeats] = removed
    whole = pa.concat_arrays([texts, pa.array(cut, texts.type)]).take(pa.array(places))
    return pa.StructArray.from_arrays([whole.cast(pa.string()), pa.array(counts)], ["text", "removed"])


def cut_repeats(texts: pa.Array, windows: pa.Array) -> tuple[list[str], list[int]]:
    """The cut texts, and how many windows were in what was removed from each."""
    kept, removed = [], []
    covers_at = np.append(0, np.cumsum(windows.value_lengths().to_numpy(zero_copy_only=False)))
    all_covers = windows.flatten().to_numpy().astype(np.int64)
    for at, part in text_slices(texts):
        words = hash_words(part)
        pieces, first = text_pieces(words)
        in_line = np.ones(len(words.hashes) + 1, np.int64)  # 0 at a word that begins a line
        in_line[line_starts(words)] = 0
        lines = np.cumsum(1 - in_line)
        blank = np.flatnonzero(BLANK[words.data])
        for i, text in enumerate(part):
            covers = all_covers[covers_at[at + i] : covers_at[at + i + 1]]
            own = pieces[first[i] : first[i + 1]]
            covered = np.zeros(len(own), bool)
            for k in range(PIECES):
                covered[covers + k] = True
            bounds = np.append(own, words.first[i + 1])
            edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
            a, b = bounds[edges[::2]], bounds[edges[1::2]]
            whole = lines[b] - lines[a] - in_line[a]
            passage = (whole >= LINES) | (b - a + MISSED * (in_line[a] + in_line[b]) >= PASSAGE)
            for stretch in np.flatnonzero(~passage):
                covered[edges[2 * stretch] : edges[2 * stretch + 1]] = False
            removed.append(int(covered[covers].sum()))
            if not removed[-1]:
                kept.append(text.as_py())
                continue
            begin, end = words.text_at[i], words.text_at[i + 1]
            # A piece starts behind the last blank before its first word.
            edges = np.flatnonzero(np.diff(~covered, prepend=False, append=False))
            before = np.searchsorted(blank, words.starts[own[edges[edges < len(own)]]]) - 1
            starts = np.maximum(np.where(before >= 0, blank[before] + 1, begin), begin)
            starts = np.append(starts, end)[: len(edges)]
            starts[edges == 0] = begin
            parts = [words.data[x:y].tobytes() for x, y in zip(starts[::2], starts[1::2])]
            kept.append(b"".join(parts).decode())
    return kept, removed


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with repeated passages removed from ``text``, and ``removed_windows``.

    docs needs doc_id (a whole number) and text; other columns pass through, but for an older
    removed_windows, which is replaced. A text that only repeats earlier ones becomes
    empty, if it is as long as a passage. Shorter texts, null and empty texts and rows
    without a doc_id stay as they are. Rows that repeat a doc_id are one document to this
    job: copies of a row are all kept.
    """
    from pyspark.sql.functions import arrow_udf

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    windows = map_arrow(texts, hash_windows, "window long, check int, doc_id long, piece int, sure boolean")
    in_order = Window.partitionBy("window", "check").orderBy("sure", "doc_id", "piece")
    covers = (
        windows.withColumn("place", F.rank().over(in_order))
        .where("sure or place > 1")
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set("piece").alias("__windows"))
    )
    cut = arrow_udf(cut_passages, "struct<text: string, removed: int>")
    return (
        docs.join(covers, F.col("doc_id").cast("long") == F.col("__id"), "left")
        .withColumn("__cut", cut("text", "__windows"))
        .withColumn("text", F.col("__cut.text"))
        .withColumn("removed_windows", F.col("__cut.removed"))
        .drop("__id", "__windows", "__cut")
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text after removing passages repeated in the corpus."""
    return remove_repeated_lines(read(spark, base_dir, "documents")).select("doc_id", "text", "removed_windows")
