"""Language of texts by cross-parsing against labelled text of each language.

A text is read as a chain of phrases, each the longest match with the labelled text of
one language. The fewer phrases a language needs, the closer the text is to it. A suffix
automaton of the labelled text finds the matches; its transitions are laid out as one
table, so that many stretches of text are parsed against all languages at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.llm.inputs import excerpt, fold, pick_labelled, read
from spindex.llm.words import text_slices

LABELLED_BYTES = 20_000  # of letters and gaps that an automaton is built from
STRETCH = 256  # bytes parsed one after the other; a phrase ends where its stretch ends
UNKNOWN = "und"
GAP = 32
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the lower-cased texts, each run of non-letters as one gap.

    Also returns where each text starts in them, and the end.
    """
    lowered = pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())
    at = np.frombuffer(lowered.buffers()[1], np.int64, len(lowered) + 1, 8 * lowered.offset)
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    # Dashes, quotes and other signs are U+2000 to U+2BFF and U+2E00 to U+2E7F: byte 0xE2 and
    # then less than 0xB0, 0xB8 or 0xB9. Between and after them are letters, as Tifinagh.
    second = np.append(data[1:], np.uint8(0))
    sign = (data == 0xE2) & ((second < 0xB0) | (second == 0xB8) | (second == 0xB9))
    inside = LETTER[data] & ~sign
    for k in (1, 2):
        inside[k:] &= ~sign[: len(data) - k]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    starts = np.concatenate([[0], np.cumsum(keep)])[at]
    return np.where(inside, data, GAP).astype(np.uint8)[keep], starts


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in text:
        state, new = last, len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = moves[state][symbol]
            if lengths[target] > lengths[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = links[state]
                target = copy
            links[new] = target
        last = new
    return moves


@dataclass
class Parser:
    """Parses against all languages; entry 2 * row + 1 of ``table`` ends a phrase."""

    symbols: np.ndarray  # column of each byte
    table: np.ndarray
    starts: np.ndarray  # row of each language's start state
    bits: np.ndarray  # weight of a phrase: the more labelled text, the longer matches are

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Weighted phrases of each text (rows) in each language, and the texts' lengths."""
        data, at = letters(texts)
        sizes = np.diff(at)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        begin = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        length = np.minimum(sizes[owner] - begin, STRETCH)
        order = np.argsort(-length, kind="stable")  # stretches that end first drop off the end
        begin, length, owner = (at[owner] + begin)[order], length[order], owner[order]
        active = np.searchsorted(-length, -np.arange(STRETCH), "left")
        columns = self.symbols[data]
        state = np.repeat(2 * self.starts[:, None], len(owner), 1)
        ended = np.ones(state.shape, np.int32)
        for step in range(STRETCH):
            n = active[step]
            if not n:
                break
            state[:, :n] = self.table[(state[:, :n] >> 1) + columns[begin[:n] + step]]
            ended[:, :n] += state[:, :n] & 1
        return np.array(
            [b * np.bincount(owner, e, len(texts)) for b, e in zip(self.bits, ended)]
        ).T, sizes


@lru_cache(2)
def parser(labelled: tuple[bytes, ...]) -> Parser:
    used = np.unique(np.frombuffer(b"".join(labelled), np.uint8))
    width = len(used) + 1  # column 0 is for bytes that no labelled text has
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, width)
    tables, starts, rows = [], [], 0
    for text in labelled:
        moves = suffix_automaton(text)
        table = np.full((len(moves), width), -1, np.int64)
        for state, targets in enumerate(moves):
            table[state, symbols[list(targets)]] = list(targets.values())
        again = np.where(table[0] >= 0, table[0], 0)  # a phrase ends, the next one begins
        ended = table < 0
        table = np.where(ended, again, table)
        tables.append((2 * (rows + table) * width + ended).astype(np.int32).reshape(-1))
        starts.append(rows * width)
        rows += len(moves)
    bits = np.log2([2 + len(text) for text in labelled])
    return Parser(symbols, np.concatenate(tables), np.array(starts, np.int32), bits)


def learn_languages(
    docs: DataFrame, labels: DataFrame, per_language: int = 400, max_chars: int = 5_000
) -> dict[str, bytes]:
    """Labelled text per language, from at most ``per_language`` documents of each.

    ``labels`` holds (doc_id, label). Of what the picked texts hold, at most
    ``LABELLED_BYTES`` are used; each text gives an equal share, from a place
    that depends on its doc_id. Of texts with more than ``max_chars`` letters and gaps an
    excerpt is taken. A language of which no text has a letter is not learned.
    """
    usable = docs.where(F.col("text").rlike(r"\p{L}"))
    dense = F.regexp_replace("text", r"[\x00-@\[-`{-\x7F]+", " ")  # so that an excerpt meets letters
    sample = (
        pick_labelled(usable, labels, per_language)
        .select("doc_id", "label", excerpt(dense, max_chars).alias("text"))
        .orderBy("label", "doc_id")
        .toPandas()
    )
    out = {}
    for label, rows in sample.groupby("label"):
        data, at = letters(pa.array(rows.text, pa.string()))
        sizes, wanted = np.diff(at), min(LABELLED_BYTES, len(data))
        share = max(50, LABELLED_BYTES // len(rows))
        while np.minimum(sizes, share).sum() < wanted:  # short texts leave room
            share += share // 8
        # From any place, as many texts may open with the same header or menu.
        places = [crc32(str(i).encode()) % max(1, n - share + 1) for i, n in zip(rows.doc_id, sizes)]
        text = b"".join(data[a + p : min(a + p + share, b)].tobytes() for a, b, p in zip(at[:-1], at[1:], places))
        if LETTER[np.frombuffer(text, np.uint8)].any():
            out[str(label)] = text[:LABELLED_BYTES]
    return out


def predict_languages(docs: DataFrame, labelled: dict[str, bytes]) -> DataFrame:
    """docs with ``language`` (struct of lang and score).

    docs needs a text column; other columns pass through. The score is 1 for a clear
    winner and goes towards 1 / languages for a tie, which the language first in
    alphabetical order wins. A text that is null or has no letter, and every text where
    no language was learned, gets lang ``und`` and score 0.
    """
    from pyspark.sql.functions import arrow_udf

    from spindex.functions.text import ship_package

    ship_package(docs.sparkSession)
    names = sorted(labelled)
    texts_of = tuple(labelled[n] for n in names)

    @arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, part in text_slices(texts.fill_null("")):
            if not names:
                langs += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                continue
            cost, _ = parser(texts_of).phrases(part)
            best = cost.argmin(1)
            known = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            above = (cost - cost.min(1, keepdims=True)) / 10
            scores.append(np.where(known, 1 / np.exp(-np.minimum(above, 50)).sum(1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
            names=["lang", "score"],
        )

    return docs.withColumn("language", language("text"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the labels is held out."""
    docs = read(spark, base_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labelled = learn_languages(
        docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    )
    return predict_languages(docs.select("doc_id", "text"), labelled).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
