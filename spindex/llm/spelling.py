"""Spelling variants: words that differ by one letter, found with a frequency-vector trie.

A word is described by how often it holds each letter. The trie arranges words by these
counts, one letter a level. One inserted, deleted or replaced letter changes at most one
count by +1 and one by -1, so a depth-first search for a word follows only branches
within a budget of one surplus and one deficit. Words in the leaves it reaches are verified.

The top levels of the trie are keys that Spark deals to tasks: a word is stored under its
own key and searched for under every key within the budget.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.llm.inputs import map_arrow
from spindex.sources.scratch import materialize

RUN = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "entiraoshludcgmpbvfwyzkxjq"  # levels of the trie; frequent letters split best
BLOCK = 20_000  # words of one key that are searched at once
LEAF = 8  # a node of so few words is a leaf
CELLS = 1 << 22  # characters compared at once

_GROUP = np.arange(1 << 16) % len(LETTERS)
_GROUP[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
_PLACES = np.random.default_rng(11).integers(1, 1 << 62, len(LETTERS)) * 2 + 1  # of counts in a key


def text_words(docs: DataFrame, least: int = 6) -> DataFrame:
    """(doc_id, word): every run of at least ``least`` Latin letters, A-Z in lower case."""
    text = F.coalesce("text", F.lit(""))
    runs = F.regexp_extract_all(text, F.lit(f"{RUN}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lowered("word"))


def lowered(word: str) -> Column:
    """The word with A-Z in lower case; no other letter changes."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, UPPER.lower()))


class Words:
    """Words as code points and letter counts."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(words)), self.sizes)
        cells = owner * len(LETTERS) + _GROUP[self.codes & 0xFFFF]
        self.counts = np.bincount(cells, minlength=len(words) * len(LETTERS)).reshape(-1, len(LETTERS))


def key_levels(words: int) -> int:
    """Levels of the trie that form a key, so that a key has few words."""
    return min(len(LETTERS), max(2, math.ceil(math.log(max(words, 1) / BLOCK, 3))))


def place_words(levels: int):
    """Rows (key, query, word, n): one to be found under the word's key, others that search."""
    places = _PLACES[:levels]
    pairs = (places[:, None] - places)[~np.eye(levels, dtype=bool)]
    steps = np.concatenate([[0], [0], places, -places, pairs])  # the first one is the stored word
    query = np.arange(len(steps)) > 0

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                keys = Words(part.column(0).to_pylist()).counts[:, :levels] @ places
                rows = pa.array(np.repeat(np.arange(len(part)), len(steps)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((keys[:, None] + steps).reshape(-1)),
                        pa.array(np.tile(query, len(part))),
                        part.column(0).take(rows),
                        part.column(1).take(rows),
                    ],
                    names=["key", "query", "word", "n"],
                )

    return run


def one_edit_apart(a: Words, b: Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether word i of a and word j of b differ by exactly one letter.

    They do if what they share at the beginning and at the end leaves one letter over.
    """
    longest = np.maximum(a.sizes[i], b.sizes[j])
    near = np.abs(a.sizes[i] - b.sizes[j]) <= 1
    order = np.flatnonzero(near)
    order = order[np.argsort(-longest[order], kind="stable")]
    at = 0
    while at < len(order):
        part = order[at : at + max(1, CELLS // int(longest[order[at]]))]
        at += len(part)
        x, y, most = i[part], j[part], longest[part]
        steps = np.arange(int(most[0]))
        shared = np.zeros(len(part), np.int64)
        least = np.minimum(a.sizes[x], b.sizes[y])[:, None]
        for first, sign in ((0, 1), (-1, -1)):  # from the beginning, then from the end
            left = (a.starts[x] + (a.sizes[x] - 1 if first else 0))[:, None] + sign * steps
            right = (b.starts[y] + (b.sizes[y] - 1 if first else 0))[:, None] + sign * steps
            same = a.codes.take(left, mode="clip") == b.codes.take(right, mode="clip")
            shared += np.logical_and.accumulate(same & (steps < least), axis=1).sum(1)
        near[part] = (shared >= most - 1) & (shared < 2 * most)  # equal words share all, twice
    return near


class Trie:
    """Words in the order of their letter counts; a node is a range of them at a depth."""

    def __init__(self, words: list[str], n: np.ndarray):
        order = np.lexsort(Words(words).counts.T[::-1])
        self.found = Words([words[k] for k in order])
        self.n = n[order]

    def leaves(self, counts: np.ndarray):
        """Depth-first: (first word, end, queries) of every leaf that queries reach."""
        everyone = np.arange(len(counts))
        stack = [(0, len(self.n), 0, everyone, np.ones(len(counts), bool), np.ones(len(counts), bool))]
        while stack:
            low, high, depth, queries, surplus, deficit = stack.pop()
            if high - low <= LEAF or depth == len(LETTERS):
                yield low, high, queries
                continue
            level = self.found.counts[low:high, depth]
            cuts = np.flatnonzero(np.diff(level)) + 1
            asked = counts[queries, depth]
            for start, end in zip([0, *cuts], [*cuts, len(level)]):
                more = level[start] - asked
                fits = (more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit)
                if fits.any():
                    more = more[fits]
                    stack.append((low + start, low + end, depth + 1, queries[fits],
                                  surplus[fits] & (more != 1), deficit[fits] & (more != -1)))

    def near(self, words: list[str]) -> pa.RecordBatch:
        """(word, n_near, form_n, form) of the given words that have near ones here."""
        asked, pairs, waiting = Words(words), [], 0
        hits = []

        def verify():
            i, j = (np.concatenate(side) for side in zip(*pairs))
            good = one_edit_apart(asked, self.found, i, j)
            hits.append((i[good], j[good]))
            pairs.clear()

        for low, high, queries in self.leaves(asked.counts):
            pairs.append((np.repeat(queries, high - low), np.tile(np.arange(low, high), len(queries))))
            waiting += len(pairs[-1][0])
            if waiting > 1 << 20:
                verify()
                waiting = 0
        if pairs:
            verify()
        i, j = (np.concatenate(side) for side in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 2
        names = np.array(self.found.words, object)[j]
        order = np.lexsort((names, -self.n[j], i))  # the most frequent comes first, then the smallest
        i, j = i[order], j[order]
        firsts = np.flatnonzero(np.diff(i, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([words[k] for k in i[firsts]], pa.string()),
                pa.array(np.diff(np.append(firsts, len(i)))),
                pa.array(self.n[j[firsts]]),
                pa.array(names[order][firsts], pa.string()),
            ],
            names=["word", "n_near", "form_n", "form"],
        )


def search_blocks(batches):
    """Builds the trie of each (key, block), then sends its queries through it as they come."""
    key, words, counts, trie = None, [], [], None
    for batch in batches:
        marks = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if key != (marks[0, start], marks[1, start]):
                key, words, counts, trie = (marks[0, start], marks[1, start]), [], [], None
            part = batch.column(3).slice(start, end - start).to_pylist()
            if not marks[2, start]:
                words += part
                counts.append(batch.column(4).slice(start, end - start).to_numpy())
                continue
            if trie is None and words:
                trie = Trie(words, np.concatenate(counts))
            if trie is not None:
                yield trie.near(part)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of every word (word, n) with words one letter apart.

    ``form`` is the most frequent of these, the smallest one of equally frequent ones.
    """
    levels = key_levels(vocabulary.count())
    placed = map_arrow(vocabulary.select("word", "n"), place_words(levels), "key long, query boolean, word string, n long")
    blocks = (
        placed.where("not query").groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    )
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")))
    dealt = placed.join(blocks, "key").select(
        "key", F.explode(F.when(F.col("query"), every).otherwise(own)).alias("block"), "query", "word", "n"
    )
    found = map_arrow(
        dealt.repartition("key", "block").sortWithinPartitions("key", "block", "query"),
        search_blocks,
        "word string, n_near long, form_n long, form string",
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of each chain of forms.

    Every round doubles the steps taken, so long chains need few rounds.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(ahead, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every distinct word.

    words needs a ``word`` column with one row for each occurrence; other columns are
    ignored, and null words left out. Words have at least ``letters`` letters and
    ``least`` occurrences (n). n_near counts the words one inserted, deleted or replaced
    letter away. A word's form is the most frequent of them (of equally frequent ones
    the smallest in code-point order) if that is ``times`` as frequent as the word, else
    null. root is where a chain of forms ends, the word itself if it has none. ``times``
    must be above 1, so that chains end.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= least))
    frequent = F.col("form_n") >= times * F.col("n")
    linked = materialize(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
