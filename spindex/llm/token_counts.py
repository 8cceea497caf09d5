"""Token counts of documents that are kept up to date under edits.

A text is cut into segments of about ``SEGMENT`` characters at gaps that no token
crosses. A binary tree over the segments sums their characters and tokens. An edit finds
its segments by descending the tree, encodes only them (and a neighbour where the edit
changed the gap to it), and updates the sums above them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.inputs import map_arrow
from spindex.llm.tokens import GAP, SPACE, encoded, worker_encoder
from spindex.sources.scratch import materialize

SEGMENT = 512


def segments(text: str) -> list[str]:
    out, at = [], 0
    while len(text) - at > SEGMENT:
        gap = GAP.search(text, at + SEGMENT)
        if gap is None:
            break
        out.append(text[at : gap.start()])
        at = gap.start()
    return [*out, text[at:]]


class TokenTree:
    """Segments of a text with the sums of their characters and tokens.

    Node 1 is the root, nodes 2k and 2k + 1 are below node k, segments come last.
    """

    def __init__(self, pieces: list[str], tokens: list[int]):
        self.pieces = pieces
        self.leaves = 1 << (len(pieces) - 1).bit_length()
        rest = [0] * (self.leaves - len(pieces))
        self.chars = [0] * self.leaves + [len(p) for p in pieces] + rest
        self.tokens = [0] * self.leaves + tokens + rest
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, offset: int) -> tuple[int, int]:
        """The segment that holds an offset, and the place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if offset > self.chars[node]:
                offset -= self.chars[node]
                node += 1
        return node - self.leaves, offset

    def put(self, segment: int, piece: str, tokens: int) -> None:
        node = segment + self.leaves
        self.pieces[segment], self.chars[node], self.tokens[node] = piece, len(piece), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def edit(self, start: int, removed: int, inserted: str, count) -> int:
        """Replace characters; returns how many characters were encoded for it."""
        start = min(max(start, 0), self.chars[1])
        low, head = self.find(start)
        high, tail = self.find(min(start + max(removed, 0), self.chars[1]))
        text = self.pieces[low][:head] + inserted + self.pieces[high][tail:]
        while low > 0 and text[:1] not in SPACES:
            low -= 1
            text = self.pieces[low] + text
        while high + 1 < len(self.pieces) and (not text or text[-1] in SPACES):
            high += 1
            text += self.pieces[high]
        if len(text) > 4 * SEGMENT:
            parts = segments(text)
            tokens = self.tokens[self.leaves : self.leaves + len(self.pieces)]
            self.__init__(
                [*self.pieces[:low], *parts, *self.pieces[high + 1 :]],
                [*tokens[:low], *map(count, parts), *tokens[high + 1 :]],
            )
        else:
            self.put(low, text, count(text))
            for emptied in range(low + 1, high + 1):
                self.put(emptied, "", 0)
        return len(text)


SPACES = frozenset(SPACE)


def count_segments(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, lengths, tokens): the segments of every text, as kept between edits.

    docs needs doc_id and text; a null text counts as empty.
    """

    def run(batches):
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            lengths, tokens = [], []
            for text in batch.column(1).to_pylist():
                pieces = segments(text or "")
                lengths.append([len(p) for p in pieces])
                tokens.append([len(ids) // 4 for ids in encoded(encoder, pieces)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))],
                names=["doc_id", "lengths", "tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_arrow(rows, run, "doc_id long, lengths array<int>, tokens array<int>")


def apply_edits(docs: DataFrame, kept: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply edits to texts and their kept segments, without encoding whole texts.

    docs needs doc_id and text, kept is what ``count_segments`` returned for docs. edits
    needs doc_id, edit_no, start, removed and inserted: in the order of edit_no, so many
    characters from start on are replaced by inserted (null: by nothing; a null number is
    0; places beyond the text mean its end). Other columns are ignored. Edits of an
    unknown document start from an empty text; edits without a doc_id and documents
    without one are left out. Rows that repeat a doc_id are one document.

    Returns per document: doc_id, text, lengths and tokens (as kept), tokens_before,
    n_tokens, n_edits and encoded_chars. Rows of a document follow each other in a sorted
    stream, so a document with very many edits needs no more memory than its text.
    """
    none = F.lit(None)
    place = {k: F.coalesce(F.col(k).cast("long"), F.lit(0)).alias(k) for k in ("start", "removed")}
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    empty = none.cast("array<int>")
    rows = (
        docs.select(doc_id, F.lit(0).alias("kind"), F.lit(0).cast("long").alias("edit_no"),
                    F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("removed"),
                    "text", empty.alias("lengths"), empty.alias("tokens"))
        .unionByName(
            kept.select(doc_id, F.lit(1).alias("kind"), F.lit(0).cast("long").alias("edit_no"),
                        F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("removed"),
                        none.cast("string").alias("text"), "lengths", "tokens")
        )
        .unionByName(
            edits.select(doc_id, F.lit(2).alias("kind"), F.col("edit_no").cast("long").alias("edit_no"),
                         place["start"], place["removed"], F.col("inserted").alias("text"),
                         empty.alias("lengths"), empty.alias("tokens"))
        )
        .where("doc_id is not null")
    )

    def run(batches):
        encoder = worker_encoder(tokenizer_path)

        def count(text: str) -> int:
            return len(encoder.encode([text])[0]) // 4

        out: list[tuple] = []
        current, text, tree, before, done, chars = None, "", None, 0, 0, 0

        def finish():
            if current is not None:
                own = tree or TokenTree([text], [count(text)])
                leaves = slice(own.leaves, own.leaves + len(own.pieces))
                out.append(
                    (current, "".join(own.pieces), own.chars[leaves], own.tokens[leaves],
                     before if tree else own.tokens[1], own.tokens[1], done, chars)
                )

        def flush():
            columns = list(zip(*out)) or [()] * len(RESULT)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULT.values())], names=list(RESULT))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                doc, kind, _, start, removed, new, lengths, tokens = row
                if doc != current:
                    finish()
                    if len(out) >= 500:
                        yield flush()
                    current, text, tree, before, done, chars = doc, "", None, 0, 0, 0
                if kind == 0:
                    text = new or ""
                elif kind == 1:
                    pieces, at = [], 0
                    for length in lengths:
                        pieces.append(text[at : at + length])
                        at += length
                    tree = TokenTree(pieces, tokens)
                    before = tree.tokens[1]
                else:
                    tree = tree or TokenTree([text], [count(text)])
                    chars += tree.edit(start, removed, new or "", count)
                    done += 1
        finish()
        yield flush()

    ordered = rows.repartition("doc_id").sortWithinPartitions(
        "doc_id", "kind", "edit_no", "start", "removed", "text"
    )
    return map_arrow(
        ordered, run,
        "doc_id long, text string, lengths array<int>, tokens array<int>, tokens_before long, "
        "n_tokens long, n_edits long, encoded_chars long",
    )


RESULT = {
    "doc_id": pa.int64(), "text": pa.string(), "lengths": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32()),
    "tokens_before": pa.int64(), "n_tokens": pa.int64(), "n_edits": pa.int64(), "encoded_chars": pa.int64(),
}


def recount(docs: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of all documents before and after their edits."""
    kept = materialize(count_segments(docs, tokenizer_path))
    return apply_edits(docs, kept, edits, tokenizer_path).select(
        "doc_id", "tokens_before", "n_tokens", "n_edits", "encoded_chars"
    )
