"""Token files, packing and recounts against the tokenizer run on whole texts."""

import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spindex.llm import huffman, packing, token_counts
from spindex.llm.tokens import Encoder


def whole_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    encoder, pick = Encoder(path), random.Random(3)
    parts = ["word", "It's", "Été", "é", "́", " ", "  ", "\n", "　", "_a_", "!!", ".", ",", "'", "'s", "12", "²", "你好", "<|endoftext|>", "<|", "\U0001f600", "\x00", "​"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids_of(encoder, text), repr(text)


def whole_ids_of(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def merged_cost(counts):
    """Bits of an optimal code: each merge of the two rarest groups lengthens their codes by one."""
    heap, bits = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        bits += both
        heapq.heappush(heap, both)
    return bits


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    free, limited = huffman.code_lengths(counts, 18), huffman.code_lengths(counts, 5)
    assert free[0] == limited[0] == 0
    assert (free * counts).sum() == merged_cost(counts[1:]) and limited.max() == 5
    for lengths in (free, limited):
        assert sum(2.0 ** -int(n) for n in lengths[1:]) == 1


def test_token_files_round_trip(spark, tmp_path, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    huffman.write_tokens(odd_docs, str(tmp_path / "set"), path, end_id=2)
    rows = sorted(huffman.read_tokens(spark, str(tmp_path / "set")).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert [r.doc_id for r in rows] == sorted([*texts, 3])
    start = 0
    for row in rows:
        expected = whole_ids(path, texts[row.doc_id]) + [2]
        assert (row.start, row.tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_token_files_of_no_documents(spark, tmp_path, no_docs, tokenizer_dir):
    huffman.write_tokens(no_docs, str(tmp_path / "set"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert huffman.read_tokens(spark, str(tmp_path / "set")).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    assert packing.pack_documents(no_docs, path).count() == 0
    rows = packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.length <= 2048 and row.length & (row.length - 1) == 0 and row.offset == 0
        assert row.start == len(pieces.get(row.doc_id, b"")) // 4
        pieces[row.doc_id] = pieces.get(row.doc_id, b"") + row.ids
    for row in odd_docs.collect():
        assert np.frombuffer(pieces[row.doc_id], "<u4").tolist() == whole_ids(path, row.text) + [1]


def test_recounts_equal_counts_of_the_edited_texts(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    pick, edits = random.Random(5), [(6, 1000 + i, i * 7, 1, None) for i in range(300)]
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for doc in [*texts, 99]:  # 99 has no text yet
        for number in range(6):
            inserted = pick.choice(["", " ", "new", " new words. " * 300, "\n", None])
            edits.append((doc, number, pick.randint(-2, 3000), pick.choice([0, 1, 40, 5000, None]), inserted))
    schema = "doc_id long, edit_no int, start int, removed int, inserted string"
    made = spark.createDataFrame([*edits, (None, 1, 1, 1, "x")], schema)
    kept = token_counts.count_segments(odd_docs, path)
    rows = {r.doc_id: r for r in token_counts.apply_edits(odd_docs, kept, made, path).collect()}
    before = dict(texts)
    for doc, _, start, removed, inserted in sorted(edits, key=lambda e: e[:2]):
        text = texts.get(doc, "")
        start = min(max(start, 0), len(text))
        texts[doc] = text[:start] + (inserted or "") + text[start + (removed or 0) :]
    assert set(rows) == set(texts)
    for doc, text in texts.items():
        row = rows[doc]
        assert row.text == text and row.n_tokens == sum(row.tokens) == len(whole_ids(path, text))
        assert row.tokens_before == len(whole_ids(path, before.get(doc, "")))
    assert rows[6].encoded_chars < 306 * 8 * token_counts.SEGMENT
