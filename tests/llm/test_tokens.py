import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import estatelens.llm.piece_arrays as piece_arrays
import estatelens.llm.token_files as token_files
from estatelens.llm.byte_pairs import decode_tokens, encode_texts
from estatelens.llm.token_counts import count_tokens
from estatelens.llm.token_files import EliasFano, read_token_files, write_token_files

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "the", " ", "  ", "\n", "'s", "don't", "<|endoftext|>", "é", "ß", "日本", "½", "\x1c", "aaaa", "...", "23", "É", "́", "ing", "Σ", "İ"]


@pytest.fixture(scope="module")
def mixed(spark, odd_docs):
    draw = random.Random(5)
    rows = [(100 + k, "".join(draw.choices(PARTS, k=k % 15))) for k in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))


def by_library(path, rows):
    library = Tokenizer.from_file(path)
    return [library.encode(row.text or "", add_special_tokens=False).ids for row in rows]


def test_encoding_equals_the_library_and_decodes_to_the_text(mixed):
    rows = mixed.collect()
    expected = sorted((str(r.doc_id), ids, r.text or "") for r, ids in zip(rows, by_library(BYTES, rows), strict=True))
    found = decode_tokens(encode_texts(mixed, BYTES), BYTES).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist(), r.decoded) for r in found) == expected


def test_every_character_beside_a_letter_and_a_digit(spark):
    """Letters and digits of newer versions of Unicode are signs to the library."""
    every = [chr(c) for c in range(0x21, 0x110000) if not 0xD800 <= c < 0xE000]
    rows = [(k, " ".join(f"a{c}b 1{c}2" for c in every[k : k + 400])) for k in range(0, len(every), 400)]
    # Only assigned characters can differ; the planes from 4 to 13 have none.
    docs = spark.createDataFrame([r for r in rows if r[0] < 0x40000 or r[0] > 0xE0000 and r[0] < 0xE0400], "doc_id long, text string")
    rows = docs.collect()
    expected = {r.doc_id: ids for r, ids in zip(rows, by_library(BYTES, rows), strict=True)}
    found = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in encode_texts(docs.repartition(8), BYTES).collect()}
    assert [i for i in expected if found[i] != expected[i]] == []
    expected = {r.doc_id: len(ids) for r, ids in zip(rows, by_library(WORDS, rows), strict=True)}
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs.repartition(8), WORDS).collect()}
    assert [i for i in expected if found[i] != expected[i]] == []


def test_counts_equal_the_library(mixed):
    rows = mixed.collect()
    expected = sorted(
        (str(r.doc_id), len((r.text or "").encode()), len(ids)) for r, ids in zip(rows, by_library(WORDS, rows), strict=True)
    )
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(mixed, WORDS).collect()) == expected


def test_token_files_give_back_every_document_in_order(spark, mixed, scratch):
    write_token_files(mixed, f"{scratch}/tokens", BYTES)
    found = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    rows = sorted(mixed.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in found] == [ids + [0] for ids in by_library(BYTES, rows)]
    sizes = [r.n_tokens for r in found]
    assert [r.start for r in found] == [sum(sizes[:k]) for k in range(len(sizes))]


@pytest.mark.parametrize(("slots", "most_ids"), [(1, 1 << 25), (64, 100)])
def test_pieces_that_share_a_slot_are_told_apart(mixed, monkeypatch, slots, most_ids):
    """Tables so small that almost all pieces meet in a slot, or that start anew after every block."""
    monkeypatch.setattr(piece_arrays, "SLOTS", slots)
    monkeypatch.setattr(piece_arrays, "MOST_IDS", most_ids)
    token_files._table.cache_clear()
    with open(BYTES, encoding="utf-8") as file:
        table, width = token_files._table(file.read())
    token_files._table.cache_clear()
    rows = mixed.collect()
    for _ in range(2):
        found = table.encode(pa.array([r.text for r in rows], pa.string()))
        assert [np.frombuffer(ids, f"<u{width}").tolist() for ids in found] == by_library(BYTES, rows)


def test_boundaries_select_single_values():
    for count in (0, 1, 300, 2000):
        values = np.sort(np.random.default_rng(count).integers(0, 50 * count + 1, count))
        coded = EliasFano(EliasFano.encode(values))
        assert coded.values().tolist() == values.tolist() == [coded.select(k) for k in range(count)]


def test_no_documents(spark, no_docs, scratch):
    assert encode_texts(no_docs, BYTES).count() == count_tokens(no_docs, WORDS).count() == 0
    write_token_files(no_docs, f"{scratch}/none", BYTES)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
