import random
from collections import Counter

import pytest

from estatelens.llm import repeated_strings
from estatelens.llm.repeated_strings import remove_repeated_strings
from estatelens.llm.run_length_index import RunLengthIndex
from tests.llm.conftest import ODD_ROWS


def plain_removal(texts, length):
    """Bytes, removed bytes, removed stretches and what is left of each text, from a count of all strings."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and not before for before, g in zip(b"\x00" + gone, gone))
        rows.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return rows


def removal(docs, length):
    found = remove_repeated_strings(docs, length).collect()
    return sorted(((r.doc_id, (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in found), key=repr)


def made_up_texts(seed):
    """Texts over few letters, with passages that some of them share whole or in part."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcé", k=60)) for _ in range(4)]
    texts = ["", "é" * 70, "abc" * 30]
    for _ in range(60):
        parts = ["".join(rng.choices("abcé", k=rng.randrange(30)))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            parts += [passage[rng.randrange(20) : 60 - rng.randrange(20)], "".join(rng.choices("abcé", k=rng.randrange(20)))]
        texts.append("".join(parts))
    return texts + texts[10:14]


@pytest.mark.parametrize("length", [1, 7, 24])
@pytest.mark.parametrize("indexed", [4096, 3])
def test_equals_a_count_of_all_strings(spark, monkeypatch, length, indexed):
    monkeypatch.setattr(repeated_strings, "INDEXED_PLACES", indexed)
    monkeypatch.setattr(repeated_strings, "INDEX_BYTES", 500)
    texts = made_up_texts(length)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    assert removal(docs, length) == sorted(enumerate(plain_removal(texts, length)), key=repr)


def test_common_anchors_make_few_rows(spark, monkeypatch):
    # Made-up texts: a long passage with other bytes around it and one changed letter in each.
    rng = random.Random(5)
    passage, texts = rng.choices("abcdefgh", k=900), []
    for k in range(60):
        changed = passage.copy()
        changed[15 * k] = "X"
        texts.append("".join(rng.choices("ijkl", k=200) + changed + rng.choices("mnop", k=200)))
    rows, table = spark.sparkContext.accumulator(0), repeated_strings._table

    def counted(names, *columns):
        made = table(names, *columns)
        rows.add(made.num_rows)
        return made

    monkeypatch.setattr(repeated_strings, "_table", counted)
    monkeypatch.setattr(repeated_strings, "INDEXED_PLACES", 3)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert removal(docs, 400) == sorted(enumerate(plain_removal(texts, 400)), key=repr)
    assert 0 < rows.value < sum(len(t) - 399 for t in texts) / 4


def test_landed_documents(documents):
    rows = documents.select("doc_id", "text").collect()
    expected = plain_removal([r.text for r in rows], 400)
    assert any(removed for _, removed, _, _ in expected)
    assert removal(documents, 400) == sorted(zip([r.doc_id for r in rows], expected), key=repr)


def test_odd_rows(odd_docs, no_docs):
    expected = plain_removal([r[1] for r in ODD_ROWS], 50)
    assert removal(odd_docs, 50) == sorted(zip([r[0] for r in ODD_ROWS], expected), key=repr)
    assert removal(no_docs, 50) == []


def test_runs_hold_the_whole_transform():
    texts = [b"abracadabra", b"abracadabra", b"cadabra"]
    index = RunLengthIndex(texts)
    assert index.run_lengths.sum() == sum(len(t) + 1 for t in texts)
    assert len(index.samples) < 20
