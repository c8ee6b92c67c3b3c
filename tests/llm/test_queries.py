"""The corpus jobs against plain Python versions of what they promise, on all rows of the smallest tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelens.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_benchmark_passages(spark, folder, texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words.findall(lowered(item.text or ""))
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item.item_id))
    expected = {}
    for i, text in texts.items():
        own, hit, items = words.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= names
        expected[i] = len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    found = rows(queries.benchmark_passages(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == expected and any(row[1] for row in expected.values())


def test_secrets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"  # the smallest documents hold none
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), place, kind, m.end())
            for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text, re.ASCII)
            if len(m[group]) >= least
        ]
        counts = [sum(span[2] == kind for span in spans) for kind in kinds]
        expected[i] = *counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
    found = rows(queries.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    assert found == expected and any(any(row[:3]) for row in expected.values())


def test_token_ids_and_counts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = {i: library.encode(text, add_special_tokens=False).ids for i, text in sorted(texts.items())}
    expected = {
        i: (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False)))
        for i, ids in encoded.items()
    }
    assert rows(queries.encoded_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected
    expected, start = {}, 0
    for i, ids in encoded.items():
        expected[i] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())
        start += len(ids) + 1
    assert rows(queries.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == expected
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    expected = {i: (len(texts[i].encode()), n, n > 2048) for i, n in counts.items()}
    assert rows(queries.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == expected


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text) for i, text in sorted(texts.items())}
    first, expected = {}, {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))
    assert rows(queries.documents_without_repeats(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_toxicity_columns(spark, folder, texts):
    found = rows(queries.document_toxicity(spark, folder), "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == int(score >= 0.3)
