import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from estatelens.llm.importance_sampling import draw_like_target
from estatelens.llm.prefix_crc import crc32_between, running_registers
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def plain_draw(docs, target, percent, longest, buckets, least_words):
    """The same draw, one document after the other."""
    docs = [(doc_id, *plain_features(text, longest)) for doc_id, text in docs]
    corpus = Counter(f % buckets for _, _, features in docs for f in features)
    wanted = Counter(f % buckets for text in target for f in plain_features(text, longest)[1])
    s, t = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, n_words, features in docs:
        gains = [
            math.floor(1000 * math.log((wanted[f % buckets] + 1) * s / ((corpus[f % buckets] + 1) * t))) for f in features
        ]
        weight = sum(gains) // len(gains) if gains else 0
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, None, n_words >= least_words])
    pool = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(pool[: percent * len(pool) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, documents, data_dir, longest):
    target = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    found = draw_like_target(documents.repartition(5), target, 10, longest, buckets=500)
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_draw(
        texts, [r.text for r in target.collect()], 10, longest, 500, 20
    )


def test_odd_rows(odd_docs, no_docs):
    found = draw_like_target(odd_docs, odd_docs, 60, 2, buckets=50, least_words=10).collect()
    expected = plain_draw([r[:2] for r in ODD_ROWS], [r[1] for r in ODD_ROWS], 60, 2, 50, 10)
    without_rank = [sorted((tuple(r)[:4] for r in rows), key=str) for rows in (found, expected)]
    assert without_rank[0] == without_rank[1]
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert draw_like_target(no_docs, odd_docs, 10).count() == 0
    assert all(r.weight == 0 for r in draw_like_target(odd_docs, odd_docs, 10).collect())


def test_checksums_of_any_stretch():
    random = np.random.default_rng(3)
    for size in (0, 1, 255, 256, 257, 5000):
        data = random.integers(0, 256, size, dtype=np.uint8)
        starts = random.integers(0, size + 1, 40)
        ends = np.maximum(starts, random.integers(0, size + 1, 40))
        found = crc32_between(running_registers(data), starts, ends)
        assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
