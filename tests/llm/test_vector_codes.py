import numpy as np
import pytest

from estatelens.llm.vector_codes import EntryTree, codebook_digest, learn_codebooks, vector_codes, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id long"


def nearest(points, entries):
    """Index and squared distance of the nearest entry, in whole numbers of any size."""
    found = [min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(entries)) for p in points]
    return [i for _, i in found], [d for d, _ in found]


def plain_codes(vectors, size, rounds, parts=4):
    """The same compression with plain loops."""
    whole = {i: [int(x) for x in np.floor(np.float64(v) * 1024)] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    codes, errors, books = {i: "" for i in whole}, dict.fromkeys(whole, 0), []
    for part in range(parts):
        points = [v[part * width : (part + 1) * width] for _, v in sorted(whole.items())]
        entries = points[:size]
        for _ in range(rounds):
            owner, _ = nearest(points, entries)
            members = [[p for p, o in zip(points, owner) if o == e] for e in range(len(entries))]
            entries = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, entries)]
        for vec_id, entry, error in zip(sorted(whole), *nearest(points, entries)):
            codes[vec_id] += f"{entry:02x}"
            errors[vec_id] += error
        books.append(entries)
    return codes, errors, np.array(books)


@pytest.mark.parametrize("largest", [3, 1000, 2**27])
def test_tree_finds_the_nearest_entry_and_breaks_ties(largest):
    random = np.random.default_rng(5)
    entries = random.integers(-largest, largest + 1, (200, 3))
    entries[50:60] = entries[0]
    points = np.concatenate([random.integers(-largest, largest + 1, (300, 3)), entries])
    index, squared = EntryTree(entries).find(points)
    assert (index.tolist(), squared.tolist()) == nearest(points.tolist(), entries.tolist())


def test_codes_equal_plain_version(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    rows = table.collect()
    books = learn_codebooks(table.repartition(3), size=20, rounds=3)
    codes, errors, expected = plain_codes({r.vec_id: r.embedding for r in rows}, 20, 3)
    assert np.array_equal(books, expected)
    found = with_label_errors(vector_codes(table, books)).collect()
    assert {r.vec_id: r.code for r in found} == codes
    assert {r.vec_id: r.error for r in found} == errors
    for row in found:
        assert row.label_error == sum(errors[r.vec_id] for r in rows if r.label == row.label)


def test_odd_vectors(spark):
    """Made-up vectors: nulls, odd lengths, ties, repeats and very large components."""
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.0, 0.1, 0.2, 0.3], None, "x", 1),
        (2, [0.5, 0.1, -0.2, 0.3], 7, "x", 1),
        (2, [0.5, 0.1, -0.2, 0.3], 7, "x", 1),
        (3, None, 7, "x", 1),
        (4, [], 7, "x", 1),
        (5, [0.0, None, 0.0, 0.0], 7, "x", 1),
        (6, [0.0, nan, 0.0, 0.0], 7, "x", 1),
        (7, [0.0, inf, 0.0, 0.0], None, "x", 1),
        (8, [0.0, 1.0, 0.0], 7, "x", 1),
        (9, [1.0] * 8, 7, "x", 1),
        (10, [1e30, 0.0, -1e30, 0.0], 7, "x", 1),
        (None, [0.0, 0.1, 0.2, 0.31], None, "x", 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(table, size=2, rounds=0)
    found = with_label_errors(vector_codes(table, books)).collect()
    assert sorted((r.vec_id or 0, r.code) for r in found) == [
        (0, "00000000"), (1, "00000000"), (2, "01000100"), (2, "01000100"), (10, "01000100"),
    ]
    by_id = {r.vec_id: r for r in found}
    assert by_id[1].label_error == by_id[None].label_error == by_id[1].error + by_id[None].error
    none = table.limit(0)
    books = learn_codebooks(none)
    assert with_label_errors(vector_codes(none, books)).count() == 0
    assert len(codebook_digest(books)) == 64
