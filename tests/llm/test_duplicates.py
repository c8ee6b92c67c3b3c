import math
import re

import numpy as np
import pytest

import estatelens.llm.near_duplicates as near_module
import estatelens.llm.vector_links as links_module
from estatelens.llm.components import connected_components
from estatelens.llm.near_duplicates import near_duplicate_groups
from estatelens.llm.repeated_passages import remove_repeated_passages
from estatelens.llm.vector_links import vector_links
from estatelens.operators.common import cut_lineage
from tests.llm.conftest import texts_by_id


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items() if n != c}


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    texts = texts_by_id(documents)
    shingles = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        size = min(4, len(words))
        shingles[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    links = [
        (a, b)
        for a in texts
        for b in texts
        if a < b and shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    groups = smallest_reachable(texts, links)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents, shingle=4).collect()}
    assert links and found == {i: (len(shingles[i]), groups[i], groups[i] == i) for i in texts}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (2, 1, False), *((k, k, True) for k in range(3, 9)), (None, None, True)
    }
    assert near_duplicate_groups(no_docs).count() == 0


def test_rows_of_one_id_are_one_document(spark):
    """Made-up texts: a copy, a near copy and an unrelated text under ids that repeat, a null and an empty text."""
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in ("apple", "pear", "plum"))
    rows = [(1, one), (2, one), (2, two), (2, two), (3, f"{two} more"), (4, three), (4, None), (5, ""), (6, None), (7, f"{three} more")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 4}
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == sorted((i, groups[i], groups[i] == i) for i, _ in rows)


def test_texts_are_read_for_signatures_and_for_members_of_bands_only(spark, data_dir, monkeypatch):
    """However many rounds of comparison follow; the rows of the bands are made once, too."""
    read, plans = [], []

    def noted(df):
        read.append(any("documents.parquet" in path for path in df.inputFiles()))
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(near_module, "cut_lineage", noted)
    near_duplicate_groups(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    assert sum(read) == 2
    assert sum(plan.count("posexplode(bands") for plan in plans) == 1


def test_words_that_agree_in_sums_of_powers_are_not_copies(spark):
    """Sequences whose polynomial hashes modulo 2**64 are equal for every odd base."""
    signs = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    docs = spark.createDataFrame([(1, signs), (2, signs.translate(str.maketrans("ab", "ba"))), (3, signs)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}


def without_repeats(rows, window=13):
    """Brute force over (id, text) rows; a null id counts as the largest."""
    words = [(float("inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    lowest = {}
    for i, own in words:
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            lowest[key] = min(lowest.get(key, i), i)
    found = []
    for (i, own), (name, _) in zip(words, rows, strict=True):
        gone = {j for k in range(len(own) - window + 1) if lowest[tuple(own[k : k + window])] < i for j in range(k, k + window)}
        found.append((str(name), len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)))
    return sorted(found)


def test_repeated_passages_equal_brute_force(spark, documents, odd_docs, no_docs):
    base = "one two three four five six seven eight nine ten eleven twelve thirteen".split()
    # Made-up texts that hold exactly one window, at every distance from a run of one word.
    runs = [(1000 + k, " ".join(["x"] * k + base + ["x"] * (15 - k))) for k in range(16)]
    docs = documents.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    docs = docs.union(spark.createDataFrame(runs, "doc_id long, text string"))
    found = remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == without_repeats(
        [(r.doc_id, r.text) for r in docs.collect()]
    )
    assert remove_repeated_passages(no_docs).count() == 0
    with pytest.raises(ValueError, match="at least 13"):
        remove_repeated_passages(docs, window=12)


def test_vector_links_equal_all_cosines(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 24))
    rows = [(k, (centres[k % 40] + draw.standard_normal(24) * 0.05 * (k % 7)).tolist()) for k in range(600)]
    rows += [(1000 + k, centres[0].tolist()) for k in range(30)]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    ids = [i for i, _ in rows]
    groups = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(close)])
    expected = {i: (int(close[k].sum()) - 1, groups[i], groups[i] == i) for k, i in enumerate(ids)}
    nothing = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1e200] * 3]
    rows += [(2000 + k, v) for k, v in enumerate(nothing)]
    expected |= {2000 + k: (0, 2000 + k, True) for k in range(len(nothing))}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(vectors).collect()}
    assert found == expected
    assert vector_links(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("cell_vectors", [16_384, 60])
def test_near_copies_in_a_dense_topic_are_linked(spark, monkeypatch, cell_vectors):
    """Near copies that many vectors of their topic lie between, read in batches far smaller than their cells."""
    monkeypatch.setattr(links_module, "CELL_VECTORS", cell_vectors)
    draw = np.random.default_rng(5)

    def near(centre, cosine):
        other = draw.standard_normal(256)
        other -= other @ centre * centre
        return cosine * centre + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)

    topic = near(np.eye(256)[0], 0.0)
    members = [near(topic, math.sqrt(0.9)) for _ in range(400)]
    rows = [(k, v.tolist()) for k, v in enumerate(members + [near(v, 0.97) for v in members[:100]])]
    unit = np.array([v for _, v in rows])
    close = unit @ unit.T >= 0.95
    groups = smallest_reachable(range(500), np.argwhere(close).tolist())
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(vectors).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: (int(close[k].sum()) - 1, groups[k]) for k in range(500)}
    assert sum(n for n, _ in found.values()) >= 200
