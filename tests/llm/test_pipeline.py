import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_what_they_should_and_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString()
        docs = found
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]


def test_the_last_stage_encodes_every_document_left(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert found.count() == found.select("doc_id").distinct().count() > 0
    assert found.filter(F.octet_length("tokens") != 4 * F.col("n_tokens")).isEmpty()


def test_stages_take_odd_rows(spark, odd_docs, no_docs, data_dir):
    """Nulls, empty and very long texts, repeated rows and other columns."""
    folder = f"{data_dir}/sf0.001"
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, no_docs, folder).count() == 0, name
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_docs.columns, name
    kept = docs.collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3, 4, 5, 6, 7, 8]
    assert {r.doc_id: r.text for r in kept}[3] is None
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert encoded[3] == encoded[4] == 0 < encoded[7]
