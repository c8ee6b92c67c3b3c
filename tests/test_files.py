import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.plans.collection_jobs import export_inventory
from estatelens.sources import files


def test_csv_round_trip_keeps_awkward_cells(spark, scratch):
    schema = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("cell", T.StringType()),
                           T.StructField("n", T.LongType())])
    rows = [("012345678901", ' a, "quoted"\nnew line ', 1), ("000000000002", "São", 2), ("3", "", None), ("4", None, 4)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "report")
    files.write_report_csv(df, path)
    back = sorted(tuple(r) for r in files.read_report_csv(spark, path, schema).collect())
    assert back == sorted([("012345678901", ' a, "quoted"\nnew line ', 1), ("000000000002", "São", 2),
                           ("3", None, None), ("4", None, 4)])


def test_mixed_encodings(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as f:
        f.write("id,name\n1,São\n2,Zürich ✓\n")
    with open(os.path.join(scratch, "b.log"), "w", encoding="latin-1") as f:
        f.write("id,name\n3,São\n")
    with open(os.path.join(scratch, "c.txt"), "w", encoding="utf-8") as f:
        f.write("id,name\n9,skipped\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in files.read_csv_any_encoding(spark, scratch, schema).collect())
    assert got == [("1", "São"), ("2", "Zürich ✓"), ("3", "São")]


def test_mixed_encodings_with_awkward_file_names_and_cells(spark, scratch):
    with open(os.path.join(scratch, "x z{1}.log"), "w", encoding="latin-1") as f:
        f.write('id,name\n1,"São\nPaulo"\n')
    with open(os.path.join(scratch, "50%20 [a].csv"), "w", encoding="utf-8") as f:
        f.write('id,name\n2,"Zürich, ✓"\n')
    open(os.path.join(scratch, "empty.csv"), "w").close()
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in files.read_csv_any_encoding(spark, scratch, schema).collect())
    assert got == [("1", "São\nPaulo"), ("2", "Zürich, ✓")]


def test_export_skips_empty_repeats_and_restarts(spark, scratch):
    src = os.path.join(scratch, "landed")
    spark.createDataFrame([("a", 1), ("a", 1)], "k string, v long").write.parquet(os.path.join(src, "t_full.parquet"))
    spark.createDataFrame([], "k string, v long").write.parquet(os.path.join(src, "t_empty.parquet"))
    out = os.path.join(scratch, "export")
    listed = ["t_full", "", "# comment", "t_empty", "t_full"]
    first = [tuple(r) for r in export_inventory(spark, src, listed, out).collect()]
    assert first == [("t_full.csv", 2)]
    assert not os.path.exists(os.path.join(out, "t_empty.csv"))
    again = [tuple(r) for r in export_inventory(spark, src, listed, out).collect()]
    assert again == first


def test_write_if_not_empty(spark, scratch):
    empty = spark.createDataFrame([], "k string")
    assert files.write_if_not_empty(empty, os.path.join(scratch, "none")) == 0
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_a_written_report_is_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return value

    df = spark.range(20).select(counted("id").alias("n"))
    assert files.write_if_not_empty(df, os.path.join(scratch, "once")) == 20
    assert seen.value == 20


def test_report_jobs_write_csv_when_asked(spark, data_dir, scratch):
    from estatelens.plans.capacity_jobs import instance_storage_report_job
    from estatelens.plans.usage_jobs import query_usage_report_job

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "storage")
    report = instance_storage_report_job(spark, root, out=out)
    back = files.read_report_csv(spark, out)
    assert back.count() == report.count()
    assert back.columns == report.columns
    empty_out = os.path.join(scratch, "usage")
    query_usage_report_job(spark, root, as_of="2030-01-01T00:00:00Z", days=1, out=empty_out)
    assert not os.path.exists(empty_out)
