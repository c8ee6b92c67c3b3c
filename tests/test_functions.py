from decimal import Decimal

from pyspark.sql import functions as F

from estatelens.functions.json import attachment_instance_ids, canonical_json_object, json_array_size
from estatelens.functions.numbers import bytes_to_gib, coerce_number, extract_quantity
from estatelens.functions.text import flatten_control_chars, normalize_query_text, preview_text
from estatelens.functions.time import utc_date, utc_hour_start, utc_text


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def python_rule(text):
    """The normalization rule written in plain Python, as an independent statement of it."""
    import re

    t = text.strip().lower()
    t = re.sub(r"/\*.*?\*/", "", t, flags=re.DOTALL)
    t = re.sub(r"--[^\n]*", "", t)
    t = re.sub(r"[\s\x1c-\x1f]+", " ", t)
    return t.strip()


def test_normalize_query_text_edge_cases(spark):
    cases = {
        "SELECT/*c*/1": "select1",
        "select '--x' from t": "select '",
        "a -- c\rb": "a",
        "a -- x /* y\n z */ b": "a",
        "a /* x /* y */ z */ b": "a z */ b",
        "a /* open": "a /* open",
        "/* only */": "",
        "a b": "a b",
        "  Multi\n\tLine  \r\n Query ": "multi line query",
    }
    got = one_col(spark, list(cases), normalize_query_text)
    assert got == list(cases.values())


def test_normalize_matches_python_rule(spark):
    samples = [
        "SELECT 1 -- trailing", "/* a */ select /* b */ 2", "x  y", "select\x1cz", "",
        "a /* multi\nline */ b -- c\n d", "--only", "q /* unclosed -- still\n here",
    ]
    assert one_col(spark, samples, normalize_query_text) == [python_rule(s) for s in samples]


def test_flatten_and_preview(spark):
    assert one_col(spark, ["a\r\nb\tc"], flatten_control_chars) == ["a  b c"]
    texts = ["x" * 100, "y" * 101]
    assert one_col(spark, texts, preview_text) == ["x" * 100, "y" * 100 + "..."]


def test_number_parsing(spark):
    got = one_col(spark, ["4 vCPUs", "2.5 vCPUs", " 8 vCPUs", "n/a"], lambda c: extract_quantity(c, integer=True))
    assert got == [4.0, 2.0, 8.0, None]
    got = one_col(spark, ["0.213 GiB", "1,024 GiB", "n/a", "1.2.3", None], extract_quantity)
    assert got == [0.213, 1.0, None, None, None]
    assert one_col(spark, ["16", "16 GiB", "8d", "NaN"], coerce_number) == [16.0, None, None, None]


def test_bytes_to_gib_truncates(spark):
    got = one_col(spark, [1073741823.0, 1073741824.0, 2147483647.0, 10737418.0, 0.0], bytes_to_gib, "double")
    assert got == [Decimal("0.99"), Decimal("1.00"), Decimal("1.99"), Decimal("0.00"), Decimal("0.00")]


def test_json_helpers(spark):
    # attachment objects with the key in another case or missing do not count
    att = ['[{"InstanceId":"i-1"},{"InstanceId":"i-1"},{"instanceid":"i-2"},{"Device":"x"}]', "[]", None, "junk"]
    assert one_col(spark, att, attachment_instance_ids) == [["i-1"], [], [], []]
    assert one_col(spark, ["[{},{}]", "[]", None], json_array_size) == [2, 0, None]
    tags = ['{"team":"a","env":"prod"}', '{"env": "prod", "team": "a"}', "{}", None, '{"k":"São"}']
    got = one_col(spark, tags, canonical_json_object)
    assert got == ['{"env":"prod","team":"a"}', '{"env":"prod","team":"a"}', "{}", None, '{"k":"São"}']


def test_utc_expressions_ignore_session_zone(spark):
    df = spark.sql("SELECT timestamp'2024-01-30 23:30:15+00:00' AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(utc_date("ts").cast("string"), utc_text("ts"), F.unix_seconds(utc_hour_start("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2024-01-30"
    assert row[1] == "2024-01-30 23:30:15"
    assert row[2] == 1706655600


def test_explode_json_helpers(spark):
    from estatelens.functions.json import explode_json_objects, explode_json_strings

    df = spark.createDataFrame([('["a","a"]',), ("[]",), (None,)], "v string")
    assert [r[0] for r in df.select(explode_json_strings("v")).collect()] == ["a", "a"]
    objs = spark.createDataFrame([('[{"InstanceId":"i-1","Device":"x"},{"Device":"y"}]',)], "v string")
    got = [tuple(r[0]) for r in objs.select(explode_json_objects("v", "struct<InstanceId:string,Device:string>")).collect()]
    assert got == [("i-1", "x"), (None, "y")]


def test_numbers_keep_all_their_digits(spark):
    assert one_col(spark, ["0.1234567", "1e3", ".5", "1.2.3", "", "8d"], coerce_number) == [0.1234567, 1000.0, 0.5, None, None, None]


def test_json_objects_keep_the_types_of_their_values(spark):
    texts = ['{"b": 1, "a": {"k": [1, null]}}', '{"a": "1"}', '{"a": 1}', '{"a": 1, "a": 2}', "{}"]
    assert one_col(spark, texts, canonical_json_object) == ['{"a":{"k":[1,null]},"b":1}', '{"a":"1"}', '{"a":1}', None, "{}"]


def test_report_date_does_not_depend_on_the_zone_of_the_process(spark, monkeypatch):
    """A newest row at 01:00 UTC is still the day before in Sao Paulo."""
    import time
    from datetime import datetime, timezone

    from estatelens.plans.common import as_of_or_end_of_data

    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        rows = spark.sql("SELECT timestamp'2026-12-31 01:00:00 UTC' AS ts")
        assert as_of_or_end_of_data(rows, "ts", None) == datetime(2027, 1, 1, tzinfo=timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()
