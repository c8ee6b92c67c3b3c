import os

from estatelens.operators.collection import collection_gaps
from estatelens.operators.inventory import volume_attachments
from estatelens.operators.snapshots import inventory_changes, read_refreshed, refresh_regions
from estatelens.sources.schemas import S, struct_schema
from tests.helpers import frame

SCHEMA = struct_schema(("id", S), ("state", S), ("region", S))


def files_of(path, region):
    return sorted(os.listdir(os.path.join(path, f"region={region}")))


def test_refresh_replaces_only_collected_regions(spark, scratch):
    path = os.path.join(scratch, "inventory")
    spark.createDataFrame([("1", "on", "north"), ("2", "on", "south"), ("3", "on", "east")], SCHEMA).write.partitionBy("region").parquet(path)
    untouched = files_of(path, "east")
    north = spark.createDataFrame([("1", "off", None), ("4", None, None)], SCHEMA)
    for _ in range(2):
        refresh_regions({"north": north, "south": north.limit(0), "west": north.limit(0)}, path)
        found = read_refreshed(spark, path, SCHEMA, "id")
        assert sorted(map(tuple, found.collect())) == [("1", "off", "north"), ("3", "on", "east"), ("4", None, "north")]
        assert files_of(path, "east") == untouched


def test_inventory_changes_and_their_reverse(spark):
    schema = "id string, n long, title string, tags string"
    before = [("a", 1, "", '{"x": 1, "y": [1, 2]}'), ("b", 1, None, None), ("c", 1, "t", "{}"), ("d", 1, "t", "not json"), ("d", 1, "t", "not json")]
    after = [("a", 2, None, '{"y":[1,2],"x":1}'), ("b", 1, None, None), ("d", 1, "t", "not  json"), ("e", 1, "t", None)]
    frames = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    found = {tuple(r) for r in inventory_changes(*frames, "id", ["tags"]).collect()}
    assert found == {
        ("a", "changed", "n", "1", "2"), ("a", "changed", "title", "", None), ("c", "removed", None, None, None),
        ("d", "changed", "tags", "not json", "not  json"), ("e", "added", None, None, None),
    }
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    reverse = {(i, turned[c], n, new, old) for i, c, n, old, new in found}
    assert {tuple(r) for r in inventory_changes(*frames[::-1], "id", ["tags"]).collect()} == reverse


def test_collection_gaps(spark):
    """Made-up attempts: a failure after a success, a table without rows, a connection that was never tried."""
    attempts = [("1", "t", "c", 0, None, 0), ("2", "t", "c", 1, "AccessDeniedException", None), ("3", "u", "c", 1, "AccessDeniedException", None),
                ("4", "u", "c", 1, "ExpiredTokenException, AccessDeniedException", None), ("5", "u", "x", 0, None, 1)]
    names = ["attempt_id", "table_name", "sp_connection_name", "exit_code", "error_output", "row_count"]
    log = frame(spark, "collection_attempt", [dict(zip(names, a)) for a in attempts])
    connections = frame(spark, "connections", [dict(connection="c"), dict(connection="new")])
    found = sorted(map(tuple, collection_gaps(log, connections).collect()))
    assert found == [("c", "u", 2, 1, 1), ("new", "t", 0, 0, 0), ("new", "u", 0, 0, 0)]


def test_volume_attachments(spark):
    both = '[{"InstanceId": "i", "Device": "d", "AttachTime": "2026-05-01T02:00:00+02:00", "DeleteOnTermination": true}, {"instanceid": "j", "AttachTime": "soon"}]'
    rows = [dict(volume_id=v, attachments=a) for v, a in (("1", both), ("1", both), ("2", "[]"), ("3", None), ("4", "[{},{}]"))]
    found = volume_attachments(frame(spark, "ebs_volume", rows)).collect()
    assert sorted((r.volume_id, r.instance_id or "", str(r.attach_time), r.delete_on_termination) for r in found if r.volume_id == "1") == [
        ("1", "", "None", None), ("1", "i", "2026-05-01 00:00:00", True)]
    assert [r.instance_id for r in found if r.volume_id == "4"] == [None, None]
    assert len(found) == 4
