from estatelens.operators import capacity as cap
from estatelens.operators import reports as rep
from tests.helpers import frame

COMMON = {"account_id": "012345678901", "region": "us-east-1", "sp_connection_name": "prod_012345678901"}


def instances(spark):
    rows = [
        ("i-1", "web", "x1.small", "running", '{"env":"prod","team":"a"}'),
        ("i-2", "web", "x1.small", "running", '{"team":"a","env":"prod"}'),
        ("i-3", "db", "x1.big", "stopped", None),
        ("i-4", "idle", "x9.none", "running", "{}"),
        ("i-4", "idle", "x9.none", "running", "{}"),  # landed twice
    ]
    return frame(spark, "ec2_instance", [
        dict(instance_id=i, title=t, instance_type=ty, instance_state=s, tags=tg, platform_details="Linux", **COMMON)
        for i, t, ty, s, tg in rows
    ])


def volumes(spark):
    rows = [
        ("v1", 10, '[{"InstanceId":"i-1"}]'),
        ("v2", 20, '[{"InstanceId":"i-2"}]'),
        ("v3", 100, '[{"InstanceId":"i-1"},{"InstanceId":"i-3"}]'),
        ("v4", 7, '[{"InstanceId":"i-3","Device":"a"},{"InstanceId":"i-3","Device":"b"}]'),
        ("v5", 50, "[]"),
        ("v6", 60, None),
        ("v7", 5, '[{"InstanceId":"i-99"}]'),
        ("v8", 9, '[{"instanceid":"i-1"}]'),
        ("v1", 10, '[{"InstanceId":"i-1"}]'),  # landed twice
    ]
    return frame(spark, "ebs_volume", [dict(volume_id=v, size=s, attachments=a, **COMMON) for v, s, a in rows])


def shapes(spark):
    return frame(spark, "instance_shapes", [
        dict(api_name="x1.small", catalog="compute", vcpus="2 vCPUs", memory="0.5 GiB"),
        dict(api_name="x1.big", catalog="compute", vcpus="8 vCPUs", memory="30.5 GiB"),
        dict(api_name="db.x1", catalog="database", vcpus="4", memory="16 GiB"),
    ])


def test_instance_storage_report_merges_alike_instances(spark):
    out = rep.instance_storage_report(instances(spark), volumes(spark), shapes(spark)).collect()
    got = [tuple(r) for r in out]
    assert got == [
        ("db", "x1.big", 8.0, 30.5, "Linux", 107, "stopped", None),
        ("idle", "x9.none", None, None, "Linux", 0, "running", "{}"),
        ("web", "x1.small", 2.0, 0.5, "Linux", 130, "running", '{"env":"prod","team":"a"}'),
        (None, "TOTAL", 10.0, 31.0, None, None, None, None),
    ]


def test_compute_capacity_report_counts_each_instance(spark):
    out = rep.compute_capacity_report(instances(spark), shapes(spark))
    total = out.filter("instance_type = 'TOTAL'").select("vcpu", "memory_gb").first()
    assert (total[0], total[1]) == (12.0, 31.5)
    assert out.count() == 5


def test_empty_inventory_keeps_total_row(spark):
    empty = instances(spark).limit(0)
    rows = rep.compute_capacity_report(empty, shapes(spark)).collect()
    assert len(rows) == 1 and rows[0]["instance_type"] == "TOTAL" and rows[0]["vcpu"] is None


def test_edges_equal_brute_force_containment(spark):
    edges = {tuple(r) for r in cap.attached_volume_edges(instances(spark), volumes(spark)).collect()}
    import json

    inst = {r.instance_id for r in instances(spark).collect()}
    expected = set()
    for v in {tuple(r) for r in volumes(spark).select("volume_id", "size", "attachments").collect()}:
        try:
            ids = {a.get("InstanceId") for a in json.loads(v[2] or "null") or []}
        except ValueError:
            ids = set()
        expected |= {(i, v[0], v[1]) for i in ids if i in inst}
    owners = {e[0] for e in expected}
    expected |= {(i, None, None) for i in inst - owners}
    assert edges == expected


def test_unattached_and_per_account(spark):
    un = {(r.volume_id, r.reason) for r in cap.unattached_volumes(volumes(spark), instances(spark)).collect()}
    assert un == {("v5", "no_attachment"), ("v6", "no_attachment"), ("v7", "instance_absent"), ("v8", "no_attachment")}
    row = cap.volume_storage_by_account_region(volumes(spark), instances(spark)).first()
    assert (row.volumes, row.size_gb, row.attached_gb, row.unattached_gb) == (8, 261, 137, 124)


def test_storage_per_instance(spark):
    got = {r.instance_id: (r.volumes, r.total_volume_size_gb) for r in cap.storage_per_instance(instances(spark), volumes(spark)).collect()}
    assert got == {"i-1": (2, 110), "i-2": (1, 20), "i-3": (2, 107), "i-4": (0, 0)}


def test_shape_catalog_rejects_repeated_keys(spark):
    import pytest

    dup = shapes(spark).unionByName(shapes(spark))
    with pytest.raises(ValueError):
        cap.catalog_for(dup, "compute")


def test_join_attached_volumes_keeps_instance_columns(spark):
    rows = cap.join_attached_volumes(instances(spark).select("instance_id", "title"), volumes(spark)).collect()
    got = sorted((r.instance_id, r.title, r.volume_id) for r in rows if r.volume_id is not None)
    assert got == [("i-1", "web", "v1"), ("i-1", "web", "v3"), ("i-2", "web", "v2"), ("i-3", "db", "v3"), ("i-3", "db", "v4")]
    assert [(r.instance_id, r.volume_id) for r in rows if r.volume_id is None] == [("i-4", None)]


def test_unattached_volume_cost_prices_newest_billed_month(spark):
    import datetime as dt

    from estatelens.operators import costs as co

    def month(m):
        return dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc)

    def fact(usage_type, m, gb, usd, unit="GB-Mo", region="us-east-1"):
        return dict(account_id="012345678901", region=region, service="Block Storage", usage_type=usage_type,
                    period_start=month(m), period_end=month(m + 1), usage_quantity_amount=gb,
                    usage_quantity_unit=unit, unblended_cost_amount=usd, unblended_cost_unit="USD",
                    sp_connection_name="prod_012345678901")

    costs = frame(spark, "cost_by_service_usage_type_monthly", [
        fact("USE1-VolumeUsage.gp3", 1, 100.0, 8.0),
        fact("USE1-VolumeUsage.gp3", 2, 100.0, 10.0),
        fact("USE1-VolumeUsage.gp3", 3, 50.0, -4.0),  # a month of credits gives no rate
        fact("USE1-VolumeUsage", 2, 10.0, 0.5),  # magnetic storage has no suffix
        fact("USE1-VolumeUsage.piops", 2, 20.0, 2.5),  # provisioned-IOPS io1
        fact("USE1-VolumeP-IOPS.io2", 2, 1000.0, 65.0, unit="IOPS-Mo"),
        fact("USE1-VolumeUsage.st1", 2, 10.0, 1.0, unit=None),
        fact("USE1-SnapshotUsage", 2, 10.0, 0.5),
        fact("APS1-VolumeUsage.gp3", 2, 10.0, 1.0, region="ap-southeast-1"),
    ])
    un = frame(spark, "ebs_volume", [
        dict(volume_id=v, size=s, volume_type=t, **COMMON)
        for v, s, t in [("a", 10, "gp3"), ("b", 30, "gp3"), ("c", 4, "standard"), ("d", 8, "io1"),
                        ("e", 5, "st1"), ("f", 6, None)]
    ])
    got = {r.volume_type: r for r in co.unattached_volume_cost(un, costs).collect()}
    assert set(got) == {"gp3", "standard", "io1", "st1", None}
    assert (got["gp3"].volumes, got["gp3"].size_gb) == (2, 40)
    assert got["gp3"].rate_month.replace(tzinfo=None) == month(2).replace(tzinfo=None)
    assert abs(got["gp3"].usd_per_gb_month - 0.1) < 1e-12 and abs(got["gp3"].monthly_cost - 4.0) < 1e-9
    assert abs(got["standard"].monthly_cost - 0.2) < 1e-9
    assert abs(got["io1"].monthly_cost - 1.0) < 1e-9
    assert got["st1"].usd_per_gb_month is None and got["st1"].monthly_cost is None
    assert got[None].size_gb == 6 and got[None].monthly_cost is None


def test_db_capacity_by_engine(spark):
    dbs = frame(spark, "rds_db_instance", [
        {"db_instance_identifier": i, "title": i, "engine": e, "engine_version": v, "class": c,
         "allocated_storage": g, "account_id": a, "region": "us-east-1", "sp_connection_name": "c"}
        for i, e, v, c, g, a in [
            ("d1", "postgres", "16.1", "db.x1", 100, "1"), ("d2", "postgres", "16.1", "db.x1", 50, "2"),
            ("d3", "postgres", "16.1", "db.none", None, "2"), ("d4", "mysql", "8.0", None, 20, "1"),
            ("d5", "mysql", None, "db.x1", 10, "1"),
        ]
    ])
    got = {(r.engine, r.engine_version): r for r in rep.db_capacity_by_engine(dbs, shapes(spark)).collect()}
    pg = got[("postgres", "16.1")]
    assert (pg.instances, pg.accounts, pg.allocated_storage_gib, pg.unknown_class, pg.vcpu) == (3, 2, 150, 1, 8.0)
    my = got[("mysql", "8.0")]
    assert (my.instances, my.unknown_class, my.vcpu) == (1, 1, None)
    assert got[("mysql", None)].vcpu == 4.0
    assert [k for k in got] == [("postgres", "16.1"), ("mysql", "8.0"), ("mysql", None)]


def test_cache_capacity_by_engine_weights_by_node_count(spark):
    catalog = frame(spark, "instance_shapes", [
        dict(api_name="cache.x1", catalog="cache", vcpus="2 vCPUs", memory="3.09 GiB"),
        dict(api_name="db.x1", catalog="database", vcpus="4", memory="16"),
    ])
    caches = frame(spark, "elasticache_cluster", [
        {"cache_cluster_id": c, "title": c, "engine": e, "engine_version": v, "cache_node_type": t,
         "num_cache_nodes": n, "account_id": a, "region": "us-east-1", "sp_connection_name": "c"}
        for c, e, v, t, n, a in [
            ("r1", "redis", "7.1", "cache.x1", 3, "1"), ("r2", "redis", "7.1", "cache.x1", 1, "2"),
            ("r3", "redis", "7.1", "cache.none", 2, "2"), ("r4", "redis", "7.1", None, 1, "2"),
            ("m1", "memcached", "1.6", "cache.x1", None, "1"), ("m2", "memcached", None, "db.x1", 2, "1"),
            ("r1", "redis", "7.1", "cache.x1", 3, "1"),  # a second row counts again, as in the other capacity reports
        ]
    ])
    got = {(r.engine, r.engine_version): r for r in rep.cache_capacity_by_engine(caches, catalog).collect()}
    redis = got[("redis", "7.1")]
    assert (redis.clusters, redis.accounts, redis.nodes, redis.unknown_node_type) == (5, 2, 10, 2)
    assert redis.vcpu == 14.0 and abs(redis.memory_gb - 21.63) < 1e-9
    mc = got[("memcached", "1.6")]
    assert (mc.clusters, mc.nodes, mc.unknown_node_type, mc.vcpu) == (1, None, 0, None)
    other = got[("memcached", None)]
    assert (other.unknown_node_type, other.vcpu, other.memory_gb) == (1, None, None)
    assert list(got) == [("redis", "7.1"), ("memcached", "1.6"), ("memcached", None)]


def test_volume_encryption_summary_splits_by_flag(spark):
    rows = [
        ("v1", 10, "gp3", True),
        ("v2", 20, "gp3", False),
        ("v3", 30, "gp3", None),
        ("v4", None, "gp3", True),
        ("v5", 0, "io2", False),
        ("v6", 5, None, True),
        ("v1", 10, "gp3", True),  # landed twice
    ]
    vols = frame(spark, "ebs_volume", [dict(volume_id=v, size=s, volume_type=t, encrypted=e, **COMMON) for v, s, t, e in rows])
    got = {
        r.volume_type: (r.volumes, r.size_gb, r.encrypted_volumes, r.encrypted_gb, r.unencrypted_volumes,
                        r.unencrypted_gb, r.unknown_volumes, r.encrypted_share)
        for r in cap.volume_encryption_summary(vols).collect()
    }
    assert got == {
        "gp3": (4, 60, 2, 10, 1, 20, 1, 10 / 60),
        "io2": (1, 0, 0, 0, 1, 0, 0, None),
        None: (1, 5, 1, 5, 0, 0, 0, 1.0),
    }
