import datetime as dt

import pytest

from estatelens.functions.sql_tables import tables_read
from estatelens.operators.table_usage import table_usage
from tests.helpers import frame

CASES = {
    "select * from a, b c, d.e where x in (select y from f)": "a b d.e f",
    "with w as (select * from w), z(a,b) as (select 1 from w) select * from w join z on 1=1, q": "w q",
    "with recursive r as (select 1 union all select * from r) select * from r join t on true": "t",
    "select extract(year from ts), trim(both ' ' from x), substring(a from 2) from t": "t",
    "select a is distinct from b, c is not distinct from d from t": "t",
    "insert into x select * from y cross join unnest(arr) with ordinality as u(a, n)": "y",
    "create table z as select * from (a join b on a.x=b.x)": "a b",
    'unload (select * from cat.db."T_x") to \'s3://from\' with (format = \'PARQUET\')': "db.t_x",
    "select '-- from x', a from t -- from y\n join r on true": "t r",
    "select /* from y */ 'it''s /* from z' from k; drop table q": "k",
    "SELECT * FROM Orders": "orders",
    "explain select (select max(x) from m) from `A`.`B`": "m a.b",
    "select * from t1 left join lateral (select * from t2) x on true": "t1 t2",
    "select * from (values (1,2)) v(a,b), tt": "tt",
    "show columns from t": "",
    "describe t": "",
    "msck repair table t": "",
    "drop table if exists t": "",
    "select * from": "",
    "/* from a": "",
    "select ((1) from )) a": "",
}


@pytest.mark.parametrize("sql", CASES)
def test_tables_read(sql):
    assert sorted(".".join(filter(None, t)) for t in tables_read(sql)) == sorted(CASES[sql].split())


def test_table_usage(spark):
    """Made-up executions: copies, incomplete ones, and one table named with and without its database."""
    day = dt.datetime(2026, 12, 1)
    rows = [
        dict(id="1", workgroup="w", database="Sales", query="SELECT * FROM orders JOIN sales.Orders USING (id)"),
        dict(id="1", workgroup="w", database="Sales", query="SELECT * FROM orders JOIN sales.Orders USING (id)"),
        dict(id="2", workgroup="v", database="sales", query="select * from ORDERS"),
        dict(id="3", workgroup="v", database="hr", query="select * from orders, sales.orders"),
        dict(id="4", workgroup="", database="hr", query="select * from orders"),
        dict(id="5", workgroup="v", database="hr", query="show columns from orders"),
    ]
    log = frame(spark, "query_execution", [r | {"submission_date_time": day + dt.timedelta(hours=int(r["id"]))} for r in rows])
    found = {(r.database, r.table_name): (r.executions, r.workgroups, r.last_read.hour) for r in table_usage(log).collect()}
    assert found == {("sales", "orders"): (3, 2, 3), ("hr", "orders"): (1, 1, 3)}
    assert table_usage(log.limit(0)).count() == 0
