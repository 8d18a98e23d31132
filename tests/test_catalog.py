"""Catalogue jobs: dictionary, profile, dataset registration."""

import tempfile

import pytest

from millrace.functions.text import read_tables, sql_code
from millrace.plans import catalog as ca
from millrace.sources.catalog import crawl_register, data_dictionary, external_table
from millrace.tables import TABLE_NAMES, schema_of
from tests.oracle import assert_same


def test_data_dictionary_lists_declared_columns(spark, sf001):
    rows = ca.run_data_dictionary(spark, sf001).collect()
    assert {r.table_name for r in rows} == set(TABLE_NAMES)
    assert len(rows) == sum(len(schema_of(t).fields) for t in TABLE_NAMES)
    tag = [r for r in rows if r.table_name == "channel_crawls" and r.column_name == "tag"][0]
    assert tag.data_type == "array<map<string,bigint>>" and tag.position == 6
    ts = [r for r in rows if r.table_name == "metric_points" and r.column_name == "ts"][0]
    assert ts.data_type == "timestamp" and not ts.is_partition


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_profile(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ca.run_table_profile(spark, root), root, ca.TABLE_PROFILE_SQL)


def test_table_profile_exclusion(spark, sf001):
    names = {r.table_name for r in ca.run_table_profile(spark, sf001, exclude=["query_log"]).collect()}
    assert "query_log" not in names and "video_crawls" in names


def test_crawl_register_creates_updates_and_drops(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5).selectExpr("id", "id * 2 AS v").write.parquet(f"{base}/alpha")
    spark.range(3).selectExpr("id").write.parquet(f"{base}/beta")
    spark.range(2).selectExpr("id").write.json(f"{base}/json_stuff")
    first = {r.table_name: r.action for r in crawl_register(
        spark, base, "crawl_unit", prefix="t_", exclude=["**json**"]).collect()}
    assert first == {"t_alpha": "created", "t_beta": "created"}
    spark.range(3).selectExpr("id", "id AS extra").write.mode("append").parquet(f"{base}/beta")
    # Excluding alpha now makes its data look gone to the crawl.
    second = {r.table_name: r.action for r in crawl_register(
        spark, base, "crawl_unit", prefix="t_", exclude=["**json**", "**alpha**"]).collect()}
    assert second == {"t_beta": "updated", "t_alpha": "dropped"}
    cols = [c.name for c in spark.catalog.listColumns("crawl_unit.t_beta")]
    assert cols == ["id", "extra"]


def test_data_dictionary_marks_partition_columns(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (spark.range(6).selectExpr("id", "CAST(id * 1.5 AS DECIMAL(7,2)) AS amount", "id % 3 AS day")
          .write.partitionBy("day").parquet(f"{base}/lines"))
    external_table(spark, "lines", "id bigint, amount decimal(7,2), day bigint", f"{base}/lines",
                   database="dict_unit", database_location=f"{base}/db", partitioned_by=["day"])
    got = [(r.table_name, r.column_name, r.position, r.data_type, r.is_partition)
           for r in data_dictionary(spark, "dict_unit").orderBy("position").collect()]
    assert got == [("lines", "id", 1, "bigint", False), ("lines", "amount", 2, "decimal(7,2)", False),
                   ("lines", "day", 3, "bigint", True)]
    assert spark.table("dict_unit.lines").count() == 6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_statement_lineage_edges(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ca.run_statement_lineage_edges(spark, root), root, ca.STATEMENT_LINEAGE_EDGES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_statement_lineage_closure(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ca.run_statement_lineage_closure(spark, root), root,
                ca.STATEMENT_LINEAGE_CLOSURE_SQL)


def test_statement_lineage_from_made_up_log(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    # Statements made up for the test: comments, quoting, a LIKE copy and a cycle.
    log = spark.createDataFrame([
        (1, t, 'INSERT INTO "Stage"."Orders" SELECT extract(hour from ts) FROM raw.orders -- from x'),
        (2, t, "/* insert into nowhere */ select * from stage.orders"),
        (1, t, "create table if not exists report.daily as select * from stage.orders o "
               "join dim.dates d on o.k = d.k"),
        (3, t, "create table stage.copy like stage.orders"),
        (1, t, "insert into raw.orders select * from report.daily"),
        (1, t, None)], "userid int, starttime timestamp, substring string")
    edges = {(r.src, r.dst): r.statements for r in ca.statement_lineage_edges(log).collect()}
    assert edges == {("raw.orders", "stage.orders"): 1, ("stage.orders", "report.daily"): 1,
                     ("dim.dates", "report.daily"): 1, ("stage.orders", "stage.copy"): 1,
                     ("report.daily", "raw.orders"): 1}
    closure = {(r.src, r.dst): r.depth for r in ca.statement_lineage_closure(log).collect()}
    assert closure[("dim.dates", "stage.copy")] == 4
    assert closure[("raw.orders", "raw.orders")] == 3
    assert ("stage.copy", "raw.orders") not in closure


def test_tables_read_by_a_statement(spark):
    # made-up statements
    cases = {
        "INSERT INTO t SELECT * FROM a, b x, c AS y WHERE x.i = y.i": {"a", "b", "c"},
        "INSERT INTO t WITH q AS (SELECT * FROM a), r AS (SELECT * FROM q) SELECT * FROM r JOIN b": {"a", "b"},
        "INSERT INTO t SELECT * FROM a WHERE a.i IS DISTINCT FROM a.j ORDER BY i, j": {"a"},
        "INSERT INTO t SELECT 1": set(),
    }
    rows = spark.createDataFrame([(c,) for c in cases], "sql string")
    got = {r.sql: set(r.reads) for r in rows.select("sql", read_tables(sql_code("sql")).alias("reads")).collect()}
    assert got == cases
