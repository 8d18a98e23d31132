"""Sort order of stored files and staleness of tables."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from millrace.plans import maintenance as mt
from millrace.tables import table_path
from tests.oracle import assert_same


def plainly_unsorted(keys):
    top, n = None, 0
    for k in keys:
        n += top is not None and (k is None or top > k)
        top = k if top is None or k is not None and k > top else top
    return n


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_unsorted_rows_of_single_files(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(mt, "BLOCK_ROWS", block)
    rng = random.Random(1)
    files = [[rng.choice([None, *range(50)]) for _ in range(n)] for n in (1, 100, 60)] + [
        list(range(40)), [None, None, 3], [3, 3, 3], [5, None]]
    for keys in files:
        spark.createDataFrame([(k,) for k in keys], "k int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/t")
    got = mt.unsorted_rows(spark.read.parquet(f"{tmp_path}/t"), "k").first()
    assert tuple(got) == (sum(map(len, files)), sum(map(plainly_unsorted, files)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_and_copies(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    got = {r.table_name: r for r in mt.sort_maintenance(spark, root, str(tmp_path)).collect()}
    assert set(got) == set(mt.SORT_KEYS)
    for name, key in mt.SORT_KEYS.items():
        keys = [r[0] for r in duckdb.execute(
            f"SELECT {key} FROM read_parquet('{table_path(root, name)}', file_row_number = true) "
            "ORDER BY file_row_number").fetchall()]
        r, n = got[name], plainly_unsorted(keys)
        assert (r.sortkey1, r.tbl_rows, r.unsorted_rows, r.rewritten) == (key, len(keys), n, n > 0)
        assert r.unsorted == pytest.approx(n / len(keys)) and r.mbytes > 0
        if n:
            copy = spark.read.parquet(f"{tmp_path}/{name}")
            assert copy.count() == len(keys) and mt.unsorted_rows(copy, key).first()["unsorted_rows"] == 0


def test_frequent_key_fills_several_files(spark, tmp_path):
    keys = F.when(F.col("id") % 3 > 0, 5).when(F.col("id") > 100, F.col("id") % 9)
    spark.range(90_000).select(keys.alias("k"), "id").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mt.write_sorted(table, "k", f"{tmp_path}/s")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    copy = spark.read.parquet(f"{tmp_path}/s")
    mt.check_sorted_copy(table, copy, "k")
    assert copy.where("k = 5").select("_metadata.file_path").distinct().count() > 2
    with pytest.raises(RuntimeError, match="other rows"):
        mt.check_sorted_copy(table.limit(5), copy, "k")
    with pytest.raises(RuntimeError, match="not sorted"):
        mt.check_sorted_copy(table, table, "k")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stale_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(mt.run_stale_tables(spark, root), root, mt.STALE_TABLES_SQL)


def test_stale_chains_and_circles(spark):
    day = [dt.datetime(2026, 3, d) for d in range(1, 28)]
    rows = [("raw", "a0", day[1]), ("x", "a0", day[1]), ("y", "x", day[2])]
    rows += [(f"a{i}", f"a{i + 1}", day[3 + i]) for i in range(18)]
    rows += [("c1", "c2", day[5]), ("c2", "c1", day[5]), ("a3", "self", day[20]), ("self", "self", day[20])]
    writes = spark.createDataFrame(rows * 2, "source_table string, target_table string, written_at timestamp")
    got = {r.table_name: (r.newer_sources, r.distance) for r in mt.stale_tables(writes).collect()}
    assert got == {"a0": (1, 0), "self": (0, 4)} | {f"a{i}": (0, i) for i in range(1, 19)}
    assert mt.stale_tables(writes.limit(0)).count() == 0
