"""Write paths: JSON lines, keyed merge, text objects, CSV export, bulk load, JDBC."""

import glob
import json
import re
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from millrace.plans import danmu as dm
from millrace.plans import videos as vi
from millrace.sinks.files import json_emit
from millrace.sinks.objects import object_name
from millrace.sources.bulk import bulk_load
from millrace.sources.catalog import external_table
from millrace.tables import SCHEMAS, read_table, table_path
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_emit_round_trip(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines = vi.run_video_record_emit(spark, root, partitions=4)
    src = read_table(spark, root, "video_crawls")
    back = lines.select(F.from_json("json", src.schema).alias("r")).select("r.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert lines.filter(F.col("json").contains("\\u")).count() == 0


def test_emit_keeps_a_key_in_one_file(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    df = spark.range(200).selectExpr("CAST(id % 7 AS STRING) AS k", "id", "'标题' AS t")
    json_emit(df, out, "k", partitions=3)
    seen = {}
    for f in glob.glob(f"{out}/part-*"):
        for line in open(f, encoding="utf-8"):
            seen.setdefault(json.loads(line)["k"], set()).add(f)
    assert len(seen) == 7 and all(len(v) == 1 for v in seen.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedup_merge_reload(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(vi.run_video_stats_dedup_merge(spark, root), root, vi.VIDEO_STATS_DEDUP_MERGE_SQL)


def test_merge_batches_any_order(spark, sf001):
    videos = read_table(spark, sf001, "video_crawls")
    parts = videos.randomSplit([1.0, 1.0, 1.0], seed=7)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, p in enumerate([parts[2], parts[0], parts[2], parts[1]]):
        vi.merge_video_batch(spark, p, f"{base}/t", f"{base}/s{i}", buckets=8)
    assert_same(vi.read_video_merge(spark, f"{base}/t"), sf001, vi.VIDEO_STATS_DEDUP_MERGE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_danmu_text_objects(spark, request, tmp_path, folder):
    rows = dm.run_danmu_text_per_video(spark, request.getfixturevalue(folder), work=str(tmp_path)).collect()
    files = {tuple(p.split("=")[1] for p in f.split("/")[-3:-1]): f
             for f in glob.glob(f"{tmp_path}/millrace/danmu_text/*/text/mid=*/bv=*/*")}
    assert len(files) == len(rows) > 0 and any(r.text == "" for r in rows)
    assert all(open(files[r.mid, r.bv], newline="", encoding="utf-8").read() == r.text for r in rows)


def test_object_names():
    assert object_name(["a", "b"], ["x/y=z", None]) == "a=x%2Fy%3Dz/b=__HIVE_DEFAULT_PARTITION__/content"


def test_bulk_load_round_trip(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_table(spark, sf001, "store_returns")
    src.write.option("header", True).option("quoteAll", True).csv(f"{base}/csv")
    like = external_table(spark, "returns_like", SCHEMAS["store_returns"],
                          table_path(sf001, "store_returns"), database="bulk_unit")
    loaded = bulk_load(spark, f"{base}/csv", "bulk_unit.returns_loaded", like=like)
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0
