"""Stored tables survive re-runs, failed reads and crawls of other folders."""

import pytest
from pyspark.sql import functions as F

from millrace.functions.payloads import payload_status
from millrace.plans.channels import read_daily_clean, write_daily_clean
from millrace.plans.payloads import id_text
from millrace.sinks import merge
from millrace.sources.catalog import crawl_register


def rows(spark, n):
    return spark.range(n).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))


def test_merge_keeps_its_bucket_count(spark, tmp_path):
    path = f"{tmp_path}/t"
    for i, asked in enumerate([8, None, 8]):
        merge.merge_by_key(spark, rows(spark, 100), path, ["k"], ["v"], f"{tmp_path}/s{i}", asked)
    assert merge.read_merged(spark, path, rows(spark, 1).schema).count() == 100
    with pytest.raises(ValueError, match="8 buckets"):
        merge.merge_by_key(spark, rows(spark, 100), path, ["k"], ["v"], f"{tmp_path}/s9", 16)


def test_merge_raises_if_the_table_cannot_be_read(spark, tmp_path):
    path = tmp_path / "t"
    merge.merge_by_key(spark, rows(spark, 50), str(path), ["k"], ["v"], f"{tmp_path}/s", 2)
    for part in path.rglob("*.parquet"):
        part.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        merge.merge_by_key(spark, rows(spark, 5), str(path), ["k"], ["v"], f"{tmp_path}/s2")


def test_daily_clean_replaces_the_whole_day(spark, tmp_path):
    day = spark.createDataFrame([("2026-03-31 01:00:00", 1, 2, m, 3) for m in ("1", "2")],
                                "crawl_date string, follower bigint, following bigint, mid string, video_counts bigint")
    path = f"{tmp_path}/clean"
    write_daily_clean(day, path, "2026-03-31")
    write_daily_clean(day, path, "2026-04-01")
    write_daily_clean(day.where("mid = '1'"), path, "2026-04-01")
    got = sorted((str(r.load_day), r.mid) for r in read_daily_clean(spark, path).collect())
    assert got == [("2026-03-30", "1"), ("2026-03-30", "2"), ("2026-03-31", "1")]


def test_crawl_drops_only_its_own_tables(spark, tmp_path):
    for name in ("country-codes", "sales"):
        rows(spark, 3).withColumn("day", F.col("v") % 2).write.partitionBy("day").parquet(f"{tmp_path}/lake/{name}")
    crawl_register(spark, f"{tmp_path}/lake", "crawl_owners")
    spark.sql("CREATE TABLE crawl_owners.foreign_table USING parquet AS SELECT 1 AS x")
    parts = spark.sql("SHOW PARTITIONS crawl_owners.country_codes")
    assert parts.count() == 2 and spark.table("crawl_owners.sales").count() == 3
    rows(spark, 3).write.parquet(f"{tmp_path}/other/only")
    crawl_register(spark, f"{tmp_path}/other", "crawl_owners")
    (tmp_path / "lake/sales").rename(tmp_path / "moved")
    got = crawl_register(spark, f"{tmp_path}/lake", "crawl_owners")
    assert {r.table_name: r.action for r in got.collect()} == {"country_codes": "unchanged", "sales": "dropped"}
    assert {t.name for t in spark.catalog.listTables("crawl_owners")} == {"country_codes", "foreign_table", "only"}


def test_bodies_and_ids(spark):
    good = '{"code": 0, "data": {"mid": 1}}'
    df = spark.createDataFrame([(good,), (good + " trailing",), (good + ", {}",), (good[:-1],), (None,)], "body string")
    assert [r[0] for r in df.select(payload_status("body")).collect()] == ["good"] + ["unparsable"] * 4
    # made-up ids of every JSON type
    ids = {'"7"': "7", "7": "7", "-12": "12", '"a7"': "a7", '"true"': "true", "true": None, "7.0": None, '"-5"': "-5",
           '"1.5"': "1.5", '"[x"': "[x", '""': "", "null": None, '{"a": 1}': None, "[1]": None, "1e3": None,
           "12345678901234567890": "12345678901234567890"}
    made = spark.createDataFrame([(i, f'{{"data": {{"mid": {i}}}}}') for i in ids] + [("{}", "{}")], "i string, body string")
    got = {r.i: r.id for r in made.select("i", id_text("body", "$.data.mid").alias("id")).collect()}
    assert got == ids | {"{}": None}
