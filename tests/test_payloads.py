"""API body reports against independent SQL."""

import pytest
from pyspark.sql import functions as F

from millrace.functions.fields import fields_of
from millrace.plans import payloads as pl
from tests.oracle import assert_same

CASES = [
    (pl.run_api_payload_health, pl.API_PAYLOAD_HEALTH_SQL),
    (pl.run_video_payload_flatten, pl.VIDEO_PAYLOAD_FLATTEN_SQL),
    (pl.run_relation_mid_resolve, pl.RELATION_MID_RESOLVE_SQL),
    (pl.run_payload_refetch_queue, pl.PAYLOAD_REFETCH_QUEUE_SQL),
    (pl.run_payload_schema_report, pl.PAYLOAD_SCHEMA_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_channel_records_tags_sorted_by_numeric_id(spark):
    # Bodies made up for the test.
    rows = [
        (1, "arc_search", "7", "2026-03-01 05:30:00",
         '{"code": 0, "data": {"list": {"tlist": {"36": {"tid": 36, "count": 3, "name": "知识"},'
         ' "4": {"tid": 4, "count": 8, "name": "游戏"}, "129": {"tid": 129, "count": 1, "name": "舞蹈"}}}}}'),
        (2, "arc_search", "7", "2026-03-01 06:00:00",
         '{"code": 0, "data": {"list": {"tlist": null}}}'),
        (3, "relation_stat", "7", "2026-03-01 06:10:00",
         '{"code": 0, "data": {"mid": "7", "following": 2, "follower": 9}}'),
        (4, "relation_stat", "7", "2026-03-01 06:10:00", '{"code": 0, "data": {"mid": 7'),
        (5, "relation_stat", "7", "2026-03-01 06:10:00", '{"code": -404, "message": "x"}'),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, endpoint string, request_key string, "
                                     "fetched_at string, body string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at")).withColumn("http_status", F.lit(200))
    got = {r.payload_id: r for r in pl.channel_payload_records(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert [list(m.keys())[0] for m in got[1].tag] == ["游戏", "知识", "舞蹈"]
    assert got[1].crawl_date == "2026-03-01 05:00:00"
    assert got[2].tag == []
    assert got[3].tag is None and got[3].follower == 9


@pytest.mark.parametrize("text,want", [
    # Bodies made up for the test.
    ('{"a": 1, "a": "1", "b": [1, 2.0, 1e3, -0, true, null, [], {"c": {}}]}',
     {("$", "object"), ("$.a", "integer"), ("$.a", "string"), ("$.b", "array"), ("$.b[]", "integer"), ("$.b[]", "decimal"),
      ("$.b[]", "boolean"), ("$.b[]", "null"), ("$.b[]", "array"), ("$.b[]", "object"), ("$.b[].c", "object")}),
    (' "x" ', {("$", "string")}), ("9" * 9000, {("$", "integer")}), ("null", {("$", "null")}),
    ('{"\\u540d .A": 1, "\\ud800": 1}', {("$", "object"), ("$.名 .A", "integer"), ("$.?", "integer")}),
    ('{"a": 1', set()), ("{} {}", set()), ("NaN", set()), ('[-Infinity]', set()), ("01", set()), ("", set()), (None, set()),
    ("[" * 1_000_000, set()),
])
def test_fields_of_bodies(text, want):
    assert fields_of(text) == want


def test_schema_report_counts_bodies_once(spark):
    rows = [("view", "2026-03-01", '{"a": [1, 2, 3]}'), ("view", "2026-03-03", '{"a": [4]}'), ("view", "2026-03-02", '{"a": ["4"]}'),
            ("view", "2026-02-01", '{"a": [1'), ("view", "2026-02-01", None), ("other", "2026-03-01", "[]")]
    df = spark.createDataFrame(rows, "endpoint string, day string, body string").withColumn("fetched_at", F.to_timestamp("day"))
    got = {tuple(r[:4]) + (str(r[4])[:10], str(r[5])[:10]) for r in pl.payload_schema_report(df).collect()}
    assert got == {("view", "$", "object", 3, "2026-03-01", "2026-03-03"), ("view", "$.a", "array", 3, "2026-03-01", "2026-03-03"),
                   ("view", "$.a[]", "integer", 2, "2026-03-01", "2026-03-03"),
                   ("view", "$.a[]", "string", 1, "2026-03-02", "2026-03-02"), ("other", "$", "array", 1, "2026-03-01", "2026-03-01")}
