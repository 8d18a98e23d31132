"""The data set tables: declared schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared types of the raw tables, so reads never infer and ids stay text.
SCHEMAS: dict[str, str] = {
    "channel_crawls": (
        "mid string, follower bigint, following bigint, video_counts bigint, "
        "crawl_date string, tag array<map<string,bigint>>, year int, month int, day int"),
    "video_crawls": (
        "mid string, owner string, title string, bv string, created_date string, "
        "crawl_date string, duration bigint, views bigint, favorites bigint, likes bigint, "
        "dislike bigint, coins bigint, cid bigint, danmu_count bigint, year int"),
    "api_payloads": (
        "payload_id bigint, endpoint string, request_key string, fetched_at timestamp, "
        "http_status int, body string"),
    "danmu_xml": (
        "fetch_id bigint, cid bigint, bv string, mid string, fetched_at timestamp, xml string"),
    "catalog_sales": (
        "cs_sold_date_sk bigint, cs_sold_time_sk bigint, cs_ship_date_sk bigint, "
        "cs_bill_customer_sk bigint, cs_bill_cdemo_sk bigint, cs_bill_hdemo_sk bigint, "
        "cs_bill_addr_sk bigint, cs_ship_customer_sk bigint, cs_ship_cdemo_sk bigint, "
        "cs_ship_hdemo_sk bigint, cs_ship_addr_sk bigint, cs_call_center_sk bigint, "
        "cs_catalog_page_sk bigint, cs_ship_mode_sk bigint, cs_warehouse_sk bigint, "
        "cs_item_sk bigint, cs_promo_sk bigint, cs_order_number bigint, cs_quantity bigint, "
        "cs_wholesale_cost double, cs_list_price double, cs_sales_price double, "
        "cs_ext_discount_amt double, cs_ext_sales_price double, cs_ext_wholesale_cost double, "
        "cs_ext_list_price double, cs_ext_tax_double double, cs_coupon_amt double, "
        "cs_ext_ship_cost double, cs_net_paid double, cs_net_paid_inc_tax double, "
        "cs_net_paid_inc_ship double, cs_net_paid_inc_ship_tax double, "
        "cs_net_profit_double double"),
    "store_returns": (
        "sr_returned_date_sk bigint, sr_return_time_sk bigint, sr_item_sk bigint, "
        "sr_customer_sk bigint, sr_store_sk bigint, sr_reason_sk bigint, "
        "sr_ticket_number bigint, sr_return_quantity int, sr_return_amt decimal(7,2), "
        "sr_net_loss decimal(7,2)"),
    "date_dim": (
        "d_date_sk bigint, d_date_id string, d_date date, d_year int, d_moy int, d_dom int, "
        "d_qoy int, d_quarter_name string, d_day_name string, d_week_seq int"),
    "wlm_queries": (
        "userid int, xid bigint, task int, query bigint, service_class int, slot_count int, "
        "service_class_start_time timestamp, queue_start_time timestamp, "
        "queue_end_time timestamp, total_queue_time bigint, exec_start_time timestamp, "
        "exec_end_time timestamp, total_exec_time bigint, service_class_end_time timestamp, "
        "final_state string"),
    "query_metrics": (
        "userid int, query bigint, service_class int, query_cpu_time bigint, "
        "query_blocks_read bigint, query_execution_time bigint, "
        "query_cpu_usage_percent decimal(38,2), query_temp_blocks_to_disk bigint, "
        "segment_execution_time bigint, cpu_skew decimal(38,2), io_skew decimal(38,2), "
        "scan_row_count bigint, join_row_count bigint, nested_loop_join_row_count bigint, "
        "return_row_count bigint, spectrum_scan_row_count bigint, "
        "spectrum_scan_size_mb bigint, query_queue_time bigint"),
    "query_log": (
        "userid int, query bigint, xid bigint, pid int, starttime timestamp, "
        "endtime timestamp, elapsed bigint, aborted int, label string, substring string, "
        "source_query bigint"),
    "wlm_config": (
        "service_class int, name string, num_query_tasks int, query_working_mem int, "
        "max_execution_time bigint"),
    "metric_points": (
        "cluster_id string, metric_name string, ts timestamp, value double, unit string, "
        "received_at timestamp"),
}

TABLE_NAMES = tuple(SCHEMAS)

# Tables that reach the warehouse through jobs of their own: public case reports and
# the record of what each job has read and written.
JOB_SCHEMAS: dict[str, str] = {
    "case_reports": (
        "report_id bigint, country_code string, district_id bigint, date date, cases bigint, "
        "deaths bigint"),
    "country_codes": "country_code string, country string, continent string",
    "table_writes": (
        "write_id bigint, job string, source_table string, target_table string, "
        "written_at timestamp"),
}


def column_types(name: str) -> list[tuple[str, str]]:
    """(column, type text) of a data set table in order (no Spark session needed)."""
    out, depth, start, text = [], 0, 0, SCHEMAS[name]
    for i, ch in enumerate(text + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            col, typ = text[start:i].strip().split(" ", 1)
            out.append((col, typ))
            start = i + 1
    return out


def column_names(name: str) -> list[str]:
    """Column names of a data set table in order."""
    return [c for c, _ in column_types(name)]


def schema_of(name: str) -> T.StructType:
    """The declared StructType of a data set table."""
    return T._parse_datatype_string((SCHEMAS | JOB_SCHEMAS)[name])


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under the data set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one data set table with its declared schema (no inference).

    Timestamps stored without zone are read as UTC instants.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
