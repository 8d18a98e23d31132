"""Column expressions used by the jobs; all run inside the JVM (no Python UDFs)."""

from millrace.functions.columns import (
    crawl_day, epoch_micros, first_non_null, parse_crawl_time, to_crawl_text,
)
from millrace.functions.markup import (
    comment_count, comment_fields, comment_texts, decode_entities, markup_text,
)
from millrace.functions.payloads import body_has_data, payload_status
from millrace.functions.text import sql_fingerprint, trim_white

__all__ = [
    "body_has_data", "comment_count", "comment_fields", "comment_texts", "crawl_day",
    "decode_entities", "epoch_micros", "first_non_null", "markup_text", "parse_crawl_time",
    "payload_status", "sql_fingerprint", "to_crawl_text", "trim_white",
]
