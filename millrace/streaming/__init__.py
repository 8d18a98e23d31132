"""Structured Streaming jobs.  Every job reads a landing folder with a declared
schema, keeps its progress in a checkpoint folder and writes through an
exactly-once sink, so a stopped job resumes where it left off."""

from millrace.streaming.jobs import (
    channel_crawl_dedup_stream, channel_latest_stream, crawl_record_landing, high_period_stream,
    metric_dedup_stream, payload_emit_stream, run_available,
    stream_source, video_stats_clean_stream,
)

__all__ = [
    "channel_crawl_dedup_stream", "channel_latest_stream", "crawl_record_landing",
    "high_period_stream", "metric_dedup_stream", "payload_emit_stream", "run_available",
    "stream_source", "video_stats_clean_stream",
]
