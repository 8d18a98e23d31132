"""The streaming jobs of the crawl and metric pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.plans.channels import LATEST_CHANNEL_ORDER
from millrace.plans.metrics import PERIOD_SECONDS, THRESHOLDS, period_index, threshold_of
from millrace.sinks.merge import merge_by_key, read_merged
from millrace.tables import schema_of


# Raw JSON records carry timestamps with microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stream_source(spark: SparkSession, path: str, schema, fmt: str = "json",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in a landing folder, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def open_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """What a stateful stream holds after its last batch: key, value and partition_id.

    This finishes a stream at the end of its input: results that the watermark still keeps
    back are read from the state store instead of waiting for later data. None if the
    stream has had no batch yet.
    """
    batches = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path")
    return spark.read.format("statestore").load(checkpoint) if batches.take(1) else None


def clustered(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of each partition folder brought together, so that a batch adds few files to it.

    A folder that gets a large part of the batch is split into several tasks.
    """
    return rows.hint("rebalance", *keys)


def video_stats_clean_stream(spark: SparkSession, landing: str, out: str,
                             checkpoint: str) -> StreamingQuery:
    """Copy new raw video records into clean Parquet partitioned by mid and year.

    Exactly once across restarts: the checkpoint records which files were taken
    and the file sink's log which output files are committed.  A run without new
    files writes nothing.
    """
    src = stream_source(spark, landing, schema_of("video_crawls"))
    writer = clustered(src, "mid", "year").writeStream.format("parquet").option(
        "path", out).partitionBy("mid", "year")
    return run_available(writer, checkpoint)


def read_video_clean(spark: SparkSession, out: str) -> DataFrame:
    """The clean video table, mid kept as text."""
    cols = [f.name for f in schema_of("video_crawls").fields]
    return spark.read.schema(schema_of("video_crawls")).parquet(out).select(*cols)


def crawl_record_landing(spark: SparkSession, source: str, out: str,
                         checkpoint: str) -> StreamingQuery:
    """Land crawled video records as raw JSON lines in folders by crawl hour
    (dt=YYYY-MM-DD/hr=H), every record exactly once, text unchanged."""
    src = stream_source(spark, source, schema_of("video_crawls"))
    landed = src.withColumn("dt", F.substring("crawl_date", 1, 10)).withColumn(
        "hr", F.substring("crawl_date", 12, 2).try_cast("int"))
    writer = clustered(landed, "dt", "hr").writeStream.format("json").option("path", out).partitionBy("dt", "hr")
    return run_available(writer, checkpoint)


def read_landed_records(spark: SparkSession, out: str) -> DataFrame:
    schema = schema_of("video_crawls").add("dt", T.StringType()).add("hr", T.IntegerType())
    return spark.read.schema(schema).json(out)


CHANNEL_STATE = ("crawl_date", "follower", "following", "video_counts")
DEDUP_COLUMNS = ("mid", "crawl_date", "follower", "following", "video_counts")


def channel_crawl_dedup_stream(spark: SparkSession, landing: str, out: str,
                               checkpoint: str) -> StreamingQuery:
    """Distinct channel crawl records over the whole stream, appended once each.

    No lateness rule may drop a row here, so the dedup state keeps every distinct
    record seen (its size is the size of the output, kept in the state store).
    """
    src = stream_source(spark, landing, schema_of("channel_crawls")).select(*DEDUP_COLUMNS)
    writer = src.dropDuplicates(list(DEDUP_COLUMNS)).writeStream.format("parquet").option("path", out)
    return run_available(writer, checkpoint)


def channel_latest_stream(spark: SparkSession, landing: str, out: str,
                          checkpoint: str) -> StreamingQuery:
    """Latest state per channel, maintained as rows arrive.

    The state holds one best row per channel (max by crawl_date, follower,
    video_counts), so an older row arriving late never replaces a newer one.
    Each micro-batch merges its changed channels into a keyed table, which always has one row
    per channel; a batch that is replayed after a failure changes nothing.
    """
    src = stream_source(spark, landing, schema_of("channel_crawls"))
    order = F.struct(*[F.col(c) for c in LATEST_CHANNEL_ORDER], F.col("following"))
    best = src.groupBy("mid").agg(F.max_by(F.struct(*CHANNEL_STATE), order).alias("r"))
    rows = best.select("mid", *[F.col(f"r.{c}").alias(c) for c in CHANNEL_STATE])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, batch, f"{out}/latest", ["mid"],
                     [*LATEST_CHANNEL_ORDER, "following"], f"{out}/staging")

    writer = rows.writeStream.outputMode("update").foreachBatch(merge)
    return run_available(writer, checkpoint)


def read_channel_latest(spark: SparkSession, out: str) -> DataFrame:
    schema = T._parse_datatype_string(
        "mid string, crawl_date string, follower bigint, following bigint, video_counts bigint")
    return read_merged(spark, f"{out}/latest", schema)


SAMPLE = "cluster_id string, metric_name string, ts timestamp, value double, unit string, received_at timestamp"


def metric_dedup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        lateness: str = "7 hours") -> StreamingQuery:
    """Keep each sample (cluster, metric, ts) once: its earliest arrival.

    An append-mode aggregation keyed on the watermarked ``ts``: a sample is
    emitted once the watermark passes it, and its state is dropped then, so the
    state is bounded by the lateness allowed.
    """
    src = stream_source(spark, landing, schema_of("metric_points")).withWatermark("ts", lateness)
    # Ties on arrival time go to a non-null value, then the smaller value and unit.
    arrival = F.struct("received_at", F.col("value").isNull().alias("no_value"), "value", "unit")
    first = F.min_by(F.struct("value", "unit", "received_at"), arrival)
    rows = (src.groupBy("cluster_id", "metric_name", "ts").agg(first.alias("r"))
               .select("cluster_id", "metric_name", "ts", "r.value", "r.unit", "r.received_at"))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    return run_available(writer, checkpoint)


def read_samples(spark: SparkSession, out: str, finished: str | None = None) -> DataFrame:
    """The samples kept so far; with the checkpoint of a ``finished`` stream, all of them."""
    rows = spark.read.schema(SAMPLE).parquet(out)
    held = open_state(spark, finished) if finished else None
    return rows if held is None else rows.unionByName(held.select("key.*", "value.valueWithExtremumOrdering.*"))


HIGH_PERIOD = "cluster_id string, metric_name string, period bigint, avg_value double"


def high_period_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       thresholds: dict[str, float] = THRESHOLDS, seconds: int = PERIOD_SECONDS,
                       lateness: str = "7 hours") -> StreamingQuery:
    """Periods whose average is above their metric's threshold, each appended once it is final.

    Tasks sum their samples per period before the shuffle, and the state holds one sum and one
    count for each period that the watermark hasn't passed.
    """
    src = stream_source(spark, landing, schema_of("metric_points"))
    watched = src.filter(F.col("metric_name").isin(list(thresholds))).withWatermark("ts", lateness)
    sums = watched.groupBy("cluster_id", "metric_name", F.window("ts", f"{seconds} seconds")).agg(
        F.sum("value").alias("sum"), F.count("value").alias("count"))
    writer = _high(sums, F.col("window.start"), thresholds, seconds).writeStream.outputMode(
        "append").format("parquet").option("path", out)
    return run_available(writer, checkpoint)


def _high(sums: DataFrame, start: Column, thresholds: dict[str, float], seconds: int) -> DataFrame:
    average = F.when(F.col("count") > 0, F.col("sum") / F.col("count"))
    return sums.select("cluster_id", "metric_name", period_index(start, seconds).alias("period"),
                       average.alias("avg_value")).filter(
        F.col("avg_value") > threshold_of(F.col("metric_name"), thresholds))


def read_high_periods(spark: SparkSession, out: str, finished: str | None = None,
                      thresholds: dict[str, float] = THRESHOLDS, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The high periods so far; with the checkpoint of a ``finished`` stream, also those not final yet.

    ``metrics.alarm_runs`` and ``metrics.alarm_incidents`` turn them into alarms. Without
    ``finished``, later runs only add alarms and never take one back.
    """
    rows = spark.read.schema(HIGH_PERIOD).parquet(out)
    held = open_state(spark, finished) if finished else None
    return rows if held is None else rows.unionByName(_high(
        held.select("key.*", "value.*"), F.col("window.start"), thresholds, seconds))


def payload_emit_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        partitions: int | None = None) -> StreamingQuery:
    """Re-emit raw API payloads as JSON lines keyed by request key, exactly once.

    Lines of one key go to one file per micro-batch (hash partitioning by key).
    """
    src = stream_source(spark, landing, schema_of("api_payloads"))
    record = F.struct("payload_id", "endpoint", "request_key",
                      F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("fetched_at"),
                      "http_status", "body")
    lines = src.select(F.col("request_key").alias("key"), F.to_json(record).alias("value"))
    parts: Sequence[int] = [partitions] if partitions else []
    grouped = lines.repartition(*parts, "key").select("value")
    writer = grouped.writeStream.format("text").option("path", out)
    return run_available(writer, checkpoint)


def read_emitted_payloads(spark: SparkSession, out: str) -> DataFrame:
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.payload_id").cast("bigint").alias("payload_id"),
                        F.get_json_object("value", "$.request_key").alias("key"),
                        F.col("value").alias("json"))
