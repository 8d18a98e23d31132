"""File sinks.  None of them overwrites a path it is reading from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` (which must not be an input of df)."""
    df.write.mode("overwrite").parquet(path)


def csv_export(df: DataFrame, path: str, keys: Sequence[str], files: int = 1) -> None:
    """Append CSV with a header, partitioned by ``keys``, at most ``files`` files
    per partition value.

    Rows are hashed on (keys, salt) with salt in [0, files): every (key, salt)
    lands in one task, so each partition folder gets at most ``files`` files,
    while different partition values still spread over all tasks.
    """
    hashable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    salt = F.pmod(F.xxhash64(*hashable), F.lit(files)) if files > 1 else F.lit(0)
    (df.withColumn("_salt", salt).repartition(_writers(df), *keys, "_salt").drop("_salt")
       .write.mode("append").option("header", True).partitionBy(*keys).csv(path))


def json_emit(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write every row as one JSON line (non-ASCII kept), lines of a key in one file."""
    lines = df.select(F.col(key).alias("_key"), F.to_json(F.struct(*df.columns)).alias("value"))
    parts = [partitions] if partitions else []
    lines.repartition(*parts, "_key").select("value").write.mode("append").text(path)


def _writers(df: DataFrame) -> int:
    """Writer tasks for a write that makes one file per partition folder.

    An explicit count keeps AQE from merging the exchange into a few tasks: the
    cost of such writes is in the files, not in the bytes.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
