"""Bulk load of delimited files into a table shaped like an existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bulk_load(spark: SparkSession, path: str, target: str, like: str | None = None,
              sep: str = ",", header_lines: int = 1, quote: str = '"',
              null_value: str = "") -> DataFrame:
    """Drop ``target``, create it like ``like``, load the files typed by the target.

    The steps run in this order: drop, create like, load.  One header line per
    file is skipped when ``header_lines`` is 1; quotes are removed by the parser.
    """
    if header_lines not in (0, 1):
        raise ValueError("header_lines must be 0 or 1")
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    if like:
        spark.sql(f"CREATE TABLE {target} LIKE {like} USING parquet")
    schema = spark.table(target).schema
    rows = (spark.read.schema(schema).option("sep", sep).option("header", header_lines == 1)
                 .option("quote", quote).option("escape", quote).option("nullValue", null_value)
                 .option("mode", "FAILFAST").csv(path))
    rows.write.insertInto(target)
    return spark.table(target)
