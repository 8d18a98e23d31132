"""Session settings shared by all jobs, and the job work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps in the data are UTC wall clock.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "millrace", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job needs to an existing session.

    Listing a folder with many partition folders (a CSV export by day has one
    per date) runs one listing task per folder up to the discovery parallelism;
    about two tasks per core keeps that job as wide as the cluster without
    paying task start-up for each folder.
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * cores))
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    for getter in (spark.sparkContext.getConf().get, spark.conf.get):
        try:
            value = getter("spark.checkpoint.dir", None)
        except Exception:
            value = None
        if value:
            return value
    return None


def work_root(spark: SparkSession) -> str | None:
    """Where jobs keep their outputs: the checkpoint folder, else the warehouse."""
    found = checkpoint_root(spark)
    if found:
        return found
    try:
        return spark.conf.get("spark.sql.warehouse.dir")
    except Exception:
        return None


def job_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the work root.

    Every run gets its own folder, so a job never touches files it did not make.
    """
    root = base or work_root(spark)
    if not root:
        raise ValueError(
            "no work folder: pass one, or set spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/millrace/{job}/{uuid.uuid4().hex}"


def dataset_database(spark: SparkSession, root: str, purpose: str,
                     base: str | None = None) -> str:
    """A catalog database for the tables one job family keeps for one data set.

    The name is derived from the data set folder, so re-runs over the same data
    share their tables (and stay idempotent) while other data sets never mix in.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    name = f"millrace_{purpose}_{tag}"
    where = base or work_root(spark)
    if not where:
        raise ValueError("no work folder: pass one, or set spark.checkpoint.dir")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} "
              f"LOCATION '{where.rstrip('/')}/millrace/databases/{name}'")
    return name
