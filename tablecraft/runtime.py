"""Session settings and the shared work folder that jobs write their tables into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings every job relies on.

    All source timestamps are UTC instants, and every date in the jobs is a UTC date,
    so the session time zone is UTC.  Adaptive execution re-plans joins and coalesces
    shuffle partitions from runtime statistics, and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only when the session names none
    (a bare local session) is a folder under the SQL warehouse chosen and set as the
    checkpoint folder, so that ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _is_run_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return configured


def _is_run_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random per-application folder name.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tablecraft/{job}/{uuid.uuid4().hex}"


WORK_DATABASE = "tablecraft_work"


def work_database(spark: SparkSession) -> str:
    """A catalog database stored in the shared folder, for the jobs' managed tables.

    Managed tables are what partition drops delete from storage; keeping their database in
    the shared folder keeps their files next to the other job tables.
    """
    location = f"{shared_dir(spark)}/tablecraft/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{location}'")
    return WORK_DATABASE
