"""Readers for the source tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.runtime import prepare_session
from tablecraft.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because every job selects
    and filters declaratively on the returned frame.
    """
    prepare_session(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
