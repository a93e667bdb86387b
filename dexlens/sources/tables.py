"""Reading the monthly feed exports.

Exports are parquet tables of text columns, one per feed, stored as
``<base_dir>/<table>.parquet``.  Columns are bound by name, so a file with its
columns in another order or with extra columns reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dexlens.feeds import Feed


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def read_export(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """The raw export of one feed: its wire columns plus year and month, as text."""
    df = read_table(spark, base_dir, feed.table)
    return df.select(*[df[c].cast("string").alias(c) for c in feed.export_columns])
