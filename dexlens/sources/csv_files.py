"""Headered CSV exports of a feed.

Columns are bound by header name, so an export with its columns in another
order reads the same.  Quoted fields may hold commas, doubled quotes and line
breaks; spaces inside values are kept; an empty cell is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import Feed

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",  # so that line breaks inside quoted text stay as they are
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_feed_csv(spark: SparkSession, path: str, feed: Feed, with_export: bool = True) -> DataFrame:
    """Read a CSV export of one feed as text columns, selected by header name.

    Lines may end with LF or CRLF; the CR of a line's end is taken off its last field.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    last = df.columns[-1]
    if last.endswith("\r"):
        value = F.regexp_replace(F.col(f"`{last}`"), "\r$", "")
        df = df.select(*[F.col(f"`{c}`") for c in df.columns[:-1]], F.when(value != "", value).alias(last[:-1]))
    cols = feed.export_columns if with_export else feed.columns
    return df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast("string").alias(c)
                       for c in cols])
