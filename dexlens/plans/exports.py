"""The result tables as versions: each monthly export is a batch that can be corrected or purged.

An export is a year and month of the four feeds. It is taken in at 02:00 UTC on the first day of the next
month: the fifteen indicators are computed from its own rows and stored by key, over what earlier exports
stored. Delivered again, it replaces its own version whole. Keys that it no longer gives then show the
version of an earlier export again, or disappear.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS
from dexlens.operators import cleaning
from dexlens.plans import refresh
from dexlens.session import new_run_dir
from dexlens.sources.tables import read_export


@dataclass(frozen=True, order=True)
class Export:
    year: int
    month: int

    @property
    def written_at(self) -> dt.datetime:
        first = dt.datetime(self.year, self.month, 1, 2, tzinfo=dt.timezone.utc)
        return (first + dt.timedelta(days=31)).replace(day=1)

    @property
    def batch(self) -> int:
        """The number that ``refresh.export_batches`` gives the export's rows."""
        return self.year * 2**32 + self.month


def raw_exports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The raw rows of the four feeds by feed name, with year and month as text."""
    return {feed.name: read_export(spark, base_dir, feed) for feed in ALL_FEEDS}


def _clean(raw: DataFrame, feed) -> DataFrame:
    tagged = refresh.export_batches(raw).where("_batch_written_at is not null")
    return cleaning.clean(tagged, feed, keep=("_batch",))


def _in_parallel(function, items) -> list:
    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(function, items))


def land(raw: dict[str, DataFrame], out_dir: str) -> list[Export]:
    """Clean all exports, each into a folder of its own, and list them in order.

    Rows whose year and month aren't in the calendar belong to no export.
    """
    def write(feed) -> set[int]:
        path = f"{out_dir}/clean/{feed.name}"
        clean = _clean(raw[feed.name], feed)
        clean.write.mode("overwrite").partitionBy("_batch").parquet(path)
        landed = clean.sparkSession.read.schema(clean.schema).parquet(path)
        return {r[0] for r in landed.select("_batch").distinct().collect()}  # one number for each month

    return sorted(Export(*divmod(batch, 2**32)) for batch in set().union(*_in_parallel(write, ALL_FEEDS)))


def store(spark: SparkSession, export: Export, out_dir: str) -> None:
    """Compute the indicators of one landed export and store them as its version."""
    feeds = {}
    for feed in ALL_FEEDS:
        schema = cleaning.clean(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in feed.columns)), feed).schema
        landed = spark.read.schema(schema.add("_batch", "long")).parquet(f"{out_dir}/clean/{feed.name}")
        feeds[feed.name] = landed.where(F.col("_batch") == export.batch).drop("_batch")
    refresh.store_results(spark, feeds, export.written_at.date(), out_dir, export.batch,
                          F.lit(export.written_at))


def correct(raw: dict[str, DataFrame], export: Export, out_dir: str) -> None:
    """Take in an export that was delivered again: it replaces all that its earlier delivery stored."""
    def write(feed) -> None:
        clean = _clean(raw[feed.name], feed).where(F.col("_batch") == export.batch).drop("_batch")
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{feed.name}/_batch={export.batch}")

    _in_parallel(write, ALL_FEEDS)
    store(next(iter(raw.values())).sparkSession, export, out_dir)


def purge(spark: SparkSession, out_dir: str, at) -> DataFrame:
    """Remove replaced and expired versions from all result tables, and count them.

    Without a failure the counts add up: ``versions`` = ``replaced`` + ``expired`` + ``kept``.
    """
    def purged(spec: refresh.ResultSpec) -> tuple:
        table = spec.table(out_dir)
        counts = table.version_counts(spark, at, refresh.RETENTION_SECONDS).first()
        table.purge(spark, at, refresh.RETENTION_SECONDS)
        return spec.name, *counts

    return spark.createDataFrame(_in_parallel(purged, refresh.RESULTS),
                                 "result_table string, versions long, replaced long, expired long, kept long")


def purge_result_tables(spark: SparkSession, base_dir: str, at="2025-04-05 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Store every export written until ``at`` (UTC), then purge the fifteen result tables."""
    out = out_dir or new_run_dir(spark, "exports")
    until = dt.datetime.fromisoformat(str(at)).replace(tzinfo=dt.timezone.utc)
    for export in land(raw_exports(spark, base_dir), out):
        if export.written_at <= until:
            store(spark, export, out)
    return purge(spark, out, at)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and value sums of all result tables by day, as readers see them."""
    return refresh.stored_totals({spec.name: spec.table(out_dir).current(spark) for spec in refresh.RESULTS})
