"""Keyed result tables fed by monthly batches, and the monthly refresh run.

The monthly refresh reads the four exports, cleans them once and lands the
clean feeds as parquet (cutting lineage, so a lost executor recomputes from
the landed files, not from the raw exports), computes the fifteen indicators,
and writes each to its own keyed table.  A row with a NULL key column is set
aside rather than stored.  The batch id is the month of ``as_of``, so running
the same month again overwrites exactly what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, APPLICATIONS, DEVICES, SENTIMENTS, USERS
from dexlens.functions.periods import REPORT_DAY
from dexlens.operators import applications, cleaning, cross_feed, devices, quality, risk, users
from dexlens.session import new_run_dir
from dexlens.sources.keyed_tables import KeyedTable
from dexlens.sources.tables import read_export

RETENTION_SECONDS = 864_000  # stored result rows expire ten days after their last write
LOAD_KEY = ["model", "date"]
LOAD_COLUMNS = ["model", "date", "avg_cpu_usage", "avg_ram_usage", "avg_disk_usage"]


def export_batches(raw: DataFrame) -> DataFrame:
    """Tag raw export rows with their batch and its write time.

    Rows whose year or month is not an integer belong to no batch and are dropped.  Batches are
    ordered by year, then month.  Batch (Y, M) is written at 02:00 UTC on the first day of the next
    month; one whose month is not in the calendar has no such time, so it never shows under expiry.
    """
    year, month = (quality.export_integer(c) for c in ("year", "month"))
    tagged = raw.withColumn("_y", year).withColumn("_m", month).where("_y is not null and _m is not null")
    in_calendar = F.col("_m").between(1, 12) & F.col("_y").between(1, 9998)
    next_month = F.add_months(F.make_date("_y", "_m", F.lit(1)), 1)
    written = F.make_timestamp(F.year(next_month), F.month(next_month), F.lit(1), F.lit(2), F.lit(0),
                               F.lit(0), F.lit("UTC"))
    return (tagged.withColumn("_batch", F.col("_y").cast("long") * F.lit(2**32) + F.col("_m"))
            .withColumn("_batch_written_at", F.when(in_calendar, written)).drop("_y", "_m"))


def device_load_table(path: str) -> KeyedTable:
    return KeyedTable(path, LOAD_KEY, mode="upsert", reject_null_keys=True)


def write_monthly_device_load(spark: SparkSession, base_dir: str, path: str) -> KeyedTable:
    """Apply every monthly export batch of the device feed to the keyed device-load table.

    Each batch is cleaned and aggregated over its own rows only.  All batches
    are computed in one aggregation and written in one job, each to its own
    partition; reading resolves a key to its latest batch, which is the same
    as applying the batches one after another in (year, month) order.
    """
    raw = export_batches(read_export(spark, base_dir, DEVICES))
    clean = cleaning.clean(raw, DEVICES, keep=("_batch", "_batch_written_at"))
    loads = (devices.device_load_by_model(clean, "_batch", "_batch_written_at")
             .select(*LOAD_COLUMNS, "_batch", "_batch_written_at"))
    table = device_load_table(path)
    table.write_all(loads.withColumnRenamed("_batch_written_at", "_written_at"), F.col("_batch"),
                    written_at=F.col("_written_at"))
    return table


def monthly_upsert_device_load(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The device-load table after all monthly batches have been applied in order."""
    path = table_dir or new_run_dir(spark, "device_load")
    table = write_monthly_device_load(spark, base_dir, path)
    return table.current(spark).select(*LOAD_COLUMNS)


def expire_result_rows(spark: SparkSession, base_dir: str, at="2025-04-05 00:00:00", table_dir: str | None = None) -> DataFrame:
    """Rows of the device-load table visible at time ``at`` (None: now) under ten-day expiry."""
    path = table_dir or new_run_dir(spark, "device_load")
    table = write_monthly_device_load(spark, base_dir, path)
    return table.current(spark, at=at, ttl_seconds=RETENTION_SECONDS).select(*LOAD_COLUMNS)


# ---------------------------------------------------------------------------
# The monthly refresh.

@dataclass(frozen=True)
class ResultSpec:
    """A stored indicator: its key, the value to sum up, and the columns whose larger value wins within a batch."""
    name: str
    key: tuple[str, ...]
    value: str | None = None
    prefer: tuple[str, ...] = ()
    repeats_keys: bool = False  # a listing with many rows per key, of which one is stored

    @property
    def day(self) -> str:
        return "record_date" if "record_date" in self.key else "date"

    def table(self, out_dir: str) -> KeyedTable:
        return KeyedTable(f"{out_dir}/results/{self.name}", list(self.key), "upsert", list(self.prefer),
                          reject_null_keys=True)


RESULTS = (
    ResultSpec("active_users_by_department", ("department", "date"), "total_active_users"),
    ResultSpec("os_share_by_day", ("date",), "windows_count"),
    ResultSpec("device_load_by_model", ("model", "date"), "avg_cpu_usage"),
    ResultSpec("app_crash_total", ("id", "date"), "sum_crash_rate"),
    ResultSpec("app_usage_days", ("name", "record_date"), "total_days_used"),
    ResultSpec("app_crash_mean", ("name", "record_date"), "avg_crash_rate"),
    ResultSpec("heaviest_apps", ("record_date", "total_consumption", "name"), "total_consumption"),
    ResultSpec("negative_feedback_context", ("user_id", "date"), repeats_keys=True),
    ResultSpec("satisfaction_by_department", ("group", "date"), "avg_sentiment_score"),
    ResultSpec("satisfaction_by_day", ("date",), "avg_sentiment_score"),
    ResultSpec("satisfaction_by_device_model", ("group", "date"), "avg_sentiment_score"),
    ResultSpec("satisfaction_by_job_title", ("group", "date"), "avg_sentiment_score"),
    ResultSpec("at_risk_users", ("user_id", "date"), prefer=("score_risk",), repeats_keys=True),
    ResultSpec("at_risk_apps", ("app_id", "date"), prefer=("score_risk",)),
    ResultSpec("at_risk_devices", ("device_id", "date"), prefer=("score_risk",)),
)


def one_row_per_key(df: DataFrame, spec: ResultSpec) -> DataFrame:
    """The row of each key that the stored table would show, chosen before anything is written."""
    order = [*spec.prefer, *(c for c in df.columns if c not in spec.key and c not in spec.prefer)]
    best = df.groupBy(*spec.key).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(c) if c in spec.key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def compute_results(u: DataFrame, d: DataFrame, a: DataFrame, s: DataFrame, as_of) -> dict[str, DataFrame]:
    """All fifteen indicators from the four clean feeds; at-risk users without their repeats."""
    return {
        "active_users_by_department": users.active_users_by_department(u),
        "os_share_by_day": users.os_share_by_day(u),
        "device_load_by_model": devices.device_load_by_model(d),
        "app_crash_total": applications.app_crash_total(a),
        "app_usage_days": applications.app_usage_days(a),
        "app_crash_mean": applications.app_crash_mean(a),
        "heaviest_apps": applications.heaviest_apps(a),
        "negative_feedback_context": cross_feed.negative_feedback_context(s, u, d, a),
        "satisfaction_by_department": cross_feed.satisfaction_by_department(s, u, d),
        "satisfaction_by_day": cross_feed.satisfaction_by_day(s, u, d),
        "satisfaction_by_device_model": cross_feed.satisfaction_by_device_model(s, u, d),
        "satisfaction_by_job_title": cross_feed.satisfaction_by_job_title(s, u, d),
        "at_risk_users": risk.at_risk_user_scores(u, d, a, as_of),
        "at_risk_apps": risk.at_risk_apps(a, as_of),
        "at_risk_devices": risk.at_risk_devices(d, as_of),
    }


SATISFACTION_DIMENSIONS = {
    "satisfaction_by_department": "department",
    "satisfaction_by_device_model": "device_model",
    "satisfaction_by_job_title": "job_title",
}


def shared_satisfaction(spark: SparkSession, feeds: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """The four satisfaction tables from one shared join, computed once per run.

    The joined set and a single grouping-sets aggregate are landed as parquet;
    each table is then a filter of the landed rows, instead of four joins.
    """
    all_groups = cross_feed.satisfaction_all_groups(feeds[SENTIMENTS.name], feeds[USERS.name],
                                                    feeds[DEVICES.name])
    all_groups.write.mode("overwrite").parquet(path)
    landed = spark.read.parquet(path)
    tables = {name: landed.where(F.col("dimension") == dim)
              .select("group", "date", "avg_sentiment_score")
              for name, dim in SATISFACTION_DIMENSIONS.items()}
    tables["satisfaction_by_day"] = (landed.where(F.col("dimension") == "date")
                                     .select("date", "avg_sentiment_score"))
    return tables


def land_clean_feeds(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Clean the four exports and land them as parquet (four concurrent jobs), returning readers."""
    def land(feed) -> str:
        path = f"{out_dir}/clean/{feed.name}"
        cleaning.clean(read_export(spark, base_dir, feed), feed).write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=len(ALL_FEEDS)) as pool:
        paths = dict(zip([f.name for f in ALL_FEEDS], pool.map(land, ALL_FEEDS)))
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def store_results(spark: SparkSession, feeds: dict[str, DataFrame], day: dt.date, out_dir: str, batch_id: int,
                  written_at: Column | None = None, parallel_writes: int = 8) -> None:
    """Compute all fifteen indicators from clean feeds and store each by key, as one batch."""
    results = compute_results(feeds[USERS.name], feeds[DEVICES.name], feeds[APPLICATIONS.name],
                              feeds[SENTIMENTS.name], day.isoformat())
    results.update(shared_satisfaction(spark, feeds, f"{out_dir}/shared/{batch_id}/satisfaction_all_groups"))

    def write(spec: ResultSpec) -> None:
        df = results[spec.name]
        spec.table(out_dir).write(one_row_per_key(df, spec) if spec.repeats_keys else df, batch_id, written_at)

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        list(pool.map(write, RESULTS))


def stored_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per result table and day, the stored rows and the sum of the table's first number.

    ``tables`` holds the current rows of each table by name. NULL and NaN values aren't summed, and
    listings have no sum.
    """
    totals = None
    for spec in RESULTS:
        value = F.col(spec.value).cast("double") if spec.value else F.lit(None).cast("double")
        counted = tables[spec.name].groupBy(F.col(spec.day).alias("date")).agg(
            F.count(F.lit(1)).alias("stored_rows"), F.sum(F.when(~F.isnan(value), value)).alias("value_sum"))
        counted = counted.select(F.lit(spec.name).alias("result_table"), "date", "stored_rows", "value_sum")
        totals = counted if totals is None else totals.unionByName(counted)
    return totals


def monthly_refresh(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None,
                    parallel_writes: int = 8) -> DataFrame:
    """The monthly batch run: clean, compute all fifteen indicators, store each by key.

    Returns one row per indicator with the number of distinct non-NULL keys in this run's result.
    The same counts, with the rows set aside for a NULL key, are stored under ``runs``.  The run ends
    by itself; with the same ``out_dir`` and ``as_of`` a rerun overwrites its own batch and changes nothing.
    """
    day = REPORT_DAY if as_of is None else dt.date.fromisoformat(str(as_of))
    out = out_dir or new_run_dir(spark, "monthly_refresh")
    feeds = land_clean_feeds(spark, base_dir, out)
    batch_id = day.year * 100 + day.month
    store_results(spark, feeds, day, out, batch_id, parallel_writes=parallel_writes)

    counts = None
    for spec in RESULTS:
        table = spec.table(out)
        keys = table.batches(spark).where(F.col("_batch") == batch_id).select(*spec.key).distinct()
        aside = table.set_aside(spark).where(F.col("_batch") == batch_id)
        counted = keys.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("result_table"), "row_count",
            aside.agg(F.count(F.lit(1))).scalar().alias("set_aside_rows"))
        counts = counted if counts is None else counts.unionByName(counted)
    path = f"{out}/runs/{batch_id}"
    counts.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("result_table", "row_count")


def set_aside_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per result table of a refresh run and combination of NULL key columns, the rows set aside."""
    summary = None
    for spec in RESULTS:
        table = spec.table(out_dir)
        nulls = F.concat_ws(",", *[F.when(F.col(f"`{k}`").isNull(), F.lit(k)) for k in spec.key])
        counted = (table.set_aside(spark).groupBy(nulls.alias("null_key_columns"))
                   .agg(F.count(F.lit(1)).alias("set_aside_rows"))
                   .select(F.lit(spec.name).alias("result_table"), "null_key_columns", "set_aside_rows"))
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


def set_aside_report(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Run the monthly refresh and report, per result table, the rows it set aside and why."""
    out = out_dir or new_run_dir(spark, "monthly_refresh")
    monthly_refresh(spark, base_dir, as_of=as_of, out_dir=out)
    return set_aside_counts(spark, out)


# ---------------------------------------------------------------------------
# Checks in DuckDB SQL over the device export.

_BATCHED_DEVICES_SQL = """
SELECT *, CAST(y AS BIGINT) * 4294967296 + m AS batch,
       CASE WHEN y BETWEEN 1 AND 9998 AND m BETWEEN 1 AND 12
            THEN CAST(make_timestamp(y, m, 1, 2, 0, 0) + INTERVAL 1 MONTH AS TIMESTAMP) END AS written_at
FROM (
  SELECT *, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
            CASE WHEN regexp_matches(trim(month), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(month) AS INTEGER) END AS m
  FROM device_snapshots)
WHERE y IS NOT NULL AND m IS NOT NULL
"""

_BATCH_LOADS_SQL = f"""
WITH loads AS (
  SELECT batch, written_at, model, record_date AS date, avg(cpu_usage) AS avg_cpu_usage,
         avg(ram_usage) AS avg_ram_usage, avg(disk_usage) AS avg_disk_usage
  FROM ({cleaning.clean_feed_sql(DEVICES, f"({_BATCHED_DEVICES_SQL})", ("batch", "written_at"))})
  GROUP BY batch, written_at, model, record_date
)
"""

MONTHLY_UPSERT_DEVICE_LOAD_SQL = _BATCH_LOADS_SQL + """
SELECT model, date, avg_cpu_usage, avg_ram_usage, avg_disk_usage FROM loads
WHERE model IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model, date ORDER BY batch DESC) = 1
"""


def expire_result_rows_sql(at: str) -> str:
    return _BATCH_LOADS_SQL + f"""
SELECT model, date, avg_cpu_usage, avg_ram_usage, avg_disk_usage FROM (
  SELECT * FROM loads
  WHERE model IS NOT NULL AND date IS NOT NULL AND written_at <= TIMESTAMP '{at}'
  QUALIFY row_number() OVER (PARTITION BY model, date ORDER BY batch DESC) = 1)
WHERE TIMESTAMP '{at}' < written_at + INTERVAL 864000 SECOND
"""
