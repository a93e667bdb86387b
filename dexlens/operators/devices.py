"""Indicators over the clean device feed: load, encryption, percentiles, inventory.

Grouped aggregates run as partial + final aggregation.  The percentile and
inventory operators first reduce rows to one row per (group, value) or
(device, day), so later steps see data bounded by distinct values or days,
never by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.periods import month_start
from dexlens.operators.cleaning import CLEAN_DEVICES_SQL


def device_load_by_model(devices: DataFrame, *extra_keys: str) -> DataFrame:
    """Per model and day: mean CPU, RAM and disk usage, each over its non-NULL values."""
    return (devices.groupBy(*extra_keys, "model", F.col("record_date").alias("date"))
            .agg(F.avg("cpu_usage").alias("avg_cpu_usage"),
                 F.avg("ram_usage").alias("avg_ram_usage"),
                 F.avg("disk_usage").alias("avg_disk_usage")))


def unencrypted_share_by_model(devices: DataFrame) -> DataFrame:
    """Per model and day: rows reporting no disk encryption, and their share of all rows."""
    return (devices.groupBy("model", F.col("record_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("device_rows"),
                 F.count_if(F.col("is_encrypted") == F.lit(False)).alias("unencrypted_rows"))
            .withColumn("unencrypted_share", F.col("unencrypted_rows") / F.col("device_rows")))


def _cpu_input(devices: DataFrame) -> DataFrame:
    return (devices.where(F.col("record_date").isNotNull() & F.col("cpu_usage").isNotNull()
                          & ~F.isnan("cpu_usage"))
            .select("model", month_start("record_date").alias("month"), "cpu_usage"))


def _rank_of_percent(rows: str, percent: int):
    """ceil(percent / 100 * rows) in exact integer arithmetic."""
    return F.expr(f"({rows} * {percent} + 99) div 100")


def cpu_percentiles_by_model(devices: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of CPU usage per model and month.

    The p-th percentile is the value of rank ceil(p * rows) in ascending order.
    Rows are first counted per distinct value, then a running count per group
    finds the value holding each target rank; a group therefore costs its
    number of distinct values, not its number of rows.
    """
    per_value = _cpu_input(devices).groupBy("model", "month", "cpu_usage").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("model", "month").orderBy("cpu_usage")
    ranked = (per_value
              .withColumn("upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("rows", F.sum("n").over(Window.partitionBy("model", "month"))))
    target50 = _rank_of_percent("rows", 50)
    target95 = _rank_of_percent("rows", 95)
    return (ranked.groupBy("model", "month")
            .agg(F.first("rows").alias("rows"),
                 F.min(F.when(F.col("upto") >= target50, F.col("cpu_usage"))).alias("p50_cpu"),
                 F.min(F.when(F.col("upto") >= target95, F.col("cpu_usage"))).alias("p95_cpu")))


PERCENTILE_ACCURACY = 10_000  # relative rank error about 1 / accuracy


def approx_cpu_percentiles_by_model(devices: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of CPU usage per model and month.

    ``percentile_approx`` keeps a bounded quantile summary per group that is
    merged across partitions, so memory does not grow with group size.
    """
    return (_cpu_input(devices).groupBy("model", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("cpu_usage", [0.5, 0.95], accuracy).alias("p"))
            .select("model", "month", "rows",
                    F.col("p")[0].alias("p50_cpu"), F.col("p")[1].alias("p95_cpu")))


def current_device_inventory(devices: DataFrame) -> DataFrame:
    """One row per device: reporting span, activity and the labels of its latest day."""
    per_day = (devices.where(F.col("record_date").isNotNull())
               .groupBy("device_id", "record_date")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.first(F.struct("hostname", "os", "model", "user_id")).alias("labels")))
    return (per_day.groupBy("device_id")
            .agg(F.min("record_date").alias("first_date"),
                 F.max("record_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days_reported"),
                 F.sum("rows").alias("snapshot_rows"),
                 F.max_by("labels", "record_date").alias("labels"))
            .select("device_id", "first_date", "last_date", "days_reported", "snapshot_rows",
                    "labels.hostname", "labels.os", "labels.model", "labels.user_id"))


def device_owner_changes(devices: DataFrame) -> DataFrame:
    """Devices reported under two or more users, with first and last owner seen.

    First reduced to one row per (device, user) with that user's first and
    last day, then per device; the owner of a day is the smallest user id
    reported on it.
    """
    per_owner = (devices.where(F.col("record_date").isNotNull())
                 .groupBy("device_id", "user_id")
                 .agg(F.min("record_date").alias("f"), F.max("record_date").alias("l")))
    return (per_owner.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("owners"),
                 F.min("f").alias("first_date"),
                 F.max("l").alias("last_date"),
                 F.min(F.struct(F.unix_date("f"), F.col("user_id"))).alias("fo"),
                 F.min(F.struct(-F.unix_date("l"), F.col("user_id"))).alias("lo"))
            .where(F.col("owners") >= 2)
            .select("device_id", "owners", "first_date", "last_date",
                    F.col("fo.user_id").alias("first_owner"), F.col("lo.user_id").alias("last_owner")))


DEVICE_LOAD_BY_MODEL_SQL = f"""
SELECT model, record_date AS date, avg(cpu_usage) AS avg_cpu_usage,
       avg(ram_usage) AS avg_ram_usage, avg(disk_usage) AS avg_disk_usage
FROM ({CLEAN_DEVICES_SQL})
GROUP BY model, record_date
"""

UNENCRYPTED_SHARE_BY_MODEL_SQL = f"""
SELECT model, record_date AS date, count(*) AS device_rows,
       count(*) FILTER (WHERE is_encrypted = FALSE) AS unencrypted_rows,
       (count(*) FILTER (WHERE is_encrypted = FALSE)) / count(*) AS unencrypted_share
FROM ({CLEAN_DEVICES_SQL})
GROUP BY model, record_date
"""

CPU_PERCENTILES_BY_MODEL_SQL = f"""
WITH d AS (
  SELECT model, CAST(date_trunc('month', record_date) AS DATE) AS month, cpu_usage
  FROM ({CLEAN_DEVICES_SQL})
  WHERE record_date IS NOT NULL AND cpu_usage IS NOT NULL AND NOT isnan(cpu_usage)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY model, month ORDER BY cpu_usage) AS rk,
         count(*) OVER (PARTITION BY model, month) AS n
  FROM d
)
SELECT model, month, max(n) AS rows,
       max(cpu_usage) FILTER (WHERE rk = (n * 50 + 99) // 100) AS p50_cpu,
       max(cpu_usage) FILTER (WHERE rk = (n * 95 + 99) // 100) AS p95_cpu
FROM r GROUP BY model, month
"""

DEVICE_OWNER_CHANGES_SQL = f"""
WITH d AS (SELECT * FROM ({CLEAN_DEVICES_SQL}) WHERE record_date IS NOT NULL),
g AS (
  SELECT device_id, count(DISTINCT user_id) AS owners, min(record_date) AS first_date,
         max(record_date) AS last_date
  FROM d GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
)
SELECT g.device_id, g.owners, g.first_date, g.last_date,
       (SELECT min(user_id) FROM d WHERE d.device_id = g.device_id AND d.record_date = g.first_date) AS first_owner,
       (SELECT min(user_id) FROM d WHERE d.device_id = g.device_id AND d.record_date = g.last_date) AS last_owner
FROM g
"""
