"""Indicators over the clean application feed: crashes, usage, heaviest apps, reach.

One application id (the corporate mail client) can hold a tenth of all rows;
every operator here aggregates with a partial aggregate before the shuffle, so
that hot id costs one row per partition on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.periods import month_start
from dexlens.operators.cleaning import CLEAN_APPLICATIONS_SQL, CLEAN_USERS_SQL
from dexlens.operators.users import sketch_key

TOP_K = 5  # size of the heaviest-applications lists


def app_crash_total(apps: DataFrame) -> DataFrame:
    """Per application id and day: the sum of reported crash rates."""
    return (apps.groupBy("id", F.col("record_date").alias("date"))
            .agg(F.sum("crash_rate").alias("sum_crash_rate")))


def app_usage_days(apps: DataFrame) -> DataFrame:
    """Per application name and day: the total of active days reported."""
    return (apps.groupBy("name", "record_date")
            .agg(F.sum("total_active_days").alias("total_days_used")))


def app_crash_mean(apps: DataFrame) -> DataFrame:
    """Per application name and day: the mean crash rate."""
    return (apps.groupBy("name", "record_date")
            .agg(F.avg("crash_rate").alias("avg_crash_rate")))


def app_consumption(apps: DataFrame) -> DataFrame:
    """Per name and day: mean of CPU + RAM over rows where both are present."""
    return (apps.groupBy("name", "record_date")
            .agg(F.avg(F.col("cpu_consumption") + F.col("ram_consumption")).alias("total_consumption")))


def heaviest_apps(apps: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k heaviest (name, day) pairs over the whole period.

    NaN ranks above every number and NULL last; ties go to the earlier day,
    then the name in binary order.  Planned as a take-ordered: each partition
    keeps its own top k and only those are merged.
    """
    return (app_consumption(apps)
            .orderBy(F.desc_nulls_last("total_consumption"), F.asc_nulls_last("record_date"),
                     F.asc_nulls_last("name"))
            .limit(k)
            .select("name", "record_date", "total_consumption"))


def heaviest_apps_by_day(apps: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each day, the k heaviest names ranked 1..k (ties by name)."""
    w = Window.partitionBy("record_date").orderBy(F.desc_nulls_last("total_consumption"),
                                                  F.asc_nulls_last("name"))
    return (app_consumption(apps.where(F.col("record_date").isNotNull()))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("record_date", "rank", "name", "total_consumption"))


def monthly_app_crash_change(apps: DataFrame) -> DataFrame:
    """Per application id and month: mean crash rate and its change from the month before."""
    monthly = (apps.where(F.col("record_date").isNotNull())
               .groupBy("id", month_start("record_date").alias("month"))
               .agg(F.avg("crash_rate").alias("avg_crash_rate")))
    prev = monthly.select("id", F.add_months("month", 1).alias("month"),
                          F.col("avg_crash_rate").alias("prev_avg_crash_rate"))
    return (monthly.join(prev, ["id", "month"], "left")
            .withColumn("change", F.col("avg_crash_rate") - F.col("prev_avg_crash_rate"))
            .select("id", "month", "avg_crash_rate", "prev_avg_crash_rate", "change"))


def approx_app_reach_by_month(apps: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per application id and month: exact row count and estimated distinct users (HLL sketch)."""
    return (apps.where(F.col("record_date").isNotNull())
            .groupBy("id", month_start("record_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("user_id"), lg_k)).alias("approx_users")))


def app_adoption_by_department(apps: DataFrame, users: DataFrame) -> DataFrame:
    """Per application name, department and month: distinct users and (app row, user row) pairs.

    Both sides are reduced before the join - applications to one row per
    (user, day, name) with a count, users to one row per (user, day,
    department) with a count - so a user reported many times joins as one
    row and the pair count is the product of the two counts.
    """
    a = (apps.where(F.col("record_date").isNotNull())
         .groupBy("user_id", "record_date", "name").agg(F.count(F.lit(1)).alias("na")))
    u = (users.where(F.col("record_date").isNotNull())
         .groupBy(F.col("id").alias("user_id"), "record_date", "department")
         .agg(F.count(F.lit(1)).alias("nu")))
    return (a.join(u, ["user_id", "record_date"])
            .groupBy("name", "department", month_start("record_date").alias("month"))
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum(F.col("na") * F.col("nu")).alias("pairs")))


APP_CRASH_TOTAL_SQL = f"""
SELECT id, record_date AS date, sum(crash_rate) AS sum_crash_rate
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY id, record_date
"""

APP_USAGE_DAYS_SQL = f"""
SELECT name, record_date, CAST(sum(total_active_days) AS BIGINT) AS total_days_used
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY name, record_date
"""

APP_CRASH_MEAN_SQL = f"""
SELECT name, record_date, avg(crash_rate) AS avg_crash_rate
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY name, record_date
"""

_CONSUMPTION_SQL = f"""
SELECT name, record_date, avg(cpu_consumption + ram_consumption) AS total_consumption
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY name, record_date
"""

HEAVIEST_APPS_SQL = f"""
SELECT name, record_date, total_consumption FROM ({_CONSUMPTION_SQL})
ORDER BY total_consumption DESC NULLS LAST, record_date ASC NULLS LAST, name ASC NULLS LAST
LIMIT 5
"""

HEAVIEST_APPS_BY_DAY_SQL = f"""
SELECT record_date, rank, name, total_consumption FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY record_date
         ORDER BY total_consumption DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({_CONSUMPTION_SQL}) WHERE record_date IS NOT NULL)
WHERE rank <= 5
"""

MONTHLY_APP_CRASH_CHANGE_SQL = f"""
WITH m AS (
  SELECT id, CAST(date_trunc('month', record_date) AS DATE) AS month, avg(crash_rate) AS avg_crash_rate
  FROM ({CLEAN_APPLICATIONS_SQL}) WHERE record_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.id, m.month, m.avg_crash_rate, p.avg_crash_rate AS prev_avg_crash_rate,
       m.avg_crash_rate - p.avg_crash_rate AS change
FROM m LEFT JOIN m AS p ON p.id = m.id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

APP_ADOPTION_BY_DEPARTMENT_SQL = f"""
WITH a AS ({CLEAN_APPLICATIONS_SQL}), u AS ({CLEAN_USERS_SQL})
SELECT a.name, u.department, CAST(date_trunc('month', a.record_date) AS DATE) AS month,
       count(DISTINCT a.user_id) AS users, count(*) AS pairs
FROM a JOIN u ON u.id = a.user_id AND u.record_date = a.record_date
GROUP BY 1, 2, 3
"""
