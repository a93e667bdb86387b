"""Rule-based risk lists for users, applications and devices.

The period filter is applied to every input before any join, so the month
predicate reaches the parquet scan and the joins see only the month.  The
at-risk-user list is defined over every same-day (user row, device row,
application row) triple; its score depends on the device and application rows
only, so both are first reduced to counts per (user, day, points) and the
triples are recovered by multiplying counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions import rules
from dexlens.functions.periods import date_range, previous_month, trailing_days
from dexlens.functions.repeats import repeated_rows
from dexlens.operators.cleaning import CLEAN_APPLICATIONS_SQL, CLEAN_DEVICES_SQL, CLEAN_FEEDS_CTE

KEYS = ["user_id", "record_date"]


def score_apps(apps: DataFrame) -> DataFrame:
    return apps.withColumn("score_risk", rules.points(rules.app_rules()))


def score_devices(devices: DataFrame, as_of=None) -> DataFrame:
    return devices.withColumn("score_risk", rules.points(rules.device_rules(as_of)))


def _app_list(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
            .select(F.col("id").alias("app_id"), "name", "compagny", "description", "platform",
                    "score_risk", F.col("record_date").alias("date")))


def _device_list(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
            .select("device_id", "hostname", "os", "model", "score_risk",
                    F.col("record_date").alias("date")))


def at_risk_apps(apps: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Last month's application rows breaking at least two of: CPU > 80, RAM > 80, crash rate > 0.3."""
    return _app_list(score_apps(apps.where(previous_month("record_date", as_of))))


def at_risk_apps_date_range(apps: DataFrame, start, end) -> DataFrame:
    """The application risk list over start <= record_date <= end."""
    return _app_list(score_apps(apps.where(date_range("record_date", start, end))))


def at_risk_devices(devices: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Last month's device rows breaking at least two of: unencrypted, boot older than
    90 days before as_of, CPU > 85, RAM > 85."""
    return _device_list(score_devices(devices.where(previous_month("record_date", as_of)), as_of))


def at_risk_devices_trailing_days(devices: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """The device risk list over record_date >= as_of - days (no upper bound)."""
    return _device_list(score_devices(devices.where(trailing_days("record_date", days, as_of)), as_of))


def _listed_users(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "full_name", "department", "job_title", "score_risk", F.col("record_date").alias("date"))


def at_risk_user_counts(users: DataFrame, devices: DataFrame, apps: DataFrame,
                        as_of: str | dt.date | None = None) -> DataFrame:
    """At-risk user rows in compact form: one row per (user row, score) with ``triples``,
    the number of same-day (device row, application row) pairs giving that score."""
    in_month = previous_month("record_date", as_of)
    d = (devices.where(in_month)
         .groupBy(*KEYS, rules.points(rules.user_device_rules()).alias("dp"))
         .agg(F.count(F.lit(1)).alias("nd")))
    a = (apps.where(in_month)
         .groupBy(*KEYS, rules.points(rules.user_app_rules()).alias("ap"))
         .agg(F.count(F.lit(1)).alias("na")))
    pairs = (d.join(a, KEYS)
             .withColumn("score_risk", (F.col("dp") + F.col("ap")).cast("int"))
             .where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
             .groupBy(*KEYS, "score_risk")
             .agg(F.sum(F.col("nd") * F.col("na")).alias("triples")))
    u = users.where(in_month).select(F.col("id").alias("user_id"), "full_name", "department",
                                     "job_title", "record_date")
    return u.join(pairs, KEYS)


def at_risk_users(users: DataFrame, devices: DataFrame, apps: DataFrame,
                  as_of: str | dt.date | None = None) -> DataFrame:
    """Last month's (user row, device row, application row) triples of the same user and day
    scoring at least two of: CPU > 85, RAM > 85, crash rate > 0.3, unencrypted."""
    return _listed_users(repeated_rows(at_risk_user_counts(users, devices, apps, as_of), "triples"))


def at_risk_user_scores(users: DataFrame, devices: DataFrame, apps: DataFrame,
                        as_of: str | dt.date | None = None) -> DataFrame:
    """The rows of ``at_risk_users`` once per (user row, score), without their repeats."""
    return _listed_users(at_risk_user_counts(users, devices, apps, as_of))


def risk_users_by_department(users: DataFrame, devices: DataFrame, apps: DataFrame,
                             as_of: str | dt.date | None = None) -> DataFrame:
    """Per department: distinct users flagged at risk last month, flagged rows, worst score."""
    compact = at_risk_user_counts(users, devices, apps, as_of)
    return (compact.groupBy("department")
            .agg(F.count_distinct("user_id").alias("at_risk_users"),
                 F.sum("triples").alias("flagged_rows"),
                 F.max("score_risk").alias("max_score")))


def risk_score_distribution(devices: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Last month's device rows spread over risk scores 0 to 4 (always five rows)."""
    counts = (score_devices(devices.where(previous_month("record_date", as_of)), as_of)
              .groupBy("score_risk")
              .agg(F.count(F.lit(1)).alias("device_rows"), F.count_distinct("device_id").alias("devices")))
    scores = devices.sparkSession.range(5).select(F.col("id").cast("int").alias("score_risk"))
    return (scores.join(F.broadcast(counts), "score_risk", "left")
            .select("score_risk", F.coalesce("device_rows", F.lit(0)).alias("device_rows"),
                    F.coalesce("devices", F.lit(0)).alias("devices")))


def device_risk_streaks(devices: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per device: its longest run of consecutive at-risk days over the whole period.

    Rows are first reduced to distinct at-risk (device, day) pairs; a run is
    then found by the gaps-and-islands method (day minus its row number is
    constant within a run), so each device's window holds at most one row per
    calendar day.
    """
    risky_days = (score_devices(devices.where(F.col("record_date").isNotNull()), as_of)
                  .where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
                  .select("device_id", "record_date").distinct())
    w = Window.partitionBy("device_id").orderBy("record_date")
    runs = (risky_days.withColumn("island", F.date_sub("record_date", F.row_number().over(w)))
            .groupBy("device_id", "island")
            .agg(F.min("record_date").alias("start"), F.max("record_date").alias("end"),
                 F.count(F.lit(1)).alias("days")))
    return (runs.groupBy("device_id")
            .agg(F.min(F.struct((-F.col("days")).alias("neg"), F.col("start"), F.col("end"),
                                F.col("days"))).alias("best"),
                 F.sum("days").alias("at_risk_days"))
            .select("device_id", F.col("best.days").cast("int").alias("longest_streak_days"),
                    F.col("best.start").alias("streak_start"), F.col("best.end").alias("streak_end"),
                    "at_risk_days"))


# ---------------------------------------------------------------------------
# Checks in DuckDB SQL.  ``{as_of}`` is filled with a date literal.

def _month_sql(col: str, as_of: str) -> str:
    return (f"{col} >= CAST(date_trunc('month', DATE '{as_of}' - INTERVAL 1 MONTH) AS DATE) "
            f"AND {col} < CAST(date_trunc('month', DATE '{as_of}') AS DATE)")


def _points_sql(*conds: str) -> str:
    return " + ".join(f"(CASE WHEN {c} THEN 1 ELSE 0 END)" for c in conds)


def at_risk_apps_sql(as_of: str) -> str:
    score = _points_sql("cpu_consumption > 80", "ram_consumption > 80", "crash_rate > 0.3")
    return f"""
SELECT id AS app_id, name, compagny, description, platform, CAST({score} AS INTEGER) AS score_risk,
       record_date AS date
FROM ({CLEAN_APPLICATIONS_SQL}) WHERE {_month_sql('record_date', as_of)} AND {score} >= 2
"""


def _device_score_sql(as_of: str) -> str:
    return _points_sql("is_encrypted = FALSE",
                       f"DATE '{as_of}' - CAST(last_boot AS DATE) > 90",
                       "cpu_usage > 85", "ram_usage > 85")


def at_risk_devices_sql(as_of: str) -> str:
    score = _device_score_sql(as_of)
    return f"""
SELECT device_id, hostname, os, model, CAST({score} AS INTEGER) AS score_risk, record_date AS date
FROM ({CLEAN_DEVICES_SQL}) WHERE {_month_sql('record_date', as_of)} AND {score} >= 2
"""


def at_risk_devices_trailing_days_sql(as_of: str, days: int) -> str:
    score = _device_score_sql(as_of)
    return f"""
SELECT device_id, hostname, os, model, CAST({score} AS INTEGER) AS score_risk, record_date AS date
FROM ({CLEAN_DEVICES_SQL}) WHERE record_date >= DATE '{as_of}' - INTERVAL {int(days)} DAY AND {score} >= 2
"""


def at_risk_apps_date_range_sql(start: str, end: str) -> str:
    score = _points_sql("cpu_consumption > 80", "ram_consumption > 80", "crash_rate > 0.3")
    return f"""
SELECT id AS app_id, name, compagny, description, platform, CAST({score} AS INTEGER) AS score_risk,
       record_date AS date
FROM ({CLEAN_APPLICATIONS_SQL}) WHERE record_date BETWEEN DATE '{start}' AND DATE '{end}' AND {score} >= 2
"""


def _at_risk_users_core_sql(as_of: str) -> str:
    score = _points_sql("d.cpu_usage > 85", "d.ram_usage > 85", "a.crash_rate > 0.3", "d.is_encrypted = FALSE")
    return CLEAN_FEEDS_CTE + f""",
r AS (
  SELECT u.id AS user_id, u.full_name, u.department, u.job_title, CAST({score} AS INTEGER) AS score_risk,
         u.record_date AS date
  FROM users u
  JOIN devices d ON d.user_id = u.id AND d.record_date = u.record_date
  JOIN apps a ON a.user_id = u.id AND a.record_date = u.record_date
  WHERE {_month_sql('u.record_date', as_of)}
)
"""


def at_risk_users_sql(as_of: str) -> str:
    return _at_risk_users_core_sql(as_of) + "SELECT * FROM r WHERE score_risk >= 2\n"


def risk_users_by_department_sql(as_of: str) -> str:
    return _at_risk_users_core_sql(as_of) + """
SELECT department, count(DISTINCT user_id) AS at_risk_users, count(*) AS flagged_rows,
       max(score_risk) AS max_score
FROM r WHERE score_risk >= 2 GROUP BY department
"""


def risk_score_distribution_sql(as_of: str) -> str:
    score = _device_score_sql(as_of)
    return f"""
WITH s AS (
  SELECT device_id, CAST({score} AS INTEGER) AS score_risk
  FROM ({CLEAN_DEVICES_SQL}) WHERE {_month_sql('record_date', as_of)}
), k AS (SELECT CAST(range AS INTEGER) AS score_risk FROM range(5))
SELECT k.score_risk, count(s.score_risk) AS device_rows,
       count(DISTINCT s.device_id) AS devices
FROM k LEFT JOIN s ON s.score_risk = k.score_risk GROUP BY k.score_risk
"""


def device_risk_streaks_sql(as_of: str) -> str:
    score = _device_score_sql(as_of)
    return f"""
WITH r AS (
  SELECT DISTINCT device_id, record_date FROM ({CLEAN_DEVICES_SQL})
  WHERE record_date IS NOT NULL AND {score} >= 2
), i AS (
  SELECT device_id, record_date,
         record_date - CAST(row_number() OVER (PARTITION BY device_id ORDER BY record_date) AS INTEGER) AS island
  FROM r
), runs AS (
  SELECT device_id, min(record_date) AS s, max(record_date) AS e, count(*) AS n FROM i GROUP BY device_id, island
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY n DESC, s) AS rk,
         sum(n) OVER (PARTITION BY device_id) AS total FROM runs
)
SELECT device_id, CAST(n AS INTEGER) AS longest_streak_days, s AS streak_start, e AS streak_end,
       CAST(total AS BIGINT) AS at_risk_days
FROM ranked WHERE rk = 1
"""
