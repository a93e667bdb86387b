"""Indicators joining feeds on (user, day): feedback context and satisfaction.

Satisfaction averages are defined over the joined set answer x user row x
device row of the same user and day, so an answer weighs once per matching
user row and device row.  Rather than materialising that product, each feed
is first reduced to one row per (user, day, label) with a count or a score sum,
and the weights are multiplied after the join.  The result is the same, but
the shuffle carries aggregates, and a user reported thousands of times on one
day joins as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.functions.repeats import spread_pairs
from dexlens.operators.cleaning import CLEAN_FEEDS_CTE

KEYS = ["user_id", "record_date"]
NEGATIVE_SCORE = 2  # a score at or below this is negative feedback


def negative_answers(answers: DataFrame) -> DataFrame:
    return answers.where(F.col("score_sentiment") <= NEGATIVE_SCORE)


def _known_user_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id")).distinct()


def _context_rows(answers: DataFrame, devices: DataFrame, apps: DataFrame) -> DataFrame:
    """Per answer (a row with a count ``n`` stands for several), every same-day (device row, application row) pair.

    Equal rows are counted before they are paired, and a user-day with very many rows is paired by many tasks.
    """
    daily = answers.groupBy(*KEYS).agg(F.sum("n").alias("n"))
    d = devices.groupBy(*KEYS, "model", "os", "cpu_usage", "ram_usage").agg(F.count(F.lit(1)).alias("many_n"))
    a = apps.groupBy(*KEYS, "total_active_days").agg(F.count(F.lit(1)).alias("apps"))
    few = a.join(daily, KEYS).select(*KEYS, "total_active_days", (F.col("apps") * F.col("n")).alias("few_n"))
    return spread_pairs(d, few, KEYS).select(
        "user_id", F.col("record_date").alias("date"), "model", "os", "total_active_days", "cpu_usage", "ram_usage")


def negative_feedback_context(answers: DataFrame, users: DataFrame, devices: DataFrame,
                              apps: DataFrame) -> DataFrame:
    """For each negative answer of a known user, every same-day (device row, application row) pair.

    The user check is a semi-join on the user id (any day), so several
    snapshots of a user do not repeat the listing.
    """
    neg = (negative_answers(answers).select(*KEYS, F.lit(1).alias("n"))
           .join(_known_user_ids(users), "user_id", "left_semi"))
    return _context_rows(neg, devices, apps)


def negative_feedback_context_inner(answers: DataFrame, users: DataFrame, devices: DataFrame,
                                    apps: DataFrame) -> DataFrame:
    """The literal listing: each row repeated once per stored user row with that id.

    Users are reduced to a count per id before the join, and rows are repeated
    by that count, instead of joining every snapshot row.
    """
    snapshots = users.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    return _context_rows(negative_answers(answers).select(*KEYS).join(snapshots, "user_id"), devices, apps)


def _answer_totals(answers: DataFrame) -> DataFrame:
    return (answers.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.sum("score_sentiment").alias("score_sum"),
                 F.count("score_sentiment").alias("scored"),
                 F.count_if(F.col("score_sentiment") <= NEGATIVE_SCORE).alias("negative")))


def _user_counts(users: DataFrame, *labels: str) -> DataFrame:
    return (users.groupBy(F.col("id").alias("user_id"), "record_date", *labels)
            .agg(F.count(F.lit(1)).alias("nu")))


def _device_counts(devices: DataFrame, *labels: str) -> DataFrame:
    return devices.groupBy("user_id", "record_date", *labels).agg(F.count(F.lit(1)).alias("nd"))


def satisfaction_base(answers: DataFrame, users: DataFrame, devices: DataFrame,
                      user_labels=("department", "job_title"), device_labels=("model",)) -> DataFrame:
    """The shared join, reduced: per (user, day, labels) the weighted score sums.

    ``weight`` is the number of joined rows each answer of that user and day
    stands for (user rows x device rows carrying those labels).
    """
    joined = (_answer_totals(answers)
              .join(_user_counts(users, *user_labels), KEYS)
              .join(_device_counts(devices, *device_labels), KEYS))
    weight = F.col("nu") * F.col("nd")
    return joined.select(*KEYS, *user_labels, *device_labels,
                         (F.col("score_sum") * weight).alias("w_score_sum"),
                         (F.col("scored") * weight).alias("w_scored"),
                         (F.col("negative") * weight).alias("w_negative"),
                         (F.col("answers") * weight).alias("joined_rows"))


def mean_score() -> Column:
    return F.when(F.sum("w_scored") > 0, F.sum("w_score_sum") / F.sum("w_scored")).alias("avg_sentiment_score")


def _satisfaction_by(answers, users, devices, label, from_users: bool) -> DataFrame:
    base = satisfaction_base(answers, users, devices,
                             user_labels=(label,) if from_users else (),
                             device_labels=() if from_users else (label,))
    return (base.groupBy(F.col(label).alias("group"), F.col("record_date").alias("date"))
            .agg(mean_score()))


def satisfaction_by_department(answers, users, devices) -> DataFrame:
    """Mean score per department and day over answers matched to same-day user and device rows."""
    return _satisfaction_by(answers, users, devices, "department", True)


def satisfaction_by_job_title(answers, users, devices) -> DataFrame:
    """Mean score per job title and day over the matched set."""
    return _satisfaction_by(answers, users, devices, "job_title", True)


def satisfaction_by_device_model(answers, users, devices) -> DataFrame:
    """Mean score per device model and day over the matched set."""
    return _satisfaction_by(answers, users, devices, "model", False)


def satisfaction_by_day(answers, users, devices) -> DataFrame:
    """Mean score per day over the matched set."""
    base = satisfaction_base(answers, users, devices, user_labels=(), device_labels=())
    return base.groupBy(F.col("record_date").alias("date")).agg(mean_score())


def by_all_groups(base: DataFrame, *values: Column) -> DataFrame:
    """Aggregates of the shared join by department, device model, job title and day, as one long table.

    ``grouping_id`` tells which dimension a row belongs to, so a real NULL label stays apart from the
    rolled-up ones.
    """
    sets = [[F.col("department"), F.col("record_date")], [F.col("model"), F.col("record_date")],
            [F.col("job_title"), F.col("record_date")], [F.col("record_date")]]
    agg = (base.groupingSets(sets, "department", "model", "job_title", "record_date")
           .agg(*values,
                F.grouping_id("department", "model", "job_title", "record_date").alias("gid")))
    # grouping_id bits (department, model, job_title, record_date): 1 where rolled up.
    dimension = (F.when(F.col("gid") == 6, "department").when(F.col("gid") == 10, "device_model")
                 .when(F.col("gid") == 12, "job_title").otherwise("date"))
    group = (F.when(F.col("gid") == 6, F.col("department")).when(F.col("gid") == 10, F.col("model"))
             .when(F.col("gid") == 12, F.col("job_title")))
    return agg.select(dimension.alias("dimension"), group.alias("group"), F.col("record_date").alias("date"),
                      *[c for c in agg.columns if c not in ("department", "model", "job_title", "record_date", "gid")])


def satisfaction_all_groups(answers, users, devices) -> DataFrame:
    """All four satisfaction averages from one shared join and one grouping-sets aggregate."""
    return by_all_groups(satisfaction_base(answers, users, devices), mean_score())


def negative_share_by_model(answers, users, devices) -> DataFrame:
    """Per device model and day: the share of matched, scored answers that are negative."""
    base = satisfaction_base(answers, users, devices, user_labels=(), device_labels=("model",))
    return (base.groupBy("model", F.col("record_date").alias("date"))
            .agg(F.sum("w_scored").alias("scored_rows"), F.sum("w_negative").alias("negative_rows"))
            .withColumn("negative_share",
                        F.when(F.col("scored_rows") > 0, F.col("negative_rows") / F.col("scored_rows"))))


def user_day_profile(answers, users, devices, apps) -> DataFrame:
    """One row per user and day combining that day's device, application and survey activity.

    Each feed is aggregated on (user, day) before the left joins; all sides
    come out hash-partitioned on the same key, so the joins add no shuffle.
    """
    days = (users.where(F.col("record_date").isNotNull())
            .select(F.col("id").alias("user_id"), "record_date").distinct())
    dv = devices.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("device_rows"),
                                   F.max("cpu_usage").alias("max_cpu_usage"))
    ap = apps.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("app_rows"))
    an = answers.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("answers"),
                                   F.avg("score_sentiment").alias("avg_score"))
    return (days.join(dv, KEYS, "left").join(ap, KEYS, "left").join(an, KEYS, "left")
            .select("user_id", F.col("record_date").alias("date"),
                    F.coalesce("device_rows", F.lit(0)).alias("device_rows"),
                    F.coalesce("app_rows", F.lit(0)).alias("app_rows"),
                    F.coalesce("answers", F.lit(0)).alias("answers"),
                    "max_cpu_usage", "avg_score"))


# ---------------------------------------------------------------------------
# Checks in DuckDB SQL, written as the literal joins the indicators are defined by.

NEGATIVE_FEEDBACK_CONTEXT_SQL = CLEAN_FEEDS_CTE + """
SELECT s.user_id, s.record_date AS date, d.model, d.os, a.total_active_days, d.cpu_usage, d.ram_usage
FROM answers s
JOIN devices d ON d.user_id = s.user_id AND d.record_date = s.record_date
JOIN apps a ON a.user_id = s.user_id AND a.record_date = s.record_date
WHERE s.score_sentiment <= 2 AND s.user_id IN (SELECT id FROM users)
"""

NEGATIVE_FEEDBACK_CONTEXT_INNER_SQL = CLEAN_FEEDS_CTE + """
SELECT s.user_id, s.record_date AS date, d.model, d.os, a.total_active_days, d.cpu_usage, d.ram_usage
FROM answers s
JOIN devices d ON d.user_id = s.user_id AND d.record_date = s.record_date
JOIN apps a ON a.user_id = s.user_id AND a.record_date = s.record_date
JOIN users u ON u.id = s.user_id
WHERE s.score_sentiment <= 2
"""

_JOINED_SET_SQL = CLEAN_FEEDS_CTE + """,
j AS (
  SELECT s.record_date, s.score_sentiment, u.department, u.job_title, d.model
  FROM answers s
  JOIN users u ON u.id = s.user_id AND u.record_date = s.record_date
  JOIN devices d ON d.user_id = s.user_id AND d.record_date = s.record_date
)
"""

SATISFACTION_BY_DEPARTMENT_SQL = _JOINED_SET_SQL + """
SELECT department AS "group", record_date AS date, avg(score_sentiment) AS avg_sentiment_score
FROM j GROUP BY 1, 2
"""

SATISFACTION_BY_JOB_TITLE_SQL = _JOINED_SET_SQL + """
SELECT job_title AS "group", record_date AS date, avg(score_sentiment) AS avg_sentiment_score
FROM j GROUP BY 1, 2
"""

SATISFACTION_BY_DEVICE_MODEL_SQL = _JOINED_SET_SQL + """
SELECT model AS "group", record_date AS date, avg(score_sentiment) AS avg_sentiment_score
FROM j GROUP BY 1, 2
"""

SATISFACTION_BY_DAY_SQL = _JOINED_SET_SQL + """
SELECT record_date AS date, avg(score_sentiment) AS avg_sentiment_score FROM j GROUP BY 1
"""

SATISFACTION_ALL_GROUPS_SQL = _JOINED_SET_SQL + """
SELECT 'department' AS dimension, department AS "group", record_date AS date, avg(score_sentiment) AS avg_sentiment_score FROM j GROUP BY 2, 3
UNION ALL
SELECT 'device_model', model, record_date, avg(score_sentiment) FROM j GROUP BY 2, 3
UNION ALL
SELECT 'job_title', job_title, record_date, avg(score_sentiment) FROM j GROUP BY 2, 3
UNION ALL
SELECT 'date', NULL, record_date, avg(score_sentiment) FROM j GROUP BY 3
"""

NEGATIVE_SHARE_BY_MODEL_SQL = _JOINED_SET_SQL + """
SELECT model, record_date AS date, count(score_sentiment) AS scored_rows,
       count(*) FILTER (WHERE score_sentiment <= 2) AS negative_rows,
       CASE WHEN count(score_sentiment) > 0
            THEN (count(*) FILTER (WHERE score_sentiment <= 2)) / count(score_sentiment) END AS negative_share
FROM j GROUP BY 1, 2
"""

USER_DAY_PROFILE_SQL = CLEAN_FEEDS_CTE + """,
ud AS (SELECT DISTINCT id AS user_id, record_date FROM users WHERE record_date IS NOT NULL)
SELECT ud.user_id, ud.record_date AS date,
  (SELECT count(*) FROM devices d WHERE d.user_id = ud.user_id AND d.record_date = ud.record_date) AS device_rows,
  (SELECT count(*) FROM apps a WHERE a.user_id = ud.user_id AND a.record_date = ud.record_date) AS app_rows,
  (SELECT count(*) FROM answers s WHERE s.user_id = ud.user_id AND s.record_date = ud.record_date) AS answers,
  (SELECT max(cpu_usage) FROM devices d WHERE d.user_id = ud.user_id AND d.record_date = ud.record_date) AS max_cpu_usage,
  (SELECT avg(score_sentiment) FROM answers s WHERE s.user_id = ud.user_id AND s.record_date = ud.record_date) AS avg_score
FROM ud
"""
