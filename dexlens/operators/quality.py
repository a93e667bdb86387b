"""Data-quality reports: orphans, repeated keys, replayed copies, latest export.

Feeds are delivered with replays (exact copies sent again), late rows, keys no
user row knows and entities reported several times a day.  These reports make
such problems visible, and remove replayed copies where asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions.casts import sql_cast, strict_date
from dexlens.operators.cleaning import (CLEAN_APPLICATIONS_SQL, CLEAN_DEVICES_SQL, CLEAN_SENTIMENTS_SQL,
                                        CLEAN_USERS_SQL)


def orphan_rows(feed_rows: DataFrame, users: DataFrame, feed_name: str) -> DataFrame:
    """Clean rows of one feed, and those whose user_id matches no clean user id on any day.

    Rows are counted per user_id before the join, so a user id holding most of
    the feed joins as a single row.
    """
    per_user = feed_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("known", F.lit(True))
    return (per_user.join(known, "user_id", "left")
            .agg(F.sum("n").alias("total_rows"),
                 F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"))
            .select(F.lit(feed_name).alias("feed"), F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                    F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows")))


def orphan_rows_by_feed(users: DataFrame, devices: DataFrame, apps: DataFrame,
                        answers: DataFrame) -> DataFrame:
    """Per feed (devices, applications, sentiments): clean rows and rows pointing to no known user."""
    return (orphan_rows(devices, users, "devices")
            .unionByName(orphan_rows(apps, users, "applications"))
            .unionByName(orphan_rows(answers, users, "sentiments")))


def repeated_keys(clean_rows: DataFrame, feed: Feed) -> DataFrame:
    """Keys of one feed reported more than once on a day, with row and distinct-row counts.

    Keys are counted first, on two columns; whole rows are compared only for keys seen more than once.
    They are collapsed to distinct rows with a multiplicity (NULLs compare equal in grouping) by partial
    aggregates, so a key repeated millions of times stays cheap.
    """
    key = feed.entity_key
    day = [F.col(key).alias("_key"), F.col("record_date").alias("_day")]
    repeated = clean_rows.groupBy(*day).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    several = clean_rows.join(repeated, F.col(key).eqNullSafe(F.col("_key")) & F.col("record_date").eqNullSafe(F.col("_day")),
                              "left_semi")
    distinct_rows = several.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy(F.col(key).alias("key_value"), F.col("record_date").alias("date"))
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(F.lit(feed.name).alias("feed"), "key_value", "date", "row_count", "distinct_rows"))


def repeated_daily_keys(users: DataFrame, devices: DataFrame, answers: DataFrame) -> DataFrame:
    """Repeated (key, day) pairs of the user, device and survey feeds in one table."""
    return (repeated_keys(users, USERS)
            .unionByName(repeated_keys(devices, DEVICES))
            .unionByName(repeated_keys(answers, SENTIMENTS)))


def dedupe_replayed_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once (all columns compared, NULLs equal, text exact)."""
    return raw.dropDuplicates()


def export_integer(c: str):
    """The year or month of an export as an integer, or NULL."""
    text = F.trim(F.col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def latest_month_rows(raw: DataFrame) -> DataFrame:
    """Rows of the newest monthly export, decided by the (year, month) the row came in.

    The newest export is one global maximum - a single row - which is then
    broadcast to an equi-join, so the feed is read twice but never shuffled.
    """
    tagged = raw.withColumn("_y", export_integer("year")).withColumn("_m", export_integer("month"))
    newest = (tagged.where(F.col("_y").isNotNull() & F.col("_m").isNotNull())
              .agg(F.max(F.struct("_y", "_m")).alias("k"))
              .select(F.col("k._y").alias("_ny"), F.col("k._m").alias("_nm")))
    return (tagged.join(F.broadcast(newest), (F.col("_y") == F.col("_ny")) & (F.col("_m") == F.col("_nm")))
            .select(*raw.columns))


ORPHAN_ROWS_BY_FEED_SQL = f"""
WITH users AS ({CLEAN_USERS_SQL})
SELECT 'devices' AS feed, count(*) AS total_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM users)) AS orphan_rows
FROM ({CLEAN_DEVICES_SQL})
UNION ALL
SELECT 'applications', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM users))
FROM ({CLEAN_APPLICATIONS_SQL})
UNION ALL
SELECT 'sentiments', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM users))
FROM ({CLEAN_SENTIMENTS_SQL})
"""


def _repeated_sql(feed: Feed, clean_sql: str) -> str:
    cols = ", ".join(feed.columns)
    return f"""
SELECT '{feed.name}' AS feed, {feed.entity_key} AS key_value, record_date AS date,
       CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT {cols}, count(*) AS n FROM ({clean_sql}) GROUP BY ALL)
GROUP BY {feed.entity_key}, record_date HAVING sum(n) > 1
"""


REPEATED_DAILY_KEYS_SQL = "UNION ALL".join([
    _repeated_sql(USERS, CLEAN_USERS_SQL), _repeated_sql(DEVICES, CLEAN_DEVICES_SQL),
    _repeated_sql(SENTIMENTS, CLEAN_SENTIMENTS_SQL)])

DEDUPE_REPLAYED_ROWS_SQL = f"SELECT DISTINCT {', '.join(USERS.export_columns)} FROM user_snapshots"

LATEST_MONTH_ROWS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
            CASE WHEN regexp_matches(trim(month), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(month) AS INTEGER) END AS m
  FROM device_snapshots
), k AS (
  SELECT y, m FROM t WHERE y IS NOT NULL AND m IS NOT NULL ORDER BY y DESC, m DESC LIMIT 1
)
SELECT {', '.join(DEVICES.export_columns)} FROM t JOIN k USING (y, m)
"""


def export_freshness(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per export (year, month) of one feed: rows, and how many report a day outside that month.

    ``late_rows`` report a day before the export month (late arrivals),
    ``early_rows`` a day after it, ``undated_rows`` no valid day at all.  The
    export's year and month are read as integers; other values form a NULL group.
    """
    y, m = export_integer("year"), export_integer("month")
    day = strict_date("record_date")
    start = F.when(y.between(1, 9998) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    return (raw.select(y.alias("export_year"), m.alias("export_month"), day.alias("day"), start.alias("start"))
            .groupBy("export_year", "export_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("day") < F.col("start")).alias("late_rows"),
                 F.count_if(F.col("day") >= F.add_months("start", 1)).alias("early_rows"),
                 F.count_if(F.col("day").isNull()).alias("undated_rows"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .select(F.lit(feed.name).alias("feed"), "export_year", "export_month", "rows", "late_rows",
                    "early_rows", "undated_rows", "first_day", "last_day"))


def feed_freshness(raws: dict[str, DataFrame]) -> DataFrame:
    """export_freshness of every feed given (keyed by feed name), in one table."""
    out = None
    for feed in (USERS, DEVICES, APPLICATIONS, SENTIMENTS):
        if feed.name in raws:
            part = export_freshness(raws[feed.name], feed)
            out = part if out is None else out.unionByName(part)
    return out


def message_arrival_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: how many days after their report day messages arrive on the bus.

    The lag is the arrival day (UTC) minus the message's ``record_date``; messages
    without a valid day are counted but have no lag.  The 95th and 99th
    percentiles tell how long a streaming watermark must wait to keep nearly
    every row.
    """
    day = strict_date(F.get_json_object(F.when(F.json_object_keys("value").isNotNull(), F.col("value")),
                                        "$.record_date"))
    lag = F.floor(F.unix_seconds("msg_ts") / 86400) - F.unix_date(day)
    return (messages.select("topic", lag.alias("lag"))
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("lag").alias("dated_messages"),
                 F.count_if(F.col("lag") >= 1).alias("after_their_day"),
                 F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("p"),
                 F.max("lag").alias("max_lag_days"))
            .select("topic", "messages", "dated_messages", "after_their_day",
                    F.col("p")[0].alias("p50_lag_days"), F.col("p")[1].alias("p95_lag_days"),
                    F.col("p")[2].alias("p99_lag_days"), "max_lag_days"))


FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed.name}' AS feed, y AS export_year, m AS export_month, count(*) AS rows,
       count(*) FILTER (WHERE day < start) AS late_rows,
       count(*) FILTER (WHERE day >= CAST(start + INTERVAL 1 MONTH AS DATE)) AS early_rows,
       count(*) FILTER (WHERE day IS NULL) AS undated_rows, min(day) AS first_day, max(day) AS last_day
FROM (
  SELECT y, m, day, CASE WHEN y BETWEEN 1 AND 9998 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS start
  FROM (
    SELECT CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
           CASE WHEN regexp_matches(trim(month), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(month) AS INTEGER) END AS m,
           {sql_cast('record_date', 'date')} AS day
    FROM {feed.table}))
GROUP BY y, m""" for feed in (USERS, DEVICES, APPLICATIONS, SENTIMENTS))
