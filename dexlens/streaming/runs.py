"""Streaming jobs run to completion over a folder of message records.

Each function takes ``(spark, base_dir)``: the bus is the message record table
``feed_messages.parquet`` in ``base_dir``, read as a file stream from the
beginning with an available-now trigger.  The job writes its keyed tables
below a fresh folder of the checkpoint root and the function returns the
resulting table.  Long-running deployments call the ``start_*`` functions of
``dexlens.streaming.jobs`` with a Kafka source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.periods import REPORT_DAY
from dexlens.plans import refresh
from dexlens.session import new_run_dir
from dexlens.streaming import jobs, live

MESSAGE_TABLE = "feed_messages.parquet"


def offline_source(base_dir: str, spark: SparkSession | None = None, **options) -> jobs.StreamSource:
    """The message table of ``base_dir``, one file or a folder of files, as a catch-up stream.

    A catch-up run over a bounded table needs no more state partitions than
    the cluster has cores; a long-running job keeps the session's setting.
    """
    if spark is not None and "state_partitions" not in options:
        options["state_partitions"] = spark.sparkContext.defaultParallelism
    # In braces the name is a pattern, which a file stream follows to a single file as well as to a folder.
    return jobs.StreamSource(path=f"{base_dir.rstrip('/')}/{{{MESSAGE_TABLE}}}", **options)


def _run(spark: SparkSession, starter, base_dir: str, name: str, only=None, **kwargs) -> DataFrame:
    out = new_run_dir(spark, f"stream_{name}")
    job = starter(spark, offline_source(base_dir, spark), out, only=only, **kwargs)
    job.await_all()
    return job.result(spark, name)


def users_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs both user queries; returns the running activity table."""
    return _run(spark, jobs.start_users_job, base_dir, "active_users_by_department").select(
        "department", "date", "total_active_users", "avg_active_days")


def stream_os_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, jobs.start_users_job, base_dir, "os_share_by_day", only=["os_share_by_day"]).select(
        "date", "windows_count", "mac_count", "total_users", "windows_usage_rate", "mac_usage_rate")


def devices_stream_job(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Runs the load and alert queries; returns the running load table."""
    return _run(spark, jobs.start_devices_job, base_dir, "device_load_by_model", as_of=as_of).select(
        "model", "date", "avg_cpu_usage", "avg_ram_usage", "avg_disk_usage")


def stream_risky_devices(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    return _run(spark, jobs.start_devices_job, base_dir, "at_risk_devices", only=["at_risk_devices"],
                as_of=as_of).select("device_id", "hostname", "os", "model", "score_risk", "date")


def applications_stream_job(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Runs all five application queries; returns the crash-total table."""
    return _run(spark, jobs.start_applications_job, base_dir, "app_crash_total", as_of=as_of).select(
        "id", "date", "sum_crash_rate")


def stream_app_usage_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, jobs.start_applications_job, base_dir, "app_usage_days", only=["app_usage_days"]).select(
        "name", "record_date", "total_days_used")


def stream_app_crash_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, jobs.start_applications_job, base_dir, "app_crash_mean", only=["app_crash_mean"]).select(
        "name", "record_date", "avg_crash_rate")


def stream_heaviest_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, jobs.start_applications_job, base_dir, "heaviest_apps", only=["heaviest_apps"]).select(
        "name", "record_date", "total_consumption")


def stream_risky_apps(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    return _run(spark, jobs.start_applications_job, base_dir, "at_risk_apps", only=["at_risk_apps"],
                as_of=as_of).select("app_id", "name", "compagny", "description", "platform", "score_risk", "date")


def stream_decode_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_decode_errors")
    job = jobs.start_decode_errors_job(spark, offline_source(base_dir, spark), out)
    job.await_all()
    return job.result(spark, "decode_errors").select("topic", "messages", "undecodable")


def _cross_feed(spark: SparkSession, base_dir: str, only, as_of) -> tuple[jobs.StreamJob, str]:
    out = new_run_dir(spark, "stream_cross_feed")
    job = jobs.start_cross_feed_job(spark, offline_source(base_dir, spark), out, as_of=as_of, only=only)
    job.await_all()
    return job, out


def stream_negative_feedback_context(spark: SparkSession, base_dir: str) -> DataFrame:
    job, _ = _cross_feed(spark, base_dir, ["negative_feedback_context"], None)
    return job.result(spark, "negative_feedback_context")


def stream_at_risk_users(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    job, _ = _cross_feed(spark, base_dir, ["at_risk_users"], as_of)
    return job.result(spark, "at_risk_users")


def stream_daily_satisfaction(spark: SparkSession, base_dir: str) -> DataFrame:
    job, _ = _cross_feed(spark, base_dir, ["daily_satisfaction"], None)
    return job.result(spark, "daily_satisfaction")


def cross_feed_stream_job(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Runs all cross-feed queries; returns the rows each result table holds."""
    job, _ = _cross_feed(spark, base_dir, None, as_of)
    out = None
    for name in ("negative_feedback_context", "daily_satisfaction", "at_risk_users"):
        counted = (job.result(spark, name).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("result_table"), "row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out


def run_all_streams(spark: SparkSession, base_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Runs the whole live side over every message; returns what each result table holds by day."""
    job = live.start(spark, offline_source(base_dir, spark), new_run_dir(spark, "live"), as_of)
    job.await_all()
    return refresh.stored_totals({name: table.current(spark) for name, table in job.tables.items()})


def revise_daily_satisfaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily satisfaction as published on time and as revised by all messages since."""
    source, out = offline_source(base_dir, spark), new_run_dir(spark, "live")
    live.start_landing(spark, source, out).await_all()
    job = live.start_revised_satisfaction(spark, source, out)
    job.await_all()
    return job.result(spark, live.REVISED).select("dimension", "group", "date", "published_score", "published_rows",
                                                  "avg_sentiment_score", "joined_rows")


# ---------------------------------------------------------------------------
# Checks in DuckDB SQL: the batch indicators over the decoded messages, which is
# what each streaming job must hold once every message has been processed.

def _over_messages(sql: str) -> str:
    from dexlens.sources.messages import DECODE_SQL
    for feed_name, table in (("users", "user_snapshots"), ("devices", "device_snapshots"),
                             ("applications", "app_snapshots"), ("sentiments", "survey_answers")):
        sql = sql.replace(f"FROM {table}\n", f"FROM ({DECODE_SQL[feed_name]})\n")
    return sql


def _stream_sql():
    from dexlens.operators import applications as a
    from dexlens.operators import devices as d
    from dexlens.operators import users as u
    return {
        "users_stream_job": _over_messages(u.ACTIVE_USERS_BY_DEPARTMENT_SQL),
        "stream_os_share": _over_messages(u.OS_SHARE_BY_DAY_SQL),
        "devices_stream_job": _over_messages(d.DEVICE_LOAD_BY_MODEL_SQL),
        "applications_stream_job": _over_messages(a.APP_CRASH_TOTAL_SQL),
        "stream_app_usage_days": _over_messages(a.APP_USAGE_DAYS_SQL),
        "stream_app_crash_mean": _over_messages(a.APP_CRASH_MEAN_SQL),
        "stream_heaviest_apps": _over_messages(a.HEAVIEST_APPS_SQL),
    }


STREAM_RESULT_SQL = _stream_sql()

STREAM_DECODE_ERRORS_SQL = """
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE (CASE WHEN json_valid(value) THEN
                               CASE WHEN json_type(value) = 'OBJECT' THEN 1 END END) IS NULL) AS undecodable
FROM feed_messages GROUP BY topic
"""


def stream_risky_apps_sql(as_of: str) -> str:
    from dexlens.operators.risk import at_risk_apps_sql
    return _over_messages(at_risk_apps_sql(as_of))


def stream_risky_devices_sql(as_of: str) -> str:
    from dexlens.operators.risk import at_risk_devices_sql
    return _over_messages(at_risk_devices_sql(as_of))
