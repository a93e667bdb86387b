"""Batch jobs over the monthly feed exports.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one parquet
export per feed (``user_snapshots``, ``device_snapshots``, ``app_snapshots``,
``survey_answers``) and the bus record table ``feed_messages``.  A job reads the
exports it needs by column name, cleans them with the feed specs, and returns
the indicator as a lazy DataFrame; nothing is collected.

Period-based jobs take ``as_of`` (default: ``periods.REPORT_DAY``) and the date-range job its
``start`` and ``end``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions.periods import REPORT_DAY
from dexlens.operators import (applications, cleaning, cross_feed, devices, experience, graph, models, quality,
                               risk, surveys, users)
from dexlens.session import new_run_dir
from dexlens.sources import messages as message_sources
from dexlens.sources.tables import read_export


def raw_feed(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    return read_export(spark, base_dir, feed)


def clean_feed(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    return cleaning.clean(read_export(spark, base_dir, feed), feed)


def _u(spark, base_dir):
    return clean_feed(spark, base_dir, USERS)


def _d(spark, base_dir):
    return clean_feed(spark, base_dir, DEVICES)


def _a(spark, base_dir):
    return clean_feed(spark, base_dir, APPLICATIONS)


def _s(spark, base_dir):
    return clean_feed(spark, base_dir, SENTIMENTS)


# -- cleaners and quality -----------------------------------------------------

def clean_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _u(spark, base_dir)


def clean_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir)


def clean_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return _a(spark, base_dir)


def clean_sentiments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _s(spark, base_dir)


def feed_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    raws = {f.name: raw_feed(spark, base_dir, f) for f in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)}
    return cleaning.feed_validation_report(raws)


def orphan_rows_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_rows_by_feed(_u(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir),
                                       _s(spark, base_dir))


def repeated_daily_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_daily_keys(_u(spark, base_dir), _d(spark, base_dir), _s(spark, base_dir))


def dedupe_replayed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_replayed_rows(raw_feed(spark, base_dir, USERS))


def latest_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.latest_month_rows(raw_feed(spark, base_dir, DEVICES))


def feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    raws = {f.name: raw_feed(spark, base_dir, f) for f in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)}
    return quality.feed_freshness(raws)


def message_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.message_arrival_lag(message_sources.read_message_table(spark, messages_path(base_dir)))


# -- users ----------------------------------------------------------------------

def active_users_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.active_users_by_department(_u(spark, base_dir))


def os_share_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.os_share_by_day(_u(spark, base_dir))


def os_share_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.os_share_by_department(_u(spark, base_dir))


def distinct_active_users_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.distinct_active_users_by_department(_u(spark, base_dir))


def approx_distinct_users_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.approx_distinct_users_by_department(_u(spark, base_dir))


# -- devices --------------------------------------------------------------------

def device_load_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.device_load_by_model(_d(spark, base_dir))


def unencrypted_share_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.unencrypted_share_by_model(_d(spark, base_dir))


def cpu_percentiles_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.cpu_percentiles_by_model(_d(spark, base_dir))


def approx_cpu_percentiles_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.approx_cpu_percentiles_by_model(_d(spark, base_dir))


def current_device_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.current_device_inventory(_d(spark, base_dir))


def device_owner_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.device_owner_changes(_d(spark, base_dir))


def shared_device_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.shared_device_user_groups(_d(spark, base_dir))


# -- applications ----------------------------------------------------------------

def app_crash_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.app_crash_total(_a(spark, base_dir))


def app_usage_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.app_usage_days(_a(spark, base_dir))


def app_crash_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.app_crash_mean(_a(spark, base_dir))


def heaviest_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.heaviest_apps(_a(spark, base_dir))


def heaviest_apps_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.heaviest_apps_by_day(_a(spark, base_dir))


def monthly_app_crash_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.monthly_app_crash_change(_a(spark, base_dir))


def approx_app_reach_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.approx_app_reach_by_month(_a(spark, base_dir))


def app_adoption_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return applications.app_adoption_by_department(_a(spark, base_dir), _u(spark, base_dir))


# -- surveys and cross-feed ------------------------------------------------------

def campaign_question_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return surveys.campaign_question_scores(_s(spark, base_dir))


def negative_feedback_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.negative_feedback_context(_s(spark, base_dir), _u(spark, base_dir),
                                                _d(spark, base_dir), _a(spark, base_dir))


def negative_feedback_context_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.negative_feedback_context_inner(_s(spark, base_dir), _u(spark, base_dir),
                                                      _d(spark, base_dir), _a(spark, base_dir))


def satisfaction_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.satisfaction_by_department(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def satisfaction_by_device_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.satisfaction_by_device_model(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def satisfaction_by_job_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.satisfaction_by_job_title(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def satisfaction_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.satisfaction_by_day(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def satisfaction_all_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.satisfaction_all_groups(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def negative_share_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.negative_share_by_model(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir))


def user_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_feed.user_day_profile(_s(spark, base_dir), _u(spark, base_dir), _d(spark, base_dir),
                                       _a(spark, base_dir))


def experience_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience.experience_scorecard(_u(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir), _s(spark, base_dir))


def negative_comment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience.negative_comment_terms(_s(spark, base_dir))


def negative_feedback_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience.negative_feedback_drivers(_s(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir))


def risk_score_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience.risk_score_backtest(_u(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir), _s(spark, base_dir))


def usage_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return experience.usage_anomalies(_d(spark, base_dir), _a(spark, base_dir))


# -- risk lists ------------------------------------------------------------------
#
# Risk jobs fix ``as_of`` once on the driver and pre-filter the raw exports with a
# text range on ``record_date``.  Every valid day inside the window is text of the
# form yyyy-MM-dd inside that range, so the filter keeps a superset of the rows
# the typed filter keeps; unlike the typed filter it reaches the parquet scan,
# which skips row groups (and partitions, for exports laid out by day).

def resolve_as_of(as_of=None) -> dt.date:
    return REPORT_DAY if as_of is None else dt.date.fromisoformat(str(as_of))


def month_window(as_of: dt.date) -> tuple[str, str]:
    """First day of the previous month and first day of as_of's month, as yyyy-MM-dd text."""
    end = as_of.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start.isoformat(), end.isoformat()


def clean_feed_between(spark: SparkSession, base_dir: str, feed: Feed, start: str | None,
                       end: str | None, end_inclusive: bool = False) -> DataFrame:
    raw = read_export(spark, base_dir, feed)
    day = F.col("record_date")
    if start is not None:
        raw = raw.where(day >= start)
    if end is not None:
        raw = raw.where(day <= end if end_inclusive else day < end)
    return cleaning.clean(raw, feed)


def _month_feeds(spark, base_dir, as_of, *feeds):
    start, end = month_window(as_of)
    return [clean_feed_between(spark, base_dir, f, start, end) for f in feeds]

def at_risk_users(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(as_of)
    u, d, a = _month_feeds(spark, base_dir, day, USERS, DEVICES, APPLICATIONS)
    return risk.at_risk_users(u, d, a, day.isoformat())


def at_risk_apps(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(as_of)
    (a,) = _month_feeds(spark, base_dir, day, APPLICATIONS)
    return risk.at_risk_apps(a, day.isoformat())


def at_risk_devices(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(as_of)
    (d,) = _month_feeds(spark, base_dir, day, DEVICES)
    return risk.at_risk_devices(d, day.isoformat())


def at_risk_devices_trailing_days(spark: SparkSession, base_dir: str, as_of="2025-03-31", days: int = 30) -> DataFrame:
    day = resolve_as_of(as_of)
    start = (day - dt.timedelta(days=days)).isoformat()
    d = clean_feed_between(spark, base_dir, DEVICES, start, None)
    return risk.at_risk_devices_trailing_days(d, day.isoformat(), days)


def at_risk_apps_date_range(spark: SparkSession, base_dir: str, start="2025-02-01",
                            end="2025-02-28") -> DataFrame:
    """The application risk list over [start, end]; the defaults are an example month."""
    a = clean_feed_between(spark, base_dir, APPLICATIONS, str(start), str(end), end_inclusive=True)
    return risk.at_risk_apps_date_range(a, start, end)


def risk_users_by_department(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(as_of)
    u, d, a = _month_feeds(spark, base_dir, day, USERS, DEVICES, APPLICATIONS)
    return risk.risk_users_by_department(u, d, a, day.isoformat())


def risk_score_distribution(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    day = resolve_as_of(as_of)
    (d,) = _month_feeds(spark, base_dir, day, DEVICES)
    return risk.risk_score_distribution(d, day.isoformat())


def device_risk_streaks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return risk.device_risk_streaks(_d(spark, base_dir), resolve_as_of(as_of).isoformat())


# -- bus messages ------------------------------------------------------------------

def messages_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/feed_messages.parquet"


def _decode(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    return message_sources.decode_messages(message_sources.read_message_table(spark, messages_path(base_dir)), feed)


def decode_user_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decode(spark, base_dir, USERS)


def decode_device_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decode(spark, base_dir, DEVICES)


def decode_app_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decode(spark, base_dir, APPLICATIONS)


def decode_survey_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decode(spark, base_dir, SENTIMENTS)


def feed_export_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the four exports as one JSON message on its feed's topic."""
    out = None
    for feed in (USERS, DEVICES, APPLICATIONS, SENTIMENTS):
        msgs = message_sources.to_messages(raw_feed(spark, base_dir, feed), feed)
        out = msgs if out is None else out.unionByName(msgs)
    return out


def publish_feed_messages(spark: SparkSession, base_dir: str, kafka_servers: str | None = None,
                          landing_dir: str | None = None) -> DataFrame:
    """Publish the four exports as messages and return what was sent.

    With ``kafka_servers`` the messages go to the feeds' topics; otherwise they
    land as text files per topic in ``landing_dir`` (default: a fresh folder
    below the checkpoint root) and are read back from there.
    """
    msgs = feed_export_messages(spark, base_dir)
    if kafka_servers:
        message_sources.publish_messages(msgs, kafka_servers=kafka_servers)
        return msgs
    path = landing_dir or new_run_dir(spark, "published_messages")
    message_sources.publish_messages(msgs, path=path, topics=[f.topic for f in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)])
    return message_sources.read_published(spark, path)


# -- models ----------------------------------------------------------------------

def forecast_app_crash_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.forecast_app_crash_rate(_a(spark, base_dir))


def predict_negative_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.predict_negative_feedback(_s(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir))


def predict_dissatisfied_users(spark: SparkSession, base_dir: str, as_of="2025-03-01") -> DataFrame:
    """Per user, the chance of a negative answer in the 30 days from ``as_of``, and the answers that followed."""
    return models.predict_dissatisfied_users(_u(spark, base_dir), _d(spark, base_dir), _a(spark, base_dir),
                                             _s(spark, base_dir), resolve_as_of(as_of))
