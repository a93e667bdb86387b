"""Catch-up runs over a message table that is a folder of files, as Spark writes it."""

import pytest
from pyspark.sql import functions as F

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS
from dexlens.streaming import runs
from tests.test_live import made_up

#: Rows that each run finds in the messages below.
FOUND = {
    "applications_stream_job": 2,
    "devices_stream_job": 2,
    "revise_daily_satisfaction": 8,
    "cross_feed_stream_job": 3,
    "stream_app_crash_mean": 2,
    "run_all_streams": 27,
    "stream_app_usage_days": 2,
    "stream_at_risk_users": 1,
    "stream_decode_errors": 4,
    "stream_daily_satisfaction": 4,
    "stream_heaviest_apps": 2,
    "stream_negative_feedback_context": 2,
    "stream_os_share": 2,
    "stream_risky_apps": 1,
    "stream_risky_devices": 1,
    "users_stream_job": 2,
}


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    """Made-up messages of one user on two days, in two files; the second day closes the first."""
    base = tmp_path_factory.mktemp("base")
    rows = []
    for day in ("2025-03-03", "2025-06-02"):
        own = {"user_id": "k", "record_date": day}
        rows += [(USERS, day, {"record_date": day, "department": "Sales", "job_title": "Clerk",
                               "number_of_days_since_last_seen": "1"}),
                 (DEVICES, day, own | {"model": "M1", "cpu_usage": "99", "ram_usage": "99", "is_encrypted": "false"}),
                 (APPLICATIONS, day, own | {"name": "Mail", "cpu_consumption": "99", "ram_consumption": "99",
                                            "crash_rate": "0.9", "total_active_days": "3"}),
                 (SENTIMENTS, day, own | {"score_sentiment": "1"})]
    made_up(spark, rows).repartition(2, F.col("kafka_offset")).write.parquet(f"{base}/feed_messages.parquet")
    return str(base)


@pytest.mark.parametrize("name", FOUND)
def test_run_reads_a_folder_of_message_files(spark, base_dir, name):
    assert getattr(runs, name)(spark, base_dir).count() == FOUND[name]
