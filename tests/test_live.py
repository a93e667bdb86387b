"""The live side equals the batch indicators, in any order of arrival and across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, DEVICES, MESSAGE_SCHEMA, SENTIMENTS, USERS
from dexlens.operators import cleaning
from dexlens.plans import refresh
from dexlens.sources.messages import decode_messages
from dexlens.streaming import live, runs
from dexlens.streaming.jobs import StreamSource
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck, rows_key

DAY = "2025-04-10"


def batch_results(messages):
    feeds = {f.name: cleaning.clean(decode_messages(messages, f), f) for f in ALL_FEEDS}
    results = refresh.compute_results(feeds["users"], feeds["devices"], feeds["applications"], feeds["sentiments"], DAY)
    for spec in refresh.RESULTS:
        keyed = " and ".join(f"`{k}` is not null" for k in spec.key)
        yield spec, results[spec.name].where(keyed)


def check_tables(spark, job, messages):
    for spec, expected in batch_results(messages):
        found = job.tables[spec.name].current(spark).drop("_written_at").select(*expected.columns)
        if spec.prefer or spec.repeats_keys:  # one of the rows that share a key is stored
            found, expected = found.select(*spec.key), expected.select(*spec.key).distinct()
        assert rows_key(found.collect()) == rows_key(expected.collect()), spec.name


def test_shuffled_messages_in_two_runs(spark, tmp_path):
    """Half of the messages arrive in one run and half in the next, dealt out at random."""
    inbox = f"{tmp_path}/inbox"
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf_dir('sf0.001')}/feed_messages.parquet")
    parts = F.pmod(F.xxhash64("topic", "kafka_offset"), F.lit(2))
    source = StreamSource(path=inbox, max_files_per_trigger=1, state_partitions=4)
    for part in (0, 1):
        messages.where(parts == part).repartition(2).write.mode("append").parquet(inbox)
        job = live.start(spark, source, f"{tmp_path}/out", DAY)
        job.await_all()
    check_tables(spark, job, messages)


def made_up(spark, rows):
    """Made-up messages from (feed, arrival, fields)."""
    times = {"first_seen": "2025-01-01 00:00:00", "last_seen": "2025-01-02 00:00:00"}
    records = []
    for i, (feed, arrival, fields) in enumerate(rows):
        own = {c: None for c in feed.columns} | ({**times} if feed.interval else {}) | {k: "k" for k in feed.keys} | fields
        records.append((feed.topic, 0, i, arrival, own))
    frame = spark.createDataFrame(records, "topic string, kafka_partition int, kafka_offset bigint, at string, "
                                           "fields map<string,string>")
    return frame.select("topic", "kafka_partition", "kafka_offset", F.to_timestamp("at").alias("msg_ts"),
                        F.to_json("fields", {"ignoreNullFields": "false"}).alias("value"))


def test_late_rows_and_late_users_reach_their_day(spark, tmp_path):
    """An answer waits for its user; a device row 60 days late changes its day; the applications stay silent."""
    day, other = {"record_date": "2025-01-10"}, {"record_date": "2025-03-20"}
    answer = (SENTIMENTS, "2025-01-10 09:00:00", {"user_id": "1", "score_sentiment": "1", **day})
    deliveries = [
        [answer, (DEVICES, "2025-01-10 09:00:00", {"user_id": "1", "model": "A", **day}),
         (ALL_FEEDS[2], "2025-01-10 09:00:00", {"user_id": "1", "name": "mail", **day})],
        [(USERS, "2025-03-20 09:00:00", {"id": "1", "department": "Sales", **other})],
        [(USERS, "2025-03-21 09:00:00", {"id": "1", "department": "Sales", **day}),
         (DEVICES, "2025-03-21 09:00:00", {"user_id": "1", "model": "B", **day})],
    ]
    source = StreamSource(path=f"{tmp_path}/inbox", state_partitions=2)
    sizes, arrived = [], None
    for delivery in deliveries:
        messages = made_up(spark, delivery)
        messages.coalesce(1).write.mode("append").parquet(source.path)
        arrived = messages if arrived is None else arrived.union(messages)
        job = live.start(spark, source, f"{tmp_path}/out", DAY)
        job.await_all()
        check_tables(spark, job, arrived)
        sizes.append([job.tables[t].current(spark).count()
                      for t in ("negative_feedback_context", "satisfaction_by_device_model")])
    assert sizes == [[0, 0], [1, 0], [1, 2]]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_and_revised_satisfaction(spark, folder):
    base = sf_dir(folder)
    assert_same(runs.revise_daily_satisfaction(spark, base), duck(base), live.REVISED_SATISFACTION_SQL)


def test_totals_of_all_streams(spark):
    base = os.path.join(sf_dir("odd"))
    messages = spark.read.parquet(f"{base}/feed_messages.parquet")
    expected = refresh.stored_totals({spec.name: refresh.one_row_per_key(rows, spec)
                                      for spec, rows in batch_results(messages)})
    assert rows_key(runs.run_all_streams(spark, base).collect()) == rows_key(expected.collect())
