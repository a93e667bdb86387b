"""Keyed tables, streaming jobs, message round trips, graph groups and estimates.

Rows built here are made up for the tests.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, SENTIMENTS, USERS
from dexlens.operators import cleaning, devices, graph
from dexlens.plans import jobs, refresh
from dexlens.session import checkpoint_root
from dexlens.sources import messages
from dexlens.sources.csv_files import read_feed_csv
from dexlens.sources.keyed_tables import KeyedTable
from dexlens.streaming import jobs as stream_jobs
from dexlens.streaming import runs
from tests.helpers import rows_key


@pytest.fixture()
def scratch(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def test_keyed_table_upsert_replay_and_expiry(spark, scratch):
    table = KeyedTable(scratch, ["k"], reject_null_keys=True)
    t0 = F.lit("2025-01-01 00:00:00").cast("timestamp")
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], "k string, v int")
    table.write(first, 1, written_at=t0)
    table.write(first, 1, written_at=t0)  # a replayed batch changes nothing
    assert rows_key(table.current(spark).select("k", "v").collect()) == rows_key([("a", 1), ("b", 2)])
    assert table.set_aside(spark).count() == 1
    later = spark.createDataFrame([("a", 5)], "k string, v int")
    table.write(later, 2, written_at=F.lit("2025-01-20 00:00:00").cast("timestamp"))
    assert rows_key(table.current(spark).select("k", "v").collect()) == rows_key([("a", 5), ("b", 2)])
    visible = table.current(spark, at="2025-01-21 00:00:00", ttl_seconds=864_000).select("k", "v")
    assert rows_key(visible.collect()) == rows_key([("a", 5)])
    before = table.current(spark, at="2025-01-05 00:00:00", ttl_seconds=864_000).select("k", "v")
    assert rows_key(before.collect()) == rows_key([("a", 1), ("b", 2)])


def test_keyed_table_empty_reads_as_empty(spark, scratch):
    table = KeyedTable(scratch, ["k"])
    table.write(spark.createDataFrame([], "k string, v int"), 0)
    assert table.current(spark).count() == 0


def _decoded_clean(spark, base, feed):
    return cleaning.clean(jobs._decode(spark, base, feed), feed)


def test_device_stream_equals_batch(spark, sf0001):
    got = runs.devices_stream_job(spark, sf0001)
    want = devices.device_load_by_model(_decoded_clean(spark, sf0001, ALL_FEEDS[1]))
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_stream_sink_replay_is_idempotent(spark, scratch):
    table = KeyedTable(scratch, ["department", "date"])
    batch = spark.createDataFrame([("Sales", dt.date(2025, 1, 1), 3, 1.5)],
                                  "department string, date date, total_active_users long, avg_active_days double")
    table.write(batch, 7)
    table.write(batch, 7)
    assert table.batches(spark).count() == 1


def test_decode_edge_messages(spark):
    # Made-up bus messages: malformed, an unknown field, an unquoted number, a JSON array, null.
    values = ['{"sentiment_id": "S1", "user_id": "u1", "score_sentiment": 4.0, "extra": 1}',
              '{"sentiment_id": "S2", "user_id": null}',
              '{"sentiment_id": "S3", "user_', "not json", '["S4"]', None,
              '{"Sentiment_ID": "S5", "comment": "a \\"quoted\\" line\\nbreak"}']
    df = spark.createDataFrame([("survey.sentiments", v) for v in values], "topic string, value string")
    out = messages.decode_messages(df, SENTIMENTS).collect()
    assert len(out) == len(values)
    first = [r for r in out if r.sentiment_id == "S1"][0]
    assert first.score_sentiment == "4.0" and first.user_id == "u1"
    assert sum(1 for r in out if all(v is None for v in r)) == 4
    last = [r for r in out if r.comment is not None][0]
    assert last.sentiment_id is None and last.comment == 'a "quoted" line\nbreak'


def test_published_messages_decode_back(spark, sf0001):
    import json
    published = jobs.feed_export_messages(spark, sf0001)
    topics = {f.topic: f for f in ALL_FEEDS}
    for r in published.collect():
        assert set(json.loads(r.value)) == set(topics[r.topic].export_columns)
    for feed in ALL_FEEDS:
        back = messages.decode_messages(published, feed)
        raw = jobs.raw_feed(spark, sf0001, feed).select(*feed.columns)
        assert rows_key(back.collect()) == rows_key(raw.collect())


def test_csv_reader_keeps_text(spark, scratch):
    # Made-up survey rows with commas, quotes, line breaks, emoji, accents, spaces and NULLs.
    rows = [("S1", "u1", "C", "Q?", "R", "5", "2025-01-01 09:00:00", 'says "hi", then\nleaves 😀 très ',
             "2025-01-01", "2025", "1"),
            ("S2", None, "C", "Q", "R", "n/a", "01/02/2025 10:00", "", "2025-01-02", "2025", "1")]
    cols = list(SENTIMENTS.export_columns)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = f"{scratch}/csv"
    (df.select(*reversed(cols)).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_feed_csv(spark, path, SENTIMENTS).collect()
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert rows_key(back) == rows_key(want)


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_device = {}
    for dev, usr in pairs:
        find(usr)
        if dev in by_device:
            a, b = find(by_device[dev]), find(usr)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_device[dev] = usr
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(members), len(members)) for members in groups.values() for u in members}


def test_shared_device_groups_against_union_find(spark):
    # A chain u5-u4-u3-u2-u1 through shared devices, a pair, and a user alone.
    pairs = [("d1", "u5"), ("d1", "u4"), ("d2", "u4"), ("d2", "u3"), ("d3", "u3"), ("d3", "u2"),
             ("d4", "u2"), ("d4", "u1"), ("d5", "x"), ("d5", "y"), ("d6", "solo"), ("d6", "solo")]
    df = spark.createDataFrame(pairs, "device_id string, user_id string")
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(df).collect()}
    assert got == _components_brute_force(pairs)


def test_shared_device_groups_sf001_against_union_find(spark, sf001):
    d = jobs.clean_devices(spark, sf001)
    pairs = [(r.device_id, r.user_id) for r in d.select("device_id", "user_id").collect()]
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(d).collect()}
    assert got == _components_brute_force(pairs)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r.department, r.date): r.active_users
             for r in jobs.distinct_active_users_by_department(spark, sf001).collect()}
    approx = {(r.department, r.date): r.approx_users
              for r in jobs.approx_distinct_users_by_department(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        assert abs(approx[k] - n) <= max(1, 0.15 * n)


def test_approx_reach_exact_rows_and_small_groups(spark, sf001):
    apps = jobs.clean_applications(spark, sf001).where(F.col("record_date").isNotNull())
    exact = {(r.id, r.month): (r.rows, r.users) for r in apps.groupBy(
        "id", F.trunc("record_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")).collect()}
    got = {(r.id, r.month): (r.rows, r.approx_users) for r in jobs.approx_app_reach_by_month(spark, sf001).collect()}
    assert exact.keys() == got.keys()
    for k, (rows, users_) in exact.items():
        assert got[k][0] == rows
        assert got[k][1] == users_ if users_ <= 100 else abs(got[k][1] - users_) <= 0.15 * users_


def test_approx_percentiles_rank_within_tolerance(spark, sf001):
    d = jobs.clean_devices(spark, sf001).where(
        F.col("record_date").isNotNull() & F.col("cpu_usage").isNotNull() & ~F.isnan("cpu_usage"))
    values = {}
    for r in d.select("model", F.trunc("record_date", "month").alias("m"), "cpu_usage").collect():
        values.setdefault((r.model, r.m), []).append(r.cpu_usage)
    for r in jobs.approx_cpu_percentiles_by_model(spark, sf001).collect():
        vals = sorted(values[(r.model, r.month)])
        assert r.rows == len(vals)
        tol = max(1, int(0.01 * len(vals)))
        for p, got in ((50, r.p50_cpu), (95, r.p95_cpu)):
            target = -(-p * len(vals) // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= tol for k in ranks)


def test_current_inventory_labels_from_last_day(spark, sf001):
    d = jobs.clean_devices(spark, sf001).where(F.col("record_date").isNotNull())
    rows = {}
    for r in d.collect():
        rows.setdefault(r.device_id, []).append(r)
    for inv in jobs.current_device_inventory(spark, sf001).collect():
        mine = rows[inv.device_id]
        last = max(x.record_date for x in mine)
        assert inv.first_date == min(x.record_date for x in mine) and inv.last_date == last
        assert inv.snapshot_rows == len(mine) and inv.days_reported == len({x.record_date for x in mine})
        assert (inv.hostname, inv.os, inv.model, inv.user_id) in {
            (x.hostname, x.os, x.model, x.user_id) for x in mine if x.record_date == last}


def test_checkpoint_root_is_set(spark):
    assert checkpoint_root(spark)
    assert os.environ.get("TEST_DATA_DIR")


def test_message_arrival_lag_exact_parts(spark, sf001):
    import json

    from dexlens.operators import quality
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    lags = {}
    totals = {}
    for r in msgs.collect():
        totals[r.topic] = totals.get(r.topic, 0) + 1
        try:
            obj = json.loads(r.value) if r.value else None
        except ValueError:
            obj = None
        day = obj.get("record_date") if isinstance(obj, dict) else None
        try:
            d = dt.date.fromisoformat(day) if isinstance(day, str) and len(day) == 10 else None
        except ValueError:
            d = None
        if d is not None:
            arrival = r.msg_ts.astimezone(dt.timezone.utc).date() if r.msg_ts.tzinfo else r.msg_ts.date()
            lags.setdefault(r.topic, []).append((arrival - d).days)
    out = {r.topic: r for r in quality.message_arrival_lag(msgs).collect()}
    for topic, n in totals.items():
        assert out[topic].messages == n
        assert out[topic].dated_messages == len(lags.get(topic, []))
        assert out[topic].max_lag_days == max(lags[topic])
        assert out[topic].after_their_day == sum(1 for x in lags[topic] if x >= 1)


def test_stream_daily_satisfaction_rows_equal_batch(spark, sf001):
    from dexlens.feeds import DEVICES
    from dexlens.operators import cross_feed
    got = runs.stream_daily_satisfaction(spark, sf001).select("dimension", "group", "date", "avg_sentiment_score")
    want = set(rows_key(cross_feed.satisfaction_all_groups(
        _decoded_clean(spark, sf001, SENTIMENTS), _decoded_clean(spark, sf001, USERS),
        _decoded_clean(spark, sf001, DEVICES)).collect()))
    rows = rows_key(got.collect())
    assert rows, "no day was closed by the watermark"
    assert set(rows) <= want


def test_stream_at_risk_users_equals_batch(spark, scratch):
    """Made-up user, device and application messages of the same days, streamed and batched."""
    from dexlens.feeds import APPLICATIONS, DEVICES
    from dexlens.operators import risk
    users_rows = [("u1", "x1", "A B", "Sales", "Analyst", "2023-01-01 08:00:00", "2024-03-10 18:00:00", d)
                  for d in ("2024-03-10", "2024-03-11")] + [
                 ("u2", "x2", "C D", "Legal", "Clerk", "2023-01-01 08:00:00", "2024-03-10 18:00:00", "2024-03-10")]
    device_rows = [("d1", "u1", "90", "90", "True", "2024-03-10"), ("d2", "u1", "10", "10", "False", "2024-03-10"),
                   ("d3", "u1", "95", "20", "True", "2024-03-11"), ("d4", "u2", "50", "50", "True", "2024-03-10")]
    app_rows = [("A1", "u1", "0.4", "2024-03-10"), ("A2", "u1", "0.1", "2024-03-10"), ("A3", "u1", "0.5", "2024-03-11"),
                ("A4", "u2", "0.9", "2024-03-10")]
    u = spark.createDataFrame(users_rows, "id string, user_uid string, full_name string, department string, "
                                          "job_title string, first_seen string, last_seen string, record_date string")
    d = spark.createDataFrame(device_rows, "device_id string, user_id string, cpu_usage string, ram_usage string, "
                                           "is_encrypted string, record_date string")
    a = spark.createDataFrame(app_rows, "id string, user_id string, crash_rate string, record_date string")
    a = a.withColumn("first_seen", F.lit("2023-01-01 08:00:00")).withColumn("last_seen", F.lit("2024-03-10 18:00:00"))
    msgs = (messages.to_messages(u, USERS).unionByName(messages.to_messages(d, DEVICES))
            .unionByName(messages.to_messages(a, APPLICATIONS))
            .withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.monotonically_increasing_id())
            .withColumn("msg_ts", F.current_timestamp()))
    landing = f"{scratch}/landing"
    msgs.write.parquet(landing)
    job = stream_jobs.start_cross_feed_job(spark, stream_jobs.StreamSource(path=landing), f"{scratch}/out",
                                           as_of="2024-04-02", only=["at_risk_users"])
    job.await_all()
    got = job.result(spark, "at_risk_users").select(
        "user_id", "full_name", "department", "job_title", "score_risk", "date")
    decoded = {f.name: cleaning.clean(messages.decode_messages(spark.read.parquet(landing), f), f)
               for f in (USERS, DEVICES, APPLICATIONS)}
    want = risk.at_risk_users(decoded["users"], decoded["devices"], decoded["applications"], "2024-04-02")
    assert want.count() > 0
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_shared_device_groups_odd_against_union_find(spark):
    from tests.conftest import sf_dir
    d = jobs.clean_devices(spark, sf_dir("odd"))
    pairs = [(r.device_id, r.user_id) for r in d.select("device_id", "user_id").collect()]
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(d).collect()}
    assert got == _components_brute_force(pairs)


def test_monthly_refresh_counts_distinct_non_null_keys(spark, sf0001, scratch):
    from dexlens.feeds import APPLICATIONS, DEVICES
    counts = dict(refresh.monthly_refresh(spark, sf0001, as_of="2025-04-10", out_dir=scratch).collect())
    feeds = [cleaning.clean(jobs.raw_feed(spark, sf0001, f), f) for f in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)]
    results = refresh.compute_results(*feeds, "2025-04-10")
    for spec in refresh.RESULTS:
        present = F.lit(True)
        for k in spec.key:
            present = present & F.col(f"`{k}`").isNotNull()  # NaN is a value, not a missing key
        keys = results[spec.name].where(present).select(*[F.col(f"`{k}`") for k in spec.key]).distinct().count()
        assert counts[spec.name] == keys, spec.name


def test_stream_negative_context_on_made_up_messages(spark, scratch):
    """Made-up messages: one negative answer with two devices and two applications that day."""
    from dexlens.feeds import APPLICATIONS, DEVICES
    from dexlens.operators import cross_feed
    u = spark.createDataFrame([("u1", "x1", "2023-01-01 08:00:00", "2024-03-10 18:00:00", "2024-03-10")],
                              "id string, user_uid string, first_seen string, last_seen string, record_date string")
    d = spark.createDataFrame([("d1", "u1", "M1", "2024-03-10"), ("d2", "u1", "M2", "2024-03-10")],
                              "device_id string, user_id string, model string, record_date string")
    a = spark.createDataFrame([("A1", "u1", "3", "2024-03-10"), ("A2", "u1", "4", "2024-03-10")],
                              "id string, user_id string, total_active_days string, record_date string")
    a = a.withColumn("first_seen", F.lit("2023-01-01 08:00:00")).withColumn("last_seen", F.lit("2024-03-10 18:00:00"))
    s = spark.createDataFrame([("s1", "u1", "1", "2024-03-10"), ("s2", "u1", "4", "2024-03-10"),
                               ("s3", "ghost", "1", "2024-03-10")],
                              "sentiment_id string, user_id string, score_sentiment string, record_date string")
    msgs = (messages.to_messages(u, USERS).unionByName(messages.to_messages(d, DEVICES))
            .unionByName(messages.to_messages(a, APPLICATIONS)).unionByName(messages.to_messages(s, SENTIMENTS))
            .withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.monotonically_increasing_id())
            .withColumn("msg_ts", F.current_timestamp()))
    landing = f"{scratch}/landing"
    msgs.write.parquet(landing)
    job = stream_jobs.start_cross_feed_job(spark, stream_jobs.StreamSource(path=landing), f"{scratch}/out",
                                           only=["negative_feedback_context"])
    job.await_all()
    got = job.result(spark, "negative_feedback_context")
    decoded = {f.name: cleaning.clean(messages.decode_messages(spark.read.parquet(landing), f), f)
               for f in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)}
    want = cross_feed.negative_feedback_context(decoded["sentiments"], decoded["users"], decoded["devices"],
                                                decoded["applications"])
    assert want.count() == 4
    assert rows_key(got.collect()) == rows_key(want.collect())


class _FailingOnce(KeyedTable):
    """A keyed table whose first write fails, as a lost connection to the store would."""
    failed = False

    def write(self, df, batch, written_at=None):
        if not _FailingOnce.failed:
            _FailingOnce.failed = True
            raise RuntimeError("store unavailable (made up for the test)")
        super().write(df, batch, written_at)


def test_join_state_is_freed_as_days_close(spark, scratch):
    """Made-up messages for four days, one file per day: closed days leave the join state."""
    from dexlens.feeds import DEVICES
    landing = f"{scratch}/landing"
    for i, day in enumerate(["2024-03-10", "2024-03-11", "2024-03-12", "2024-03-13"]):
        u = spark.createDataFrame([(f"u{k}", f"x{k}", "Sales", "Analyst", "2023-01-01 08:00:00",
                                    f"{day} 18:00:00", day) for k in range(3)],
                                  "id string, user_uid string, department string, job_title string, "
                                  "first_seen string, last_seen string, record_date string")
        d = spark.createDataFrame([(f"d{k}", f"u{k}", "M1", day) for k in range(3)],
                                  "device_id string, user_id string, model string, record_date string")
        s = spark.createDataFrame([(f"s{i}{k}", f"u{k}", str(1 + k), day) for k in range(3)],
                                  "sentiment_id string, user_id string, score_sentiment string, record_date string")
        msgs = (messages.to_messages(u, USERS).unionByName(messages.to_messages(d, DEVICES))
                .unionByName(messages.to_messages(s, SENTIMENTS))
                .withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(i).cast("long"))
                .withColumn("msg_ts", F.current_timestamp()))
        msgs.coalesce(1).write.mode("append").parquet(landing)
    source = stream_jobs.StreamSource(path=landing, max_files_per_trigger=1, state_partitions=2)
    job = stream_jobs.start_cross_feed_job(spark, source, f"{scratch}/out", only=["daily_satisfaction"],
                                           watermark_delay="10 minutes")
    job.await_all()
    removed = sum(int(op.get("numRowsRemoved", 0) or 0)
                  for p in job.queries["daily_satisfaction"].recentProgress for op in p.get("stateOperators", []))
    assert removed > 0
    days = {r.date for r in job.result(spark, "daily_satisfaction").collect()}
    assert dt.date(2024, 3, 10) in days and dt.date(2024, 3, 13) not in days


def test_command_line_job_and_refresh(spark, sf0001, scratch):
    from dexlens.__main__ import main
    assert main(["job", "at_risk_devices", "--base", sf0001, "--out", f"{scratch}/job", "--as-of", "2025-04-10"]) == 0
    written = spark.read.parquet(f"{scratch}/job")
    assert rows_key(written.collect()) == rows_key(jobs.at_risk_devices(spark, sf0001, as_of="2025-04-10").collect())
    assert main(["refresh", "--base", sf0001, "--out", f"{scratch}/refresh", "--as-of", "2025-04-10"]) == 0
    assert main(["stream", "users", "--path", sf0001, "--pattern", "feed_messages.parquet",
                 "--out", f"{scratch}/streams", "--catch-up"]) == 0
    assert spark.range(1).count() == 1  # the caller's session is still alive


def test_rewritten_batch_leaves_nothing_stale(spark, scratch):
    table = KeyedTable(scratch, ["k"], reject_null_keys=True)
    table.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], "k string, v int"), 1)
    table.write(spark.createDataFrame([("a", 3)], "k string, v int"), 1)
    assert rows_key(table.current(spark).select("k", "v").collect()) == rows_key([("a", 3)])
    assert table.set_aside(spark).count() == 0
    table.write(spark.createDataFrame([], "k string, v int"), 1)
    assert table.current(spark).count() == 0
    last = KeyedTable(f"{scratch}-last", [], "replace")
    last.write(spark.createDataFrame([("a", 1)], "k string, v int"), 1)
    last.write(spark.createDataFrame([], "k string, v int"), 2)
    assert last.current(spark).count() == 0


def test_compacted_table_shows_the_same_rows(spark, scratch):
    table = KeyedTable(f"{scratch}/old", ["k"], reject_null_keys=True)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(12):
        rows = spark.createDataFrame([(f"k{i % 5}", i), (f"only{i}", i), (None, i)], "k string, v int")
        table.write(rows, i, written_at=F.lit(start + dt.timedelta(days=i)))
    new = table.compacted(spark, f"{scratch}/new")
    before = rows_key(table.current(spark).collect())
    assert rows_key(new.current(spark).collect()) == before and new.set_aside(spark).count() == 12
    assert new.batches(spark).count() == 17 < table.batches(spark).count()
    assert len(new.batches(spark).inputFiles()) < len(table.batches(spark).inputFiles())
    new.write(rows, 11, written_at=F.lit(start + dt.timedelta(days=11)))  # the last batch is replayed
    assert rows_key(new.current(spark).collect()) == before
    at = "2025-01-12 00:00:00"
    fresh = table.compacted(spark, f"{scratch}/fresh", at=at, ttl_seconds=3 * 86_400)
    assert {r.v for r in fresh.current(spark).collect()} == {9, 10, 11}


def test_expiry_is_in_utc_and_hides_later_batches(spark, scratch):
    table = KeyedTable(scratch, ["k"])
    table.write(spark.createDataFrame([("a", 1)], "k string, v int"), 1,
                written_at=F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    table.write(spark.createDataFrame([("b", 1)], "k string, v int"), 2,
                written_at=F.lit(dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert table.current(spark, at="2024-12-31 23:59:59", ttl_seconds=60).count() == 0
        assert table.current(spark, at="2025-01-01 00:00:00", ttl_seconds=60).count() == 1
        assert table.current(spark, ttl_seconds=10**9).select("k").collect() == [("a",)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_two_months_in_one_folder_count_like_fresh_runs(spark, sf0001, scratch):
    apart = [rows_key(refresh.monthly_refresh(spark, sf0001, as_of=day, out_dir=f"{scratch}/{day}").collect())
             for day in ("2025-03-10", "2025-04-10")]
    together = [rows_key(refresh.monthly_refresh(spark, sf0001, as_of=day, out_dir=f"{scratch}/both").collect())
                for day in ("2025-03-10", "2025-04-10")]
    assert together == apart
    runs_kept = spark.read.parquet(f"{scratch}/both/runs/202504")
    assert runs_kept.where("set_aside_rows > 0").count() > 0


def test_exports_with_odd_months_are_batches_too(spark):
    # Made-up exports: only a year or month that is no integer belongs to no batch.
    raw = spark.createDataFrame([("2025", m) for m in ("1", " 12 ", "13", "0", "x", None)], "year string, month string")
    got = refresh.export_batches(raw).orderBy("_batch").collect()
    assert [r.month for r in got] == ["0", "1", " 12 ", "13"]
    assert [r._batch_written_at is None for r in got] == [True, False, False, True]


def test_numbers_keep_their_digits_and_only_whole_objects_count(spark):
    # Made-up messages.
    good = {'{"user_id": 55.50}': "55.50", '{"user_id":1e2,"comment":"1, 2"}': "1e2", '{"user_id":0.00001}': "0.00001",
            '{"user_id":12345678.9}': "12345678.9", '{"user_id":true}': "true", '{"user_id":"7"}': "7",
            '{"user_id":"' + "1," * 20_000 + '"}': "1," * 20_000}
    bad = ['{"user_id":"a"} junk', '{"user_id":"a"}{"user_id":"b"}', "{'user_id':'a'}", '{"user_id":1-2}', '{"user_id":01}',
           '{"user_id":"a"},"b":2', '[{"user_id":"a"}]', "null", "5", ""]
    df = spark.createDataFrame([(v,) for v in [*good, *bad]], "value string")
    got = df.select("value", messages.is_json_object(F.col("value")).alias("whole")).collect()
    assert {r.value for r in got if r.whole} == set(good)
    decoded = messages.decode_values(df.where(F.col("value").isin(list(good))), SENTIMENTS)
    assert sorted(r.user_id for r in decoded.collect()) == sorted(good.values())


def test_csv_with_crlf_lines_keeps_breaks_in_text(spark, tmp_path):
    # A made-up export with CRLF line ends and a CRLF inside a comment.
    cols = SENTIMENTS.export_columns
    row = ["S1", "u1", *[""] * (len(cols) - 3), "1"]
    row[cols.index("comment")] = '"a\r\nb, ""c"""'
    (tmp_path / "a.csv").write_bytes("\r\n".join([",".join(cols), ",".join(row), ""]).encode())
    got = read_feed_csv(spark, str(tmp_path), SENTIMENTS).collect()
    assert len(got) == 1 and got[0].comment == 'a\r\nb, "c"' and got[0][cols[-1]] == "1" and got[0].question is None


def test_long_chain_of_users_is_one_group(spark):
    n = 3000
    names = [f"u{n - i:05d}" for i in range(n)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = graph.components(links, max_rounds=20).collect()
    assert len(got) == n - 1 and {r.root for r in got} == {"u00001"}


def test_published_messages_are_read_back(spark, sf0001, scratch):
    sent = jobs.feed_export_messages(spark, sf0001)
    messages.publish_messages(sent, path=f"{scratch}/bus")
    assert rows_key(messages.read_published(spark, f"{scratch}/bus").collect()) == rows_key(sent.collect())


def test_landed_messages_take_less_room_than_their_text(spark, scratch):
    sent = spark.range(2000).select(F.lit(USERS.topic).alias("topic"), F.format_string('{"id":"made-up-%05d"}', "id").alias("value"))
    messages.publish_messages(sent, path=f"{scratch}/bus", topics=[USERS.topic, SENTIMENTS.topic])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/bus")
    assert files.agg(F.sum("length")).first()[0] < sent.agg(F.sum(F.length("value"))).first()[0] / 2
    assert rows_key(messages.read_published(spark, f"{scratch}/bus").collect()) == rows_key(sent.collect())


def _by_arrival(spark, base, path, files):
    days = spark.read.parquet(f"{base}/feed_messages.parquet").withColumn("_day", F.to_date("msg_ts"))
    order = [r[0] for r in days.select("_day").distinct().orderBy("_day").collect()]
    for i in range(files):
        own = order[i * len(order) // files: (i + 1) * len(order) // files]
        days.where(F.col("_day").isin(own)).drop("_day").coalesce(1).write.mode("append").parquet(path)


def test_preview_keeps_two_rows_of_each_batch(spark, sf0001, scratch):
    _by_arrival(spark, sf0001, f"{scratch}/landing", 3)
    source = stream_jobs.StreamSource(path=f"{scratch}/landing", max_files_per_trigger=1)
    rows = stream_jobs.clean_stream(spark, source, USERS)
    job = stream_jobs.preview(rows, scratch, source)
    job.await_all()
    shown = job.tables["preview"].batches(spark)
    assert {r["count"] for r in shown.groupBy("_batch").count().collect()} == {2}
    assert shown.select("_batch").distinct().count() == 3


def test_every_late_row_is_counted(spark, scratch):
    """Made-up users, devices and answers, one file per day; then messages that are far too late."""
    from dexlens.feeds import DEVICES
    landing = f"{scratch}/landing"
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)] + [dt.date(2023, 1, 1)]
    for i, day in enumerate(days):
        u = spark.createDataFrame([(f"u{i}", f"x{i}", "2022-01-01 08:00:00", f"{day} 18:00:00", str(day))],
                                  "id string, user_uid string, first_seen string, last_seen string, record_date string")
        d = spark.createDataFrame([(f"d{i}", f"u{i}", "M1", str(day))],
                                  "device_id string, user_id string, model string, record_date string")
        s = spark.createDataFrame([(f"s{i}", f"u{i}", "4", str(day))],
                                  "sentiment_id string, user_id string, score_sentiment string, record_date string")
        (messages.to_messages(u, USERS).union(messages.to_messages(d, DEVICES)).union(messages.to_messages(s, SENTIMENTS))
         .withColumn("kafka_partition", F.lit(0))
         .withColumn("kafka_offset", F.lit(i).cast("long")).withColumn("msg_ts", F.current_timestamp()).coalesce(1).write.mode("append").parquet(landing))
    source = stream_jobs.StreamSource(path=landing, max_files_per_trigger=1, state_partitions=1)
    job = stream_jobs.start_cross_feed_job(spark, source, scratch, only=["daily_satisfaction"], watermark_delay="1 day")
    job.await_all()
    (name, rows, dropped), = stream_jobs.dropped_late_rows(job)
    assert name == "daily_satisfaction" and rows >= 15 and dropped == 3


def test_all_jobs_run_as_one_group_until_one_stops(spark, sf0001, scratch):
    source = runs.offline_source(sf0001, spark)
    group = stream_jobs.start_all_jobs(spark, source, scratch, as_of="2025-04-10")
    assert len(group.queries) == 14
    group.await_any()
    assert not any(q.isActive for q in group.queries.values())
