"""Hand-written rows for each threshold, NULL rule, tie and month edge.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions import casts
from dexlens.operators import applications, cleaning, cross_feed, risk

AS_OF = "2024-02-15"


def raw(spark, feed: Feed, rows: list[dict]):
    cols = feed.export_columns
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, feed.raw_schema(with_export=True))


def user(**kw):
    base = {"id": "u1", "user_uid": "x1", "department": "Sales", "job_title": "Analyst", "full_name": "A B",
            "first_seen": "2023-01-01 08:00:00", "last_seen": "2024-01-10 18:00:00",
            "total_active_days": "10", "number_of_days_since_last_seen": "1",
            "seen_on_windows": "True", "seen_on_mac_os": "False", "record_date": "2024-01-10"}
    base.update(kw)
    return base


def device(**kw):
    base = {"device_id": "d1", "user_id": "u1", "hostname": "h1", "os": "Windows", "model": "M1",
            "cpu_usage": "10", "ram_usage": "10", "disk_usage": "10", "last_boot": "2024-01-09 07:00:00",
            "is_encrypted": "True", "record_date": "2024-01-10"}
    base.update(kw)
    return base


def app(**kw):
    base = {"id": "A1", "user_id": "u1", "name": "Mail", "compagny": "C", "description": "d", "platform": "Windows",
            "first_seen": "2023-01-01 08:00:00", "last_seen": "2024-01-10 18:00:00", "total_active_days": "5",
            "crash_rate": "0.1", "cpu_consumption": "10", "ram_consumption": "10", "record_date": "2024-01-10"}
    base.update(kw)
    return base


def answer(**kw):
    base = {"sentiment_id": "s1", "user_id": "u1", "score_sentiment": "2", "record_date": "2024-01-10"}
    base.update(kw)
    return base


@pytest.mark.parametrize("text,expected", [
    ("", None), ("3000000000", None), ("3.7", 3), ("4.0", 4), ("-3.7", -3), ("1e2", None), (" 12 ", 12),
    ("n/a", None), ("12,5", None), ("+5", 5), (None, None)])
def test_lenient_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(casts.lenient_int("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("", None), ("1,5", None), ("12.5", 12.5), (" 1e2 ", 100.0), ("-0.5", -0.5), ("n/a", None),
    ("1.5d", None), ("Infinity", None), (".5", 0.5)])
def test_lenient_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(casts.lenient_double("x")).first()[0]
    assert got == expected


def test_lenient_double_nan(spark):
    got = spark.createDataFrame([("NaN",)], "x string").select(casts.lenient_double("x")).first()[0]
    assert got != got


@pytest.mark.parametrize("text,expected", [
    ("True", True), ("t", True), ("y", True), ("yes", True), ("1", True), (" true ", True), ("YES", True),
    ("False", False), ("f", False), ("no", False), (" 0 ", False), ("vrai", None), ("unknown", None), ("", None)])
def test_lenient_boolean(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(casts.lenient_boolean("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,ok", [
    ("2024-01-05 10:00:00", True), ("2024-01-05T10:00:00", False), ("2024-02-30 10:00:00", False),
    ("2024-01-05 10:00:00.5", False), ("2024-1-5 10:00:00", False), ("n/a", False), ("", False)])
def test_strict_timestamp(spark, text, ok):
    got = spark.createDataFrame([(text,)], "x string").select(casts.strict_timestamp("x")).first()[0]
    assert (got == dt.datetime(2024, 1, 5, 10, 0, 0)) if ok else got is None


@pytest.mark.parametrize("text,expected", [
    ("2025-02-28", dt.date(2025, 2, 28)), ("2025-02-30", None), ("2025/02/01", None), ("", None)])
def test_strict_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(casts.strict_date("x")).first()[0]
    assert got == expected


def test_cleaner_keys_and_interval(spark):
    rows = [user(id=None), user(user_uid=None), user(id=""),
            user(first_seen="2024-01-10 18:00:00"),                 # equal to last_seen: dropped
            user(first_seen="2024-02-01 08:00:00"),                 # after last_seen: dropped
            user(first_seen="n/a"),                                 # unparsable: dropped
            user(record_date="2024-02-30")]                         # bad day: kept with NULL day
    out = cleaning.clean(raw(spark, USERS, rows), USERS).collect()
    assert sorted((r.id, r.record_date) for r in out) == [("", dt.date(2024, 1, 10)), ("u1", None)]


def test_validation_report_counts(spark):
    rows = [user(id=None), user(first_seen="2024-01-10 18:00:00"), user(total_active_days="n/a"),
            user(seen_on_windows="vrai"), user()]
    rep = {r.check: r.failed_rows for r in cleaning.validation_report(raw(spark, USERS, rows), USERS).collect()}
    assert rep["missing_key"] == 1 and rep["bad_seen_interval"] == 1
    assert rep["bad_total_active_days"] == 1 and rep["bad_seen_on_windows"] == 1
    assert rep["bad_record_date"] == 0


def test_heaviest_mean_skips_incomplete_rows(spark):
    rows = [app(cpu_consumption="10", ram_consumption="20"), app(cpu_consumption="90", ram_consumption=None)]
    out = applications.heaviest_apps(cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS)).collect()
    assert out[0].total_consumption == 30.0


def test_heaviest_ties_prefer_earlier_day_then_name(spark):
    rows = [app(name=n, record_date=d, cpu_consumption=str(c), ram_consumption="0")
            for n, d, c in [("a", "2024-01-01", 90), ("b", "2024-01-01", 80), ("c", "2024-01-01", 70),
                            ("d", "2024-01-01", 60), ("z", "2024-01-02", 50), ("y", "2024-01-01", 50),
                            ("x", "2024-01-01", 50)]]
    out = applications.heaviest_apps(cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS)).collect()
    assert [r.name for r in out] == ["a", "b", "c", "d", "x"]


def test_heaviest_nan_first_null_last(spark):
    rows = [app(name="n", cpu_consumption="NaN"), app(name="v", cpu_consumption="99"),
            app(name="w", cpu_consumption=None)]
    out = applications.heaviest_apps(cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS)).collect()
    assert [r.name for r in out] == ["n", "v", "w"]


def _feeds(spark, u, d, a, s):
    return (cleaning.clean(raw(spark, USERS, u), USERS), cleaning.clean(raw(spark, DEVICES, d), DEVICES),
            cleaning.clean(raw(spark, APPLICATIONS, a), APPLICATIONS),
            cleaning.clean(raw(spark, SENTIMENTS, s), SENTIMENTS))


def test_negative_context_semi_and_inner(spark):
    u = [user(record_date="2024-01-10"), user(record_date="2024-01-11"), user(record_date="2024-01-12")]
    d = [device(device_id="d1"), device(device_id="d2")]
    a = [app(id="A1"), app(id="A2")]
    s = [answer(score_sentiment="2"), answer(sentiment_id="s2", score_sentiment="3"),
         answer(sentiment_id="s3", user_id="ghost", score_sentiment="1"),
         answer(sentiment_id="s4", record_date="2024-01-11", score_sentiment="1")]
    cu, cd, ca, cs = _feeds(spark, u, d, a, s)
    assert cross_feed.negative_feedback_context(cs, cu, cd, ca).count() == 4
    assert cross_feed.negative_feedback_context_inner(cs, cu, cd, ca).count() == 12


def test_satisfaction_weights_by_device_rows(spark):
    u = [user(id="u1"), user(id="u2", user_uid="x2"), user(id="u3", user_uid="x3")]
    d = [device(device_id="d1", user_id="u1"), device(device_id="d2", user_id="u1"),
         device(device_id="d3", user_id="u2")]
    s = [answer(user_id="u1", score_sentiment="1"), answer(sentiment_id="s2", user_id="u2", score_sentiment="4"),
         answer(sentiment_id="s3", user_id="u3", score_sentiment="5")]
    cu, cd, _, cs = _feeds(spark, u, d, [app()], s)
    assert cross_feed.satisfaction_by_day(cs, cu, cd).first().avg_sentiment_score == 2.0


@pytest.mark.parametrize("day,inside", [("2023-12-31", False), ("2024-01-01", True), ("2024-01-31", True),
                                        ("2024-02-01", False)])
def test_previous_month_edges(spark, day, inside):
    rows = [device(record_date=day, cpu_usage="90", ram_usage="90")]
    out = risk.at_risk_devices(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).count()
    assert out == (1 if inside else 0)


def test_at_risk_users_rules(spark):
    u = [user(record_date="2024-01-10")]
    d = [device(device_id="d1", cpu_usage="90"), device(device_id="d2", user_id="u2", ram_usage="90")]
    a = [app(crash_rate="0.4")]
    cu, cd, ca, _ = _feeds(spark, u, d, a, [answer()])
    out = risk.at_risk_users(cu, cd, ca, AS_OF).collect()
    assert [(r.user_id, r.score_risk) for r in out] == [("u1", 2)]
    # CPU and RAM high on devices of different users: no single triple scores 2.
    u2 = [user(id="u2", user_uid="x2")]
    cu2, cd2, ca2, _ = _feeds(spark, u2, [device(device_id="d3", user_id="u2", cpu_usage="90"),
                                          device(device_id="d4", user_id="u9", ram_usage="90")],
                              [app(user_id="u2")], [answer()])
    assert risk.at_risk_users(cu2, cd2, ca2, AS_OF).count() == 0


def test_at_risk_users_keeps_every_triple(spark):
    u = [user(), user()]
    d = [device(device_id="d1", cpu_usage="90", ram_usage="90"), device(device_id="d2", cpu_usage="90")]
    a = [app(id="A1", crash_rate="0.4"), app(id="A2")]
    cu, cd, ca, _ = _feeds(spark, u, d, a, [answer()])
    scores = sorted(r.score_risk for r in risk.at_risk_users(cu, cd, ca, AS_OF).collect())
    # per user row: d1 x A1 = 3, d1 x A2 = 2, d2 x A1 = 2, d2 x A2 = 1 (dropped)
    assert scores == [2, 2, 2, 2, 3, 3]


def test_at_risk_apps_thresholds(spark):
    rows = [app(cpu_consumption="80", ram_consumption="80", crash_rate="0.3"),
            app(id="A2", cpu_consumption="81", ram_consumption="80", crash_rate="0.31")]
    out = risk.at_risk_apps(cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS), AS_OF).collect()
    assert [(r.app_id, r.score_risk) for r in out] == [("A2", 2)]


@pytest.mark.parametrize("boot,listed", [("2023-11-17 07:00:00", False), ("2023-11-16 07:00:00", True),
                                         (None, False)])
def test_at_risk_devices_boot_age(spark, boot, listed):
    rows = [device(cpu_usage="86", last_boot=boot)]
    out = risk.at_risk_devices(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).count()
    assert out == (1 if listed else 0)


def test_at_risk_devices_null_encryption_counts_nothing(spark):
    rows = [device(cpu_usage="86", is_encrypted=None)]
    assert risk.at_risk_devices(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).count() == 0


def test_nan_is_above_thresholds(spark):
    rows = [device(cpu_usage="NaN", ram_usage="NaN")]
    out = risk.at_risk_devices(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).first()
    assert out.score_risk == 2


def test_risk_score_distribution_has_five_rows(spark):
    rows = [device(cpu_usage="90"), device(device_id="d2", cpu_usage="90", ram_usage="90")]
    out = risk.risk_score_distribution(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).collect()
    assert sorted((r.score_risk, r.device_rows, r.devices) for r in out) == [
        (0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 0, 0), (4, 0, 0)]


def test_device_risk_streaks(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-04", "2024-01-05", "2024-01-07"]
    rows = [device(record_date=d, cpu_usage="90", ram_usage="90") for d in days]
    rows.append(device(record_date="2024-01-03", cpu_usage="10"))
    out = risk.device_risk_streaks(cleaning.clean(raw(spark, DEVICES, rows), DEVICES), AS_OF).first()
    assert (out.longest_streak_days, out.streak_start, out.streak_end, out.at_risk_days) == (
        2, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 5)


def test_repeated_daily_keys_counts_distinct_rows(spark):
    from dexlens.operators import quality
    rows = [user(), user(), user(full_name="Other"), user(id="u2", user_uid="x2")]
    out = quality.repeated_keys(cleaning.clean(raw(spark, USERS, rows), USERS), USERS).collect()
    assert [(r.key_value, r.row_count, r.distinct_rows) for r in out] == [("u1", 3, 2)]


def test_latest_month_uses_export_month(spark):
    from dexlens.operators import quality
    rows = [dict(device(), year="2025", month="2"), dict(device(), year=" 2025 ", month="3"),
            dict(device(), year="2025", month="x"), dict(device(), year="2024", month="12")]
    out = quality.latest_month_rows(raw(spark, DEVICES, rows)).collect()
    assert [(r.year, r.month) for r in out] == [(" 2025 ", "3")]


def test_device_owner_changes(spark):
    from dexlens.operators import devices
    rows = [device(user_id="u2", record_date="2024-01-01"), device(user_id="u1", record_date="2024-01-01"),
            device(user_id="u3", record_date="2024-01-05"), device(device_id="d9", user_id="u1")]
    out = devices.device_owner_changes(cleaning.clean(raw(spark, DEVICES, rows), DEVICES)).collect()
    assert [(r.device_id, r.owners, r.first_owner, r.last_owner) for r in out] == [("d1", 3, "u1", "u3")]


def test_monthly_crash_change_needs_adjacent_month(spark):
    rows = [app(record_date="2024-01-10", crash_rate="0.2"), app(record_date="2024-02-10", crash_rate="0.5"),
            app(record_date="2024-04-10", crash_rate="0.1")]
    out = {r.month: r for r in applications.monthly_app_crash_change(
        cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS)).collect()}
    assert out[dt.date(2024, 2, 1)].change == pytest.approx(0.3)
    assert out[dt.date(2024, 4, 1)].prev_avg_crash_rate is None


def test_user_day_profile_zero_counts(spark):
    cu, cd, ca, cs = _feeds(spark, [user()], [device(cpu_usage="NaN"), device(device_id="d2")], [],
                            [answer(score_sentiment=None)])
    r = cross_feed.user_day_profile(cs, cu, cd, ca).first()
    assert (r.device_rows, r.app_rows, r.answers, r.avg_score) == (2, 0, 1, None)
    assert r.max_cpu_usage != r.max_cpu_usage


def test_keys_compare_exactly(spark):
    rows = [app(id="APP-01000"), app(id="app-01000"), app(id=" APP-01000")]
    out = applications.app_crash_total(cleaning.clean(raw(spark, APPLICATIONS, rows), APPLICATIONS))
    assert out.count() == 3
    assert out.where(F.col("id") == "APP-01000").count() == 1


def test_large_totals_are_stored_unchanged(spark):
    from dexlens.plans import refresh
    from dexlens.session import new_run_dir
    table = {s.name: s for s in refresh.RESULTS}["app_usage_days"].table(new_run_dir(spark, "tests"))
    table.write(spark.createDataFrame([("Mail", dt.date(2024, 1, 5), 5_000_000_000)],
                                      "name string, record_date date, total_days_used long"), 1)
    assert table.current(spark).first().total_days_used == 5_000_000_000


def test_rows_are_repeated_by_large_counts(spark):
    from dexlens.functions.repeats import repeated_rows
    df = spark.createDataFrame([("a", 25_001), ("b", 0), ("c", 1), ("d", 10_000)], "k string, n long")
    assert dict(repeated_rows(df, "n").groupBy("k").count().collect()) == {"a": 25_001, "c": 1, "d": 10_000}


def test_pairs_of_a_hot_key_come_from_many_tasks(spark):
    """Nearly all rows share one key, and a third of them are equal."""
    from dexlens.functions.repeats import spread_pairs
    rows = [("hot", i % 400, 3) for i in range(400)] + [("hot", -1, 25_000), ("cold", 1, 2), ("alone", 1, 1)]
    many = spark.createDataFrame(rows, "k string, v int, many_n long")
    few = spark.createDataFrame([("hot", "a", 1), ("hot", "b", 2), ("cold", "a", 3), ("other", "a", 9)],
                                "k string, w string, few_n long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = spread_pairs(many, few, ["k"], part_rows=500)
        tasks = pairs.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        found = {tuple(r)[:3]: r[3] for r in pairs.groupBy("k", "v", "w").count().collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = many.join(few, "k").selectExpr("k", "v", "w", "many_n * few_n").collect()
    assert found == {tuple(r)[:3]: r[3] for r in expected}
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
