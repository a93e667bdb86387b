"""The crash-rate forecast and the feedback model, on made-up series and answers with a known pattern."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS
from dexlens.operators import models
from dexlens.operators.cleaning import CLEAN_FEEDS_CTE
from dexlens.plans import jobs
from tests.conftest import sf_dir
from tests.helpers import duck

DAY = dt.date(2025, 1, 1)


def _apps(spark, series):
    rows = [(k, DAY + dt.timedelta(days=i), float(v)) for k, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id string, record_date date, crash_rate double")


def test_forecast_follows_trends_better_than_the_mean(spark):
    rnd = random.Random(1)
    full = {"rising": [0.1 + 0.005 * i + rnd.gauss(0, 0.01) for i in range(97)],
            "falling": [0.7 - 0.006 * i + rnd.gauss(0, 0.01) for i in range(97)],
            "level": [0.3 + rnd.gauss(0, 0.05) for i in range(97)]}
    got = {(r.id, r.horizon_days): r for r in models.forecast_app_crash_rate(
        _apps(spark, {k: v[:90] for k, v in full.items()})).collect()}
    assert len(got) == 21 and {r.history_days for r in got.values()} == {90}
    for name, factor in (("rising", 0.2), ("falling", 0.2), ("level", 1.3)):
        error = sum(abs(got[name, h].forecast_crash_rate - full[name][89 + h]) for h in range(1, 8))
        assert error < factor * sum(abs(np.mean(full[name][:90]) - full[name][89 + h]) for h in range(1, 8)), name


def test_forecast_of_short_and_exact_histories(spark):
    got = {(r.id, r.horizon_days): r.forecast_crash_rate for r in models.forecast_app_crash_rate(
        _apps(spark, {"one day": [0.4], "line": [0.1, 0.2, 0.3, 0.4], "same": [0.2] * 5})).collect()}
    assert got["one day", 7] == pytest.approx(0.4)
    assert got["line", 1] == pytest.approx(0.5) and got["line", 7] == 1.0
    assert got["same", 3] == pytest.approx(0.2)


def _pattern(spark, n=1500):
    """Made-up answers that are negative where the user's device is busy and its applications crash."""
    rnd = random.Random(2)
    answers, devices, apps = [], [], []
    for i in range(n):
        cpu, crash = rnd.uniform(5, 100), rnd.uniform(0, 0.6)
        negative = cpu + 100 * crash > 95
        answers += [(f"s{i}", f"u{i}", DAY, 1 if negative else 4)] * (1 + i % 2)
        devices.append((f"u{i}", DAY, cpu, 50.0, 50.0, True))
        apps.append((f"u{i}", DAY, crash, 10.0, 10.0))
    return (spark.createDataFrame(answers, "sentiment_id string, user_id string, record_date date, score_sentiment int"),
            spark.createDataFrame(devices, "user_id string, record_date date, cpu_usage double, ram_usage double, "
                                           "disk_usage double, is_encrypted boolean"),
            spark.createDataFrame(apps, "user_id string, record_date date, crash_rate double, cpu_consumption double, "
                                        "ram_consumption double"))


def test_feedback_model_finds_a_planted_pattern(spark):
    out = models.predict_negative_feedback(*_pattern(spark)).toPandas()
    assert out.groupby("sentiment_id").split.nunique().max() == 1  # copies of an answer stay on one side
    held_out = out[out.split == "test"]
    for label in (0, 1):
        own = held_out[held_out.negative == label]
        assert len(own) > 50 and (own.predicted_negative == label).mean() > 0.85


def test_feedback_model_scores_every_answer(spark, sf001):
    out = jobs.predict_negative_feedback(spark, sf001).cache()
    answers = jobs.clean_sentiments(spark, sf001).where(
        F.col("score_sentiment").isNotNull() & F.col("record_date").isNotNull())
    assert out.count() == answers.count()
    assert out.select("sentiment_id").distinct().count() == answers.select("sentiment_id").distinct().count()
    assert out.where((F.col("negative_probability") < 0) | (F.col("negative_probability") > 1)).count() == 0


def ranked_right(rows):
    """Of all pairs of a user with and one without a later negative answer, the share ranked in that order."""
    answered = [(r.probability, r.later_negative_answers > 0) for r in rows if r.later_answers]
    yes, no = ([p for p, negative in answered if negative is kind] for kind in (True, False))
    return np.mean([(p > q) + (p == q) / 2 for p in yes for q in no])


def test_dissatisfied_users_are_predicted_from_their_history(spark):
    base = sf_dir("sf0.1")
    rows = jobs.predict_dissatisfied_users(spark, base).collect()
    expected = CLEAN_FEEDS_CTE + """
        SELECT u.id, count(s.user_id), count(s.user_id) FILTER (WHERE s.score_sentiment <= 2)
        FROM (SELECT DISTINCT id FROM users WHERE record_date < '2025-03-01') u
        LEFT JOIN (SELECT DISTINCT * FROM answers WHERE score_sentiment IS NOT NULL
                   AND record_date BETWEEN '2025-03-01' AND '2025-03-30') s ON s.user_id = u.id
        GROUP BY u.id"""
    assert sorted((r.user_id, r.later_answers, r.later_negative_answers) for r in rows) == sorted(
        duck(base).execute(expected).fetchall())
    assert all(0 <= r.probability <= 1 for r in rows)
    assert ranked_right(rows) > 0.68


def test_dissatisfied_users_without_any_answer(spark):
    feeds = [jobs.clean_feed(spark, sf_dir("odd"), feed) for feed in (USERS, DEVICES, APPLICATIONS, SENTIMENTS)]
    rows = models.predict_dissatisfied_users(*feeds[:3], feeds[3].limit(0), dt.date(2025, 2, 1)).collect()
    assert rows and all(abs(r.probability - 0.5) < 0.01 and r.later_answers == 0 for r in rows)
    assert models.predict_dissatisfied_users(*feeds, dt.date(2020, 1, 1)).count() == 0
