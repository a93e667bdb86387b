"""Learning from the feeds: crash-rate forecasts and negative-feedback prediction.

Both are distributed Spark jobs.  The forecast fits one least-squares trend
line per application over its whole history, recent days counting more, from
weighted sums that run as partial aggregates, so every application is fitted
in the same pass with no per-group Python.  The feedback model
assembles same-day telemetry per answer with the pre-aggregated joins of the
satisfaction indicators, and trains a logistic regression with Spark ML, whose
optimiser aggregates gradients across the cluster.  Dissatisfied users are
predicted from their own history, by a model of how the month before turned out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.functions import rules
from dexlens.operators.cross_feed import NEGATIVE_SCORE
from dexlens.session import checkpoint_root

FORECAST_DAYS = 7      # horizon of the crash-rate forecast
HALF_LIFE_DAYS = 28    # a day this much older counts half in the trend


def daily_crash_means(apps: DataFrame) -> DataFrame:
    """Per application id and day: the mean crash rate (days with no rate are left out)."""
    return (apps.where(F.col("record_date").isNotNull() & F.col("crash_rate").isNotNull()
                       & ~F.isnan("crash_rate"))
            .groupBy("id", "record_date").agg(F.avg("crash_rate").alias("crash_rate")))


def forecast_app_crash_rate(apps: DataFrame, horizon: int = FORECAST_DAYS,
                            half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per application id, the daily mean crash rate forecast for each of the next ``horizon`` days.

    A weighted least-squares line through all of the id's daily means is extended forward from its last
    reported day. A day ``half_life`` days older has half the weight, and the slope is drawn towards 0 as
    far as it may be chance; with a single day of history the line is flat. Forecasts are clipped to
    [0, 1], the range of a rate.
    """
    daily = daily_crash_means(apps)
    last = daily.groupBy("id").agg(F.max("record_date").alias("last_date"))
    x, y = F.datediff("record_date", "last_date").cast("double"), F.col("crash_rate")
    w = F.pow(F.lit(0.5), -x / half_life)
    sums = (daily.join(last, "id").groupBy("id", "last_date")
            .agg(F.count(F.lit(1)).alias("history_days"), F.sum(w).alias("w"), F.sum(w * x).alias("wx"),
                 F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"), F.sum(w * x * y).alias("wxy"),
                 F.sum(w * y * y).alias("wyy")))
    spread, joint, total = (F.expr(e) for e in ("wxx - wx * wx / w", "wxy - wx * wy / w", "wyy - wy * wy / w"))
    raw = F.when(spread > 1e-9, joint / spread).otherwise(F.lit(0.0))
    noise = F.greatest(total - raw * joint, F.lit(0.0)) / F.greatest(F.col("history_days") - 2, F.lit(1))
    trust = F.when(raw != 0, raw * joint / (raw * joint + noise)).otherwise(F.lit(0.0))
    fit = sums.withColumn("slope", F.coalesce(raw * trust, F.lit(0.0))).withColumn(
        "intercept", F.expr("(wy - slope * wx) / w"))
    steps = fit.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    value = F.col("intercept") + F.col("slope") * F.col("horizon_days")
    return steps.select(
        "id", F.date_add("last_date", F.col("horizon_days")).alias("forecast_date"),
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)).alias("forecast_crash_rate"),
        "history_days", F.col("last_date").alias("last_observed_date"),
        F.col("slope").alias("daily_trend"))


KEYS = ["user_id", "record_date"]

FEATURES = ["device_rows", "max_cpu_usage", "avg_ram_usage", "avg_disk_usage", "unencrypted_rows",
            "app_rows", "avg_crash_rate", "max_crash_rate", "avg_app_load", "risky_app_rows"]


def answer_features(answers: DataFrame, devices: DataFrame, apps: DataFrame) -> DataFrame:
    """Scored answers with same-day telemetry of their user, one row per answer.

    Devices and applications are aggregated per (user, day) before the join, so
    each answer joins one row per side whatever the number of snapshots.
    Answers with no telemetry that day get zero counts and NULL measures.
    """
    def clean_num(c):
        return F.when(~F.isnan(c), F.col(c))

    dev = (devices.groupBy(*KEYS)
           .agg(F.count(F.lit(1)).alias("device_rows"),
                F.max(clean_num("cpu_usage")).alias("max_cpu_usage"),
                F.avg(clean_num("ram_usage")).alias("avg_ram_usage"),
                F.avg(clean_num("disk_usage")).alias("avg_disk_usage"),
                F.count_if(F.col("is_encrypted") == F.lit(False)).alias("unencrypted_rows")))
    app = (apps.groupBy(*KEYS)
           .agg(F.count(F.lit(1)).alias("app_rows"),
                F.avg(clean_num("crash_rate")).alias("avg_crash_rate"),
                F.max(clean_num("crash_rate")).alias("max_crash_rate"),
                F.avg(clean_num("cpu_consumption") + clean_num("ram_consumption")).alias("avg_app_load"),
                F.count_if(rules.points(rules.app_rules()) >= rules.MIN_RISK_SCORE).alias("risky_app_rows")))
    scored = answers.where(F.col("score_sentiment").isNotNull() & F.col("record_date").isNotNull())
    joined = (scored.select("sentiment_id", *KEYS, "score_sentiment")
              .join(dev, KEYS, "left").join(app, KEYS, "left"))
    return joined.select(
        "sentiment_id", "user_id", F.col("record_date").alias("date"),
        (F.col("score_sentiment") <= NEGATIVE_SCORE).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES])


def negative_feedback_model(features: DataFrame, seed: int = 7, test_fraction: float = 0.2):
    """Train a logistic regression on part of the answers; returns (model, train, test).

    The split goes by a hash of the answer id, so replayed copies of an answer are on the same side.

    Missing measures are imputed with the training mean and every feature is
    standardised inside the fitted model, so it applies to new rows as they are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    checkpoint_root(features.sparkSession)
    features = features.checkpoint()  # the joins run once for all passes of the optimiser
    held_out = F.pmod(F.xxhash64("sentiment_id", F.lit(seed)), F.lit(10_000)) < round(10_000 * test_fraction)
    train, test = features.where(~held_out), features.where(held_out)
    imputed = [f"{c}_filled" for c in FEATURES]
    stages = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return stages.fit(train), train, test


def predict_negative_feedback(answers: DataFrame, devices: DataFrame, apps: DataFrame,
                              seed: int = 7) -> DataFrame:
    """Per scored answer: whether it was negative, the model's probability, and its split.

    The model is fitted on the training split only; held-out answers measure it.
    """
    features = answer_features(answers, devices, apps)
    model, train, test = negative_feedback_model(features, seed=seed)
    marked = (train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    scored = model.transform(marked)
    probability = _vector_to_array("probability")[1]
    return scored.select("sentiment_id", "user_id", "date", F.col("label").cast("int").alias("negative"),
                         probability.alias("negative_probability"),
                         F.col("prediction").cast("int").alias("predicted_negative"), "split")


def _vector_to_array(c: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(c))



FOLLOWED_DAYS = 30  # how far ahead dissatisfied users are predicted
HISTORY = ["score_balance", "negative_share", "answer_count", "busy_device_share", "unencrypted_share", "crashing_app_share"]


def _before(rows: DataFrame, day: dt.date) -> DataFrame:
    return rows.where(F.col("record_date") < F.lit(day))


def _following(answers: DataFrame, day: dt.date) -> DataFrame:
    """Per user: scored answers in the days from ``day`` on, and the negative ones; copies count once."""
    later = F.col("record_date").between(F.lit(day), F.lit(day + dt.timedelta(days=FOLLOWED_DAYS - 1)))
    return (answers.where(later & F.col("score_sentiment").isNotNull()).distinct().groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("later_answers"),
                 F.count_if(F.col("score_sentiment") <= NEGATIVE_SCORE).alias("later_negative_answers")))


def user_history(users: DataFrame, devices: DataFrame, apps: DataFrame, answers: DataFrame, day: dt.date) -> DataFrame:
    """What is known before ``day`` of every user with a row before it.

    Means are drawn towards a neutral value by two more rows, so a user with little or no history is
    near it and no value is missing.
    """
    def share(flag: Column) -> Column:
        return F.count_if(flag) / (F.count(F.lit(1)) + 2)

    score = F.col("score_sentiment")
    told = _before(answers, day).where(score.isNotNull()).distinct().groupBy("user_id").agg(
        (F.sum(score - 3) / (F.count(F.lit(1)) + 2)).alias("score_balance"),
        share(score <= NEGATIVE_SCORE).alias("negative_share"),
        F.log1p(F.count(F.lit(1))).alias("answer_count"))
    owned = _before(devices, day).groupBy("user_id").agg(
        share((F.col("cpu_usage") > 85) | (F.col("ram_usage") > 85)).alias("busy_device_share"),
        share(~F.col("is_encrypted")).alias("unencrypted_share"))
    used = _before(apps, day).groupBy("user_id").agg(share(F.col("crash_rate") > 0.3).alias("crashing_app_share"))
    known = _before(users, day).select(F.col("id").alias("user_id")).distinct()
    return (known.join(told, "user_id", "left").join(owned, "user_id", "left").join(used, "user_id", "left")
            .fillna(0.0, HISTORY))


def predict_dissatisfied_users(users: DataFrame, devices: DataFrame, apps: DataFrame, answers: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Per user seen before ``as_of``: the chance of a negative answer in the 30 days from then on.

    The model learns which histories before the last 30 days were followed by a negative answer in them,
    and is applied to the histories up to ``as_of``. What the users answered since is returned beside it.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    start = as_of - dt.timedelta(days=FOLLOWED_DAYS)
    feeds = users, devices, apps, answers
    learned = user_history(*feeds, start).join(_following(_before(answers, as_of), start), "user_id").select(
        *HISTORY, (F.col("later_negative_answers") > 0).cast("double").alias("label"))
    # A neutral user of each kind keeps the model defined when nobody answered.
    neutral = users.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in HISTORY], F.col("id").cast("double").alias("label"))
    checkpoint_root(users.sparkSession)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(learned.unionByName(neutral).checkpoint())
    scored = model.transform(user_history(*feeds, as_of)).select("user_id", _vector_to_array("probability")[1].alias("probability"))
    return scored.join(_following(answers, as_of), "user_id", "left").fillna(0, ["later_answers", "later_negative_answers"])
