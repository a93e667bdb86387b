"""The live side: fifteen result tables that equal their batch indicators, whatever order messages arrive in.

Each topic is decoded and cleaned once and its rows land as files. One query per indicator follows those
files, and keeps up its table without a watermark or a state that grows:

* Sums and means of one feed: each micro-batch stores its own sums per group. A day that got rows is then
  added up again from those sums.
* Indicators that join feeds: a micro-batch names the user-days that got rows. Only those are joined again,
  from all rows landed so far, and replace what was stored for them.

So the newest day counts at once, a silent topic holds up nothing, and a message that is weeks late changes
its day like any other. An answer that arrives before its user is listed as soon as the user lands. Landed
files are read exactly once, and a micro-batch that runs again overwrites what it stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dexlens.feeds import ALL_FEEDS, APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions.periods import REPORT_DAY
from dexlens.operators import applications, cleaning, cross_feed, risk, users
from dexlens.plans import refresh
from dexlens.sources.keyed_tables import BATCH, KeyedTable, make_folder
from dexlens.sources.messages import decode_messages, decode_sql
from dexlens.streaming.jobs import StreamJob, StreamSource, message_stream, start_with_partitions

KEYS = cross_feed.KEYS
WEIGHTS = ("w_score_sum", "w_scored", "joined_rows")
REVISED = "revised_daily_satisfaction"
PUBLISHED_AFTER_DAYS = 2  # a day's figures are due at midnight two days later
Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Landed:
    """The clean rows of all feeds, as landed files below ``path``."""

    path: str

    def folder(self, feed: Feed) -> str:
        return f"{self.path}/{feed.name}"

    def _reader(self, spark: SparkSession, reader, feed: Feed) -> DataFrame:
        return reader.schema(clean_schema(spark, feed)).parquet(self.folder(feed))

    def rows(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """All rows landed so far."""
        return self._reader(spark, spark.read, feed)

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """The rows as a stream, each one once."""
        return self._reader(spark, spark.readStream, feed)


def clean_schema(spark: SparkSession, feed: Feed) -> StructType:
    """Columns of a feed's clean rows, with their arrival time."""
    raw = spark.createDataFrame([], feed.raw_schema())
    return cleaning.clean(raw, feed).schema.add("msg_ts", "timestamp")


def start_landing(spark: SparkSession, source: StreamSource, out_dir: str) -> StreamJob:
    """Clean every topic and land its rows; one query per feed."""
    job = StreamJob()
    landed = Landed(f"{out_dir}/landed")
    for feed in ALL_FEEDS:
        make_folder(spark, landed.folder(feed))
        messages = message_stream(spark, source, [feed.topic])
        rows = cleaning.clean(decode_messages(messages, feed, keep=("msg_ts",)), feed, keep=("msg_ts",))
        job.queries[f"land_{feed.name}"] = (
            rows.writeStream.format("parquet").option("path", landed.folder(feed))
            .option("checkpointLocation", f"{out_dir}/checkpoints/land_{feed.name}").trigger(**source.trigger()).start())
    return job


def _days(rows: DataFrame, day: str) -> list:
    """The distinct days of some rows: at most as many as there are report days."""
    return [r[0] for r in rows.select(day).distinct().collect()]


def _on(day: str, days: list) -> Column:
    """Rows of some days; a literal list, so that files of other days are skipped."""
    known = F.col(day).isin([d for d in days if d is not None])
    return known | F.col(day).isNull() if None in days else known


# ---------------------------------------------------------------------------
# Indicators of one feed, from stored sums.

@dataclass(frozen=True)
class Summed:
    """An indicator whose columns follow from sums over its rows.

    ``sums`` are row values to add up per group, ``columns`` the indicator's columns over those sums.
    """

    feed: Feed
    sums: dict[str, Column]
    columns: dict[str, Column]
    rows: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _known(value: str) -> Column:
    return F.col(value).isNotNull().cast("long")


def _mean(name: str) -> Column:
    return F.try_divide(F.col(name), F.col(f"{name}_n"))


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0))


def summed_indicators() -> dict[str, Summed]:
    loads = ("cpu_usage", "ram_usage", "disk_usage")
    both = F.col("cpu_consumption") + F.col("ram_consumption")
    return {
        "active_users_by_department": Summed(
            USERS, {"n": F.lit(1), "days": F.col("total_active_days"), "days_n": _known("total_active_days")},
            {"total_active_users": F.col("n"), "avg_active_days": _mean("days")}, users.recently_active),
        "os_share_by_day": Summed(
            USERS, {"n": F.lit(1), "windows": _flag("seen_on_windows"), "mac": _flag("seen_on_mac_os")},
            {"windows_count": F.col("windows"), "mac_count": F.col("mac"), "total_users": F.col("n"),
             "windows_usage_rate": F.col("windows") / F.col("n"), "mac_usage_rate": F.col("mac") / F.col("n")}),
        "device_load_by_model": Summed(
            DEVICES, {c: F.col(c) for c in loads} | {f"{c}_n": _known(c) for c in loads},
            {f"avg_{c}": _mean(c) for c in loads}),
        "app_crash_total": Summed(APPLICATIONS, {"rate": F.col("crash_rate")}, {"sum_crash_rate": F.col("rate")}),
        "app_usage_days": Summed(APPLICATIONS, {"days": F.col("total_active_days")}, {"total_days_used": F.col("days")}),
        "app_crash_mean": Summed(APPLICATIONS, {"rate": F.col("crash_rate"), "rate_n": _known("crash_rate")},
                                 {"avg_crash_rate": _mean("rate")}),
        "heaviest_apps": Summed(APPLICATIONS, {"load": both, "load_n": both.isNotNull().cast("long")},
                                {"total_consumption": _mean("load")}),
    }


def _summed_sink(indicator: Summed, key: tuple[str, ...], day: str, out_dir: str, name: str, store: Sink) -> Sink:
    sums = KeyedTable(f"{out_dir}/sums/{name}", [], "append")

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = indicator.rows(batch)
        if day != "record_date":
            rows = rows.withColumnRenamed("record_date", day)
        sums.write(rows.groupBy(*key).agg(*[F.sum(v).alias(c) for c, v in indicator.sums.items()]), epoch)
        stored = sums.batches(spark)
        days = _days(stored.where(F.col(BATCH) == epoch), day)
        total = stored.where(_on(day, days)).groupBy(*key).agg(*[F.sum(c).alias(c) for c in indicator.sums])
        store(total.select(*key, *[v.alias(c) for c, v in indicator.columns.items()]), epoch)

    return sink


def _heaviest_sink(out_dir: str, table: KeyedTable) -> Sink:
    """The heaviest applications of all days, from the heaviest of each day."""
    by_day = KeyedTable(f"{out_dir}/sums/heaviest_by_day", ["record_date", "place"])
    order = [F.desc_nulls_last("total_consumption"), F.asc_nulls_last("record_date"), F.asc_nulls_last("name")]

    def store(means: DataFrame, epoch: int) -> None:
        place = F.row_number().over(Window.partitionBy("record_date").orderBy(*order))
        by_day.write(means.withColumn("place", place).where(F.col("place") <= applications.TOP_K), epoch)
        top = by_day.current(means.sparkSession).orderBy(*order).limit(applications.TOP_K)
        table.write(top.select("name", "record_date", "total_consumption"), epoch)

    return store


# ---------------------------------------------------------------------------
# Indicators that join feeds, one user-day at a time.

def _user_days(rows: DataFrame, feed: Feed) -> DataFrame:
    user = "id" if feed is USERS else "user_id"
    return rows.select(F.col(user).alias("user_id"), "record_date", F.lit(False).alias("new_user"))


def _touched(spark: SparkSession, landed: Landed, feeds: tuple[Feed, ...], new_users: bool = False) -> DataFrame:
    """The user-days that got rows, as a stream; with ``new_users`` also each user once, on first sight."""
    stream = None
    for feed in feeds:
        own = _user_days(landed.stream(spark, feed), feed).where("record_date is not null")
        stream = own if stream is None else stream.unionByName(own)
    if new_users:
        seen = landed.stream(spark, USERS).select(F.col("id").alias("user_id")).dropDuplicates(["user_id"])
        stream = stream.unionByName(seen.select("user_id", F.lit(None).cast("date").alias("record_date"),
                                                F.lit(True).alias("new_user")))
    return stream


def _joined_sink(landed: Landed, out_dir: str, name: str,
                 compute: Callable[[dict[str, DataFrame], DataFrame, int], None]) -> Sink:
    """Hands ``compute`` all landed rows of the user-days that a micro-batch touches, by feed name."""
    touched = KeyedTable(f"{out_dir}/touched/{name}", [], "append")

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        answers = cross_feed.negative_answers(landed.rows(spark, SENTIMENTS))
        waiting = answers.join(batch.where("new_user").select("user_id"), "user_id", "left_semi").select(*KEYS)
        days = batch.where("not new_user").select(*KEYS).unionByName(waiting).where("record_date is not null")
        touched.write(days.distinct(), epoch)
        own = touched.batches(spark).where(F.col(BATCH) == epoch).select(*KEYS)
        on_days = _on("record_date", _days(own, "record_date"))
        rows = {}
        for feed in ALL_FEEDS:
            keys = own.withColumnRenamed("user_id", "id") if feed is USERS else own
            rows[feed.name] = landed.rows(spark, feed).where(on_days).join(keys, keys.columns, "left_semi")
        compute(rows, own, epoch)

    return sink


def _context_compute(landed: Landed, store: Sink):
    def compute(rows: dict[str, DataFrame], own: DataFrame, epoch: int) -> None:
        known = landed.rows(own.sparkSession, USERS).select("id")  # a user counts as known on any day
        store(cross_feed.negative_feedback_context(rows["sentiments"], known, rows["devices"], rows["applications"]), epoch)

    return compute


def _satisfaction_compute(out_dir: str, name: str, label: str | None, store: Sink):
    """Means over days, from one stored row per user-day that lists its weighted scores by label."""
    shares = KeyedTable(f"{out_dir}/sums/{name}", KEYS)
    labels = {"user_labels": (label,) if label in ("department", "job_title") else (),
              "device_labels": (label,) if label == "model" else ()}
    group = [F.col(label).alias("group")] if label else []

    def compute(rows: dict[str, DataFrame], own: DataFrame, epoch: int) -> None:
        base = cross_feed.satisfaction_base(rows["sentiments"], rows["users"], rows["devices"], **labels)
        listed = F.collect_list(F.struct(*[c for c in base.columns if c not in KEYS])).alias("shares")
        shares.write(base.groupBy(*KEYS).agg(listed), epoch)
        stored = shares.current(own.sparkSession).where(_on("record_date", _days(own, "record_date")))
        store(stored.select("record_date", F.inline("shares")).groupBy(*group, F.col("record_date").alias("date")).agg(
            cross_feed.mean_score()), epoch)

    return compute


def start_indicators(spark: SparkSession, source: StreamSource, out_dir: str, as_of=REPORT_DAY) -> StreamJob:
    """One query per indicator over the landed rows, each with its own checkpoint and result table."""
    job = StreamJob()
    landed = Landed(f"{out_dir}/landed")
    day = str(as_of)
    summed = summed_indicators()
    satisfaction = {"satisfaction_by_department": "department", "satisfaction_by_job_title": "job_title",
                    "satisfaction_by_device_model": "model", "satisfaction_by_day": None}
    for spec in refresh.RESULTS:
        table = spec.table(out_dir)

        def store(rows: DataFrame, epoch: int, spec=spec, table=table) -> None:
            table.write(refresh.one_row_per_key(rows, spec) if spec.prefer or spec.repeats_keys else rows, epoch)

        if spec.name == "heaviest_apps":
            table.mode = "replace"
            stream = landed.stream(spark, APPLICATIONS)
            sink = _summed_sink(summed[spec.name], ("name", "record_date"), "record_date", out_dir, spec.name,
                                _heaviest_sink(out_dir, table))
        elif spec.name in summed:
            stream = landed.stream(spark, summed[spec.name].feed)
            sink = _summed_sink(summed[spec.name], spec.key, spec.day, out_dir, spec.name, store)
        elif spec.name == "at_risk_apps":
            stream, sink = risk.at_risk_apps(landed.stream(spark, APPLICATIONS), day), store
        elif spec.name == "at_risk_devices":
            stream, sink = risk.at_risk_devices(landed.stream(spark, DEVICES), day), store
        elif spec.name == "negative_feedback_context":
            stream = _touched(spark, landed, (SENTIMENTS, DEVICES, APPLICATIONS), new_users=True)
            sink = _joined_sink(landed, out_dir, spec.name, _context_compute(landed, store))
        elif spec.name == "at_risk_users":
            def compute(rows, own, epoch, store=store):
                store(risk.at_risk_user_scores(rows["users"], rows["devices"], rows["applications"], day), epoch)

            stream = _touched(spark, landed, (USERS, DEVICES, APPLICATIONS))
            sink = _joined_sink(landed, out_dir, spec.name, compute)
        else:
            stream = _touched(spark, landed, (USERS, DEVICES, SENTIMENTS))
            sink = _joined_sink(landed, out_dir, spec.name,
                                _satisfaction_compute(out_dir, spec.name, satisfaction[spec.name], store))
        writer = (stream.writeStream.foreachBatch(sink).trigger(**source.trigger())
                  .option("checkpointLocation", f"{out_dir}/checkpoints/{spec.name}"))
        job.queries[spec.name] = start_with_partitions(spark, writer, source.state_partitions)
        job.tables[spec.name] = table
    return job


# ---------------------------------------------------------------------------
# Satisfaction as published and as revised since.

def _revised_compute(out_dir: str, table: KeyedTable):
    """Satisfaction of the touched days from all rows, beside what had arrived when each day was published."""
    shares = KeyedTable(f"{out_dir}/sums/{REVISED}", KEYS)
    due = F.date_add("record_date", PUBLISHED_AFTER_DAYS).cast("timestamp")

    def compute(rows: dict[str, DataFrame], own: DataFrame, epoch: int) -> None:
        feeds = [rows[f.name] for f in (SENTIMENTS, USERS, DEVICES)]
        early = cross_feed.satisfaction_base(*[f.where(F.col("msg_ts") < due) for f in feeds])
        base = cross_feed.satisfaction_base(*feeds).unionByName(
            early.withColumnsRenamed({c: f"early_{c}" for c in WEIGHTS}).drop("w_negative"), allowMissingColumns=True)
        listed = F.collect_list(F.struct(*[c for c in base.columns if c not in KEYS])).alias("shares")
        shares.write(base.groupBy(*KEYS).agg(listed), epoch)
        stored = shares.current(own.sparkSession).where(_on("record_date", _days(own, "record_date")))
        mean = F.try_divide(F.sum("early_w_score_sum"), F.sum("early_w_scored"))
        table.write(cross_feed.by_all_groups(
            stored.select("record_date", F.inline("shares")), mean.alias("published_score"),
            F.coalesce(F.sum("early_joined_rows"), F.lit(0)).alias("published_rows"), cross_feed.mean_score(),
            F.sum("joined_rows").alias("joined_rows")), epoch)

    return compute


def start_revised_satisfaction(spark: SparkSession, source: StreamSource, out_dir: str) -> StreamJob:
    """Daily satisfaction over landed rows: the figures published two days after each day, and today's."""
    landed = Landed(f"{out_dir}/landed")
    table = KeyedTable(f"{out_dir}/results/{REVISED}", ["dimension", "group", "date"])
    sink = _joined_sink(landed, out_dir, REVISED, _revised_compute(out_dir, table))
    writer = (_touched(spark, landed, (USERS, DEVICES, SENTIMENTS)).writeStream.foreachBatch(sink)
              .trigger(**source.trigger()).option("checkpointLocation", f"{out_dir}/checkpoints/{REVISED}"))
    return StreamJob({REVISED: start_with_partitions(spark, writer, source.state_partitions)}, {REVISED: table})


def _arrived_sql(feed: Feed) -> str:
    return cleaning.clean_feed_sql(feed, f"({decode_sql(feed, ('msg_ts',))})", ("msg_ts",))


REVISED_SATISFACTION_SQL = f"""
WITH j AS (
  SELECT s.record_date AS date, s.score_sentiment AS score, u.department, u.job_title, d.model,
         greatest(s.msg_ts, u.msg_ts, d.msg_ts) < s.record_date + INTERVAL {PUBLISHED_AFTER_DAYS} DAY AS early
  FROM ({_arrived_sql(SENTIMENTS)}) s
  JOIN ({_arrived_sql(USERS)}) u ON u.id = s.user_id AND u.record_date = s.record_date
  JOIN ({_arrived_sql(DEVICES)}) d ON d.user_id = s.user_id AND d.record_date = s.record_date),
g AS (
  SELECT 'department' AS dimension, department AS "group", date, score, early FROM j
  UNION ALL SELECT 'device_model', model, date, score, early FROM j
  UNION ALL SELECT 'job_title', job_title, date, score, early FROM j
  UNION ALL SELECT 'date', NULL, date, score, early FROM j)
SELECT dimension, "group", date, avg(score) FILTER (WHERE early) AS published_score,
       count(*) FILTER (WHERE early) AS published_rows, avg(score) AS avg_sentiment_score, count(*) AS joined_rows
FROM g GROUP BY ALL
"""


# ---------------------------------------------------------------------------

def start(spark: SparkSession, source: StreamSource, out_dir: str, as_of=REPORT_DAY) -> StreamJob:
    """Start the whole live side: landing and all fifteen indicators.

    A catch-up run lands every message first, so that the indicators see them all.
    """
    landing = start_landing(spark, source, out_dir)
    if source.available_now:
        landing.await_all()
    job = start_indicators(spark, source, out_dir, as_of)
    job.queries.update(landing.queries)
    return job
