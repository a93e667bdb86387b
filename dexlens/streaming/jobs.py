"""Streaming jobs: the same indicators, kept current as messages arrive.

A job reads its topic from the earliest offset, decodes and cleans with the
batch code, and starts one query per result table.  Every query has its own
checkpoint and writes each micro-batch through ``foreachBatch`` into a keyed
table (see ``dexlens.sources.keyed_tables``) under the batch's epoch id, so a
replayed micro-batch overwrites what it wrote before and changes nothing:

* running aggregates run in update mode; the sink upserts changed groups by key.
  They carry no watermark, so late and replayed rows always count, as in
  the batch indicators;
* the top-5 list runs in complete mode; the sink replaces the table each batch;
* risk alerts are stateless appends.

The cross-feed job gives all four feeds event time (the report day as a
midnight timestamp) and a watermark, and joins on the bare event-time column
together with the user id, so join state is dropped once a day is closed.

Offline, the bus is a folder of message files (``file_pattern`` selects
them); with ``kafka_servers`` the same jobs read Kafka.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from dexlens.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from dexlens.functions import rules
from dexlens.functions.periods import previous_month
from dexlens.operators import applications, cleaning, devices, risk, users
from dexlens.operators.cross_feed import NEGATIVE_SCORE
from dexlens.sources.keyed_tables import KeyedTable, path_exists
from dexlens.sources.messages import decode_messages, is_json_object, read_topic_stream

TRIGGER_INTERVAL = "30 seconds"  # micro-batch interval of long-running jobs
#: How long a day stays open after a later day is seen: 99 of 100 messages arrive within six weeks
#: of their day (see the ``message_arrival_lag`` report).
WATERMARK_DELAY = "45 days"


@dataclass
class StreamSource:
    """Where messages come from and how fast they are taken."""
    path: str | None = None
    file_pattern: str | None = None
    kafka_servers: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    available_now: bool = True
    state_partitions: int | None = None  # shuffle/state partitions fixed at a query's first start

    def trigger(self) -> dict:
        return {"availableNow": True} if self.available_now else {"processingTime": TRIGGER_INTERVAL}


def message_stream(spark: SparkSession, source: StreamSource, topics: list[str] | None = None) -> DataFrame:
    return read_topic_stream(spark, path=source.path, topics=topics, kafka_servers=source.kafka_servers,
                             max_files_per_trigger=source.max_files_per_trigger,
                             max_offsets_per_trigger=source.max_offsets_per_trigger,
                             file_pattern=source.file_pattern)


def clean_stream(spark: SparkSession, source: StreamSource, feed: Feed) -> DataFrame:
    """Decoded, cleaned rows of one feed as a stream."""
    return cleaning.clean(decode_messages(message_stream(spark, source, [feed.topic]), feed), feed)


class LateRows(StreamingQueryListener):
    """Sums rows read and rows dropped as late over every progress report of a session's queries."""

    def __init__(self) -> None:
        self.totals: dict[str, tuple[int, int, int]] = {}  # by run: last batch, rows, dropped rows

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        _, rows, dropped = self.totals.get(str(progress.runId), (-1, 0, 0))
        late = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        self.totals[str(progress.runId)] = (progress.batchId, rows + progress.numInputRows, dropped + late)

    def of(self, query: StreamingQuery, patience_seconds: float = 10) -> tuple[int, int]:
        """Rows and dropped rows of a query, once its last report has come in."""
        end = time.monotonic() + patience_seconds
        last = query.lastProgress
        while last and time.monotonic() < end:
            if self.totals.get(str(query.runId), (-1,))[0] >= last["batchId"]:
                break
            time.sleep(0.05)
        return self.totals.get(str(query.runId), (-1, 0, 0))[1:]


@dataclass
class StreamJob:
    """The running queries of one job and the tables they maintain."""
    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    tables: dict[str, KeyedTable] = field(default_factory=dict)
    late_rows: LateRows | None = None

    def await_all(self) -> None:
        """Wait until every query ends (available-now runs), raising the first failure."""
        for q in self.queries.values():
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def await_any(self) -> None:
        """Block a long-running job until any query stops, then stop the others."""
        try:
            SparkSession.active().streams.awaitAnyTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def result(self, spark: SparkSession, name: str) -> DataFrame:
        return self.tables[name].current(spark).drop("_written_at")


def start_query(job: StreamJob, name: str, df: DataFrame, mode: str, table: KeyedTable,
                out_dir: str, source: StreamSource) -> None:
    """Start one query writing every micro-batch into ``table`` under its epoch id."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch, epoch_id)

    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
              .trigger(**source.trigger()))
    job.queries[name] = start_with_partitions(df.sparkSession, writer, source.state_partitions)
    job.tables[name] = table


def start_with_partitions(spark: SparkSession, writer, partitions: int | None) -> StreamingQuery:
    """Start a query with its own shuffle (and state) partition count.

    A streaming query copies the session settings when it starts and keeps the
    partition count in its checkpoint, so the setting is changed only around
    ``start`` and restored afterwards.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _table(out_dir: str, name: str, key: list[str], mode: str = "upsert") -> KeyedTable:
    return KeyedTable(f"{out_dir}/tables/{name}", key, mode)


def start_users_job(spark: SparkSession, source: StreamSource, out_dir: str,
                    only: list[str] | None = None) -> StreamJob:
    """Running activity by department and OS share by day over the user stream."""
    rows = clean_stream(spark, source, USERS)
    plans = {
        "active_users_by_department": (users.active_users_by_department(rows), "update", ["department", "date"]),
        "os_share_by_day": (users.os_share_by_day(rows), "update", ["date"]),
    }
    return _start_all(plans, only, out_dir, source)


def start_devices_job(spark: SparkSession, source: StreamSource, out_dir: str, as_of=None,
                      only: list[str] | None = None) -> StreamJob:
    """Running load averages by model, and device risk alerts for a fixed ``as_of``."""
    rows = clean_stream(spark, source, DEVICES)
    day = as_of or dt.datetime.now(dt.timezone.utc).date().isoformat()
    plans = {
        "device_load_by_model": (devices.device_load_by_model(rows), "update", ["model", "date"]),
        "at_risk_devices": (risk.at_risk_devices(rows, day), "append", None),
    }
    return _start_all(plans, only, out_dir, source)


def start_applications_job(spark: SparkSession, source: StreamSource, out_dir: str, as_of=None,
                           only: list[str] | None = None) -> StreamJob:
    """Crash totals, usage days, crash means, the top-5 heavy list and app risk alerts."""
    rows = clean_stream(spark, source, APPLICATIONS)
    day = as_of or dt.datetime.now(dt.timezone.utc).date().isoformat()
    plans = {
        "app_crash_total": (applications.app_crash_total(rows), "update", ["id", "date"]),
        "app_usage_days": (applications.app_usage_days(rows), "update", ["name", "record_date"]),
        "app_crash_mean": (applications.app_crash_mean(rows), "update", ["name", "record_date"]),
        "heaviest_apps": (applications.heaviest_apps(rows), "complete", "replace"),
        "at_risk_apps": (risk.at_risk_apps(rows, day), "append", None),
    }
    return _start_all(plans, only, out_dir, source)


def decode_error_counts(messages: DataFrame) -> DataFrame:
    """Per topic: messages received and those whose value is not one JSON object."""
    return (messages.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(~F.coalesce(is_json_object(F.col("value")), F.lit(False))).alias("undecodable")))


def start_decode_errors_job(spark: SparkSession, source: StreamSource, out_dir: str) -> StreamJob:
    plans = {"decode_errors": (decode_error_counts(message_stream(spark, source)), "update", ["topic"])}
    return _start_all(plans, None, out_dir, source)


def _start_all(plans: dict, only, out_dir: str, source: StreamSource) -> StreamJob:
    job = StreamJob()
    for name, (df, mode, key) in plans.items():
        if only and name not in only:
            continue
        if key == "replace":
            table = _table(out_dir, name, [], "replace")
        elif key is None:
            table = _table(out_dir, name, [], "append")
        else:
            table = _table(out_dir, name, key)
        start_query(job, name, df, mode, table, out_dir, source)
    return job


# ---------------------------------------------------------------------------
# The cross-feed job.

def with_event_time(rows: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The report day as a midnight timestamp ``event_time``, with a watermark."""
    return (rows.where(F.col("record_date").isNotNull())
            .withColumn("event_time", F.col("record_date").cast("timestamp"))
            .withWatermark("event_time", delay))


def start_cross_feed_job(spark: SparkSession, source: StreamSource, out_dir: str, as_of=None,
                         only: list[str] | None = None, watermark_delay: str = WATERMARK_DELAY) -> StreamJob:
    """Negative-feedback context, daily satisfaction and at-risk users across the four topics.

    * ``negative_feedback_context``: negative answers joined to same-day device
      and application rows as they meet; the known-user check runs in the sink
      against the user rows landed so far (an answer whose user lands later is
      caught by the next batch refresh).
    * ``daily_satisfaction``: satisfaction by department, model, job title and day,
      one grouping-sets aggregate emitted once per day when the watermark closes it.
    * ``at_risk_users``: at-risk user triples for the month before ``as_of``.

    ``watermark_delay`` bounds how late a row may arrive and still join; the
    ``message_arrival_lag`` report measures what a feed needs.
    """
    day = as_of or dt.datetime.now(dt.timezone.utc).date().isoformat()
    u = with_event_time(clean_stream(spark, source, USERS), watermark_delay)
    d = with_event_time(clean_stream(spark, source, DEVICES), watermark_delay)
    a = with_event_time(clean_stream(spark, source, APPLICATIONS), watermark_delay)
    s = with_event_time(clean_stream(spark, source, SENTIMENTS), watermark_delay)
    job = StreamJob(late_rows=LateRows())
    spark.streams.addListener(job.late_rows)
    users_landed = _table(out_dir, "known_users", ["user_id"])

    if not only or "known_users" in only or "negative_feedback_context" in only:
        # A user counts as known whatever its day, so this stream has no event time.
        known_ids = clean_stream(spark, source, USERS).select(F.col("id").alias("user_id")).dropDuplicates(["user_id"])
        start_query(job, "known_users", known_ids, "append", users_landed, out_dir, source)
        if source.available_now:
            # A catch-up run lands the users it can see before matching answers to them.
            job.queries["known_users"].awaitTermination()

    if not only or "negative_feedback_context" in only:
        neg = s.where(F.col("score_sentiment") <= NEGATIVE_SCORE).select("user_id", "event_time")
        dd = d.select("user_id", "event_time", "model", "os", "cpu_usage", "ram_usage")
        aa = a.select("user_id", "event_time", "total_active_days")
        context = (neg.join(dd, ["user_id", "event_time"]).join(aa, ["user_id", "event_time"])
                   .select("user_id", F.to_date("event_time").alias("date"), "model", "os",
                           "total_active_days", "cpu_usage", "ram_usage"))
        table = _table(out_dir, "negative_feedback_context", [], "append")

        def sink(batch: DataFrame, epoch_id: int) -> None:
            session = batch.sparkSession
            if path_exists(session, users_landed.schema_path):
                known = users_landed.batches(session).select("user_id")  # each user once
            else:
                known = session.createDataFrame([], "user_id string")
            table.write(batch.join(known, "user_id", "left_semi"), epoch_id)

        writer = (context.writeStream.outputMode("append").foreachBatch(sink)
                  .option("checkpointLocation", f"{out_dir}/checkpoints/negative_feedback_context")
                  .trigger(**source.trigger()))
        job.queries["negative_feedback_context"] = start_with_partitions(spark, writer, source.state_partitions)
        job.tables["negative_feedback_context"] = table

    if not only or "daily_satisfaction" in only:
        uu = u.select(F.col("id").alias("user_id"), "event_time", "department", "job_title")
        joined = (s.select("user_id", "event_time", "score_sentiment")
                  .join(uu, ["user_id", "event_time"])
                  .join(d.select("user_id", "event_time", "model"), ["user_id", "event_time"]))
        sets = [[F.col("department"), F.col("event_time")], [F.col("model"), F.col("event_time")],
                [F.col("job_title"), F.col("event_time")], [F.col("event_time")]]
        daily = (joined.groupingSets(sets, "department", "model", "job_title", "event_time")
                 .agg(F.avg("score_sentiment").alias("avg_sentiment_score"),
                      F.grouping_id("department", "model", "job_title", "event_time").alias("gid")))
        dimension = (F.when(F.col("gid") == 6, "department").when(F.col("gid") == 10, "device_model")
                     .when(F.col("gid") == 12, "job_title").otherwise("date"))
        group = (F.when(F.col("gid") == 6, F.col("department")).when(F.col("gid") == 10, F.col("model"))
                 .when(F.col("gid") == 12, F.col("job_title")))
        out = daily.select(dimension.alias("dimension"), group.alias("group"),
                           F.to_date("event_time").alias("date"), "avg_sentiment_score")
        start_query(job, "daily_satisfaction", out, "append",
                    _table(out_dir, "daily_satisfaction", ["dimension", "group", "date"]), out_dir, source)

    if not only or "at_risk_users" in only:
        in_month = previous_month("record_date", day)
        triples = (u.where(in_month).select(F.col("id").alias("user_id"), "event_time", "full_name",
                                            "department", "job_title")
                   .join(d.where(in_month).select("user_id", "event_time", "cpu_usage", "ram_usage",
                                                  "is_encrypted"), ["user_id", "event_time"])
                   .join(a.where(in_month).select("user_id", "event_time", "crash_rate"),
                         ["user_id", "event_time"]))
        scored = triples.withColumn("score_risk", rules.points(rules.user_device_rules() + rules.user_app_rules()))
        out = (scored.where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
               .select("user_id", "full_name", "department", "job_title", "score_risk",
                       F.to_date("event_time").alias("date")))
        start_query(job, "at_risk_users", out, "append",
                    _table(out_dir, "at_risk_users", [], "append"), out_dir, source)
    return job


def dropped_late_rows(job: StreamJob) -> list[tuple[str, int, int]]:
    """(query, input rows, rows dropped by the watermark) over the whole run of a cross-feed job."""
    return [(name, *job.late_rows.of(query)) for name, query in job.queries.items()]


def start_all_jobs(spark: SparkSession, source: StreamSource, out_dir: str, as_of=None) -> StreamJob:
    """The user, device, application and cross-feed jobs together, as one group of queries."""
    group = StreamJob()
    spark.streams.resetTerminated()  # queries that ended earlier don't count for await_any
    for starter, kwargs in ((start_users_job, {}), (start_devices_job, {"as_of": as_of}),
                            (start_applications_job, {"as_of": as_of}),
                            (start_cross_feed_job, {"as_of": as_of}), (start_decode_errors_job, {})):
        name = starter.__name__[len('start_'):-len('_job')]
        job = starter(spark, source, f"{out_dir}/{name}", **kwargs)
        group.queries.update(job.queries)
        group.tables.update(job.tables)
    return group


def preview(df: DataFrame, out_dir: str, source: StreamSource, rows: int = 2) -> StreamJob:
    """Keep any ``rows`` rows of every micro-batch, to see what is arriving."""
    job = StreamJob()
    table = _table(out_dir, "preview", [], "append")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch.limit(rows), epoch_id)

    writer = (df.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/checkpoints/preview").trigger(**source.trigger()))
    job.queries["preview"] = writer.start()
    job.tables["preview"] = table
    return job
