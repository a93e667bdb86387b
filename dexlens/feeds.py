"""Declarative specs of the four telemetry feeds.

A feed is delivered as strings only.  Its spec names the wire columns in order,
the type each column is cast to when cleaned, the two keys a row must carry,
an optional "seen interval" rule, the export table that holds its monthly
files and the bus topic that carries its messages.  Readers, decoders,
cleaners and validation reports are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    topic: str
    columns: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    interval: tuple[str, str] | None = None
    entity_key: str = ""

    @property
    def export_columns(self) -> tuple[str, ...]:
        """Columns of the monthly export: the wire columns plus its year and month."""
        return self.columns + ("year", "month")

    @property
    def cast_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.types)

    def raw_schema(self, with_export: bool = False) -> StructType:
        cols = self.export_columns if with_export else self.columns
        return StructType([StructField(c, StringType(), True) for c in cols])


USERS = Feed(
    name="users",
    table="user_snapshots",
    topic="hr.users",
    columns=("id", "user_name", "full_name", "department", "job_title", "first_seen",
             "last_seen", "total_active_days", "number_of_days_since_last_seen",
             "seen_on_windows", "seen_on_mac_os", "user_uid", "record_date"),
    types={"first_seen": "timestamp", "last_seen": "timestamp",
           "total_active_days": "int", "number_of_days_since_last_seen": "int",
           "seen_on_windows": "boolean", "seen_on_mac_os": "boolean",
           "record_date": "date"},
    keys=("id", "user_uid"),
    interval=("first_seen", "last_seen"),
    entity_key="id",
)

DEVICES = Feed(
    name="devices",
    table="device_snapshots",
    topic="endpoint.devices",
    columns=("device_id", "hostname", "os", "model", "cpu_usage", "ram_usage", "disk_usage",
             "last_boot", "is_encrypted", "user_id", "record_date"),
    types={"cpu_usage": "double", "ram_usage": "double", "disk_usage": "double",
           "last_boot": "timestamp", "is_encrypted": "boolean", "record_date": "date"},
    keys=("device_id", "user_id"),
    entity_key="device_id",
)

APPLICATIONS = Feed(
    name="applications",
    table="app_snapshots",
    topic="endpoint.applications",
    columns=("id", "name", "compagny", "description", "platform", "storage_policy",
             "first_seen", "last_seen", "total_active_days", "database_usage", "crash_rate",
             "cpu_consumption", "ram_consumption", "user_id", "record_date"),
    types={"first_seen": "timestamp", "last_seen": "timestamp", "total_active_days": "int",
           "database_usage": "double", "crash_rate": "double", "cpu_consumption": "double",
           "ram_consumption": "double", "record_date": "date"},
    keys=("id", "user_id"),
    interval=("first_seen", "last_seen"),
    entity_key="id",
)

SENTIMENTS = Feed(
    name="sentiments",
    table="survey_answers",
    topic="survey.sentiments",
    columns=("sentiment_id", "user_id", "campaign_name", "question", "response",
             "score_sentiment", "date_response", "comment", "record_date"),
    types={"score_sentiment": "int", "record_date": "date"},
    keys=("sentiment_id", "user_id"),
    entity_key="sentiment_id",
)

ALL_FEEDS = (USERS, DEVICES, APPLICATIONS, SENTIMENTS)
FEEDS_BY_NAME = {f.name: f for f in ALL_FEEDS}
FEEDS_BY_TOPIC = {f.topic: f for f in ALL_FEEDS}

MESSAGE_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, msg_ts timestamp, value string"
