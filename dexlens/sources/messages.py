"""Feed messages on the bus: reading topics, decoding JSON, publishing rows.

Each feed has its own topic; a message value is one flat JSON object with the
feed's fields.  Decoding binds fields by exact name into the feed's schema of
text columns: strings give their text, numbers their text as written, booleans
their JSON text, null or missing fields NULL, unknown fields are ignored.  A value that is not
one complete JSON object gives a row of NULLs, which the cleaners then drop.

The same decoder serves batch DataFrames and streaming DataFrames.  Kafka is
the production source (``read_topic_stream(..., kafka_servers=...)``); a
folder or file of message records with the columns of ``MESSAGE_SCHEMA`` is
the offline stand-in, read with the same code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.feeds import ALL_FEEDS, MESSAGE_SCHEMA, Feed


#: A JSON number and all that stands between it and the number before, whole strings included.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])')
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(value: Column, columns: tuple[str, ...] | list[str] = ()) -> Column:
    """The fields of one complete JSON object as text, or NULL.

    Numbers are quoted first, so that they keep their digits. An end mark after the value shows that the
    parser read all of it, and nothing but one object.
    """
    fields = ", ".join([*(f"`{c}` string" for c in columns), "_end string"])
    text = F.concat(F.lit("["), F.regexp_replace(value, _NUMBER, '$1"$2"'), F.lit(',{"_end":"1"}]'))
    items = F.from_json(text, f"array<struct<{fields}>>", _STRICT)
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))["_end"] == "1"), F.get(items, F.lit(0)))


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    return _parsed(value).isNotNull()


def decode_values(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the ``value`` column of messages into the feed's text columns; ``keep`` names columns to carry along."""
    data = _parsed(F.col("value").cast("string"), feed.columns)
    return messages.select(data.alias("data"), *keep).select(*[F.col(f"data.{c}").alias(c) for c in feed.columns], *keep)


def decode_messages(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages of the feed's topic, decoded.  One output row per message, bad ones included."""
    return decode_values(messages.where(F.col("topic") == feed.topic), feed, keep)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Message records stored as parquet (topic, partition, offset, arrival time, value)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, topics: list[str] | None = None,
                      kafka_servers: str | None = None, max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """A stream of messages from the earliest offset.

    With ``kafka_servers`` the topics are subscribed on Kafka (lost offsets are
    tolerated, as the bus may expire old segments).  Otherwise ``path`` is a
    folder of parquet message records (``file_pattern`` selects files by name),
    read as a file stream; new files are picked up as they land.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", ",".join(topics or [f.topic for f in ALL_FEEDS]))
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(
            "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("msg_ts"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    if topics:
        stream = stream.where(F.col("topic").isin(*topics))
    return stream


def to_messages(export: DataFrame, feed: Feed) -> DataFrame:
    """Rows of a feed export as (topic, value) messages; every column a JSON string or null."""
    cols = [F.col(c).cast("string").alias(c) for c in export.columns]
    return export.select(F.lit(feed.topic).alias("topic"),
                         F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(messages: DataFrame, kafka_servers: str | None = None, path: str | None = None,
                     topics: list[str] | None = None) -> None:
    """Send (topic, value) messages to Kafka, or land them as gzipped text files per topic under ``path``.

    Where all ``topics`` are known, each is written by itself, so that no message has to be sorted by topic.
    """
    if kafka_servers:
        (messages.selectExpr("topic", "CAST(value AS BINARY) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save())
    elif topics:
        for topic in topics:
            messages.where(F.col("topic") == topic).select("value").write.mode("overwrite").text(
                f"{path}/topic={topic}", compression="gzip")
    else:
        messages.write.mode("overwrite").partitionBy("topic").text(path, compression="gzip")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages landed by ``publish_messages`` as text files, with their topic."""
    return (spark.read.schema("value string, topic string").option("basePath", path).text(path)
            .select("topic", "value"))


def decode_sql(feed: Feed, keep: tuple[str, ...] = ()) -> str:
    cols = ",\n       ".join(f"json_extract_string(v, '$.\"{c}\"') AS {c}" for c in feed.columns)
    kept = "".join(f", {c}" for c in keep)
    valid = ("CASE WHEN json_valid(value) THEN "
             "CASE WHEN json_type(value) = 'OBJECT' THEN value END END")
    return (f"SELECT {cols}{kept}\nFROM (SELECT {valid} AS v{kept} "
            f"FROM feed_messages WHERE topic = '{feed.topic}')")


DECODE_SQL = {f.name: decode_sql(f) for f in ALL_FEEDS}
DECODE_USER_MESSAGES_SQL = DECODE_SQL["users"]
DECODE_DEVICE_MESSAGES_SQL = DECODE_SQL["devices"]
DECODE_APP_MESSAGES_SQL = DECODE_SQL["applications"]
DECODE_SURVEY_MESSAGES_SQL = DECODE_SQL["sentiments"]
