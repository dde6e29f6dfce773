"""The business-event topic, as landed: one JSON message per changed user.

A message is identified by (topic, partition, offset); redelivered copies repeat
all three. A message is *accepted* when its value is a JSON object with a
non-null ``user_id``; tombstones (null value), broken JSON and key-less events
go to a rejects output instead of producing rows with a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J

SECTIONS = ("profile", "preferences", "privacy", "compliance")
MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]


def dedupe_messages(events: DataFrame) -> DataFrame:
    """One row per message: copies share topic, partition and offset."""
    return events.dropDuplicates(MESSAGE_ID)


def event_stream_read(events: DataFrame, start: str | None = None) -> DataFrame:
    """Key and value as text with their positions, from ``start`` on (message time)."""
    if start is not None:
        events = events.filter(F.col("kafka_ts") >= F.lit(start).cast("timestamp_ntz"))
    return events.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
                         "topic", F.col("kafka_partition").alias("partition"),
                         F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"))


def user_id_text(message: Column) -> Column:
    """The event's user_id as text: a number as written, a text as is, JSON null as NULL."""
    return F.get_json_object(message, "$.user_id")


def section_text(message: Column, name: str) -> Column:
    """A section as JSON text: an object as its original text, a text as is,
    missing or JSON null as NULL."""
    return F.get_json_object(message, f"$.{name}")


def reject_reason() -> Column:
    v = J.parse("msg_value")
    u = J.field(v, "user_id")
    return (F.when(F.col("msg_value").isNull(), F.lit("tombstone"))
            .when(~J.is_object_text("msg_value"), F.lit("bad_json"))
            .when(u.isNull() | J.is_vnull(u), F.lit("no_user_id")))


def flatten(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """user_id (text) and the four sections as JSON text; all NULL for non-object values."""
    m = F.when(J.is_object_text("msg_value"), F.col("msg_value"))
    return events.select(*(keep or []), user_id_text(m).alias("user_id"),
                         *[section_text(m, s).alias(s) for s in SECTIONS])


def event_flatten(events: DataFrame) -> DataFrame:
    return flatten(dedupe_messages(events))


def event_quarantine(events: DataFrame) -> DataFrame:
    """Messages the table job cannot store, with the first reason that applies.

    Copies are alike, so they are removed last, when only the few rejects are left.
    """
    rejects = events.select(*MESSAGE_ID, reject_reason().alias("reason")).filter(F.col("reason").isNotNull())
    return dedupe_messages(rejects)


def accepted_events(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted messages flattened, with version = offset and the message time."""
    src = dedupe_messages(events) if dedupe else events
    return (flatten(src.filter(reject_reason().isNull()),
                    keep=[F.col("kafka_offset").alias("version"), "kafka_ts"]))


def processing_timestamps(rows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp event_time and ingestion_ts, both the processing time from ``clock``.

    ``clock`` defaults to ``current_timestamp()``, which Spark fixes once per
    query (or micro-batch), so both stamps are equal within a batch.
    """
    c = F.current_timestamp() if clock is None else clock
    return rows.withColumn("event_time", c).withColumn("ingestion_ts", c)
