"""The record form of a message topic: binary key and value with their position, as message brokers hand them over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources import events as EV


def to_records(events: DataFrame) -> DataFrame:
    """Topic records of landed messages, one for each position: key, value, topic, partition, offset, timestamp."""
    return EV.dedupe_messages(events).select(
        F.encode("msg_key", "UTF-8").alias("key"), F.encode("msg_value", "UTF-8").alias("value"), "topic",
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.col("kafka_ts").cast("timestamp").alias("timestamp"))


def from_records(records: DataFrame) -> DataFrame:
    """The landed columns of topic records, and ``reason``: why a record cannot be used, NULL if it can.

    A key or value that is no UTF-8 text is unreadable.
    """
    readable = [F.col(c).isNull() | F.is_valid_utf8(F.col(c).cast("string")) for c in ("key", "value")]
    rows = records.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_ts"), (readable[0] & readable[1]).alias("_readable"),
                          *[F.when(ok, F.col(c).cast("string")).alias(f"msg_{c}") for ok, c in zip(readable, ("key", "value"))])
    reason = F.when(~F.col("_readable"), F.lit("not_text")).otherwise(EV.reject_reason())
    return rows.withColumn("reason", reason).drop("_readable")
