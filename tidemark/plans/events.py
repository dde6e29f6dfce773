"""Jobs over the landed business-event topic: flattening, quarantine and stamping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sinks import tables as S
from tidemark.sources import events as EV
from tidemark.sources import topic
from tidemark.sources.tables import read_table

# The clock of reproducible runs (replays and checks): events stamped with it
# carry the same processing time however often they are reprocessed.
REPLAY_CLOCK = "2025-07-01 12:00:00"


def event_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message split into user_id and four JSON-text section columns."""
    return EV.event_flatten(read_table(spark, data_dir, "business_events"))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the table job cannot store, written to a rejects output with the reason."""
    rejects = EV.event_quarantine(read_table(spark, data_dir, "business_events"))
    return S.write_and_read(rejects, f"{new_run_dir(spark, 'event_quarantine')}/rejects")


def processing_timestamps(spark: SparkSession, data_dir: str, clock: str | None = REPLAY_CLOCK) -> DataFrame:
    """Flattened events stamped with event_time and ingestion_ts from ``clock``.

    ``clock=None`` stamps the processing time of the run instead.
    """
    c = None if clock is None else F.lit(clock).cast("timestamp")
    return EV.processing_timestamps(EV.event_flatten(read_table(spark, data_dir, "business_events")), c)


def event_topic_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as topic records with binary key and value, and read them back as accepted events.

    Records that cannot be used go to a rejects output with the reason.
    """
    root = new_run_dir(spark, "event_topic_exchange")
    records = S.write_and_read(topic.to_records(read_table(spark, data_dir, "business_events")), f"{root}/records")
    landed = topic.from_records(records)
    landed.filter(F.col("reason").isNotNull()).select(*EV.MESSAGE_ID, "reason").write.parquet(f"{root}/rejects")
    return EV.flatten(landed.filter(F.col("reason").isNull()), keep=[
        "topic", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.col("kafka_ts").alias("timestamp"), F.col("msg_key").alias("key")])


# Reference SQL (DuckDB) for the messages the table job cannot store.
EVENT_QUARANTINE_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM business_events)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN try_cast(msg_value AS JSON) IS NULL OR json_type(try_cast(msg_value AS JSON)) <> 'OBJECT' THEN 'bad_json'
            ELSE 'no_user_id' END AS reason
FROM m
WHERE msg_value IS NULL OR try_cast(msg_value AS JSON) IS NULL
   OR json_type(try_cast(msg_value AS JSON)) <> 'OBJECT'
   OR coalesce(json_type(try_cast(msg_value AS JSON), '$.user_id'), 'NULL') = 'NULL'
"""

# Reference SQL (DuckDB) for flattened messages: one row per distinct message,
# user_id and sections as text (objects as their JSON text), all NULL for non-objects.
EVENT_FLATTEN_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM business_events),
j AS (SELECT CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN try_cast(msg_value AS JSON) END AS v FROM m)
SELECT json_extract_string(v, '$.user_id') AS user_id, json_extract_string(v, '$.profile') AS profile,
       json_extract_string(v, '$.preferences') AS preferences, json_extract_string(v, '$.privacy') AS privacy,
       json_extract_string(v, '$.compliance') AS compliance
FROM j
"""
