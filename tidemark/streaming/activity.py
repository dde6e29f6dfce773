"""Live engagement metrics over the activity stream.

Retried events repeat an ``activity_id``; keyed streaming de-duplication keeps
the ids already seen across micro-batches and restarts (in the state store),
so each event counts once. Counts only grow, so the count itself is the
version of an upsert: a retried batch cannot lower a stored count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import engagement as EG
from tidemark.sinks import tables as S
from tidemark.streaming.runner import trigger_kwargs


def start_login_counts(activity: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    """Logins per user, kept current in a table keyed by user_id."""
    counts = (activity.filter((EG.activity_type() == EG.LOGIN) & F.col("user_id").isNotNull())
              .select("activity_id", "user_id").dropDuplicates(["activity_id"])
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        S.upsert_latest(batch, path, "user_id", "login_count")

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(trigger)).start())


def start_active_users_by_timezone(activity: DataFrame, preferences: DataFrame, start: str, end: str,
                                   path: str, checkpoint: str, trigger: str | None = None):
    """Active users per preferred time zone over a period, kept current.

    The set of users already counted is the state of a keyed de-duplication on
    user_id; each newly active user is joined to the stored preferences (a
    stream-static join) and counted once in its time zone.
    """
    users = (activity.filter((F.col("occurred_at") >= F.lit(start).cast("timestamp_ntz"))
                             & (F.col("occurred_at") < F.lit(end).cast("timestamp_ntz"))
                             & F.col("user_id").isNotNull())
             .select("user_id").dropDuplicates(["user_id"]))
    counts = (users.join(EG.preferred_timezones(preferences), "user_id", "left")
              .groupBy("preferences_timezone").agg(F.count(F.lit(1)).alias("active_users")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        S.upsert_latest(batch, path, "preferences_timezone", "active_users")

    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(trigger)).start())


def read_counts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A table of counts: its key and its count."""
    return S.read_latest(spark, path, *columns).select(*columns)
