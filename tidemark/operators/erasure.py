"""Erasing users: when a profile is deleted at the source, what is stored about the user goes too.

Every table is written anew without the erased users' rows, from the rows it has, so a failed run can be repeated;
run on the remaining rows, it finds nothing to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators.common import broadcast_if_small
from tidemark.sources import changes as C
from tidemark.sources import events as EV


def erased_users(changes: DataFrame) -> DataFrame:
    """user_id and erased_at of the users whose newest profile version is a delete."""
    decoded = C.decode(C.section_rows(changes, sections=("profile",)), sections=("profile",)).select(
        "user_id", "lsn", "is_delete", "ts", C.counts_as_version("apply").alias("_keep"))
    last = F.max_by(F.struct("is_delete", "ts"), F.when(F.col("_keep"), F.col("lsn"))).alias("v")
    return decoded.groupBy("user_id").agg(last).filter("v.is_delete").select("user_id", F.col("v.ts").alias("erased_at"))


def split_events(events: DataFrame, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages that are about no erased user, and (user_id, id) of those removed for each user.

    A message is about the user in its key and the one in its value; broken values and tombstones go by the key.
    """
    value = F.when(J.is_object_text("msg_value"), EV.user_id_text(F.col("msg_value")))
    ids = broadcast_if_small(erased.select(F.col("user_id").cast("string").alias("_id")))
    rows = events.withColumn("_value_id", value)
    kept = rows.join(ids, F.col("msg_key") == F.col("_id"), "left_anti").join(ids, F.col("_value_id") == F.col("_id"), "left_anti")
    about = rows.select(F.struct(*EV.MESSAGE_ID).alias("id"), F.explode(F.array_distinct(F.array("msg_key", "_value_id"))).alias("_id"))
    return kept.drop("_value_id"), about.join(ids, "_id").select(F.col("_id").cast("bigint").alias("user_id"), "id")


def split_rows(rows: DataFrame, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of no erased user (those without a user too), and the removed ones."""
    ids = broadcast_if_small(erased.select("user_id"))
    return rows.join(ids, "user_id", "left_anti").select(*rows.columns), rows.join(ids, "user_id", "left_semi")


def removal_report(erased: DataFrame, events: DataFrame, writes: DataFrame, activities: DataFrame) -> DataFrame:
    """For each erased user the number of different events, writes and different activities that were removed."""
    counts = ((events, F.count_distinct("id"), "events_removed"), (writes, F.count("*"), "writes_removed"),
              (activities, F.count_distinct("activity_id"), "activities_removed"))
    for removed, count, name in counts:
        erased = erased.join(removed.groupBy("user_id").agg(count.alias(name)), "user_id", "left")
    return erased.fillna(0, [name for *_, name in counts])
