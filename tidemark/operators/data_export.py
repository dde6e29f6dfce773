"""Everything stored about each user, in one table from which a single user's records can be read alone.

The export is split into folders by a hash of the user id and sorted by user id inside each file, so a reader of one
user opens one folder and skips the parts of its files that hold other users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.sinks.tables import BUCKET, bucket_of
from tidemark.sources import changes as C
from tidemark.sources import events as EV

EXPORT_BUCKETS = 64
# Columns that are not for outsiders.
INTERNAL = ("internal_metadata",)
# What tells copies of a record apart from other records; the other tables hold no copies.
COPY_KEYS = {"user_changes": ["lsn"], "consent_decisions": ["decision_id"], "user_activity": ["activity_id"],
             "business_events": EV.MESSAGE_ID}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _users_of_change() -> Column:
    after, key, before = (J.parse(c) for c in ("after_json", "key_json", "before_json"))
    return F.array(F.coalesce(C.user_id_of_upsert(after, key), J.exact_long(J.field(before, "user_id"))))


def _users_of_message() -> Column:
    """The user in the key and the one in the value, which can differ."""
    value = F.when(J.is_object_text("msg_value"), J.parse("msg_value"))
    return F.array_distinct(F.array(J.exact_long(F.col("msg_key").cast("variant")), J.exact_long(J.field(value, "user_id"))))


def records(name: str, table: DataFrame) -> DataFrame:
    """user_id, source_table and content (a JSON object of the columns) of each record of a table about a user.

    Copies count once, NULL and internal columns are left out, and so are records that name no user.
    """
    columns = [c for c in table.columns if c not in INTERNAL]
    content = F.to_json(F.struct(*columns), {"timestampNTZFormat": TIME_FORMAT, "timestampFormat": TIME_FORMAT})
    users = {"user_changes": _users_of_change, "business_events": _users_of_message}.get(name, lambda: F.array("user_id"))
    if name == "user_changes":
        table = C.section_rows(table)
    if name in COPY_KEYS:
        table = table.dropDuplicates(COPY_KEYS[name])
    return (table.select(F.explode(users()).alias("user_id"), F.lit(name).alias("source_table"), content.alias("content"))
            .filter(F.col("user_id").isNotNull()))


def write_export(tables: dict[str, DataFrame], path: str, buckets: int = EXPORT_BUCKETS) -> None:
    """Write the records of all ``tables`` about users to ``path``. More users ask for more ``buckets``."""
    rows = None
    for name, table in tables.items():
        found = records(name, table)
        rows = found if rows is None else rows.unionByName(found)
    # Rebalancing splits the bucket of a user with very many records over several tasks and files.
    (rows.withColumn(BUCKET, bucket_of("user_id", buckets)).hint("rebalance", F.col(BUCKET))
     .sortWithinPartitions(BUCKET, "user_id").write.partitionBy(BUCKET).parquet(path))


def read_user(spark: SparkSession, path: str, user_id: int, buckets: int = EXPORT_BUCKETS) -> DataFrame:
    """The records of one user, from an export written with as many ``buckets``."""
    bucket = spark.range(1).select(F.lit(user_id).cast("bigint").alias("u")).select(bucket_of("u", buckets)).first()[0]
    return (spark.read.parquet(path).filter((F.col(BUCKET) == bucket) & (F.col("user_id") == user_id))
            .select("user_id", "source_table", "content"))
