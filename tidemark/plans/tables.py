"""Jobs that write and maintain output tables; each returns the table it wrote, read back.

Tables go to a fresh folder under the session's work root (the cluster's
shared checkpoint folder), so runs never collide and nothing is removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import engagement as EG
from tidemark.operators import enrich as E
from tidemark.operators import geo
from tidemark.operators import marketing as MK
from tidemark.operators import wide as W
from tidemark.operators.common import latest_by
from tidemark.plans.metrics import (VALIDATE_COMPLIANCE_SQL, VALIDATE_PREFERENCES_SQL, VALIDATE_PRIVACY_SQL,
                                    VALIDATE_PROFILE_SQL, section_validation)
from tidemark.session import new_run_dir
from tidemark.sinks import tables as S
from tidemark.sources import events as EV
from tidemark.sources.tables import read_table

SECTIONS = ("profile", "preferences", "privacy", "compliance")
# Wide-row change feed: the earlier state is the table as of this time.
WIDE_CUTOFF = "2025-04-01 00:00:00"


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from user_profile, empty it (twice), and read it back: no rows, same schema."""
    path = os.path.join(new_run_dir(spark, "table_truncate"), "user_profile")
    read_table(spark, data_dir, "user_profile").write.parquet(path)
    S.table_truncate(spark, path)
    return S.table_truncate(spark, path)


def section_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all privacy rows into an empty section table; NULL update times default to now."""
    path = os.path.join(new_run_dir(spark, "section_insert"), "user_privacy")
    rows = read_table(spark, data_dir, "user_privacy").select("user_id", "privacy", "updated_at")
    S.create_table(spark, path, rows.schema)
    S.insert_with_default_time(rows, path)
    return spark.read.parquet(path)


def section_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load of the four section tables into one long table, refusing existing keys."""
    root = new_run_dir(spark, "section_tables_load")
    target = os.path.join(root, "sections")
    rows = None
    for s in SECTIONS:
        t = read_table(spark, data_dir, f"user_{s}").select(
            "user_id", F.lit(s).alias("section"), F.col(s).alias("payload"), "updated_at")
        rows = t if rows is None else rows.unionByName(t)
    fresh, rejects = S.insert_new_keys(spark, rows, target, ["user_id", "section"])
    S.insert_with_default_time(fresh, target)
    rejects.withColumn("reason", F.lit("duplicate_key")).write.mode("append").parquet(
        os.path.join(root, "rejects"))
    return spark.read.parquet(target)


def wide_row_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the wide-row writes and store the table by user_id bucket."""
    path = os.path.join(new_run_dir(spark, "wide_row_upsert"), "wide")
    wide = W.wide_row_upsert(read_table(spark, data_dir, "wide_row_log"))
    wide.withColumn(S.BUCKET, S.bucket_of("user_id", S.DEFAULT_BUCKETS)) \
        .write.partitionBy(S.BUCKET).parquet(path)
    return spark.read.parquet(path).drop(S.BUCKET)


def wide_row_maintain(spark: SparkSession, data_dir: str, cutoff: str = WIDE_CUTOFF) -> DataFrame:
    """Maintain the wide table from its log; also write its change feed and public view."""
    root = new_run_dir(spark, "wide_row_maintain")
    log = read_table(spark, data_dir, "wide_row_log")
    wide = W.wide_row_maintain(log)
    wide.withColumn(S.BUCKET, S.bucket_of("user_id", S.DEFAULT_BUCKETS)) \
        .write.partitionBy(S.BUCKET).parquet(os.path.join(root, "wide"))
    W.wide_row_changes(log, cutoff).write.parquet(os.path.join(root, "changes"))
    stored = spark.read.parquet(os.path.join(root, "wide")).drop(S.BUCKET)
    W.public_projection(stored).createOrReplaceTempView("wide_users_public")
    return stored


def wide_row_changes(spark: SparkSession, data_dir: str, cutoff: str = WIDE_CUTOFF) -> DataFrame:
    """Column-level change feed of the wide table between ``cutoff`` and now."""
    return W.wide_row_changes(read_table(spark, data_dir, "wide_row_log"), cutoff)


def public_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table without its internal metadata column."""
    return W.public_projection(W.wide_row_maintain(read_table(spark, data_dir, "wide_row_log")))


def _accepted(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Accepted events; jobs that keep the newest per user need no copies removed (``dedupe=False``)."""
    return EV.accepted_events(read_table(spark, data_dir, "business_events"), dedupe)


LATEST_COLUMNS = ["user_id", "version", "profile", "preferences", "privacy", "compliance",
                  "event_time", "ingestion_ts"]


def latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted events into an empty latest table: every other day, then the days between, then the first again.

    Late and repeated batches change nothing that is newer or stored already.
    """
    path = os.path.join(new_run_dir(spark, "latest_upsert"), "latest")
    events = _accepted(spark, data_dir, dedupe=False)
    even_days = F.dayofyear("kafka_ts") % 2 == 0
    for batch in (events.filter(even_days), events.filter(~even_days), events.filter(even_days)):
        S.upsert_latest(EV.processing_timestamps(batch.drop("kafka_ts")), path, "user_id", "version")
    return S.read_latest(spark, path, "user_id", "version").select(*LATEST_COLUMNS)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch (UTC day of message time) and user, the newest event."""
    acc = _accepted(spark, data_dir, dedupe=False).withColumn("batch_day", F.to_date("kafka_ts"))
    return latest_by(acc, ["batch_day", "user_id"], "version",
                     ["version", "profile", "preferences", "privacy", "compliance"])


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest table from the history table alone (highest version per user)."""
    root = new_run_dir(spark, "history_compaction")
    hist = os.path.join(root, "history")
    rows = EV.processing_timestamps(_accepted(spark, data_dir).drop("kafka_ts"))
    S.day_partitioned_write(rows, hist)
    history = spark.read.parquet(hist)
    latest = latest_by(history, ["user_id"], "version", [c for c in LATEST_COLUMNS if c != "user_id"])
    latest.write.mode("overwrite").parquet(os.path.join(root, "latest"))
    return spark.read.parquet(os.path.join(root, "latest")).select(*LATEST_COLUMNS)


def day_partitioned_table(spark: SparkSession, rows: DataFrame, ts_col: str = "ingestion_ts") -> DataFrame:
    """Create a table partitioned by the UTC day of ``ts_col``; return rows per partition."""
    path = os.path.join(new_run_dir(spark, "day_partitioned_table"), "table")
    S.day_partitioned_write(rows, path, ts_col, mode="overwrite")
    return S.partition_counts(spark, path)


def section_contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four section tables; write clean and rejected rows apart; return both."""
    root = new_run_dir(spark, "section_contract_validation")
    # One pass: valid=true is the clean output, valid=false the rejected rows.
    section_validation(spark, data_dir).write.partitionBy("valid").parquet(os.path.join(root, "checked"))
    return spark.read.parquet(os.path.join(root, "checked")).select(
        "section", "user_id", F.col("valid").cast("boolean").alias("valid"), "violations")


def engagement_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the three metric tables; return them in long form."""
    root = new_run_dir(spark, "engagement_metrics")
    activity = read_table(spark, data_dir, "user_activity")
    prefs = read_table(spark, data_dir, "user_preferences")
    EG.login_counts(activity).write.parquet(os.path.join(root, "login_counts"))
    # The metric table counts users active at any time in the activity table.
    EG.active_users_by_timezone(activity, prefs).write.parquet(os.path.join(root, "active_users"))
    EG.conversion_rate(activity).write.parquet(os.path.join(root, "conversion"))
    logins = spark.read.parquet(os.path.join(root, "login_counts")).select(
        F.lit("login_count").alias("metric"), F.col("user_id").cast("string").alias("group_key"),
        F.col("login_count").cast("double").alias("value"))
    active = spark.read.parquet(os.path.join(root, "active_users")).select(
        F.lit("active_users").alias("metric"), F.col("preferences_timezone").alias("group_key"),
        F.col("active_users").cast("double").alias("value"))
    conv = spark.read.parquet(os.path.join(root, "conversion")).select(
        F.lit("conversion_rate").alias("metric"), F.lit(None).cast("string").alias("group_key"),
        F.try_divide(F.col("completed").cast("double"), F.col("initiated").cast("double")).alias("value"))
    return logins.unionByName(active).unionByName(conv)


def _latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest accepted event per user, stamped with processing time."""
    acc = _accepted(spark, data_dir, dedupe=False)
    latest = latest_by(acc, ["user_id"], "version", ["version", *SECTIONS])
    return EV.processing_timestamps(latest)


def marketing_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the marketing profile from each user's latest event and upsert it by user_id."""
    root = new_run_dir(spark, "marketing_profile")
    # Both outputs read the stored latest events, so the topic is reduced once.
    latest = S.write_and_read(_latest_events(spark, data_dir), os.path.join(root, "latest_events"))
    rows, rejects = MK.marketing_profile_from_events(latest)
    S.upsert_latest(rows, os.path.join(root, "marketing"), "user_id", "version")
    rejects.write.parquet(os.path.join(root, "rejects"))
    return S.read_latest(spark, os.path.join(root, "marketing"), "user_id", "version").drop("version")


def campaign_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the campaign profile from each user's latest event and upsert it by userId."""
    root = new_run_dir(spark, "campaign_profile")
    rows = MK.campaign_profile_from_events(_latest_events(spark, data_dir))
    S.upsert_latest(rows, os.path.join(root, "campaign"), "userId", "version")
    return S.read_latest(spark, os.path.join(root, "campaign"), "userId", "version").drop("version")


def zip_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Give stored events the ZIP codes of the next address index; returns the users whose key or ZIP changed.

    The latest table is written anew with their new profiles and all other rows as they are; both tables go
    to ``root``, a fresh folder by default.
    """
    root = root or new_run_dir(spark, "zip_backfill")
    latest = S.write_and_read(_latest_events(spark, data_dir), os.path.join(root, "latest_before"))
    old, new = (geo.zip_index_first_wins(read_table(spark, data_dir, t)) for t in ("address_points", "address_points_next"))
    changed = S.write_and_read(E.zip_backfill(latest, old, new), os.path.join(root, "changed"))
    profiles = changed.select("user_id", F.col("profile").alias("_profile"))
    rows = latest.join(profiles, "user_id", "left").withColumn("profile", F.coalesce("_profile", "profile"))
    rows.select(*latest.columns).write.parquet(os.path.join(root, "latest"))
    return changed


# Reference SQL (DuckDB) for a truncated copy of the profile table: its columns, no rows.
TABLE_TRUNCATE_SQL = """
SELECT user_id, profile, updated_at FROM user_profile WHERE false
"""


# Reference SQL (DuckDB) for the validation of all four section tables.
SECTION_CONTRACT_VALIDATION_SQL = (
    "SELECT 'profile' AS section, user_id, valid, violations FROM (" + VALIDATE_PROFILE_SQL + ")"
    " UNION ALL SELECT 'preferences', user_id, valid, violations FROM (" + VALIDATE_PREFERENCES_SQL + ")"
    " UNION ALL SELECT 'privacy', user_id, valid, violations FROM (" + VALIDATE_PRIVACY_SQL + ")"
    " UNION ALL SELECT 'compliance', user_id, valid, violations FROM (" + VALIDATE_COMPLIANCE_SQL + ")")

# Reference SQL (DuckDB) for the three engagement metrics in long form; active
# users are counted over the whole activity table.
ENGAGEMENT_METRICS_SQL = """
WITH acts AS (SELECT DISTINCT activity_id, user_id, lower(trim(activity_type, ' \t\n\r')) AS t FROM user_activity),
tz AS (
  SELECT user_id,
         CASE WHEN json_type(try_cast(preferences AS JSON), '$.timezone') = 'VARCHAR'
              THEN json_extract_string(try_cast(preferences AS JSON), '$.timezone') END AS timezone
  FROM user_preferences)
SELECT 'login_count' AS metric, CAST(user_id AS VARCHAR) AS group_key, CAST(count(*) AS DOUBLE) AS value
FROM acts WHERE user_id IS NOT NULL AND t = 'login' GROUP BY user_id
UNION ALL
SELECT 'active_users', tz.timezone, CAST(count(*) AS DOUBLE)
FROM (SELECT DISTINCT user_id FROM acts WHERE user_id IS NOT NULL) a LEFT JOIN tz ON tz.user_id = a.user_id
GROUP BY tz.timezone
UNION ALL
SELECT 'conversion_rate', NULL,
       CAST(count(*) FILTER (WHERE t = 'checkout_completed') AS DOUBLE)
       / NULLIF(count(*) FILTER (WHERE t = 'checkout_initiated'), 0)
FROM acts
"""

# One column of the wide table (reference SQL part): the value of the last counted write that set it or listed it as
# deleted. Of writes at the same time one that sets the column comes last, then the one with the greater text.
_WIDE_COLUMN_SQL = """
  arg_max_null(CASE WHEN list_contains(deleted_columns, '{c}') THEN NULL ELSE {c} END,
               row(write_ts, NOT coalesce(list_contains(deleted_columns, '{c}'), false), coalesce({c}, '')))
    FILTER (WHERE {c} IS NOT NULL OR list_contains(deleted_columns, '{c}')) AS {c}"""
_WIDE_COLUMNS_SQL = ",".join(_WIDE_COLUMN_SQL.format(c=c) for c in W.COLUMNS)

# Reference SQL (DuckDB) for the wide table with row deletes applied: only writes after the last delete count.
WIDE_ROW_MAINTAIN_SQL = """
WITH ld AS (
  SELECT user_id, max(write_ts) FILTER (WHERE operation = 'row_delete') AS last_delete
  FROM wide_row_log GROUP BY user_id),
w AS (
  SELECT l.* FROM wide_row_log l JOIN ld USING (user_id)
  WHERE l.operation IN ('update', 'insert') AND (ld.last_delete IS NULL OR l.write_ts > ld.last_delete))
SELECT user_id,""" + _WIDE_COLUMNS_SQL + """,
  max(write_ts) AS last_write_ts
FROM w GROUP BY user_id
"""

# Reference SQL (DuckDB) for the public view of the wide table.
PUBLIC_PROJECTION_SQL = ("SELECT user_id, profile, preferences, auth, privacy, compliance FROM ("
                         + WIDE_ROW_MAINTAIN_SQL + ")")

# Reference SQL (DuckDB) for the wide table from update and insert writes only.
WIDE_ROW_UPSERT_SQL = """
WITH w AS (SELECT * FROM wide_row_log WHERE operation IN ('update', 'insert'))
SELECT user_id,""" + _WIDE_COLUMNS_SQL + """
FROM w GROUP BY user_id
"""

# Reference SQL (DuckDB) for the newest accepted message per UTC day and user.
LATEST_PER_KEY_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value, kafka_ts FROM business_events),
j AS (
  SELECT kafka_offset, kafka_ts, try_cast(msg_value AS JSON) AS v FROM m
  WHERE json_type(try_cast(msg_value AS JSON)) = 'OBJECT'
    AND coalesce(json_type(try_cast(msg_value AS JSON), '$.user_id'), 'NULL') <> 'NULL'),
r AS (
  SELECT CAST(kafka_ts AS DATE) AS batch_day, json_extract_string(v, '$.user_id') AS user_id,
         kafka_offset AS version, json_extract_string(v, '$.profile') AS profile,
         json_extract_string(v, '$.preferences') AS preferences, json_extract_string(v, '$.privacy') AS privacy,
         json_extract_string(v, '$.compliance') AS compliance,
         row_number() OVER (PARTITION BY CAST(kafka_ts AS DATE), json_extract_string(v, '$.user_id')
                            ORDER BY kafka_offset DESC) AS rn
  FROM j)
SELECT batch_day, user_id, version, profile, preferences, privacy, compliance FROM r WHERE rn = 1
"""
