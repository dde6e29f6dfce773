"""Parquet output tables and their maintenance.

Layouts:

* history tables are append-only and partitioned by the UTC day of their
  ingestion time (``ingest_day``), so readers prune by day;
* latest tables hold the newest row of each key. An upsert appends the newest
  rows of its batch, however large the table is; readers keep the highest version
  per key. Re-applying a batch changes nothing, and an older version never
  replaces a newer one. Deleted keys stay as tombstone rows, which readers filter
  out. From time to time :func:`compact_latest` writes the table anew with one row
  per key, into another folder, from which its writer then goes on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.common import latest_by

BUCKET = "bucket"
DEFAULT_BUCKETS = 16
INGEST_DAY = "ingest_day"
TOMBSTONE = "_deleted"
# When a row of a latest table was written, in microseconds.
WRITTEN = "_written"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table with a schema (and partition columns)."""
    w = spark.createDataFrame([], schema).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_truncate(spark: SparkSession, path: str) -> DataFrame:
    """Empty a table and keep its schema (partition columns included); returns it."""
    current = spark.read.parquet(path)
    schema = current.schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def with_ingest_day(df: DataFrame, ts_col: str = "ingestion_ts") -> DataFrame:
    """Add the UTC calendar day of ``ts_col`` (the session time zone is UTC)."""
    return df.withColumn(INGEST_DAY, F.to_date(F.col(ts_col)))


def day_partitioned_write(df: DataFrame, path: str, ts_col: str = "ingestion_ts",
                          mode: str = "append") -> None:
    """Write rows into the day partitions of ``ts_col``."""
    with_ingest_day(df, ts_col).write.mode(mode).partitionBy(INGEST_DAY).parquet(path)


def partition_counts(spark: SparkSession, path: str, column: str = INGEST_DAY) -> DataFrame:
    """Rows stored under each partition value."""
    return spark.read.parquet(path).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def batch_overwrite(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Idempotent append for retried micro-batches: overwrite the batch's own partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(batch_col).parquet(path)


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _newest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The row of each key with the highest version; of equal versions the one written first."""
    order = F.struct(version, -F.col(WRITTEN)).alias("_order")
    return latest_by(rows.select("*", order), [key], "_order", [c for c in rows.columns if c != key]).select(*rows.columns)


def upsert_latest(batch: DataFrame, path: str, key: str, version: str) -> None:
    """Upsert ``batch`` into the latest table at ``path``: per key the highest version wins.

    ``batch`` may hold several rows per key and a ``_deleted`` flag (tombstone). What is written
    depends on the batch alone. A failed batch can be applied again.
    """
    if TOMBSTONE not in batch.columns:
        batch = batch.withColumn(TOMBSTONE, F.lit(False))
    rows = batch.withColumn(WRITTEN, F.unix_micros(F.current_timestamp()))
    _newest(rows, key, version).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, key: str, version: str) -> DataFrame:
    """The live row of each key of a latest table."""
    return _newest(spark.read.parquet(path), key, version).filter(~F.col(TOMBSTONE)).drop(TOMBSTONE, WRITTEN)


def compact_latest(spark: SparkSession, path: str, into: str, key: str, version: str) -> None:
    """Write the latest table at ``path`` with one row per key, tombstones too, as a new table at ``into``."""
    _newest(spark.read.parquet(path), key, version).write.parquet(into)


def insert_with_default_time(rows: DataFrame, path: str, ts_col: str = "updated_at",
                             now=None) -> None:
    """Append rows in one statement; a NULL ``ts_col`` gets the statement time.

    ``current_timestamp()`` is evaluated once per query, so every defaulted row
    gets the same time.
    """
    stamp = (F.localtimestamp() if now is None else now)
    (rows.withColumn(ts_col, F.coalesce(F.col(ts_col), stamp.cast("timestamp_ntz")))
     .write.mode("append").parquet(path))


def insert_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]
                    ) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is absent from the table and those present.

    Returns (to_insert, rejects). Keys are compared by a left anti / semi join.
    """
    if not exists(spark, path):
        return rows, rows.limit(0)
    present = spark.read.parquet(path).select(*keys).distinct()
    return rows.join(present, keys, "left_anti"), rows.join(present, keys, "left_semi")
