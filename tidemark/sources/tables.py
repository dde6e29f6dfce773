"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_job_conf


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table in full: every row and column, nulls kept.

    Parquet keeps the schema, so nothing is inferred; filters and column
    selections applied later are pushed into the scan by Catalyst. The jobs'
    day and time rules are in UTC, so the session's job options (UTC time zone
    among them) are set on first read.
    """
    apply_job_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, data_dir: str, name: str = "user_profile") -> DataFrame:
    """Read a stored table in full (the section tables by default: ``user_profile``)."""
    return read_table(spark, data_dir, name)


# Reference SQL (DuckDB) for a full read of the profile table.
TABLE_SCAN_SQL = """
SELECT user_id, profile, updated_at FROM user_profile
"""
