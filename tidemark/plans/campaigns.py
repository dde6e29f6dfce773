"""Jobs for marketing campaigns, from the campaign profiles of the latest events and the activity table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audience, checkouts, engagement
from tidemark.plans.tables import campaign_profile_refresh
from tidemark.session import new_run_dir
from tidemark.sinks.tables import write_and_read
from tidemark.sources.tables import read_table

# The times of the last export for the advertising partner and of this one.
LAST_EXPORT, THIS_EXPORT = "2025-05-01T00:00:00", "2025-06-01T00:00:00"


def abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts not completed within a day by users open to marketing, with what a reminder needs."""
    return checkouts.abandoned_checkouts(read_table(spark, data_dir, "user_activity"), campaign_profile_refresh(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience, logins, checkouts and conversion rate of each campaign segment."""
    return checkouts.campaign_performance(read_table(spark, data_dir, "user_activity"), campaign_profile_refresh(spark, data_dir))


def audience_sync(spark: SparkSession, data_dir: str, previous: str = LAST_EXPORT, current: str = THIS_EXPORT,
                  root: str | None = None) -> DataFrame:
    """Write who joined, changed or left the shareable audience since the last export; returns the written changes.

    The export goes to ``root``, a fresh folder by default.
    """
    changes = audience.audience_changes(read_table(spark, data_dir, "business_events"), previous, current)
    return write_and_read(changes, os.path.join(root or new_run_dir(spark, "audience_sync"), "changes"))


def checkout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was true of its user when each checkout began, and whether it was completed."""
    return checkouts.checkout_features(read_table(spark, data_dir, "user_activity"), read_table(spark, data_dir, "user_changes"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each week's new users that is active in every later week."""
    return engagement.retention_cohorts(read_table(spark, data_dir, "user_activity"))


# Reference SQL (DuckDB) for the weekly cohorts.
RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', occurred_at) AS DATE) AS week FROM user_activity WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week)
GROUP BY cohort_week, week
"""
