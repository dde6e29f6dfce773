"""Engagement metrics over user activity: logins, active users, checkout conversion.

Activity is landed with client retries (copies repeat an ``activity_id``) and
a few very active accounts. Copies are removed inside the aggregates by
counting distinct ids: Spark then shuffles on (group, activity_id), which
spreads a hot account over all tasks, and combines partial counts map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.functions import text as T

LOGIN = "login"
PAGE_VIEW = "page_view"
CHECKOUT_INITIATED = "checkout_initiated"
CHECKOUT_COMPLETED = "checkout_completed"
# log2 of the HLL sketch size for approximate distinct counts: 2^14 buckets
# give about 0.8% standard error on large days, while small days stay in the
# sketch's exact list mode.
SKETCH_LG_K = 14


def activity_type() -> Column:
    return T.clean_type(F.col("activity_type"))


def login_counts(activity: DataFrame, is_login: Column | None = None) -> DataFrame:
    """Logins per user (non-null users with at least one login)."""
    pred = (activity_type() == LOGIN) if is_login is None else is_login
    return (activity.filter(pred & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count_distinct("activity_id").alias("login_count")))


def active_users(activity: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct non-null users with any activity in [start, end) of occurred_at
    (the whole table when no period is given)."""
    cond = F.col("user_id").isNotNull()
    if start is not None:
        cond = cond & (F.col("occurred_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("occurred_at") < F.lit(end).cast("timestamp_ntz"))
    return activity.filter(cond).select("user_id").distinct()


def preferred_timezones(preferences: DataFrame) -> DataFrame:
    """user_id and the preferences' text ``timezone`` (NULL for other values)."""
    tz = J.as_string(J.field(J.parse("preferences"), "timezone"))
    return preferences.select("user_id", tz.alias("preferences_timezone"))


def active_users_by_timezone(activity: DataFrame, preferences: DataFrame,
                             start: str | None = None, end: str | None = None) -> DataFrame:
    """Active users per preferred time zone; users without one form a NULL group.

    The active set is one row per user and preferences have one row per user,
    so the left join is one-to-one and cannot skew.
    """
    users = active_users(activity, start, end)
    return (users.join(preferred_timezones(preferences), "user_id", "left")
            .groupBy("preferences_timezone").agg(F.count(F.lit(1)).alias("active_users")))


def conversion_rate(activity: DataFrame, initiated: Column | None = None,
                    completed: Column | None = None) -> DataFrame:
    """One row: completed and initiated checkout events and their ratio (6 decimals)."""
    ini = (activity_type() == CHECKOUT_INITIATED) if initiated is None else initiated
    com = (activity_type() == CHECKOUT_COMPLETED) if completed is None else completed
    counts = activity.agg(F.count_distinct(F.when(com, F.col("activity_id"))).alias("completed"),
                          F.count_distinct(F.when(ini, F.col("activity_id"))).alias("initiated"))
    rate = F.round(F.try_divide(F.col("completed").cast("decimal(20,0)"),
                                F.col("initiated").cast("decimal(20,0)")), 6).cast("decimal(18,6)")
    return counts.select("completed", "initiated", rate.alias("conversion_rate"))


def engagement_metrics(activity: DataFrame, preferences: DataFrame,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """The three metrics in long form: (metric, group_key, value)."""
    logins = login_counts(activity).select(
        F.lit("login_count").alias("metric"), F.col("user_id").cast("string").alias("group_key"),
        F.col("login_count").cast("double").alias("value"))
    active = active_users_by_timezone(activity, preferences, start, end).select(
        F.lit("active_users").alias("metric"), F.col("preferences_timezone").alias("group_key"),
        F.col("active_users").cast("double").alias("value"))
    conv = conversion_rate(activity).select(
        F.lit("conversion_rate").alias("metric"), F.lit(None).cast("string").alias("group_key"),
        F.try_divide(F.col("completed").cast("double"), F.col("initiated").cast("double")).alias("value"))
    return logins.unionByName(active).unionByName(conv)


def approx_daily_active_users(activity: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct active users per UTC day.

    One HLL sketch per day is built map-side and only sketches are shuffled, so
    the cost does not grow with the number of distinct users; sketches of days
    can also be stored and merged into weekly or monthly counts.
    """
    est = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))).cast("bigint")
    return (activity.filter(F.col("user_id").isNotNull())
            .groupBy(F.to_date("occurred_at").alias("day"))
            .agg(est.alias("active_users")))


def approx_aml_score_quantiles(compliance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of valid AML scores per KYC status."""
    v = J.parse("compliance")
    score = J.as_double(J.field(v, "aml_score"))
    status = J.as_string(J.field(v, "kyc_status"))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (compliance.select(status.alias("kyc_status"), score.alias("score"))
            .filter(F.col("score").between(0, 100))
            .groupBy("kyc_status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("kyc_status", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def retention_cohorts(activity: DataFrame) -> DataFrame:
    """For the new users of each week, how many were active in it and in every later week.

    Weeks begin on Monday (UTC). Returns cohort_week, weeks_after, cohort_size, active_users and retention. A user's
    rows are first reduced to one per week, so the window over a user holds no more rows than there are weeks.
    """
    weeks = (activity.filter(F.col("user_id").isNotNull())
             .select("user_id", F.trunc(F.to_date("occurred_at"), "week").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("user_id"))
    after = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = (weeks.withColumn("cohort_week", first).groupBy("cohort_week", after.alias("weeks_after"))
              .agg(F.count("*").alias("active_users")))
    # All users of a cohort are active in its first week.
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_after", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))
