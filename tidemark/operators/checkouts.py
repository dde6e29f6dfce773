"""Checkouts and campaigns: what the marketing audience does, and what was known of a user when a checkout began.

The audience has one row per user with a campaign profile and the time since when the user is open to marketing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators import engagement as EG
from tidemark.operators.common import greatest_so_far, totals_before
from tidemark.session import new_run_dir
from tidemark.sinks.tables import write_and_read
from tidemark.sources import changes as C

DAY_MICROS = 24 * 60 * 60 * 1_000_000
# How far back a user's activity describes a checkout.
FEATURE_MICROS = 30 * DAY_MICROS


def audience(campaign: DataFrame) -> DataFrame:
    """Campaign profiles of the users who are open to marketing."""
    return campaign.filter(F.col("eligibleAt").isNotNull())


def _activities(activity: DataFrame, *types: str) -> DataFrame:
    """Activities of known users, retried ones once, with their cleaned type."""
    rows = activity.filter(F.col("user_id").isNotNull()).withColumn("type", EG.activity_type())
    return (rows.filter(F.col("type").isin(*types)) if types else rows).dropDuplicates(["activity_id"])


def abandoned_checkouts(activity: DataFrame, campaign: DataFrame) -> DataFrame:
    """Checkouts of the audience that were begun but not completed within 24 hours.

    A completion at the very start or end of that time counts, and closes every checkout it follows. Checkouts
    begun less than 24 hours before the newest activity are still open. Returns activity_id, user_id,
    initiated_at, email and preferredTime.
    """
    at = F.unix_micros(F.col("occurred_at").cast("timestamp"))
    newest = activity.agg(F.max(at)).first()[0]
    if newest is None:
        newest = 0  # an empty table has no checkouts either
    rows = _activities(activity, EG.CHECKOUT_INITIATED, EG.CHECKOUT_COMPLETED).select(
        "activity_id", "user_id", "occurred_at", "type", (-at).alias("back"))
    # Read backwards, the latest completion so far is the next one.
    rows = rows.withColumn("next", F.when(F.col("type") == EG.CHECKOUT_COMPLETED, F.col("back")))
    rows = write_and_read(rows, f"{new_run_dir(activity.sparkSession, 'checkouts')}/rows")
    rows = greatest_so_far(rows, "user_id", "back", ["next"])
    late = F.col("next").isNull() | (F.col("back") - F.col("next") > DAY_MICROS)
    begun = rows.filter((F.col("type") == EG.CHECKOUT_INITIATED) & late & (newest + F.col("back") >= DAY_MICROS))
    users = audience(campaign).select(F.col("userId").alias("_user"), "email", "preferredTime")
    return (begun.join(users, F.col("user_id").cast("string") == F.col("_user"))
            .select("activity_id", "user_id", F.col("occurred_at").alias("initiated_at"), "email", "preferredTime"))


def campaign_performance(activity: DataFrame, campaign: DataFrame) -> DataFrame:
    """For each campaign segment its audience, and what these users did since they became open to marketing.

    Returns campaignSegment, users, active_users, logins, initiated, completed and conversion_rate (completed
    by initiated checkouts, NULL without any). Inactive users count in ``users``.
    """
    users = audience(campaign).select("userId", "campaignSegment", "eligibleAt")
    kinds = {"logins": EG.LOGIN, "initiated": EG.CHECKOUT_INITIATED, "completed": EG.CHECKOUT_COMPLETED}
    seen = _activities(activity).select(F.col("user_id").cast("string").alias("userId"), "type", "occurred_at")
    since = seen.join(users, "userId").filter(F.col("occurred_at").cast("timestamp") >= F.col("eligibleAt"))
    # One row for each user, combined before the shuffle, however active the user is.
    by_user = since.groupBy("userId").agg(*[F.count_if(F.col("type") == t).alias(n) for n, t in kinds.items()])
    totals = users.join(by_user, "userId", "left").groupBy("campaignSegment").agg(
        F.count("*").alias("users"), F.count("logins").alias("active_users"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in kinds])
    completed, initiated = (F.col(c).cast("decimal(20,0)") for c in ("completed", "initiated"))
    rate = F.when(F.col("initiated") > 0, F.round(F.try_divide(completed, initiated), 6)).cast("decimal(18,6)")
    return totals.withColumn("conversion_rate", rate)


def _activity_before(rows: DataFrame, newest: int) -> DataFrame:
    """Each begun checkout with its user's activity of the 30 days before it, and whether it was completed.

    ``rows`` has activity_id, user_id, type and ``at`` (microseconds). An activity counts from its time on and is
    taken off again 30 days later, so one running total gives every count. A second total, read at the end of the
    checkout's day too, tells whether a completion lies in between.
    """
    kinds = {"logins": EG.LOGIN, "page_views": EG.PAGE_VIEW, "initiated": EG.CHECKOUT_INITIATED, "completed": EG.CHECKOUT_COMPLETED}
    counts = list(kinds)
    comes_and_goes = F.explode(F.array(*[F.struct(F.lit(wait).alias("wait"), F.lit(n).alias("n")) for wait, n in ((0, 1), (FEATURE_MICROS, -1))]))
    steps = rows.filter(F.col("type").isin(*kinds.values())).select("user_id", "at", "type", comes_and_goes.alias("s")).select(
        "user_id", (F.col("at") + F.col("s.wait")).alias("at"),
        *[F.when(F.col("type") == t, F.col("s.n")).otherwise(0).cast("bigint").alias(n) for n, t in kinds.items()],
        ((F.col("type") == EG.CHECKOUT_COMPLETED) & (F.col("s.n") > 0)).cast("bigint").alias("ever"))
    begun = rows.filter(F.col("type") == EG.CHECKOUT_INITIATED)
    # Totals leave out their own moment, so the end of the day is read one microsecond later.
    asked = begun.select("user_id", "activity_id", F.col("at").alias("begun_at"), F.explode(F.array(F.lit(0), F.lit(DAY_MICROS + 1))).alias("wait"))
    asked = asked.withColumn("at", F.col("begun_at") + F.col("wait"))
    both = write_and_read(steps.unionByName(asked, allowMissingColumns=True), f"{new_run_dir(rows.sparkSession, 'checkouts')}/steps")
    known = totals_before(both, "user_id", "at", [*counts, "ever"]).filter(F.col("activity_id").isNotNull())
    start = F.col("wait") == 0
    converted = F.max("ever") > F.min("ever")
    return (known.groupBy("activity_id", "user_id", "begun_at")
            .agg(*[F.max(F.when(start, F.col(n))).alias(n) for n in counts], converted.alias("converted"))
            .withColumn("converted", F.when(F.col("begun_at") <= newest - DAY_MICROS, F.col("converted"))))


def _sections_at(begun: DataFrame, changes: DataFrame) -> DataFrame:
    """For each begun checkout the user's language, time zone and marketing consent at that moment.

    Of each section the version with the highest log position among those committed until then counts.
    """
    decoded = C.decode(C.section_rows(changes, sections=("preferences", "privacy"))).select(
        "user_id", "lsn", "section", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"),
        J.parse("value").alias("v"), C.counts_as_version().alias("_keep"))

    def version(section: str, *fields: Column) -> Column:
        # The values travel with the position, so no checkout has to look them up.
        return F.when(F.col("_keep") & (F.col("section") == section), F.struct("lsn", *fields)).alias(section)

    consent = J.field("v", "marketing_consent")
    versions = decoded.select(
        "user_id", "at",
        version("preferences", *[J.as_string(J.field("v", f)).alias(f) for f in ("language", "timezone")]),
        version("privacy", F.when(J.is_bool(consent), F.try_variant_get(consent, "$", "boolean")).alias("marketing_consent")))
    both = write_and_read(versions.unionByName(begun.select("user_id", "at", "activity_id"), allowMissingColumns=True),
                          f"{new_run_dir(begun.sparkSession, 'checkouts')}/sections")
    both = both.filter(F.coalesce("preferences.lsn", "privacy.lsn", "activity_id").isNotNull())
    known = greatest_so_far(both, "user_id", "at", ["preferences", "privacy"]).filter(F.col("activity_id").isNotNull())
    return known.select("activity_id", "preferences.language", "preferences.timezone", "privacy.marketing_consent")


def checkout_features(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """What was true of its user when each checkout began, and whether it was completed within 24 hours.

    Returns activity_id, user_id, initiated_at; logins, page_views, initiated and completed checkouts of the 30 days
    before; language, timezone and marketing_consent as stored then; converted, NULL while the checkout's day is not
    over in the table. No other column depends on anything later than the checkout.
    """
    micros = F.unix_micros(F.col("occurred_at").cast("timestamp"))
    newest = activity.agg(F.max(micros)).first()[0] or 0
    rows = _activities(activity).select("activity_id", "user_id", "type", micros.alias("at"))
    rows = write_and_read(rows, f"{new_run_dir(activity.sparkSession, 'checkouts')}/rows")
    begun = rows.filter(F.col("type") == EG.CHECKOUT_INITIATED)
    return _activity_before(rows, newest).join(_sections_at(begun, changes), "activity_id").select(
        "activity_id", "user_id", F.timestamp_micros("begun_at").cast("timestamp_ntz").alias("initiated_at"),
        "logins", "page_views", "initiated", "completed", "language", "timezone", "marketing_consent", "converted")
