"""Monitoring of the capture: volumes, lag, key problems and consent history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators.common import with_previous
from tidemark.sources import changes as C

# Capture lag above which a change record counts as late, in seconds.
LATE_AFTER_SECONDS = 3600
# Relative rank accuracy of approximate quantiles: 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def section_change_counts_daily(changes: DataFrame) -> DataFrame:
    """Distinct changes per UTC commit day, section and operation.

    Counting distinct log positions removes redelivered copies inside the
    aggregate: Spark shuffles on (group, lsn), so no group lands in one task.
    """
    rows = C.section_rows(changes)
    return (rows.groupBy(F.to_date("source.ts").alias("day"), "section", "op")
            .agg(F.count_distinct("lsn").alias("changes")))


def ingest_lag_quantiles(changes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Capture lag (arrival minus commit, seconds) per section: count, late count, quantiles."""
    rows = C.dedupe_positions(C.section_rows(changes))
    lag = (F.unix_micros(F.col("received_at").cast("timestamp"))
           - F.unix_micros(F.col("source.ts").cast("timestamp"))) / F.lit(1e6)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (rows.select("section", lag.alias("lag"))
            .groupBy("section")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late"),
                 q.alias("q"))
            .select("section", "n", "late", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def key_constraints(changes: DataFrame) -> DataFrame:
    """Key and not-null problems the source tables would refuse.

    Checked rows: snapshot reads and creates with an object after-image.
    ``null_key``: no user id; ``duplicate_key``: a (section, user) on more than
    one row; ``null_section``: the section field missing or JSON null. Rows
    count distinct log positions.

    One scan and one aggregate: per (section, user) the distinct checked rows
    and the distinct checked rows with a null section; Spark shuffles distinct
    counts on (group, lsn), so a hot user is spread over all tasks.
    """
    d = C.decode(C.section_rows(changes))
    after = J.parse("after_json")
    sec = C._section_field(after)
    narrow = d.select(
        "section", "user_id", "lsn",
        (F.col("op").isin("r", "c") & F.col("after_is_object")).alias("checked"),
        (sec.isNull() | J.is_vnull(sec)).alias("null_section"))
    agg = narrow.groupBy("section", "user_id").agg(
        F.count_distinct(F.when(F.col("checked"), F.col("lsn"))).alias("n"),
        F.count_distinct(F.when(F.col("checked") & F.col("null_section"), F.col("lsn"))).alias("nn"))
    uid = F.col("user_id")

    def problem(name: str, rows: str, cond) -> F.Column:
        return F.when(cond, F.struct(F.lit(name).alias("problem"), F.col(rows).alias("rows")))

    found = F.array_compact(F.array(
        problem("null_key", "n", uid.isNull() & (F.col("n") > 0)),
        problem("duplicate_key", "n", uid.isNotNull() & (F.col("n") > 1)),
        problem("null_section", "nn", F.col("nn") > 0)))
    return (agg.select("section", "user_id", F.explode(found).alias("p"))
            .select("p.problem", "section", "user_id", "p.rows"))


def privacy_versions(changes: DataFrame, deletes: bool = False) -> DataFrame:
    """Privacy versions per user: (user_id, lsn, ts, is_delete, eligible), one per log position.

    Versions are non-delete privacy changes whose value (JSON text or a nested
    object) is an object; with ``deletes`` the deletes of known users are rows
    too, never eligible. Changes are decoded to narrow columns before
    redelivered copies are removed (copies decode alike), so the
    de-duplication shuffles small rows. The result is checkpointed, because the
    ordered comparisons read it twice.
    """
    d = C.decode(C.section_rows(changes, sections=("privacy",)))
    after = J.parse("after_json")
    f = J.field(after, "privacy")
    obj = F.when(J.is_text(f), J.parse(J.as_string(f))).otherwise(f)
    narrow = d.select("user_id", "lsn", "ts", "is_delete", obj.alias("_v"))
    counts = F.when(F.col("is_delete"), F.lit(deletes)).otherwise(J.is_object(F.col("_v")))
    narrow = narrow.select(
        "user_id", "lsn", "ts", "is_delete",
        (F.col("user_id").isNotNull() & counts).alias("is_version"),
        (~F.col("is_delete") & J.is_true(J.field(F.col("_v"), "gdpr_consent"))
         & J.is_true(J.field(F.col("_v"), "marketing_consent"))).alias("eligible"))
    return (narrow.dropDuplicates(["lsn"]).filter("is_version")
            .select("user_id", "lsn", "ts", "is_delete", "eligible").checkpoint())


def consent_history(changes: DataFrame) -> DataFrame:
    """Each privacy version as a validity interval: valid_from its commit time,
    valid_to the commit time of the next version or delete (NULL while current), and eligibility.

    Joining activity to these intervals gives the consent in force at any time; after a
    delete there is none.
    """
    versions = privacy_versions(changes, deletes=True).withColumn("_desc", -F.col("lsn")).withColumn(
        "_next", F.struct("ts"))
    withnext = with_previous(versions, "user_id", "_desc", "_next").filter(~F.col("is_delete"))
    return withnext.select("user_id", "lsn", F.col("ts").alias("valid_from"),
                           F.col("prev__next.ts").alias("valid_to"), "eligible")


# Age (days before the newest commit in the log) above which a current section value is stale.
STALE_AFTER_DAYS = 90


def section_freshness(changes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """How old each section's current values are, to spot sections that stopped changing.

    Per section: users with a current value (latest accepted change), how many
    of those are older than ``STALE_AFTER_DAYS`` before the newest commit in
    the log, and the median and 90th percentile age in days (approximate).
    """
    rows = C.section_rows(changes)
    # The newest commit of the section tables: one value, read from the commit-time column only.
    newest = rows.agg(F.max("source.ts")).first()[0]
    d = C.decode(rows)
    latest = (d.groupBy("user_id", "section")
              .agg(F.max_by(F.col("ts"), F.when(C.counts_as_version("drop"), F.col("lsn"))).alias("ts"))
              .filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull()))
    age = ((F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp")))
           / F.lit(86_400e6))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (latest.select("section", age.alias("age"))
            .groupBy("section")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("age") > STALE_AFTER_DAYS).alias("stale_users"),
                 q.alias("q"))
            .select("section", "users", "stale_users", F.col("q")[0].alias("p50_age_days"),
                    F.col("q")[1].alias("p90_age_days")))


def consent_withdrawals(changes: DataFrame) -> DataFrame:
    """Each privacy version that is not marketing-eligible right after one that was.

    Versions are ordered by log position per user. Eligible means
    ``gdpr_consent`` and ``marketing_consent`` are both JSON ``true``.
    """
    withprev = with_previous(privacy_versions(changes), "user_id", "lsn", "eligible")
    return (withprev.filter(~F.col("eligible") & F.col("prev_has") & F.col("prev_eligible"))
            .select("user_id", "lsn", F.col("ts").alias("withdrawn_at")))
