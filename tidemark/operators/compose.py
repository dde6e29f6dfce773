"""Composing user records from the section tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.sources import changes as C


def full_user_view(profile: DataFrame, preferences: DataFrame, privacy: DataFrame,
                   compliance: DataFrame) -> DataFrame:
    """One row per profile with the other sections attached by left joins on user_id.

    Every table has one row per user, so the joins are one-to-one; all four
    sides are hash-partitioned on user_id once and the later joins reuse it.
    """
    out = profile.select("user_id", "profile")
    for df, name in ((preferences, "preferences"), (privacy, "privacy"), (compliance, "compliance")):
        out = out.join(df.select("user_id", name), "user_id", "left")
    return out


def orphan_sections(profile: DataFrame, preferences: DataFrame, privacy: DataFrame,
                    compliance: DataFrame) -> DataFrame:
    """Users with sections but no profile, and the sorted names of those sections.

    One aggregate over the union of the four key columns, instead of an
    anti-join: each user contributes at most four rows.
    """
    keys = None
    for df, name in ((profile, "profile"), (preferences, "preferences"),
                     (privacy, "privacy"), (compliance, "compliance")):
        k = df.select("user_id", F.lit(name).alias("section"))
        keys = k if keys is None else keys.unionByName(k)
    agg = keys.groupBy("user_id").agg(F.collect_set("section").alias("s"))
    return (agg.filter(~F.array_contains("s", "profile"))
            .select("user_id", F.array_sort("s").alias("sections")))


def section_merge(base: DataFrame, changes: DataFrame, section: str = "privacy") -> DataFrame:
    """Attach one section to each base user from its latest change, under the merge cases.

    The addition is the user's change of ``public.user_<section>`` with the
    highest log position among upserts whose after-image is valid JSON (user
    id: after.user_id, else key.user_id). Output: user_id, present, and the
    section value as JSON text (text that is JSON is parsed; other text is a
    JSON string; other values as they are; a record lacking the field gives
    the whole record).
    """
    rows = C.section_rows(changes, sections=(section,)).filter(F.col("op") != C.DELETE_OP)
    after = J.parse("after_json")
    key = J.parse("key_json")
    uid = F.coalesce(J.exact_long(J.field(after, "user_id")), J.exact_long(J.field(key, "user_id")))
    f = J.field(after, section)
    s = J.as_string(f)
    value = (F.when(f.isNull(), J.to_text(after))
             .when(J.is_text(f) & J.parse(s).isNotNull(), s)
             .otherwise(J.to_text(f)))
    adds = (rows.filter(after.isNotNull())
            .select(uid.alias("user_id"), "lsn", value.alias("v"))
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max_by(F.struct("v"), "lsn").alias("a")))
    return (base.select("user_id").join(adds, "user_id", "left")
            .select("user_id", F.col("a").isNotNull().alias("present"), F.col("a.v").alias(section)))
