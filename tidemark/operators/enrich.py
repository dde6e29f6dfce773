"""Record enrichment: ZIP code into profiles, consent into privacy, key normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators import geo

CONSENT_FIELD = "doNotSellMyDataConsent"


def with_zipcode(profile_text: Column, zipcode: Column) -> Column:
    """The profile object with ``zipcode`` added or overwritten, other fields kept."""
    return J.set_fields(profile_text, {"zipcode": zipcode})


def profile_enrich(profiles: DataFrame, index: DataFrame, city: str = geo.CITY
                   ) -> tuple[DataFrame, DataFrame]:
    """Profiles with their containment ZIP set, and the rejects (no text address).

    ``profiles`` has user_id and profile (JSON text); ``index`` is the
    containment index. Returns (user_id, profile, zipcode) and (user_id, reason).
    Each different address is looked up once and joined back to its profiles.
    """
    addr = J.as_string(J.field(J.parse("profile"), "address"))
    withaddr = profiles.select("user_id", "profile", addr.alias("address"))
    rejects = (withaddr.filter(F.col("address").isNull())
               .select("user_id", F.lit("no_address").alias("reason")))
    m = geo.zip_match(withaddr, index, city)
    out = (m.filter(F.col("address").isNotNull())
           .select("user_id", with_zipcode(F.col("profile"), F.col("zipcode")).alias("profile"), "zipcode"))
    return out, rejects


def zip_backfill(latest: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Users whose winning key or ZIP differs between two editions of the address index, with their new profile.

    ``latest`` has user_id and profile (JSON text) of stored events; profiles without a text address are passed
    over. Each different address is looked up once in each edition; the ZIP stored in the profile does not matter.
    """
    address = F.when(J.is_object_text("profile"), J.as_string(J.field(J.parse("profile"), "address")))
    rows = latest.select("user_id", "profile", geo.gate_text(address).alias("a")).filter(F.col("a").isNotNull())
    for name, index in (("old", old), ("new", new)):
        found = geo.ContainmentIndex(index).winners(rows).select("a", F.col("key").alias(f"{name}_key"),
                                                                 F.col("postcode").alias(f"{name}_zipcode"))
        rows = rows.join(found, "a", "left").fillna(geo.NO_ZIP, [f"{name}_zipcode"])
    same = F.col("old_key").eqNullSafe(F.col("new_key")) & (F.col("old_zipcode") == F.col("new_zipcode"))
    return rows.filter(~same).select("user_id", "old_key", "new_key", "old_zipcode", "new_zipcode",
                                     with_zipcode(F.col("profile"), F.col("new_zipcode")).alias("profile"))


def consent_patch(privacy_text: Column, policy_value: Column, eligible: Column | None = None) -> Column:
    """Privacy with the policy's do-not-sell answer copied in verbatim.

    Unchanged when there is no answer (NULL), when ``eligible`` is false, or
    when the privacy value is not a JSON object.
    """
    ok = policy_value.isNotNull() & J.is_object_text(privacy_text)
    if eligible is not None:
        ok = ok & eligible
    return F.when(ok, J.set_fields(privacy_text, {CONSENT_FIELD: policy_value})).otherwise(privacy_text)


def consent_enrich(privacy: DataFrame, policy: DataFrame) -> DataFrame:
    """Each privacy row with the user's policy answer; no answer leaves it unchanged.

    The policy table has one row per user and grows with users, so it is joined
    by a shuffle on user_id rather than broadcast.
    """
    pol = policy.select("user_id", F.col(CONSENT_FIELD).alias("_answer"))
    return (privacy.join(pol, "user_id", "left")
            .select("user_id", consent_patch(F.col("privacy"), F.col("_answer")).alias("privacy")))


def user_key_normalize(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Rename a record's ``id`` to ``user_id`` as a 64-bit integer (``id`` wins).

    Adds ``user_id`` (NULL when neither field holds an exact integer) and
    rewrites the record without ``id`` and with ``user_id`` set to that number.
    """
    v = J.parse(record_col)
    uid = F.when(J.field(v, "id").isNotNull(), J.exact_long(J.field(v, "id"))).otherwise(
        J.exact_long(J.field(v, "user_id")))
    return records.withColumn("user_id", uid).withColumn(
        record_col, J.set_fields(F.col(record_col), {"user_id": F.col("user_id")}, drop=("id",)))
