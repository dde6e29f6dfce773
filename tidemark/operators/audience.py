"""The marketing audience that may be shared with an advertising partner, and how it changed between two times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators import marketing as MK
from tidemark.operators.enrich import CONSENT_FIELD
from tidemark.sources import events as EV

# The only answer that allows sharing a user's data.
MAY_SHARE = "OPT_IN"
SHARED = ("email", "zipcode", "preferredTime", "campaignSegment")


def audience_changes(events: DataFrame, previous: str, current: str) -> DataFrame:
    """Users who joined, changed or left the shareable audience from one time to the other.

    At each time a user's newest event before it decides: the user is open to marketing and has answered exactly
    ``OPT_IN``. Returns userId, change (``add``, ``update`` or ``remove``) and the shared columns as they are now; they
    are all NULL for ``remove``, so that nothing about a withdrawn user is sent. Both times are found in one pass.
    """
    times = {"previous": previous, "current": current}
    event = F.struct("version", *EV.SECTIONS)
    newest = [F.max_by(event, F.when(F.col("kafka_ts") < F.lit(t).cast("timestamp_ntz"), F.col("version"))).alias(name)
              for name, t in times.items()]
    states = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("event")) for name in times]))
    latest = (EV.accepted_events(events, dedupe=False).groupBy("user_id").agg(*newest).select("user_id", states.alias("s"))
              .select("user_id", "s.name", "s.event.*"))
    sections = latest.select("user_id", "name", *[MK.section_object(J.parse(s)).alias(s) for s in ("profile", "preferences", "privacy")])
    zipcode = MK.text_value(J.field("profile", "zipcode"))
    profiles = sections.select("name", J.as_string(J.field("privacy", CONSENT_FIELD)).alias("answer"), *MK.campaign_columns(
        F.col("user_id"), F.col("profile"), F.col("preferences"), F.col("privacy"), zipcode))
    # Others are passed over inside the aggregate; a filter would parse the sections once more.
    member = F.col("eligibleAt").isNotNull() & (F.col("answer") == MAY_SHARE)
    both = profiles.groupBy("userId").agg(*[F.max(F.when(member & (F.col("name") == n), F.struct(*SHARED))).alias(n) for n in times])
    was, now = F.col("previous"), F.col("current")
    change = (F.when(was.isNull() & now.isNotNull(), "add").when(was.isNotNull() & now.isNull(), "remove")
              .when(was != now, "update"))
    return both.select("userId", change.alias("change"), *[F.col(f"current.{c}").alias(c) for c in SHARED]).filter(F.col("change").isNotNull())
