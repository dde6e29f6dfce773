"""Jobs that answer "what is each user's current record?" from the change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsonx import is_object_text
from tidemark.operators import builder as B
from tidemark.operators import changelog as L
from tidemark.operators import compose
from tidemark.operators import enrich as E
from tidemark.operators import geo
from tidemark.plans.capture import CDC_UNWRAP_SQL
from tidemark.sources import changes as C
from tidemark.session import new_run_dir
from tidemark.sinks import tables as S
from tidemark.sources.tables import read_table

SECTION_TABLES = ("user_profile", "user_preferences", "user_privacy", "user_compliance")


def enriched_users(changes: DataFrame, points: DataFrame, policy: DataFrame | None = None,
                   city: str = geo.CITY) -> DataFrame:
    """Current enriched record per user with a usable profile (batch form of the builder).

    Columns: user_id, updated_at (of the profile version used), profile (with
    its ZIP), preferences, privacy (with the consent answer when ``policy`` is
    given), compliance, zipcode.
    """
    # The state is read twice: for its addresses and for its rows.
    state = S.write_and_read(B.enriched_state(changes), f"{new_run_dir(changes.sparkSession, 'section_state')}/users")
    rows = B.enriched_rows(state, geo.ContainmentIndex(geo.zip_index_first_wins(points), city), policy)
    return rows.filter(~F.col(B.TOMBSTONE)).drop("version", B.TOMBSTONE)


def current_enriched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch answer to "what is each user's current enriched record?"."""
    e = enriched_users(read_table(spark, data_dir, "user_changes"),
                       read_table(spark, data_dir, "address_points"))
    return e.select("user_id", "profile", "preferences", "privacy", "compliance", "zipcode")


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current enriched record as a keyed JSON message (absent sections
    omitted), written to the event sink; returns the messages read back."""
    e = enriched_users(read_table(spark, data_dir, "user_changes"),
                       read_table(spark, data_dir, "address_points"))
    sink = new_run_dir(spark, "event_publish")
    return S.write_and_read(B.event_messages(e, with_updated_at=False), f"{sink}/messages")


def changelog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value per user and section of the unwrapped changelog, in log order."""
    # The reduction keeps the highest position, so redelivered copies need no removal.
    return L.changelog_latest(C.cdc_unwrap(read_table(spark, data_dir, "user_changes"), dedupe=False))


def user_state_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    """Each user's joined record as it stood at commit time ``as_of``."""
    return L.user_state_as_of(read_table(spark, data_dir, "user_changes"), as_of)


def business_event_join_batch(spark: SparkSession, data_dir: str, deletes: str = "drop") -> DataFrame:
    """The four-way user join over the whole changelog, in one batch."""
    return L.business_event_join(read_table(spark, data_dir, "user_changes"), deletes)


def full_user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profile with the other three sections attached by left joins."""
    return compose.full_user_view(*[read_table(spark, data_dir, t) for t in SECTION_TABLES])


def orphan_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who have sections but no profile, and which sections they have."""
    return compose.orphan_sections(*[read_table(spark, data_dir, t) for t in SECTION_TABLES])


def section_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy attached to each profile user from the latest privacy change."""
    return compose.section_merge(read_table(spark, data_dir, "user_profile"),
                                 read_table(spark, data_dir, "user_changes"), "privacy")


def profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with their containment ZIP code added or overwritten."""
    out, rejects = E.profile_enrich(read_table(spark, data_dir, "user_profile"),
                                    geo.zip_index_first_wins(read_table(spark, data_dir, "address_points")))
    rejects.write.parquet(f"{new_run_dir(spark, 'profile_enrich')}/rejects")
    return out


def consent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy sections with the policy service's do-not-sell answer copied in."""
    return E.consent_enrich(read_table(spark, data_dir, "user_privacy"),
                            read_table(spark, data_dir, "consent_policy"))


def user_key_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile change records with ``id`` renamed to a 64-bit ``user_id``."""
    rows = C.dedupe_positions(C.section_rows(read_table(spark, data_dir, "user_changes"),
                                             sections=("profile",)))
    recs = rows.filter(is_object_text("after_json")).select("lsn", F.col("after_json").alias("record"))
    return E.user_key_normalize(recs).select("lsn", "user_id", "record")


# Reference SQL (DuckDB) for the left-join view of the section tables.
FULL_USER_VIEW_SQL = """
SELECT p.user_id, p.profile, f.preferences, v.privacy, c.compliance
FROM user_profile p
LEFT JOIN user_preferences f ON f.user_id = p.user_id
LEFT JOIN user_privacy v ON v.user_id = p.user_id
LEFT JOIN user_compliance c ON c.user_id = p.user_id
"""

# Reference SQL (DuckDB) for users with sections but no profile.
ORPHAN_SECTIONS_SQL = """
WITH s AS (
  SELECT user_id, 'preferences' AS section FROM user_preferences
  UNION ALL SELECT user_id, 'privacy' FROM user_privacy
  UNION ALL SELECT user_id, 'compliance' FROM user_compliance)
SELECT user_id, list_sort(list(DISTINCT section)) AS sections
FROM s WHERE user_id NOT IN (SELECT user_id FROM user_profile WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

# Reference SQL (DuckDB) for the last value per user and section, in log order.
CHANGELOG_LATEST_SQL = "WITH un AS (" + CDC_UNWRAP_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, section ORDER BY seq DESC) AS rn FROM un)
SELECT user_id, section, payload, seq, updated_at FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for the four-way user join over the change log: per user
# and section the accepted change with the highest lsn gives the value (text that
# is JSON as is, other text as a JSON string, other values as their JSON text, the
# whole after-image when the field is missing); users without a profile are absent.
BUSINESS_EVENT_JOIN_SQL = "WITH d AS (" + CDC_UNWRAP_SQL.replace(
    "SELECT user_id, section, payload, seq, updated_at FROM u", "SELECT * FROM g") + """),
vals AS (
  SELECT uid, section, lsn,
         CASE WHEN section_type IS NULL THEN CAST(a AS VARCHAR)
              WHEN section_type = 'NULL' THEN NULL
              WHEN section_type = 'VARCHAR' THEN
                CASE WHEN try_cast(json_extract_string(a, path) AS JSON) IS NOT NULL THEN json_extract_string(a, path)
                     ELSE CAST(to_json(json_extract_string(a, path)) AS VARCHAR) END
              ELSE CAST(json_extract(a, path) AS VARCHAR) END AS value
  FROM d WHERE op IN ('r', 'c', 'u')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid, section ORDER BY lsn DESC) AS rn FROM vals)
  WHERE rn = 1)
SELECT p.uid AS user_id, p.value AS profile, f.value AS preferences, v.value AS privacy, c.value AS compliance
FROM latest p
LEFT JOIN latest f ON f.uid = p.uid AND f.section = 'preferences'
LEFT JOIN latest v ON v.uid = p.uid AND v.section = 'privacy'
LEFT JOIN latest c ON c.uid = p.uid AND c.section = 'compliance'
WHERE p.section = 'profile'
"""

# Reference SQL (DuckDB) for the user join as of commit time 2025-04-01T00:00:00.
USER_STATE_AS_OF_SQL = BUSINESS_EVENT_JOIN_SQL.replace(
    "FROM d WHERE op IN ('r', 'c', 'u')",
    "FROM d WHERE op IN ('r', 'c', 'u') AND ts <= TIMESTAMP '2025-04-01 00:00:00'")
