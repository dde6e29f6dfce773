"""Jobs over the landed change records: routing, unwrapping, quarantine and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import monitoring as M
from tidemark.session import new_run_dir
from tidemark.sinks import tables as S
from tidemark.sources import changes as C
from tidemark.sources.tables import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_changes")


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the four user tables, labelled with their topic names."""
    return C.cdc_route(_changes(spark, data_dir))


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long changelog of after-images; deletes dropped, undecodable rows written to rejects."""
    rows, rejects = C.unwrap(_changes(spark, data_dir))
    rejects.write.parquet(f"{new_run_dir(spark, 'cdc_unwrap')}/rejects")
    return rows


def cdc_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages of the four user tables: after-images keyed by user."""
    return C.cdc_capture(_changes(spark, data_dir))


def change_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed change records with redelivered copies removed."""
    return C.dedupe_positions(_changes(spark, data_dir))


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records the event builder cannot use, written to a quarantine with the
    reason (accepted rows are not held back: they form the changelog of
    ``cdc_unwrap``). Returns the quarantine."""
    root = new_run_dir(spark, "change_quarantine")
    return S.write_and_read(C.change_quarantine(_changes(spark, data_dir)), f"{root}/quarantine")


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and not-null problems the source tables would refuse."""
    return M.key_constraints(_changes(spark, data_dir))


def section_change_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change volume per section and operation."""
    return M.section_change_counts_daily(_changes(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag per section: counts and approximate quantiles."""
    return M.ingest_lag_quantiles(_changes(spark, data_dir))


def consent_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments a user's marketing eligibility is withdrawn in their privacy history."""
    return M.consent_withdrawals(_changes(spark, data_dir))


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy versions as validity intervals with their marketing eligibility."""
    return M.consent_history(_changes(spark, data_dir))


def section_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old each section's current values are."""
    return M.section_freshness(_changes(spark, data_dir))


# Reference SQL (DuckDB) for routing: changes of the four tables, one per lsn.
CDC_ROUTE_SQL = """
SELECT DISTINCT 'user_domain.' || source.schema || '.' || source."table" AS topic,
       lsn, op, key_json, before_json, after_json
FROM user_changes
WHERE source.schema || '.' || source."table" IN
  ('public.user_profile', 'public.user_preferences', 'public.user_privacy', 'public.user_compliance')
"""

# Reference SQL (DuckDB) for the topic messages (deletes dropped).
CDC_CAPTURE_SQL = """
SELECT DISTINCT 'user_domain.' || source.schema || '.' || source."table" AS topic,
       lsn, key_json AS msg_key, after_json AS msg_value, source.ts AS commit_ts
FROM user_changes
WHERE source.schema || '.' || source."table" IN
  ('public.user_profile', 'public.user_preferences', 'public.user_privacy', 'public.user_compliance')
  AND op <> 'd'
"""

# Reference SQL (DuckDB) for the change records without redelivered copies.
CHANGE_DEDUPE_SQL = """
SELECT DISTINCT lsn, op, source, key_json, before_json, after_json, received_at FROM user_changes
"""

# Reference SQL (DuckDB) for the daily change volume.
SECTION_CHANGE_COUNTS_DAILY_SQL = """
SELECT CAST(source.ts AS DATE) AS day, substr(source."table", 6) AS section, op,
       count(DISTINCT lsn) AS changes
FROM user_changes
WHERE source.schema = 'public'
  AND source."table" IN ('user_profile', 'user_preferences', 'user_privacy', 'user_compliance')
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the quarantine: non-object after-images, missing user
# ids (after.user_id, else after.id, else key.user_id, as exact 64-bit integers or
# digit text), and profiles that are not JSON text of an object with a text address.
CHANGE_QUARANTINE_SQL = """
WITH c AS (
  SELECT DISTINCT lsn, op, substr(source."table", 6) AS section, after_json, key_json
  FROM user_changes
  WHERE source.schema = 'public'
    AND source."table" IN ('user_profile', 'user_preferences', 'user_privacy', 'user_compliance')),
j AS (SELECT lsn, op, section, try_cast(after_json AS JSON) AS a, try_cast(key_json AS JSON) AS k FROM c),
f AS (
  SELECT lsn, op, section, a, coalesce(json_type(a) = 'OBJECT', false) AS is_obj,
         coalesce(
           CASE WHEN json_type(a, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(a, '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(a, '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(a, '$.user_id') AS BIGINT) END,
           CASE WHEN json_type(a, '$.id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(a, '$.id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(a, '$.id'), '[0-9]+'))
                THEN try_cast(json_extract_string(a, '$.id') AS BIGINT) END,
           CASE WHEN json_type(k, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(k, '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(k, '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(k, '$.user_id') AS BIGINT) END) AS uid,
         coalesce(json_type(a, '$.profile') = 'VARCHAR'
                  AND json_type(try_cast(json_extract_string(a, '$.profile') AS JSON)) = 'OBJECT'
                  AND json_type(try_cast(json_extract_string(a, '$.profile') AS JSON), '$.address') = 'VARCHAR',
                  false) AS usable_profile
  FROM j)
SELECT lsn, section,
       CASE WHEN NOT is_obj THEN 'bad_json' WHEN uid IS NULL THEN 'no_user_id' ELSE 'bad_profile' END AS reason
FROM f
WHERE op <> 'd' AND (NOT is_obj OR uid IS NULL OR (section = 'profile' AND NOT usable_profile))
"""

# Reference SQL (DuckDB) shared by the queries below: decoded section changes, one per lsn.
DECODED_SECTION_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT lsn, op, substr(source."table", 6) AS section, source.ts AS ts, after_json, key_json,
         before_json
  FROM user_changes
  WHERE source.schema = 'public'
    AND source."table" IN ('user_profile', 'user_preferences', 'user_privacy', 'user_compliance')),
j AS (SELECT *, try_cast(after_json AS JSON) AS a, try_cast(key_json AS JSON) AS k FROM c),
f AS (
  SELECT lsn, op, section, ts, a, coalesce(json_type(a) = 'OBJECT', false) AS is_obj,
         coalesce(
           CASE WHEN json_type(a, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(a, '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(a, '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(a, '$.user_id') AS BIGINT) END,
           CASE WHEN json_type(a, '$.id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(a, '$.id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(a, '$.id'), '[0-9]+'))
                THEN try_cast(json_extract_string(a, '$.id') AS BIGINT) END,
           CASE WHEN json_type(k, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(k, '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(k, '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(k, '$.user_id') AS BIGINT) END) AS uid,
         coalesce(
           CASE WHEN json_type(k, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(k, '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(k, '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(k, '$.user_id') AS BIGINT) END,
           CASE WHEN json_type(try_cast(before_json AS JSON), '$.user_id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(try_cast(before_json AS JSON), '$.user_id') = 'VARCHAR'
                         AND regexp_full_match(json_extract_string(try_cast(before_json AS JSON), '$.user_id'), '[0-9]+'))
                THEN try_cast(json_extract_string(try_cast(before_json AS JSON), '$.user_id') AS BIGINT) END) AS del_uid,
         CASE section WHEN 'profile' THEN json_type(a, '$.profile')
                      WHEN 'preferences' THEN json_type(a, '$.preferences')
                      WHEN 'privacy' THEN json_type(a, '$.privacy')
                      ELSE json_type(a, '$.compliance') END AS section_type
  FROM j)
"""

# Reference SQL (DuckDB) for the key and not-null problems of snapshot reads and creates.
KEY_CONSTRAINTS_SQL = DECODED_SECTION_CHANGES_SQL + """
, chk AS (SELECT * FROM f WHERE op IN ('r', 'c') AND is_obj)
SELECT 'null_key' AS problem, section, CAST(NULL AS BIGINT) AS user_id, count(DISTINCT lsn) AS "rows"
FROM chk WHERE uid IS NULL GROUP BY section
UNION ALL
SELECT 'duplicate_key', section, uid, count(DISTINCT lsn) FROM chk WHERE uid IS NOT NULL
GROUP BY section, uid HAVING count(DISTINCT lsn) > 1
UNION ALL
SELECT 'null_section', section, uid, count(DISTINCT lsn) FROM chk
WHERE section_type IS NULL OR section_type = 'NULL' GROUP BY section, uid
"""

# Reference SQL (DuckDB) for withdrawals of marketing eligibility between privacy versions.
CONSENT_WITHDRAWALS_SQL = DECODED_SECTION_CHANGES_SQL + """
, v AS (
  SELECT lsn, uid, ts,
         CASE WHEN json_type(a, '$.privacy') = 'VARCHAR' THEN try_cast(json_extract_string(a, '$.privacy') AS JSON)
              WHEN json_type(a, '$.privacy') = 'OBJECT' THEN json_extract(a, '$.privacy') END AS p
  FROM f WHERE section = 'privacy' AND op <> 'd' AND is_obj AND uid IS NOT NULL),
e AS (
  SELECT lsn, uid, ts,
         coalesce(json_type(p, '$.gdpr_consent') = 'BOOLEAN' AND json_extract_string(p, '$.gdpr_consent') = 'true'
                  AND json_type(p, '$.marketing_consent') = 'BOOLEAN'
                  AND json_extract_string(p, '$.marketing_consent') = 'true', false) AS eligible
  FROM v WHERE json_type(p) = 'OBJECT'),
w AS (SELECT *, lag(eligible) OVER (PARTITION BY uid ORDER BY lsn) AS prev FROM e)
SELECT uid AS user_id, lsn, ts AS withdrawn_at FROM w WHERE prev AND NOT eligible
"""

# Long changelog rows (reference SQL part): a text section verbatim, another value
# as its JSON text, the whole after-image when the field is missing.
_UNWRAPPED_SQL = """
, g AS (
  SELECT *, CASE section WHEN 'profile' THEN '$.profile' WHEN 'preferences' THEN '$.preferences'
                         WHEN 'privacy' THEN '$.privacy' ELSE '$.compliance' END AS path
  FROM f WHERE op <> 'd' AND is_obj AND uid IS NOT NULL),
u AS (
  SELECT uid AS user_id, section,
         CASE WHEN section_type IS NULL THEN CAST(a AS VARCHAR)
              WHEN section_type = 'VARCHAR' THEN json_extract_string(a, path)
              ELSE CAST(json_extract(a, path) AS VARCHAR) END AS payload,
         lsn AS seq,
         CASE WHEN json_type(a, '$.updated_at') IN ('BIGINT', 'UBIGINT')
              THEN make_timestamp(try_cast(json_extract_string(a, '$.updated_at') AS BIGINT)) END AS updated_at
  FROM g)
"""

# Reference SQL (DuckDB) for the long changelog of after-images.
CDC_UNWRAP_SQL = DECODED_SECTION_CHANGES_SQL + _UNWRAPPED_SQL + """
SELECT user_id, section, payload, seq, updated_at FROM u
"""

# Reference SQL (DuckDB) for privacy versions as validity intervals, ended by the next version or a delete.
CONSENT_HISTORY_SQL = DECODED_SECTION_CHANGES_SQL + """
, v AS (
  SELECT lsn, op, CASE WHEN op = 'd' THEN del_uid ELSE uid END AS user_id, ts,
         CASE WHEN json_type(a, '$.privacy') = 'VARCHAR' THEN try_cast(json_extract_string(a, '$.privacy') AS JSON)
              WHEN json_type(a, '$.privacy') = 'OBJECT' THEN json_extract(a, '$.privacy') END AS p
  FROM f WHERE section = 'privacy' AND (op = 'd' OR is_obj)),
e AS (
  SELECT lsn, op, user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY lsn) AS valid_to,
         coalesce(json_type(p, '$.gdpr_consent') = 'BOOLEAN' AND json_extract_string(p, '$.gdpr_consent') = 'true'
                  AND json_type(p, '$.marketing_consent') = 'BOOLEAN'
                  AND json_extract_string(p, '$.marketing_consent') = 'true', false) AS eligible
  FROM v WHERE user_id IS NOT NULL AND (op = 'd' OR json_type(p) = 'OBJECT'))
SELECT user_id, lsn, valid_from, valid_to, eligible FROM e WHERE op <> 'd'
"""
