"""Jobs that derive marketing products, contract reports and engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import contracts as V
from tidemark.operators import engagement as EG
from tidemark.operators import links
from tidemark.operators import marketing as MK
from tidemark.operators import propensity
from tidemark.plans.users import current_enriched_users
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

# The reporting period of the active-user metric: [start, end) of occurred_at.
PERIOD = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
# Propensity: features from activity before this time, label after it.
PROPENSITY_CUTOFF = "2025-05-01 00:00:00"


def marketing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat marketing shape of each current user record."""
    return MK.marketing_profile(current_enriched_users(spark, data_dir))


def campaign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign shape of each current user record."""
    return MK.campaign_profile(current_enriched_users(spark, data_dir))


def validate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row checked against its contract; valid and rejected rows written apart."""
    return split_valid(spark, V.validate_profile(read_table(spark, data_dir, "user_profile")), "profile")


def validate_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preferences row checked against its contract; valid and rejected rows written apart."""
    return split_valid(spark, V.validate_preferences(read_table(spark, data_dir, "user_preferences")), "preferences")


def validate_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every privacy row checked against its contract; valid and rejected rows written apart."""
    return split_valid(spark, V.validate_privacy(read_table(spark, data_dir, "user_privacy")), "privacy")


def validate_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every compliance row checked against its contract; valid and rejected rows written apart."""
    return split_valid(spark, V.validate_compliance(read_table(spark, data_dir, "user_compliance")), "compliance")


def split_valid(spark: SparkSession, checked: DataFrame, name: str) -> DataFrame:
    """Write checked rows in one pass, partitioned by ``valid`` (valid=true is the clean
    output, valid=false the rejects with their violations); return both read back."""
    path = f"{new_run_dir(spark, 'validate_' + name)}/checked"
    checked.write.partitionBy("valid").parquet(path)
    return (checked.sparkSession.read.parquet(path)
            .select(*[F.col(c).cast("boolean").alias(c) if c == "valid" else F.col(c) for c in checked.columns]))


def section_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the four section tables validated: section, user_id, valid, violations."""
    out = None
    for section in ("profile", "preferences", "privacy", "compliance"):
        v = V.validate(read_table(spark, data_dir, f"user_{section}"), section)
        v = v.select(F.lit(section).alias("section"), "user_id", "valid", "violations")
        out = v if out is None else out.unionByName(v)
    return out


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_activity")


def login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per user; retried activity events count once."""
    return EG.login_counts(_activity(spark, data_dir))


def active_users_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the reporting period per preferred time zone (NULL: no preference)."""
    return EG.active_users_by_timezone(_activity(spark, data_dir),
                                       read_table(spark, data_dir, "user_preferences"), *PERIOD)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed and initiated checkout events and their ratio."""
    return EG.conversion_rate(_activity(spark, data_dir))


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three engagement metrics in long form, over the whole activity table."""
    return EG.engagement_metrics(_activity(spark, data_dir),
                                 read_table(spark, data_dir, "user_preferences"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day, from mergeable HLL sketches."""
    return EG.approx_daily_active_users(_activity(spark, data_dir))


def approx_aml_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile AML score per KYC status."""
    return EG.approx_aml_score_quantiles(read_table(spark, data_dir, "user_compliance"))


def account_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked through shared email addresses or phone numbers."""
    return links.account_link_clusters(read_table(spark, data_dir, "user_profile"))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile user's learned likelihood of completing a checkout."""
    return propensity.conversion_propensity(
        _activity(spark, data_dir), read_table(spark, data_dir, "user_profile"),
        read_table(spark, data_dir, "user_preferences"), read_table(spark, data_dir, "user_privacy"),
        PROPENSITY_CUTOFF)


# Reference SQL (DuckDB) for logins per user (copies of an activity id count once).
LOGIN_COUNTS_SQL = """
SELECT user_id, count(DISTINCT activity_id) AS login_count
FROM user_activity
WHERE user_id IS NOT NULL AND lower(trim(activity_type, ' \t\n\r')) = 'login'
GROUP BY user_id
"""

# Reference SQL (DuckDB) for checkout conversion.
CONVERSION_RATE_SQL = """
WITH c AS (
  SELECT count(DISTINCT activity_id) FILTER (WHERE lower(trim(activity_type, ' \t\n\r')) = 'checkout_completed') AS completed,
         count(DISTINCT activity_id) FILTER (WHERE lower(trim(activity_type, ' \t\n\r')) = 'checkout_initiated') AS initiated
  FROM user_activity)
SELECT completed, initiated,
       CAST(round(CAST(completed AS DECIMAL(38, 10)) / NULLIF(initiated, 0), 6) AS DECIMAL(18, 6)) AS conversion_rate
FROM c
"""

# Reference SQL (DuckDB) for active users per preferred time zone in the period.
ACTIVE_USERS_BY_TIMEZONE_SQL = """
WITH active AS (
  SELECT DISTINCT user_id FROM user_activity
  WHERE user_id IS NOT NULL AND occurred_at >= TIMESTAMP '2025-03-01' AND occurred_at < TIMESTAMP '2025-04-01'),
tz AS (
  SELECT user_id,
         CASE WHEN json_type(try_cast(preferences AS JSON), '$.timezone') = 'VARCHAR'
              THEN json_extract_string(try_cast(preferences AS JSON), '$.timezone') END AS timezone
  FROM user_preferences)
SELECT tz.timezone AS preferences_timezone, count(*) AS active_users
FROM active LEFT JOIN tz ON tz.user_id = active.user_id
GROUP BY 1
"""


# Reference SQL (DuckDB) for the compliance contract: required kyc_status and
# last_checked, the status list, a JSON-number aml_score within 0..100, and an
# RFC 3339 date-time (real date; hour, minute, second and offset in range).
VALIDATE_COMPLIANCE_SQL = r"""
WITH j AS (SELECT user_id, try_cast(compliance AS JSON) AS v FROM user_compliance),
t AS (
  SELECT user_id, v, coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
         json_type(v, '$.kyc_status') AS ks_t, json_extract_string(v, '$.kyc_status') AS ks,
         json_type(v, '$.aml_score') AS aml_t, try_cast(json_extract_string(v, '$.aml_score') AS DOUBLE) AS aml,
         json_type(v, '$.last_checked') AS lc_t, json_extract_string(v, '$.last_checked') AS lc
  FROM j),
d AS (
  SELECT *, regexp_extract(lc, '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-]([0-9]{2}):([0-9]{2}))$',
                           ['d', 'h', 'm', 's', 'f', 'z', 'oh', 'om']) AS p
  FROM t),
c AS (
  SELECT user_id, is_obj, list_sort(list_distinct(list_filter([
    CASE WHEN ks_t IS NULL THEN 'missing:kyc_status' END,
    CASE WHEN lc_t IS NULL THEN 'missing:last_checked' END,
    CASE WHEN ks_t IS NOT NULL AND ks_t <> 'VARCHAR' THEN 'type:kyc_status' END,
    CASE WHEN ks_t = 'VARCHAR' AND ks NOT IN ('pending', 'verified', 'failed') THEN 'enum:kyc_status' END,
    CASE WHEN aml_t IS NOT NULL AND aml_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:aml_score' END,
    CASE WHEN aml_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT (aml BETWEEN 0 AND 100) THEN 'range:aml_score' END,
    CASE WHEN lc_t IS NOT NULL AND lc_t <> 'VARCHAR' THEN 'type:last_checked' END,
    CASE WHEN lc_t = 'VARCHAR' AND NOT coalesce(
           p.d <> '' AND try_strptime(p.d, '%Y-%m-%d') IS NOT NULL
           AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59 AND TRY_CAST(p.s AS INT) <= 59
           AND (p.z = 'Z' OR (TRY_CAST(p.oh AS INT) <= 23 AND TRY_CAST(p.om AS INT) <= 59)), false)
         THEN 'format:last_checked' END], lambda x: x IS NOT NULL))) AS codes
  FROM d)
SELECT user_id, CASE WHEN is_obj THEN len(codes) = 0 ELSE false END AS valid,
       CASE WHEN is_obj THEN codes ELSE ['not_object'] END AS violations
FROM c
"""

# Reference SQL (DuckDB) for the privacy contract: required gdpr_consent and
# consent_timestamp, JSON booleans for both consents, an RFC 3339 date-time.
VALIDATE_PRIVACY_SQL = r"""
WITH j AS (SELECT user_id, try_cast(privacy AS JSON) AS v FROM user_privacy),
t AS (
  SELECT user_id, v, coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
         json_type(v, '$.gdpr_consent') AS g_t, json_type(v, '$.marketing_consent') AS m_t,
         json_type(v, '$.consent_timestamp') AS ct_t, json_extract_string(v, '$.consent_timestamp') AS ct
  FROM j),
d AS (
  SELECT *, regexp_extract(ct, '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-]([0-9]{2}):([0-9]{2}))$',
                           ['d', 'h', 'm', 's', 'f', 'z', 'oh', 'om']) AS p
  FROM t),
c AS (
  SELECT user_id, is_obj, list_sort(list_distinct(list_filter([
    CASE WHEN g_t IS NULL THEN 'missing:gdpr_consent' END,
    CASE WHEN ct_t IS NULL THEN 'missing:consent_timestamp' END,
    CASE WHEN g_t IS NOT NULL AND g_t <> 'BOOLEAN' THEN 'type:gdpr_consent' END,
    CASE WHEN m_t IS NOT NULL AND m_t <> 'BOOLEAN' THEN 'type:marketing_consent' END,
    CASE WHEN ct_t IS NOT NULL AND ct_t <> 'VARCHAR' THEN 'type:consent_timestamp' END,
    CASE WHEN ct_t = 'VARCHAR' AND NOT coalesce(
           p.d <> '' AND try_strptime(p.d, '%Y-%m-%d') IS NOT NULL
           AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59 AND TRY_CAST(p.s AS INT) <= 59
           AND (p.z = 'Z' OR (TRY_CAST(p.oh AS INT) <= 23 AND TRY_CAST(p.om AS INT) <= 59)), false)
         THEN 'format:consent_timestamp' END], lambda x: x IS NOT NULL))) AS codes
  FROM d)
SELECT user_id, CASE WHEN is_obj THEN len(codes) = 0 ELSE false END AS valid,
       CASE WHEN is_obj THEN codes ELSE ['not_object'] END AS violations
FROM c
"""

# Reference SQL (DuckDB) for the preferences contract: required language and
# timezone as text, the language list, and two arrays whose items must all be
# text from their lists (empty arrays are valid).
VALIDATE_PREFERENCES_SQL = r"""
WITH j AS (SELECT user_id, try_cast(preferences AS JSON) AS v FROM user_preferences),
t AS (
  SELECT user_id, coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
         json_type(v, '$.language') AS l_t, json_extract_string(v, '$.language') AS l,
         json_type(v, '$.timezone') AS tz_t,
         json_type(v, '$.notification_channels') AS nc_t,
         coalesce(list_bool_and(list_transform(json_extract(v, '$.notification_channels[*]'),
           lambda x: coalesce(json_type(x) = 'VARCHAR' AND json_extract_string(x, '$') IN ('email', 'sms', 'push'), false))), true) AS nc_ok,
         json_type(v, '$.notification_time') AS nt_t,
         coalesce(list_bool_and(list_transform(json_extract(v, '$.notification_time[*]'),
           lambda x: coalesce(json_type(x) = 'VARCHAR' AND json_extract_string(x, '$') IN ('morning', 'daytime', 'evening', 'night'), false))), true) AS nt_ok
  FROM j),
c AS (
  SELECT user_id, is_obj, list_sort(list_distinct(list_filter([
    CASE WHEN l_t IS NULL THEN 'missing:language' END,
    CASE WHEN tz_t IS NULL THEN 'missing:timezone' END,
    CASE WHEN l_t IS NOT NULL AND l_t <> 'VARCHAR' THEN 'type:language' END,
    CASE WHEN tz_t IS NOT NULL AND tz_t <> 'VARCHAR' THEN 'type:timezone' END,
    CASE WHEN l_t = 'VARCHAR' AND l NOT IN ('en', 'fr', 'de', 'es') THEN 'enum:language' END,
    CASE WHEN nc_t IS NOT NULL AND nc_t <> 'ARRAY' THEN 'type:notification_channels' END,
    CASE WHEN nc_t = 'ARRAY' AND NOT nc_ok THEN 'enum:notification_channels' END,
    CASE WHEN nt_t IS NOT NULL AND nt_t <> 'ARRAY' THEN 'type:notification_time' END,
    CASE WHEN nt_t = 'ARRAY' AND NOT nt_ok THEN 'enum:notification_time' END], lambda x: x IS NOT NULL))) AS codes
  FROM t)
SELECT user_id, CASE WHEN is_obj THEN len(codes) = 0 ELSE false END AS valid,
       CASE WHEN is_obj THEN codes ELSE ['not_object'] END AS violations
FROM c
"""

# Reference SQL (DuckDB) for the profile contract: required id, full_name and
# email; text types; an email address form and a real YYYY-MM-DD birth date.
VALIDATE_PROFILE_SQL = r"""
WITH j AS (SELECT user_id, try_cast(profile AS JSON) AS v FROM user_profile),
t AS (
  SELECT user_id, coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
         json_type(v, '$.id') AS id_t, json_type(v, '$.full_name') AS fn_t, json_type(v, '$.name') AS n_t,
         json_type(v, '$.email') AS e_t, json_extract_string(v, '$.email') AS e,
         json_type(v, '$.dob') AS d_t, json_extract_string(v, '$.dob') AS d,
         json_type(v, '$.phone') AS p_t, json_type(v, '$.address') AS a_t
  FROM j),
c AS (
  SELECT user_id, is_obj, list_sort(list_distinct(list_filter([
    CASE WHEN id_t IS NULL THEN 'missing:id' END,
    CASE WHEN fn_t IS NULL THEN 'missing:full_name' END,
    CASE WHEN e_t IS NULL THEN 'missing:email' END,
    CASE WHEN id_t IS NOT NULL AND id_t <> 'VARCHAR' THEN 'type:id' END,
    CASE WHEN n_t IS NOT NULL AND n_t <> 'VARCHAR' THEN 'type:name' END,
    CASE WHEN e_t IS NOT NULL AND e_t <> 'VARCHAR' THEN 'type:email' END,
    CASE WHEN d_t IS NOT NULL AND d_t <> 'VARCHAR' THEN 'type:dob' END,
    CASE WHEN p_t IS NOT NULL AND p_t <> 'VARCHAR' THEN 'type:phone' END,
    CASE WHEN a_t IS NOT NULL AND a_t <> 'VARCHAR' THEN 'type:address' END,
    CASE WHEN e_t = 'VARCHAR' AND NOT regexp_full_match(e, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN 'format:email' END,
    CASE WHEN d_t = 'VARCHAR' AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(d, '%Y-%m-%d') IS NOT NULL) THEN 'format:dob' END],
    lambda x: x IS NOT NULL))) AS codes
  FROM t)
SELECT user_id, CASE WHEN is_obj THEN len(codes) = 0 ELSE false END AS valid,
       CASE WHEN is_obj THEN codes ELSE ['not_object'] END AS violations
FROM c
"""
