"""Jobs over the address points: indexes and ZIP-code lookups of profile addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import geo, streets
from tidemark.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_points")


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id and address of profiles whose address is text."""
    return (geo.profile_addresses(read_table(spark, data_dir, "user_profile"))
            .filter(F.col("address").isNotNull()))


def geojson_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address features, one per line, missing fields as empty text."""
    return geo.geojson_lines_scan(_points(spark, data_dir))


def zip_index_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The containment index (first postcode per 'number street' key wins)."""
    return geo.zip_index_first_wins(_points(spark, data_dir))


def postcode_index_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact index (last postcode per 'number street,city,region' key wins)."""
    return geo.postcode_index_last_wins(_points(spark, data_dir))


def address_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each profile address lies in the served city."""
    return geo.address_gate(geo.profile_addresses(read_table(spark, data_dir, "user_profile")))


def zip_contains_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP code of each profile address by containment against the index."""
    return geo.zip_contains_lookup(_addresses(spark, data_dir),
                                   geo.zip_index_first_wins(_points(spark, data_dir)))


def postcode_exact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode of each profile address by exact 'street,city,region' match."""
    return geo.postcode_exact_lookup(_addresses(spark, data_dir),
                                     geo.postcode_index_last_wins(_points(spark, data_dir)))


def zip_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How profile addresses fare in ZIP enrichment."""
    return geo.zip_enrichment_coverage(_addresses(spark, data_dir),
                                       geo.zip_index_first_wins(_points(spark, data_dir)))


def zip_nearest_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP code of the nearest known house for profile addresses that no index key matches."""
    return streets.zip_nearest_house(_addresses(spark, data_dir), _points(spark, data_dir))


# Reference SQL (DuckDB) for the line-per-feature scan.
GEOJSON_LINES_SCAN_SQL = """
SELECT line_no, coalesce(properties.number, '') AS number, coalesce(properties.street, '') AS street,
       coalesce(properties.city, '') AS city, coalesce(properties.region, '') AS region,
       coalesce(properties.postcode, '') AS postcode
FROM address_points WHERE properties IS NOT NULL
"""

# Reference SQL (DuckDB) for the exact index, last feature winning.
POSTCODE_INDEX_LAST_WINS_SQL = """
SELECT lower(coalesce(properties.number, '') || ' ' || coalesce(properties.street, '') || ','
             || coalesce(properties.city, '') || ',' || coalesce(properties.region, '')) AS key,
       arg_max(coalesce(properties.postcode, ''), line_no) AS postcode,
       max(line_no) AS last_line
FROM address_points WHERE properties IS NOT NULL
GROUP BY 1
"""

# Reference SQL (DuckDB) for the containment index: trims characters U+0000..U+0020.
ZIP_INDEX_FIRST_WINS_SQL = """
WITH ctl AS (SELECT string_agg(chr(CAST(i AS INTEGER)), '') AS c FROM range(0, 33) t(i)),
f AS (
  SELECT line_no,
         trim(lower(coalesce(properties.number, '')), (SELECT c FROM ctl)) AS n,
         trim(lower(coalesce(properties.street, '')), (SELECT c FROM ctl)) AS s,
         trim(coalesce(properties.postcode, ''), (SELECT c FROM ctl)) AS p
  FROM address_points WHERE properties IS NOT NULL)
SELECT n || ' ' || s AS key, arg_min(p, line_no) AS postcode, min(line_no) AS first_line
FROM f WHERE n || ' ' || s <> ' '
GROUP BY 1
"""

# Reference SQL (DuckDB) for the city gate of profile addresses.
ADDRESS_GATE_SQL = """
WITH a AS (
  SELECT user_id,
         CASE WHEN json_type(try_cast(profile AS JSON), '$.address') = 'VARCHAR'
              THEN json_extract_string(try_cast(profile AS JSON), '$.address') END AS address
  FROM user_profile)
SELECT user_id, address, contains(replace(lower(address), ',', ''), 'san jose') AS passes FROM a
"""

# Reference SQL (DuckDB) for the containment ZIP: a plain theta join with contains,
# the longest key winning, then the lowest first line; '00000' when gated out or unmatched.
ZIP_CONTAINS_LOOKUP_SQL = "WITH idx AS (" + ZIP_INDEX_FIRST_WINS_SQL + """),
p AS (
  SELECT user_id, json_extract_string(try_cast(profile AS JSON), '$.address') AS address
  FROM user_profile WHERE json_type(try_cast(profile AS JSON), '$.address') = 'VARCHAR'),
g AS (SELECT *, replace(lower(address), ',', '') AS a FROM p),
m AS (
  SELECT g.user_id, idx.postcode,
         row_number() OVER (PARTITION BY g.user_id ORDER BY length(idx.key) DESC, idx.first_line) AS rn
  FROM g JOIN idx ON contains(g.a, 'san jose') AND (contains(g.a, idx.key) OR contains(idx.key, g.a)))
SELECT g.user_id, g.address,
       CASE WHEN contains(g.a, 'san jose') AND m.user_id IS NOT NULL THEN m.postcode ELSE '00000' END AS zipcode
FROM g LEFT JOIN m ON m.user_id = g.user_id AND m.rn = 1
"""

# Reference SQL (DuckDB) for the exact postcode of 'street, city, region' addresses.
POSTCODE_EXACT_LOOKUP_SQL = "WITH idx AS (" + POSTCODE_INDEX_LAST_WINS_SQL + """),
p AS (
  SELECT user_id, json_extract_string(try_cast(profile AS JSON), '$.address') AS address
  FROM user_profile WHERE json_type(try_cast(profile AS JSON), '$.address') = 'VARCHAR'),
k AS (
  SELECT user_id, address, string_split(address, ', ') AS parts FROM p)
SELECT k.user_id, k.address, coalesce(idx.postcode, 'UNKNOWN') AS postcode
FROM k LEFT JOIN idx
  ON len(k.parts) = 3 AND idx.key = lower(k.parts[1] || ',' || k.parts[2] || ',' || k.parts[3])
"""

# Reference SQL (DuckDB) for how profile addresses fare in ZIP enrichment.
ZIP_ENRICHMENT_COVERAGE_SQL = "WITH idx AS (" + ZIP_INDEX_FIRST_WINS_SQL + """),
p AS (
  SELECT user_id, json_extract_string(try_cast(profile AS JSON), '$.address') AS address
  FROM user_profile WHERE json_type(try_cast(profile AS JSON), '$.address') = 'VARCHAR'),
g AS (SELECT *, replace(lower(address), ',', '') AS a FROM p),
m AS (
  SELECT g.user_id, idx.postcode,
         row_number() OVER (PARTITION BY g.user_id ORDER BY length(idx.key) DESC, idx.first_line) AS rn
  FROM g JOIN idx ON contains(g.a, 'san jose') AND (contains(g.a, idx.key) OR contains(idx.key, g.a))),
o AS (
  SELECT CASE WHEN NOT contains(g.a, 'san jose') THEN 'gated_out'
              WHEN m.user_id IS NULL THEN 'unmatched'
              WHEN m.postcode = '' THEN 'matched_empty' ELSE 'matched' END AS outcome
  FROM g LEFT JOIN m ON m.user_id = g.user_id AND m.rn = 1)
SELECT outcome, count(*) AS users, count(*) / sum(count(*)) OVER () AS share FROM o GROUP BY outcome
"""
