"""Address indexes and ZIP-code lookups.

Two indexes are built from address points (one GeoJSON feature per line, in
file order):

* the *containment* index: key ``number street`` lower-cased and trimmed, the
  first feature's postcode winning (even when empty), city ignored;
* the *exact* index: key ``number street,city,region`` lower-cased, untrimmed,
  the last feature's postcode winning.

Both are keyed ``min_by`` / ``max_by`` aggregates over the line number.

The containment lookup matches a profile address ``a`` (lower-cased, commas
removed, and containing the served city) to every key ``k`` with ``a``
containing ``k`` or ``k`` containing ``a``; the longest key wins, then the
lowest first line. A theta join like this would be a nested loop over all
addresses and keys, so it is rewritten as equi-joins:

* keys of at least ``GRAM`` characters join on their first ``GRAM`` characters
  against every ``GRAM``-character substring of ``a``, then ``contains`` verifies;
* shorter keys join on equality against the substrings of ``a`` of their length;
* a key can contain ``a`` only if it contains the city text, since ``a`` does;
  those few keys are exploded into their substrings and joined on equality.

Every different address is looked up once. The joins run against the
(size-checked) broadcast index; one aggregate per address then picks the winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.functions import text as T
from tidemark.operators.common import broadcast_if_small
from tidemark.session import new_run_dir

# The served city, and the ZIP codes reported when an address has no match.
CITY = "san jose"
NO_ZIP = "00000"
UNKNOWN_POSTCODE = "UNKNOWN"
# Substring length of the containment equi-join.
GRAM = 8

PROPS = ["number", "street", "city", "region", "postcode"]


def address_features(points: DataFrame, order: str = "line_no") -> DataFrame:
    """Features with properties: their file-order column and the five address fields
    verbatim (nulls kept). ``order`` is ``line_no`` for the stored table, or any
    orderable column giving file order (see ``geojson.geojson_lines_read``)."""
    return (points.filter(F.col("properties").isNotNull())
            .select(F.col(order).alias("line_no"), *[F.col(f"properties.{p}").alias(p) for p in PROPS]))


def geojson_lines_scan(points: DataFrame) -> DataFrame:
    """Address features with missing fields defaulted to empty text."""
    return address_features(points).select(
        "line_no", *[F.coalesce(F.col(p), F.lit("")).alias(p) for p in PROPS])


def zip_index_first_wins(points: DataFrame, order: str = "line_no") -> DataFrame:
    """Containment index: key, postcode of its first feature, and that line number."""
    f = address_features(points, order)
    number = T.java_trim(F.lower(F.coalesce("number", F.lit(""))))
    street = T.java_trim(F.lower(F.coalesce("street", F.lit(""))))
    postcode = T.java_trim(F.coalesce("postcode", F.lit("")))
    keyed = (f.select(F.concat(number, F.lit(" "), street).alias("key"),
                      postcode.alias("postcode"), "line_no")
             .filter(F.col("key") != " "))
    return (keyed.groupBy("key")
            .agg(F.min_by(F.struct("postcode", "line_no"), "line_no").alias("w"))
            .select("key", F.col("w.postcode").alias("postcode"),
                    F.col("w.line_no").alias("first_line")))


def exact_key(number: Column, street: Column, city: Column, region: Column) -> Column:
    return F.lower(F.concat(number, F.lit(" "), street, F.lit(","), city, F.lit(","), region))


def postcode_index_last_wins(points: DataFrame, order: str = "line_no") -> DataFrame:
    """Exact index: key, postcode of its last feature, and that line number."""
    f = address_features(points, order)
    e = {p: F.coalesce(p, F.lit("")) for p in PROPS}
    keyed = f.select(exact_key(e["number"], e["street"], e["city"], e["region"]).alias("key"),
                     e["postcode"].alias("postcode"), "line_no")
    return (keyed.groupBy("key")
            .agg(F.max_by(F.struct("postcode", "line_no"), "line_no").alias("w"))
            .select("key", F.col("w.postcode").alias("postcode"),
                    F.col("w.line_no").alias("last_line")))


def profile_addresses(profiles: DataFrame, text_col: str = "profile") -> DataFrame:
    """user_id and the profile's address when it is text (NULL otherwise)."""
    addr = J.as_string(J.field(J.parse(text_col), "address"))
    return profiles.select("user_id", addr.alias("address"))


def gate_text(address: Column) -> Column:
    """The address as the gate and the containment match see it."""
    return F.replace(F.lower(address), F.lit(","), F.lit(""))


def address_gate(addresses: DataFrame, city: str = CITY) -> DataFrame:
    """passes = the lower-cased, comma-free address contains the city text."""
    return addresses.select("user_id", "address",
                            gate_text(F.col("address")).contains(city).alias("passes"))


def _substring_at(s: Column, m: int):
    """Element function for ``transform``: the length-``m`` substring at a start position."""
    return lambda i: F.substring(s, i, F.lit(m))


def _substrings(s: Column, lengths: list[int]) -> Column:
    """Array of all substrings of ``s`` of the given lengths (empty when shorter)."""
    parts = []
    for m in lengths:
        n = F.length(s) - m + 1
        starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(starts, _substring_at(s, m)))
    return F.array_distinct(F.flatten(F.array(*parts))) if len(parts) > 1 else F.array_distinct(parts[0])


def _all_substrings(s: Column, min_len: int) -> Column:
    """Array of every substring of ``s`` with at least ``min_len`` characters."""
    n = F.length(s)
    starts = F.when(n >= min_len, F.sequence(F.lit(1), n - min_len + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda i: F.transform(F.sequence(i + min_len - 1, n),
                                      lambda j: F.substring(s, i, j - i + 1)))))


# Kinds of probe: a GRAM-character substring of the address against a long
# key's prefix; a substring against a short key; and the whole address against a
# substring of a key that contains the city.
LONG, SHORT, REVERSE = "long", "short", "reverse"


class ContainmentIndex:
    """The containment index prepared for probing by equi-join.

    Rows: (kind, probe, key, postcode, first_line). Long keys are probed by
    their first ``gram`` characters, short keys by themselves, and keys that
    contain the city text by each of their substrings at least as long as it.
    The prepared rows are stored once in the session's work folder, so that every
    batch of a stream can use them; their number is checked before a broadcast.
    """

    def __init__(self, index: DataFrame, city: str = CITY, gram: int = GRAM):
        self.city, self.gram = city, gram
        klen = F.length("key")
        kinds = F.when(klen >= gram, F.array(F.struct(F.lit(LONG).alias("kind"), F.substring("key", 1, gram).alias("probe")))
                       ).otherwise(F.array(F.struct(F.lit(SHORT).alias("kind"), F.col("key").alias("probe"))))
        inside = F.when(F.col("key").contains(city), _all_substrings(F.col("key"), len(city)))
        reverse = F.transform(F.coalesce(inside, F.array().cast("array<string>")),
                              lambda s: F.struct(F.lit(REVERSE).alias("kind"), s.alias("probe")))
        path = new_run_dir(index.sparkSession, "containment_index")
        (index.select(F.explode(F.concat(kinds, reverse)).alias("p"), "key", "postcode", "first_line")
         .select("p.kind", "p.probe", "key", "postcode", "first_line").write.parquet(path))
        rows = index.sparkSession.read.parquet(path)
        # The distinct lengths of short keys: at most ``gram - 1`` numbers.
        self.short_lengths = sorted(r[0] for r in rows.filter(F.col("kind") == SHORT).select(
            F.length("key")).distinct().collect())
        self.table = broadcast_if_small(rows)

    def probes(self, a: Column) -> Column:
        """Array of (kind, probe) for address ``a``."""
        def of_kind(kind: str, texts: Column) -> Column:
            return F.transform(texts, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("probe")))

        parts = [of_kind(LONG, _substrings(a, [self.gram])), of_kind(REVERSE, F.array(a))]
        if self.short_lengths:
            parts.append(of_kind(SHORT, _substrings(a, self.short_lengths)))
        return F.concat(*parts)

    def winners(self, texts: DataFrame) -> DataFrame:
        """(a, key, postcode) for each different address text ``a`` that a key matches.

        Each text is looked up once, however many users have it: it is exploded into
        probes and joined to the index, and one aggregate keeps the longest key, of equally
        long ones that of the lowest first line. Texts outside the city match nothing.
        """
        asked = texts.select("a").filter(F.col("a").contains(self.city)).distinct()
        asked = asked.select("a", F.explode(self.probes(F.col("a"))).alias("p")).select("a", "p.kind", "p.probe")
        found = asked.join(self.table, ["kind", "probe"]).filter(
            (F.col("kind") != LONG) | F.col("a").contains(F.col("key")))
        rank = F.struct(F.length("key"), -F.col("first_line"))
        return (found.groupBy("a").agg(F.max_by(F.struct("key", "postcode"), rank).alias("w"))
                .select("a", "w.key", "w.postcode"))

    def with_zip(self, rows: DataFrame, address: Column, no_zip: str = NO_ZIP) -> DataFrame:
        """Add passes, matched, postcode (of the winner; NULL when none) and zipcode (``no_zip``
        when gated out or unmatched) for the text ``address``. ``rows`` is read twice."""
        rows = rows.withColumn("a", gate_text(address))
        winners = self.winners(rows).select(F.col("a").alias("_a"), "key", "postcode")
        return (rows.join(winners, F.col("a") == F.col("_a"), "left")
                .withColumns({"passes": F.col("a").contains(self.city), "matched": F.col("key").isNotNull(),
                              "zipcode": F.when(F.col("key").isNotNull(), F.col("postcode")).otherwise(F.lit(no_zip))})
                .drop("a", "_a", "key"))


def zip_match(addresses: DataFrame, index: DataFrame, city: str = CITY, no_zip: str = NO_ZIP) -> DataFrame:
    """``addresses`` with its gate result, whether a key matched, the winning postcode and the ZIP."""
    return ContainmentIndex(index, city).with_zip(addresses, F.col("address"), no_zip)


def zip_contains_lookup(addresses: DataFrame, index: DataFrame, city: str = CITY,
                        no_zip: str = NO_ZIP) -> DataFrame:
    """user_id, address, zipcode: the containment ZIP, or ``no_zip`` when gated out or unmatched."""
    return zip_match(addresses, index, city, no_zip=no_zip).select("user_id", "address", "zipcode")


def zip_enrichment_coverage(addresses: DataFrame, index: DataFrame, city: str = CITY) -> DataFrame:
    """How addresses fare: gated_out, unmatched, matched_empty or matched; users and share."""
    m = zip_match(addresses, index, city)
    outcome = (F.when(~F.col("passes"), "gated_out")
               .when(~F.col("matched"), "unmatched")
               .when(F.col("postcode") == "", "matched_empty")
               .otherwise("matched"))
    counts = m.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("users"))
    # At most four groups: the total is a tiny global window.
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("outcome", "users", (F.col("users") / total).cast("double").alias("share"))


def postcode_exact_lookup(addresses: DataFrame, index: DataFrame,
                          unknown: str = UNKNOWN_POSTCODE) -> DataFrame:
    """user_id, address, postcode by exact case-insensitive 'street,city,region' match.

    The address must split at ', ' into exactly three parts; the street part
    includes the number.
    """
    parts = F.split(F.col("address"), ", ", -1)
    key = F.when(F.size(parts) == 3,
                 F.lower(F.concat(parts[0], F.lit(","), parts[1], F.lit(","), parts[2])))
    left = addresses.select("user_id", "address", key.alias("key"))
    idx = broadcast_if_small(index.select("key", F.col("postcode").alias("found")))
    return (left.join(idx, "key", "left")
            .select("user_id", "address", F.coalesce("found", F.lit(unknown)).alias("postcode")))
