"""ZIP codes for addresses that the index lacks, from the nearest known house on the same street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.operators import geo
from tidemark.operators.common import broadcast_if_small, greatest_so_far
from tidemark.session import new_run_dir
from tidemark.sinks.tables import write_and_read

# Street words and their short forms.
SHORT_WORDS = {"street": "st", "avenue": "ave", "road": "rd", "drive": "dr", "lane": "ln", "court": "ct",
               "place": "pl", "boulevard": "blvd"}
HOUSE_NUMBER = r"^[0-9]{1,9}\z"


def clean(text: Column) -> Column:
    """Lower case, no commas, single spaces, short street words."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit(","), F.lit("")), r"[\x00-\x20]+", " ")
    short = F.create_map(*[F.lit(w) for pair in SHORT_WORDS.items() for w in pair])
    return F.array_join(F.transform(F.split(F.trim(plain), " "), lambda w: F.coalesce(F.try_element_at(short, w), w)), " ")


def known_houses(points: DataFrame, city: str = geo.CITY) -> DataFrame:
    """street, number and postcode of the city's houses; of repeated houses the first line counts."""
    features = geo.address_features(points).select(
        "line_no", clean(F.col("street")).alias("street"), clean(F.col("number")).alias("number"),
        clean(F.col("city")).alias("city"), T.java_trim(F.col("postcode")).alias("postcode"))
    usable = ((F.col("city") == city) & F.col("number").rlike(HOUSE_NUMBER) & (F.col("street") != "")
              & (F.replace("postcode", F.lit(","), F.lit("")) != ""))
    return (features.filter(usable).groupBy("street", F.col("number").cast("bigint").alias("number"))
            .agg(F.min_by("postcode", "line_no").alias("postcode")))


def on_street(texts: DataFrame, houses: DataFrame) -> DataFrame:
    """a, street and number of each different clean address ``a`` that begins with a number and a known street.

    The longest street counts. Only as many leading words are tried as the longest street name has.
    """
    streets = houses.select("street").distinct()
    longest = streets.agg(F.max(F.size(F.split("street", " ")))).first()[0] or 0
    words = F.split("a", " ")
    tried = F.sequence(F.lit(1), F.least(F.size(words) - 1, F.lit(longest)))
    starts = F.transform(tried, lambda n: F.array_join(F.slice(words, F.lit(2), n), " "))
    asked = texts.select("a").distinct().filter((F.size(words) > 1) & F.get(words, 0).rlike(HOUSE_NUMBER) & (F.lit(longest) > 0))
    found = asked.select("a", F.explode(starts).alias("street")).join(broadcast_if_small(streets), "street")
    return found.groupBy("a").agg(F.max_by("street", F.length("street")).alias("street")).select(
        "a", "street", F.get(words, 0).cast("bigint").alias("number"))


def nearest_houses(asked: DataFrame, houses: DataFrame) -> DataFrame:
    """``asked`` (street, number) with the nearest house of the street: house_number and zipcode.

    Of two equally near houses the lower number wins. Both neighbours are found by reading each street's numbers
    upwards and downwards, so addresses are never paired with all houses of their street.
    """
    def neighbour(name: str, sign: int) -> DataFrame:
        at = (F.col("number") * sign).alias("at")
        rows = houses.select("street", at, F.struct(at, "postcode").alias(name)).unionByName(
            asked.select("street", at).distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
        found = greatest_so_far(write_and_read(rows, f"{new_run_dir(houses.sparkSession, 'houses')}/{name}"), "street", "at", [name])
        return found.filter("asked").select("street", (F.col("at") * sign).alias("number"), name)

    both = neighbour("below", 1).join(neighbour("above", -1), ["street", "number"])
    low, high = F.col("below.at"), -F.col("above.at")
    lower = high.isNull() | (F.col("number") - low <= high - F.col("number"))
    lower = F.coalesce(lower, F.lit(False))
    return both.select("street", "number", F.when(lower, low).otherwise(high).alias("house_number"),
                       F.when(lower, F.col("below.postcode")).otherwise(F.col("above.postcode")).alias("zipcode"))


def zip_nearest_house(addresses: DataFrame, points: DataFrame) -> DataFrame:
    """user_id, address, zipcode and house_number for each address of the served city that no index key matches.

    An address that is on no known street gets ``00000`` and no house.
    """
    work = new_run_dir(points.sparkSession, "nearest_house")
    matched = geo.zip_match(addresses, geo.zip_index_first_wins(points))
    left = matched.filter(F.col("passes") & ~F.col("matched")).select("user_id", "address", clean(F.col("address")).alias("a"))
    left = write_and_read(left, f"{work}/unmatched")
    houses = write_and_read(known_houses(points), f"{work}/houses")
    asked = write_and_read(on_street(left, houses), f"{work}/asked")
    found = asked.join(nearest_houses(asked, houses), ["street", "number"]).select("a", "zipcode", "house_number")
    return left.join(found, "a", "left").select("user_id", "address", F.coalesce("zipcode", F.lit(geo.NO_ZIP)).alias("zipcode"), "house_number")
