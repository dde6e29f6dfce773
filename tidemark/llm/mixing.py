"""Mixing of sources to target weights by pivotal rounding.

Each source has a target size, and each of its documents an expected number of
copies: target over source size. The whole part is given; the fractions are
rounded in pairs. Of two documents one hands probability to the other, at
random and without changing the sum, until one of them is decided; the other
goes on to meet the next. Groups of a few dozen documents of similar size are
rounded side by side, and what each leaves undecided is rounded again one level
up, until each source has one remainder. So the number of copies of any group
misses its expectation by less than one, and the words taken stay near the
target. The random numbers are hashes of the document ids and a seed: reruns
agree. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import WORD, stage
from tidemark.sources.tables import read_table

#: Weights by the sources' order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix against the size of all documents.
MIX_SHARE = 1.5
MAX_COPIES = 2
SEED = 17

#: Probabilities are counted in whole units of 1 / ONE, so that moving them about loses nothing.
ONE = 1 << 40
#: Documents or remainders rounded together, on average.
FAN_IN = 32
#: Size classes per doubling of the size; documents are rounded among their own class first.
CLASSES_PER_DOUBLING = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) for a table with ``source`` and ``size``.

    Sources in code-point order, null last, get the weights in turn. The targets add up to
    ``share`` of all sizes and are in proportion to the weights, but no target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight. In other words,
    sources fill up to a common level per weight, and those with the least room fill first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = totals.select("source", "source_size",
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]), order + 1).alias("w"),
                             (most * F.col("source_size")).alias("cap"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    sums = weighted.withColumns({
        "total": share * F.sum("source_size").over(everything),
        "all_w": F.sum("w").over(everything),
        "cap_before": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "w_before": F.coalesce(F.sum("w").over(before), F.lit(0.0)),
    })
    at_own_level = F.col("cap_before") + F.col("cap") / F.col("w") * (F.col("all_w") - F.col("w_before"))
    full = sums.withColumn("full", at_own_level <= F.col("total"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_w = F.sum(F.when(~F.col("full"), F.col("w"))).over(everything)
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("w") / open_w).alias("target"))


def _draw(a: Column, b: Column, seed: int) -> Column:
    """A number in [0, 1) that two units share."""
    return F.pmod(F.xxhash64(a, b, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def _round_in_turn(units: Column, unit_type: str, seed: int) -> Column:
    """Round an array of (size, unit, mass) in order: each meets what is left of those before it.

    Gives the last undecided unit (``left``) and the decided ones (``done``: unit, picked).
    """
    unit = f"struct<size:bigint,unit:{unit_type},mass:bigint>"
    done = f"array<struct<unit:{unit_type},picked:int>>"

    def decided(u: Column, picked: int) -> Column:
        return F.array(F.struct(u["unit"].alias("unit"), F.lit(picked).alias("picked")))

    def with_mass(u: Column, mass: Column) -> Column:
        return F.struct(u["size"].alias("size"), u["unit"].alias("unit"), mass.alias("mass"))

    def meet(acc: Column, new: Column) -> Column:
        old = acc["left"]
        both = old["mass"] + new["mass"]
        r = _draw(old["unit"], new["unit"], seed)
        # Below one the loser is out and the winner has both masses; else one is in and the other keeps the rest.
        old_wins = r * both < old["mass"]
        old_is_in = r * (2 * ONE - both) < ONE - new["mass"]
        low, high = with_mass(F.when(old_wins, old).otherwise(new), both), both - ONE
        return (F.when(old.isNull(), F.struct(new.alias("left"), acc["done"].alias("done")))
                .when(both < ONE, F.struct(low.alias("left"),
                      F.concat(acc["done"], decided(F.when(old_wins, new).otherwise(old), 0)).alias("done")))
                .otherwise(F.struct(with_mass(F.when(old_is_in, new).otherwise(old), high).alias("left"),
                      F.concat(acc["done"], decided(F.when(old_is_in, old).otherwise(new), 1)).alias("done"))))

    start = F.struct(F.lit(None).cast(unit).alias("left"), F.array().cast(done).alias("done"))
    return F.aggregate(units, start, meet)


def rounded_up(units: DataFrame, seed: int = SEED) -> DataFrame:
    """Decide for each unit whether its expected copies are rounded up: (doc_id, source, size, picked).

    ``units`` has doc_id, source, size and ``expected``.
    """
    cls = F.floor(CLASSES_PER_DOUBLING * F.log2(F.col("size") + 1))
    mass = F.least(F.round((F.col("expected") - F.floor("expected")) * ONE).cast("long"), F.lit(ONE - 1))
    level = units.select("size", F.struct("doc_id", "source", "size").alias("unit"), mass.alias("mass"),
                         F.col("source").alias("group"), cls.alias("class"))
    unit_type = level.schema["unit"].dataType.simpleString()
    counts = (level.groupBy("group", "class").agg(F.ceil(F.count(F.lit(1)) / FAN_IN).alias("parts"))
              .withColumnsRenamed({"group": "_group", "class": "_class"}))
    most = counts.agg(F.max("parts")).first()[0] or 1
    level = (level.join(counts, F.col("group").eqNullSafe(F.col("_group")) & (F.col("class") == F.col("_class")))
             .withColumn("part", F.pmod(F.xxhash64("unit", F.lit(seed)), "parts")))
    decided = []
    keys = ["group", "class", "part"]
    while True:
        units_of = F.sort_array(F.collect_list(F.struct("size", "unit", "mass")))
        gathered = level.groupBy(*keys).agg(units_of.alias("units"))
        step = stage(gathered.select(*keys, _round_in_turn(F.col("units"), unit_type, seed).alias("r")), "mix-level")
        decided.append(step.select(F.explode("r.done").alias("d")).select("d.unit.*", "d.picked"))
        level = step.select(*keys, "r.left.*")
        if keys == ["group"]:
            break
        if most > 1:  # neighbouring parts of a size class meet, then the classes of the source
            most = -(-most // FAN_IN)
            level = level.withColumn("part", F.floor(F.col("part") / FAN_IN))
        else:
            keys = ["group"]
    last = _draw(F.col("unit"), F.lit(0), seed) * ONE < F.col("mass")
    return reduce(DataFrame.unionByName, decided, level.select("unit.*", last.cast("int").alias("picked")))


def n_words() -> Column:
    """Size of a document: the words of its text, none for a null text."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def copies_to_take(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each distinct row of ``sizes``.

    ``sizes`` has doc_id, source and size and is read more than once. Rows equal in all three
    are one unit and get the same number of copies; their sizes all count for their source.
    """
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.distinct().join(targets, same_source).select("doc_id", "source", "size", expected.alias("expected"))
    return (rounded_up(units, seed).join(targets, same_source)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.floor(expected) + F.col("picked")).cast("long").alias("copies")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words), copies."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", n_words().alias("size")), "mix-sizes")
    return copies_to_take(sizes).select("doc_id", "size", "source_size", "target",
                                        (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def repeat_by_weight(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with all its columns.

    An empty table stays empty; a document without words is taken or not like any other.
    """
    rows = docs.select(F.struct("*").alias("row"), *[F.col(c) for c in ("doc_id", "source")], n_words().alias("size"))
    sizes = stage(rows.drop("row"), "mix-sizes")
    unit = F.struct("doc_id", "source", "size")
    copies = copies_to_take(sizes, seed).filter("copies > 0").select(unit.alias("_unit"), "copies")
    return (rows.withColumn("_own", unit).join(copies, F.col("_own") == F.col("_unit"))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))
