"""Plan helpers shared by operators."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task. Index rows are
# short (a key, a postcode, a line number), so this bound keeps a broadcast in
# the tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) dimension. Beyond
    the bound the frame is returned unmarked and Spark plans a shuffle join,
    which adaptive execution may still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a batch input that arrived in fewer splits than the session's parallelism.

    A small file with one row group is read by one task, which would then do
    all the per-row JSON decoding alone. Hash-partitioning on a near-unique
    ``key`` hands the rows to every core (without the sort a round-robin
    repartition needs to be repeatable); large inputs already have many splits
    and are left as they are. Filters and column pruning still reach the scan.
    Streaming inputs are left alone (their batch size is set by the source).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


# Rows that a task sorts or groups at once where the number of tasks is derived from the input.
TASK_ROWS = 250_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks ``df`` needs for none to hold many more than :data:`TASK_ROWS` of its rows.

    With a fixed number of partitions, the memory of a task grows with the table. Counting a stored table reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def latest_by(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key: the columns of the row with the greatest ``order``.

    A ``max_by`` aggregate is combined map-side before the shuffle, so a key
    holding a large share of rows costs one partial row per task, not one task
    holding all of that key's rows (as a ``row_number`` window would).
    """
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


# Number of order ranges a key's rows are split into by :func:`with_previous` and :func:`greatest_so_far`.
ORDER_BUCKETS = 4096


def _sliced(df: DataFrame, by: str, buckets: int) -> DataFrame:
    """Add ``_slice``: the range of the number ``by`` that a row falls in.

    A window partitioned by a key alone would sort all rows of a hot key in one task. The ranges hold about equal
    numbers of rows (approximate quantiles, assigned by binary search), so no (key, slice) group holds more
    than about 1/``buckets`` of all rows, however the rows of a hot key are spread.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.select(F.col(by).cast("double").alias("o"))
                      .approxQuantile("o", probs, 1.0 / (4 * buckets)))) if probs else []
    if not cuts:
        return df.withColumn("_slice", F.lit(0.0))
    splitter = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_order_d", outputCol="_slice")
    return splitter.transform(df.withColumn("_order_d", F.col(by).cast("double"))).drop("_order_d")


def with_previous(df: DataFrame, key: str, order: str, value: str,
                  buckets: int = ORDER_BUCKETS, slice_by: str | None = None, tasks: int | None = None) -> DataFrame:
    """Add ``prev_<value>``: the value of the same key's row with the next lower order.

    A window per (key, slice) finds the previous row inside a slice of the order, and a window over the tiny
    per-slice summaries (the last value of each slice) supplies it for a slice's first row. ``prev_has`` tells a
    missing previous row from a NULL value. Where ``order`` is no number, ``slice_by`` is one that rises with it.
    With ``tasks``, as many tasks share the rows, whatever the session's number of shuffle partitions.
    """
    def dealt(rows: DataFrame, *by: str) -> DataFrame:
        return rows.repartition(tasks, *by) if tasks else rows

    if df.isEmpty():
        return df.withColumn(f"prev_{value}", F.lit(None).cast(df.schema[value].dataType)).withColumn("prev_has", F.lit(False))
    rows = dealt(_sliced(df, slice_by or order, buckets), key, "_slice")
    inner = Window.partitionBy(key, "_slice").orderBy(order)
    rows = rows.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v")), 1).over(inner))
    summary = (rows.groupBy(key, "_slice")
               .agg(F.max_by(F.struct(F.col(value).alias("v")), order).alias("_last")))
    outer = Window.partitionBy(key).orderBy("_slice")
    summary = dealt(summary, key).select(key, "_slice", F.lag("_last", 1).over(outer).alias("_prev_slice"))
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_slice"))
    return (rows.join(dealt(summary, key, "_slice"), [key, "_slice"])
            .withColumn(f"prev_{value}", prev["v"])
            .withColumn("prev_has", prev.isNotNull())
            .drop("_slice", "_prev_in", "_prev_slice"))


def greatest_so_far(df: DataFrame, key: str, order: str, values: list[str], buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Replace each of ``values`` by its greatest value among the same key's rows up to this ``order``, this one included.

    This joins two histories as of each other's times: rows of one carry the value, rows of the other have it NULL.
    Each slice of the order is read by itself and then joined with the greatest value of the slices before it.
    """
    if df.isEmpty():
        return df
    rows = _sliced(df, order, buckets)
    inner = Window.partitionBy(key, "_slice").orderBy(order)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(key, "_slice").agg(*[F.max(v).alias(f"_max_{v}") for v in values])
    summary = summary.select(key, "_slice", *[F.max(f"_max_{v}").over(before).alias(f"_before_{v}") for v in values])
    rows = rows.withColumns({v: F.max(v).over(inner) for v in values}).join(summary, [key, "_slice"])
    return rows.withColumns({v: F.greatest(v, f"_before_{v}") for v in values}).select(*df.columns)


def totals_before(df: DataFrame, key: str, order: str, values: list[str], buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Replace each of ``values`` by its sum over the same key's rows with a lower whole number ``order``.

    Rows of the same order do not see each other. As above, slices are summed by themselves and then joined with the
    totals of the slices before them, so a hot key is never sorted in one task.
    """
    if df.isEmpty():
        return df
    rows = _sliced(df, order, buckets)
    inner = Window.partitionBy(key, "_slice").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(key, "_slice").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    summary = summary.select(key, "_slice", *[F.sum(f"_sum_{v}").over(before).alias(f"_before_{v}") for v in values])
    rows = rows.withColumns({v: F.sum(v).over(inner) for v in values}).join(summary, [key, "_slice"])
    none = F.lit(0)
    return rows.withColumns({v: F.coalesce(v, none) + F.coalesce(f"_before_{v}", none) for v in values}).select(*df.columns)
