"""The wide user table: one row per user, one JSON column per service.

The table is maintained from its change log: each write sets the columns it
carries (non-null) and clears the columns it lists in ``deleted_columns``; a
``row_delete`` removes the row, so only later writes count. Every column is
reduced with a ``max_by`` over the writes that touched it, all in one keyed
aggregate, so a very active account is combined map-side and no window or
self-join is needed. The same aggregate yields two states at once (before a
cut-off and now) for the column-level change feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ("profile", "preferences", "auth", "privacy", "compliance", "internal_metadata")
PUBLIC_COLUMNS = tuple(c for c in COLUMNS if c != "internal_metadata")
WRITES = ("update", "insert")
ROW_DELETE = "row_delete"


def _touches(c: str) -> Column:
    return F.col(c).isNotNull() | F.array_contains(F.col("deleted_columns"), c)


def _is_write() -> Column:
    return F.col("operation").isin(*WRITES)


def _is_row_delete() -> Column:
    return F.col("operation") == ROW_DELETE


def _column_value(c: str, keep: Column, with_deletes: bool) -> Column:
    """Latest value of column ``c`` among rows where ``keep`` holds.

    A write that sets ``c`` gives its value; one listing ``c`` as deleted gives
    NULL; with ``with_deletes`` a row delete also gives NULL (it resets every column).
    Of several at the same time a row delete counts as the last, before it a write that
    sets ``c``, and of two such writes the one with the greater text.
    """
    event = _is_write() & _touches(c)
    if with_deletes:
        event = event | _is_row_delete()
    cleared = F.coalesce(F.array_contains(F.col("deleted_columns"), c), F.lit(False))
    value = F.when(_is_write() & ~cleared, F.col(c))
    order = F.struct("write_ts", _is_row_delete(), value.isNotNull(), value)
    return F.max_by(F.struct(value.alias("v")), F.when(keep & event, order))["v"]


def _state_aggs(keep: Column, suffix: str, with_deletes: bool) -> list[Column]:
    aggs = [_column_value(c, keep, with_deletes).alias(c + suffix) for c in COLUMNS]
    last_write = F.max(F.when(keep & _is_write(), F.col("write_ts")))
    last_delete = F.max(F.when(keep & _is_row_delete(), F.col("write_ts")))
    if with_deletes:
        exists = last_write.isNotNull() & (last_delete.isNull() | (last_write > last_delete))
    else:
        exists = last_write.isNotNull()
    return aggs + [exists.alias("_exists" + suffix), last_write.alias("last_write_ts" + suffix)]


def wide_row_upsert(log: DataFrame) -> DataFrame:
    """Apply update/insert writes (row deletes ignored): one row per user written."""
    state = log.groupBy("user_id").agg(*_state_aggs(F.lit(True), "", with_deletes=False))
    return state.filter("_exists").select("user_id", *COLUMNS)


def wide_row_maintain(log: DataFrame) -> DataFrame:
    """The wide table with row deletes applied, and each row's last counted write."""
    state = log.groupBy("user_id").agg(*_state_aggs(F.lit(True), "", with_deletes=True))
    return state.filter("_exists").select("user_id", *COLUMNS, "last_write_ts")


def public_projection(wide: DataFrame) -> DataFrame:
    """The wide table without the internal metadata column (not for external use)."""
    return wide.select("user_id", *PUBLIC_COLUMNS)


def wide_row_changes(log: DataFrame, cutoff: str) -> DataFrame:
    """Column-level change feed between the state before ``cutoff`` and the current one.

    One row per user and column whose value differs (NULL equals NULL), with
    old and new values. Both states come from one aggregate over the log.
    """
    before = F.col("write_ts") < F.lit(cutoff).cast("timestamp_ntz")
    state = log.groupBy("user_id").agg(*_state_aggs(before, "_old", with_deletes=True),
                                       *_state_aggs(F.lit(True), "_new", with_deletes=True))

    def val(c: str, side: str) -> Column:
        return F.when(F.col(f"_exists_{side}"), F.col(f"{c}_{side}"))

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), val(c, "old").alias("old_value"),
                               val(c, "new").alias("new_value")) for c in COLUMNS])
    return (state.select("user_id", F.explode(pairs).alias("ch"))
            .select("user_id", "ch.*")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))
