"""Sharding of documents into files of near-equal size by Karmarkar-Karp differencing.

Documents with equal texts stay together, so the groups to place are indivisible
and may be large. Differencing starts with every group as a division of its own
and keeps combining the two most uneven divisions in opposite order, the fullest
part of one with the emptiest of the other, until one is left. Here each task
differences a few thousand groups, and the divisions that result are differenced
again, level by level, so that no task and not the driver ever holds all groups.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.sources.tables import read_table

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Groups of equal texts differenced in one task, and divisions combined in one task further up.
GROUPS_PER_TASK = 1500
DIVISIONS_PER_TASK = 64
#: Documents numbered in one task, on average over the shards.
ROWS_PER_RANGE = 500


def karmarkar_karp(divisions: list[list[tuple[int, int]]], parts: int) -> list[list[int]]:
    """Combine divisions into one of ``parts`` parts with near-equal sums; give the items of each part.

    A division lists (sum, item) for its parts that hold something, at most ``parts`` of them.
    """
    joined: list[tuple[int, int]] = []  # the two piles that make up pile -1, -2, ...

    def spread(division: list[tuple[int, int]]) -> int:
        return division[0][0] - (division[-1][0] if len(division) == parts else 0)

    queue = []
    for order, division in enumerate(divisions):
        division = sorted(division, reverse=True)
        heapq.heappush(queue, (-spread(division), order, division))
    order = len(queue)
    while len(queue) > 1:
        a, b = heapq.heappop(queue)[2], heapq.heappop(queue)[2]
        if len(a) + len(b) <= parts:
            both = sorted(a + b, reverse=True)
        else:
            alone = parts - len(b)  # the fullest parts of a meet the empty ones of b
            both = a[:alone]
            for (sum_a, pile_a), (sum_b, pile_b) in zip(a[alone:], reversed(b)):
                joined.append((pile_a, pile_b))
                both.append((sum_a + sum_b, -len(joined)))
            both += b[:len(b) - len(a[alone:])]
            both.sort(reverse=True)
        heapq.heappush(queue, (-spread(both), order, both))
        order += 1
    found = []
    for _, pile in queue[0][2] if queue else []:
        items, open_piles = [], [pile]
        while open_piles:
            pile = open_piles.pop()
            if pile < 0:
                open_piles += joined[-pile - 1]
            else:
                items.append(pile)
        found.append(items)
    return found


def _difference(parts: int):
    """For the rows (task, division, part, bytes) of one task: the part of the common division each goes to."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["division", "part"]).reset_index(drop=True)
        divisions: dict[int, list[tuple[int, int]]] = {}
        for item, (division, size) in enumerate(zip(rows["division"].tolist(), rows["bytes"].tolist())):
            divisions.setdefault(division, []).append((size, item))
        to = [0] * len(rows)
        for part, items in enumerate(karmarkar_karp(list(divisions.values()), parts)):
            for item in items:
                to[item] = part
        return rows.assign(to=pd.Series(to, dtype="int32"))
    return run


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(group, shard) for a table (group: long, bytes: long) with one row per group, read twice."""
    tasks = -(-groups.count() // GROUPS_PER_TASK) or 1
    schema = "task long, division long, part int, bytes long, to int"
    level = groups.select(F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("task"), F.col("group").alias("division"),
                          F.lit(0).alias("part"), "bytes")
    placed = stage(level.groupBy("task").applyInPandas(_difference(shards), schema), "shard-groups")
    found = placed.select(F.col("division").alias("group"), "task", F.col("to").alias("part"))
    while tasks > 1:
        tasks = -(-tasks // DIVISIONS_PER_TASK)
        sums = placed.groupBy(F.col("task").alias("division"), F.col("to").alias("part")).agg(F.sum("bytes").alias("bytes"))
        level = sums.select(F.floor(F.col("division") / DIVISIONS_PER_TASK).alias("task"), "division", "part", "bytes")
        placed = stage(level.groupBy("task").applyInPandas(_difference(shards), schema), "shard-divisions")
        above = placed.select(F.col("division").alias("task"), "part", F.col("task").alias("next"), "to")
        found = found.join(above, ["task", "part"]).select("group", F.col("next").alias("task"), F.col("to").alias("part"))
    return found.select("group", F.col("part").alias("shard"))


def with_slots(rows: DataFrame, count: int) -> DataFrame:
    """Add ``slot``, numbering each shard's rows from 0 without gaps; ``rows`` is read twice.

    A shard is numbered in ranges side by side; each range starts where those before it end.
    """
    ranges = -(-count // ROWS_PER_RANGE) or 1
    ranged = rows.withColumn("range", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(ranges)))
    sizes = ranged.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "range").orderBy("doc_id", "size", "text_crc32")
    return (ranged.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "range"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("range", "place", "start"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs``.

    Size is the text's bytes in UTF-8 and a fixed amount for the row. A null text has no bytes
    and belongs with the empty ones. Repeated rows are placed and numbered like any others.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stage(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-sizes")
    groups = stage(sizes.groupBy("group").agg(F.sum("size").alias("bytes")), "shard-sums")
    placed = stage(sizes.join(balanced_groups(groups, shards), "group").drop("group"), "shard-rows")
    return with_slots(placed, placed.count())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards equal in bytes."""
    placed = balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
