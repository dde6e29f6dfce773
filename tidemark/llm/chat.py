"""Chat formatting of reply trees.

Messages that answer each other form trees. Every path from a first message to
one without an answer is a conversation. The paths are found by self-joins that
double the distance covered each time, so a thread of a thousand replies takes
ten joins. The branches of a thread are ranked by the scores on them, and the
chosen paths are each written as one text with marked turns, together with the
places of the assistant's words for the training loss. Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the opening bracket of a control string: the marks above and those of common chat formats
#: (<|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST]), after any number of backslashes.
_AFTER = r"(?:<(?=\\*(?:\||/?s>|</?SYS>>))|\[(?=\\*/?INST\]))"
_AFTER_ESCAPED = r"(<(?=\\+(?:\||/?s>|</?SYS>>))|\[(?=\\+/?INST\]))\\"


def escaped(text: Column) -> Column:
    """The text with one more backslash inside each control string, so that none is left."""
    return F.regexp_replace(text, f"({_AFTER})", r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, _AFTER_ESCAPED, "$1")


def reply_paths(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """All paths from a first message to a last one: (thread, path, rank, node, depth).

    ``messages`` has thread, node (unique in its thread), parent (null for a first message)
    and score; it is read several times. ``path`` is the last message's node and ``depth``
    counts from 0. ``rank`` orders the paths of a thread by the sum of their scores (null: 0),
    best first, then by node; ``keep`` leaves only so many. A message whose parent is missing
    from the thread starts a path; messages that answer each other in a ring have no start and
    are left out.
    """
    nodes = messages.select("thread", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("thread", F.col("node").alias("parent"))
    step = stage(nodes.filter("parent is not null").join(known, ["thread", "parent"], "left_semi")
                 .select("thread", "node", F.col("parent").alias("up")), "reply-steps")
    answered = step.select("thread", F.col("up").alias("node"))
    found = nodes.select("thread", "node").join(answered, ["thread", "node"], "left_anti").select(
        "thread", F.col("node").alias("path"), "node", F.lit(0).cast("long").alias("above"))
    rings = step.join(nodes.select("thread", "node"), ["thread", "node"], "left_semi")
    longest = rings.groupBy("thread").count().agg(F.max("count")).first()[0] or 0
    found, jump, reach = stage(found, "reply-paths"), step, 1
    while reach <= longest:
        higher = (found.join(jump, ["thread", "node"])
                  .select("thread", "path", F.col("up").alias("node"), (F.col("above") + reach).alias("above")))
        found = stage(found.unionByName(higher), "reply-paths")
        further = jump.select("thread", F.col("node").alias("up"), F.col("up").alias("top"))
        jump = stage(jump.join(further, ["thread", "up"]).select("thread", "node", F.col("top").alias("up")),
                     "reply-steps")
        reach *= 2
    starts = nodes.select("thread", "node").join(step.select("thread", "node"), ["thread", "node"], "left_anti")
    scored = found.join(nodes.select("thread", "node", "score"), ["thread", "node"])
    paths = (scored.join(starts.withColumn("start", F.lit(True)), ["thread", "node"], "left")
             .groupBy("thread", "path").agg(F.sum("score").alias("total"), F.max("above").alias("length"),
                                            F.max("start").alias("has_start"))
             .filter("has_start"))
    best_first = Window.partitionBy("thread").orderBy(F.desc("total"), "path")
    ranked = paths.withColumn("rank", F.row_number().over(best_first))
    if keep is not None:
        ranked = ranked.filter(F.col("rank") <= keep)
    return (found.join(ranked, ["thread", "path"])
            .select("thread", "path", "rank", "node", (F.col("length") - F.col("above")).alias("depth")))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """One text per path: (thread, path, formatted, loss_spans).

    ``turns`` has thread, path, depth, role and text; a null role or text counts as empty.
    ``loss_spans`` lists (start, length) in code points for the assistant's texts, in order.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    pieces = turns.select("thread", "path", "depth", "role", head.alias("head"), text.alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("thread", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").alias("length")))
    gathered = (pieces.select("thread", "path", F.struct("depth", "piece").alias("turn"), span.alias("span"))
                .groupBy("thread", "path")
                .agg(F.sort_array(F.collect_list("turn")).alias("turns"),
                     F.sort_array(F.collect_list("span")).alias("loss_spans")))
    return gathered.select("thread", "path", F.array_join("turns.piece", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    pieces = F.slice(F.split(formatted, r"<\|end\|>"), 1, F.size(F.split(formatted, r"<\|end\|>")) - 1)

    def parts(piece: Column) -> Column:
        both = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescaped(F.get(both, F.lit(0))).alias("role"), unescaped(F.get(both, F.lit(1))).alias("text"))

    return F.transform(pieces, parts)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_texts(messages: DataFrame) -> DataFrame:
    """Format plain conversations: (conv_id, formatted, loss_spans).

    ``messages`` has conv_id, turn, role and text. Each turn answers the one before it; rows of
    the same turn follow each other by role and text, repeated rows included. Rows without a
    conversation form one of their own (null).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = stage(messages.select(F.struct("conv_id").alias("thread"), F.row_number().over(order).alias("node"),
                                   "role", "text"), "chat-turns")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    best = reply_paths(placed.select("thread", "node", parent.alias("parent"), F.lit(0.0).alias("score")), keep=1)
    return (formatted_chats(best.join(placed, ["thread", "node"]))
            .select("thread.conv_id", "formatted", "loss_spans"))
