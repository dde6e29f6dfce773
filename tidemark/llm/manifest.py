"""A manifest of a dataset: a Merkle tree whose versions share what has not changed.

Each document is a leaf. The leaves of a language form a tree, by ascending id, and the languages'
roots form the top of the dataset's tree. A node is the hash of its children, so a document's proof
(the siblings on its way up) shows that it belongs to the dataset.

The tree is persistent: a changed document gives a new version, in which only the nodes above it are
new and every other node is shared with the version before. Leaves are dealt into aligned blocks; a
block's nodes, and the new nodes of its versions, are made in one task. The blocks' roots are the leaves
of the next storey, built in the same way until one node is left, and each version goes on through it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.sources.tables import read_table

#: Levels of a block: it has 1,024 leaves, as a node has two children.
BLOCK_LEVELS = 10


def digest(*parts: Column) -> Column:
    """Lower-case hex digest of the parts' texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A field as it is hashed: its length in bytes and its text, or ``-`` for a null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_of(n_chars: Column) -> Column:
    """The leaf of a document, with ``n_chars`` as its number of characters."""
    return digest(field(F.col("doc_id")), field(F.col("source")), field(F.col("lang")), field(n_chars), field(F.col("text")))


class BlockTree:
    """The nodes above the leaves of one block, level by level; a version adds copies of a leaf's ancestors only."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])

    def siblings(self, place: int) -> list[str]:
        """The other child at each level above a leaf; empty where a node has only one."""
        return ["".join(level[i:i + 1]) for level, i in zip(self.levels[:-1], (place >> k ^ 1 for k in range(BLOCK_LEVELS)))]

    def copied(self, place: int, leaf: str) -> list[str]:
        """The new nodes of the version in which the leaf at ``place`` is ``leaf``, upwards."""
        found = []
        for level in self.levels[:-1]:
            pair = level[place & ~1:(place | 1) + 1]
            pair[place & 1] = leaf
            leaf = sha256("".join(pair).encode()).hexdigest()
            found.append(leaf)
            place >>= 1
        return found


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of each group by ``order``, from 0 (``place``), and count them (``size``).

    Rows are dealt out by ranges of group and order, so a group of any size is numbered by many tasks.
    """
    dealt = stage(rows.repartitionByRange(F.col(group).asc_nulls_first(), *order)
                  .withColumn("_range", F.spark_partition_id()), "manifest-ranges")
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).count()
    whole = Window.partitionBy("_group")
    sizes = sizes.select("_group", "_of", F.sum("count").over(whole).alias("size"), (F.sum("count").over(
        whole.orderBy("_of").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    numbered = dealt.withColumn("_within", within)
    # One row for each group and range.
    return (numbered.join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
            .withColumn("place", F.col("_before") + F.col("_within") - 1)
            .drop("_group", "_of", "_range", "_before", "_within"))


def grown(leaves: DataFrame) -> DataFrame:
    """Build the trees above ``leaves`` (tree, place, size, doc_id, leaf, changed) and keep each leaf's way up.

    Adds root, siblings (upwards, empty where there is none) and new_nodes: where the leaf has ``changed``, the
    nodes above it in the version with the new leaf.
    """
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree = BlockTree(rows["leaf"].tolist(), min(BLOCK_LEVELS, (int(rows["size"].iloc[0]) - 1).bit_length()))
        inside = (rows["place"] % (1 << BLOCK_LEVELS)).tolist()
        return rows.assign(root=tree.levels[-1][0], siblings=[tree.siblings(i) for i in inside], new_nodes=[
            tree.copied(i, new) if new != old else [] for i, old, new in zip(inside, rows["leaf"], rows["changed"])])

    block = F.shiftright("place", BLOCK_LEVELS)
    schema = "tree int, place long, size long, doc_id string, leaf string, changed string"
    built = stage(leaves.select("tree", "place", "size", "doc_id", "leaf", "changed").groupBy("tree", block.alias("block"))
                  .applyInPandas(build, schema + ", root string, siblings array<string>, new_nodes array<string>"), "manifest-blocks")
    if built.filter(F.col("size") > 1 << BLOCK_LEVELS).isEmpty():
        return built
    roots = built.filter(F.col("place") % (1 << BLOCK_LEVELS) == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"), F.lit("").alias("doc_id"),
        F.col("root").alias("leaf"), F.col("root").alias("changed"))
    above = grown(roots).select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("root").alias("_root"),
                                F.col("siblings").alias("_siblings"))
    return continued(built.join(above, (F.col("tree") == F.col("_tree")) & (block == F.col("_block"))), block).drop("_tree", "_block")


def continued(built: DataFrame, place: Column) -> DataFrame:
    """Lead the leaves' ways and versions on through the next storey (_root, _siblings), where their block stands at ``place``."""
    last = F.coalesce(F.try_element_at("new_nodes", F.lit(-1)), "changed")
    more = F.when(F.col("changed") != F.col("leaf"), ancestors(last, F.col("_siblings"), place)).otherwise(F.array())
    return (built.withColumns({"root": F.col("_root"), "siblings": F.concat("siblings", "_siblings"),
                               "new_nodes": F.concat("new_nodes", more)}).drop("_root", "_siblings"))


def ancestors(node: Column, siblings: Column, place: Column) -> Column:
    """The nodes above ``node``, which stands at ``place``, upwards: each the hash of the one before and its sibling."""
    steps = F.transform(siblings, lambda s, i: F.struct(s.alias("digest"), F.call_function("shiftright", place, i).alias("at")))
    start = F.struct(node.alias("node"), F.array().cast("array<string>").alias("found"))

    def up(state: Column, step: Column) -> Column:
        new = F.when(step["at"] % 2 == 1, digest(step["digest"], state["node"])).otherwise(digest(state["node"], step["digest"]))
        return F.struct(new.alias("node"), F.concat(state["found"], F.array(new)).alias("found"))

    return F.aggregate(steps, start, up, lambda state: state["found"])


def manifest(docs: DataFrame, changed_chars: Column) -> DataFrame:
    """The leaf and proof of each document, and the version of the tree in which its ``n_chars`` is ``changed_chars``.

    Returns doc_id, leaf, subroot (of its language), root, siblings (from the leaf to the root, empty where a node
    has none), new_nodes (those that the version does not share, upwards) and folded_root, which follows from the leaf
    (the changed one, if it is) and its siblings. Languages are ordered by their bytes, null first; rows that share an
    id are ordered by their leaves. An empty table gives no rows.
    """
    leaves = docs.select("doc_id", "lang", leaf_of(F.col("n_chars")).alias("leaf"), leaf_of(changed_chars).alias("changed"))
    leaves = stage(placed(leaves, "lang", ["doc_id", "leaf"]), "manifest-leaves")
    # Languages are few, whatever the number of documents: one task can number them.
    numbered = F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1
    languages = stage(leaves.select("lang").distinct().select(F.col("lang").alias("_lang"), numbered.cast("int").alias("tree")),
                      "manifest-languages")
    leaves = leaves.join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("_lang")))
    trees = grown(leaves.withColumn("doc_id", F.col("doc_id").cast("string")))
    subroots = trees.filter("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit("").alias("doc_id"), F.col("root").alias("leaf"),
        F.col("root").alias("changed")).withColumn("size", F.count("*").over(Window.partitionBy("tree")))
    top = grown(subroots).select(F.col("place").cast("int").alias("tree"), F.col("root").alias("_root"), F.col("siblings").alias("_siblings"),
                                 F.size("siblings").alias("_height"))
    found = continued(trees.withColumn("subroot", F.col("root")).join(F.broadcast(top), "tree"), F.col("tree"))
    # The way from the leaf: its place inside its language, then the language's place above.
    height = F.size("siblings") - F.col("_height")
    subroot = F.coalesce(F.try_element_at(ancestors(F.col("changed"), F.slice("siblings", 1, height), F.col("place")), F.lit(-1)), "changed")
    folded = ancestors(subroot, F.slice("siblings", height + 1, F.col("_height")), F.col("tree"))
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root", "siblings",
                        "new_nodes", F.coalesce(F.try_element_at(folded, F.lit(-1)), subroot).alias("folded_root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document of the dataset against its manifest, after a seventh of them was tampered with.

    Tampering adds 1 to ``n_chars``. ``folded_root`` follows from the leaf as it is now and its siblings,
    ``verified`` tells whether it is the dataset's root; ``proof_sha256`` is the digest of the document's proof.
    """
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = manifest(read_table(spark, data_dir, "documents"), F.col("n_chars") + F.when(tampered, 1).otherwise(0))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
