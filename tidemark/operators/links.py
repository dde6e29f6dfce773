"""Linked accounts: connected components over shared email addresses and phone numbers.

Users and link values form a bipartite graph (user -- value). Components are
found by min-label propagation on DataFrames: every value takes the smallest
label of its users, every user the smallest label of its values, until no
label changes. Each round is two keyed aggregates combined map-side, so a
value shared by a huge number of accounts costs one partial row per task; the
joins are on user_id (one label row per user) and on the value (one label row
per value), which adaptive execution splits when a value is hot. The number of
rounds grows with the diameter of a component, not with the data. Labels are
checkpointed every round to keep the plan (lineage) short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J

MIN_PHONE_DIGITS = 7


def link_values(profiles: DataFrame) -> DataFrame:
    """(user_id, value) edges: normalised email (with '@') and phone digits (>= 7)."""
    v = J.parse("profile")
    email = F.lower(F.regexp_replace(J.as_string(J.field(v, "email")), r"^\s+|\s+$", ""))
    phone = F.regexp_replace(J.as_string(J.field(v, "phone")), r"[^0-9]", "")
    edges = profiles.select(
        "user_id",
        F.array(F.when(email.contains("@"), F.concat(F.lit("e:"), email)),
                F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone))).alias("vals"))
    return (edges.select("user_id", F.explode(F.array_compact("vals")).alias("value"))
            .filter(F.col("user_id").isNotNull()).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(user_id, label) with label = smallest user_id of the user's component.

    Only users with at least one edge appear.
    """
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint()
    while True:
        value_label = (edges.join(labels, "user_id")
                       .groupBy("value").agg(F.min("label").alias("vlabel")))
        propagated = (edges.join(value_label, "value")
                      .groupBy("user_id").agg(F.min("vlabel").alias("label")))
        jumped = (propagated.join(propagated.select(F.col("user_id").alias("label"),
                                                    F.col("label").alias("label_of_label")),
                                  "label", "left")
                  .select("user_id", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "user_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def account_link_clusters(profiles: DataFrame) -> DataFrame:
    """Users in clusters of two or more: user_id, cluster_id (smallest id), size."""
    # The edge list is read every round: materialise it once, lineage cut.
    labels = connected_components(link_values(profiles).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes.filter(F.col("size") >= 2), "label")
            .select("user_id", F.col("label").alias("cluster_id"), "size"))
