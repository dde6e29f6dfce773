"""The checkout propensity model, evaluated on users held out from training."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root, table_rows
from tidemark.operators import propensity
from tidemark.plans import metrics


def test_propensity_beats_chance_on_held_out_users(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = metrics.conversion_propensity(spark, folder)
    profiles = table_rows(folder, "user_profile")
    assert scored.count() == len(profiles)
    assert scored.filter((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    held_out = scored.filter("holdout").withColumn("converted", F.col("converted").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="past_propensity", labelCol="converted").evaluate(held_out)
    assert auc > 0.6, auc


def test_counts_reach_the_newest_activity(spark):
    # Activity made up for the test; one event is repeated, one has no user.
    rows = [("a", 1, "login", "2025-04-30 10:00:00"), ("a", 1, "login", "2025-04-30 10:00:00"),
            ("b", 1, "Login ", "2025-06-30 23:59:59"), ("c", 1, "checkout_completed", "2025-05-01 00:00:00"),
            ("d", 2, "login", "2025-01-02 00:00:00"), ("e", None, "login", "2025-06-01 00:00:00")]
    activity = spark.createDataFrame(rows, "activity_id string, user_id bigint, activity_type string, occurred_at string") \
        .withColumn("occurred_at", F.col("occurred_at").cast("timestamp_ntz"))
    found = {r["user_id"]: r for r in propensity.activity_counts(activity, "2025-05-01 00:00:00").collect()}
    assert (found[1]["n_login"], found[1]["now_login"], found[1]["converted"]) == (1, 2, 1)
    assert (found[1]["n_checkout_completed"], found[1]["now_checkout_completed"]) == (0, 1)
    assert (found[2]["n_login"], found[2]["now_login"], found[2]["converted"]) == (1, 0, 0)
