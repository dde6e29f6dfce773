"""Checkout propensity: each user's likelihood of completing a checkout.

Features are built per user with keyed aggregates and one-to-one joins (all
sides have one row per user): recent activity counts by type, profile
completeness and city, preferred language and channels, and marketing
eligibility. The model learns from the past: activity in the days before
``cutoff`` against whether the user completed a checkout after it. It then
scores every profile on as many days up to the newest activity, which says who
is likely to complete a checkout next. A logistic regression from Spark ML is
trained on a hash-split of users.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators import engagement as EG
from tidemark.operators import geo
from tidemark.operators import marketing as M
from tidemark.operators.contracts import LANGUAGES

ACTIVITY_TYPES = ("login", "logout", "page_view", "checkout_initiated", "checkout_completed",
                  "password_reset")
# Days of activity that the counts cover, in training and in scoring alike.
FEATURE_DAYS = 120
# Share of users held out from training, chosen by a hash of the user id.
HOLDOUT_SHARE = 0.25


def activity_counts(activity: DataFrame, cutoff: str) -> DataFrame:
    """Per user the activity of each type before ``cutoff`` (``n_<type>``) and up to the end of the
    newest day (``now_<type>``), and ``converted``: 1.0 with a completed checkout from ``cutoff`` on."""
    # One value for the whole table.
    end = activity.agg(F.date_add(F.max(F.to_date("occurred_at")), 1).cast("string")).first()[0]
    acts = activity.filter(F.col("user_id").isNotNull()).select(
        "user_id", "activity_id", "occurred_at", EG.activity_type().alias("type")).distinct()

    def recent(until: str | None) -> Column:
        last = F.lit(until).cast("timestamp_ntz")
        return (F.col("occurred_at") < last) & (F.col("occurred_at") >= last - F.expr(f"INTERVAL {FEATURE_DAYS} DAYS"))

    def counts(prefix: str, until: str | None) -> list[Column]:
        return [F.count_if(recent(until) & (F.col("type") == a)).cast("double").alias(f"{prefix}_{a}")
                for a in ACTIVITY_TYPES]

    later = F.col("occurred_at") >= F.lit(cutoff).cast("timestamp_ntz")
    return acts.groupBy("user_id").agg(
        *counts("n", cutoff), *counts("now", end),
        F.max(F.when(later & (F.col("type") == EG.CHECKOUT_COMPLETED), 1.0).otherwise(0.0)).alias("converted"))


def user_features(activity: DataFrame, profile: DataFrame, preferences: DataFrame,
                  privacy: DataFrame, cutoff: str) -> DataFrame:
    """One row per profile: numeric features and the label ``converted``."""
    pv = J.parse("profile")
    prof = profile.select(
        "user_id",
        J.is_text(J.field(pv, "email")).cast("double").alias("has_email"),
        J.is_text(J.field(pv, "phone")).cast("double").alias("has_phone"),
        F.coalesce(geo.gate_text(J.as_string(J.field(pv, "address"))).contains(geo.CITY), F.lit(False))
        .cast("double").alias("in_city"))
    fv = J.parse("preferences")
    lang = J.as_string(J.field(fv, "language"))
    chans = F.try_variant_get(J.field(fv, "notification_channels"), "$", "array<variant>")
    prefs = preferences.select(
        "user_id", *[(lang == lg).cast("double").alias(f"lang_{lg}") for lg in LANGUAGES],
        F.coalesce(F.size(chans), F.lit(0)).cast("double").alias("n_channels"))
    priv = privacy.select("user_id", M.eligible(M.section_object(J.parse("privacy"))).cast("double")
                          .alias("eligible"))
    counts = activity_counts(activity, cutoff)
    out = prof.join(prefs, "user_id", "left").join(priv, "user_id", "left").join(counts, "user_id", "left")
    return out.fillna(0.0)


FEATURES = ([f"n_{a}" for a in ACTIVITY_TYPES if a != "checkout_completed"] + ["n_checkout_completed"]
            + ["has_email", "has_phone", "in_city", "n_channels", "eligible"]
            + [f"lang_{lg}" for lg in LANGUAGES])


def is_holdout(user_id) -> F.Column:
    return (F.pmod(F.xxhash64(user_id), F.lit(1000)) < int(HOLDOUT_SHARE * 1000))


def conversion_propensity(activity: DataFrame, profile: DataFrame, preferences: DataFrame,
                          privacy: DataFrame, cutoff: str) -> DataFrame:
    """user_id, propensity (probability of a completed checkout after the newest activity),
    past_propensity (the same as of ``cutoff``), converted (what happened after ``cutoff``),
    holdout (not used for training)."""
    feats = user_features(activity, profile, preferences, privacy, cutoff).checkpoint()
    train = feats.filter(~is_holdout(F.col("user_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, regParam=0.01),
    ]).fit(train)
    past = model.transform(feats).withColumn("past_propensity", vector_to_array("probability")[1])
    now = past.drop("features", "rawPrediction", "probability", "prediction").withColumns(
        {f"n_{a}": F.col(f"now_{a}") for a in ACTIVITY_TYPES})
    return model.transform(now).select(
        "user_id", vector_to_array("probability")[1].alias("propensity"), "past_propensity",
        F.col("converted").cast("int").alias("converted"), is_holdout(F.col("user_id")).alias("holdout"))
