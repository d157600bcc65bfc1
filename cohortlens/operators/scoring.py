"""Churn-risk scores: who is likely to send an explicit churn event next quarter.

The model learns from the previous quarter. Features are computed as of a
cutoff date from rows that had both happened and arrived by then, so a score
never uses information from after its date:

* idle days since the later of signup and the last engaged day, and tenure;
* engaged days in the last 30 and 90 days, engagement rows in the last 90
  days, engaged days overall;
* whether the user completed onboarding and the first key action.

Churn events follow a user's last activity by one to three months, so risk
rises with idleness and falls again once that window has passed; a random
forest captures that shape without hand-made buckets. Everything runs on
Spark: per-user features are two grouped passes (events to user-days, then
user-days to users) and the forest is Spark ML's distributed trainer.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import wall_date

FEATURES = (
    "idle_days",
    "tenure_days",
    "active_days_30",
    "active_days_90",
    "events_90",
    "active_days_total",
    "onboarded",
    "key_action",
)


def known_by(raw_events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows that happened and arrived on or before ``cutoff``."""
    d = F.lit(cutoff)
    return raw_events.where((wall_date("event_time") <= d) & (wall_date("received_at") <= d))


def churned_between(raw_events: DataFrame, after: dt.date, until: dt.date, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Users with a churn event dated after ``after`` and on or before ``until``."""
    day = wall_date("event_time")
    return (
        raw_events.where((F.col("event_type") == vocab.churn) & (day > F.lit(after)) & (day <= F.lit(until)))
        .select("user_id")
        .distinct()
    )


def features_at(
    users: DataFrame, raw_events: DataFrame, cutoff: dt.date, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Feature rows as of ``cutoff`` for users signed up by then without a churn event by then.

    Features use rows that had arrived by then; a churn event counts by when it happened,
    even if it arrived later.
    """
    rows = known_by(raw_events, cutoff)
    c = F.lit(cutoff)
    days = (
        rows.where(F.col("event_type").isin(*vocab.engagement))
        .groupBy("user_id", wall_date("event_time").alias("d"))
        .agg(F.count("*").alias("n"))
    )

    def recent(k: int):
        return F.col("d") > F.date_sub(c, k)

    activity = days.groupBy("user_id").agg(
        F.max("d").alias("last_engaged"),
        F.count_if(recent(30)).alias("active_days_30"),
        F.count_if(recent(90)).alias("active_days_90"),
        F.sum(F.when(recent(90), F.col("n")).otherwise(0)).alias("events_90"),
        F.count("*").alias("active_days_total"),
    )
    t, arrived = F.col("event_type"), F.coalesce(wall_date("received_at") <= c, F.lit(False))
    lifecycle = (
        raw_events.where(t.isin(vocab.onboarding, vocab.key_action, vocab.churn) & (wall_date("event_time") <= c))
        .groupBy("user_id")
        .agg(
            F.max(((t == vocab.onboarding) & arrived).cast("int")).alias("onboarded"),
            F.max(((t == vocab.key_action) & arrived).cast("int")).alias("key_action"),
            F.max((t == vocab.churn).cast("int")).alias("has_churned"),
        )
    )
    base = users.where(F.col("signup_date") <= c).select("user_id", "signup_date")
    joined = base.join(activity, "user_id", "left").join(lifecycle, "user_id", "left")
    return joined.where(F.coalesce("has_churned", F.lit(0)) == 0).select(
        "user_id",
        F.datediff(c, F.greatest("signup_date", "last_engaged")).cast("double").alias("idle_days"),
        F.datediff(c, "signup_date").cast("double").alias("tenure_days"),
        *[
            F.coalesce(col, F.lit(0)).cast("double").alias(col)
            for col in ("active_days_30", "active_days_90", "events_90", "active_days_total", "onboarded", "key_action")
        ],
    )


def churn_risk_scores(
    users: DataFrame,
    raw_events: DataFrame,
    fit_at: dt.date,
    apply_at: dt.date,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
    seed: int = 7,
) -> DataFrame:
    """Fit at ``fit_at`` on the churn of the following quarter, score every eligible user at ``apply_at``.

    Returns ``user_id, churn_probability`` for each user signed up by
    ``apply_at`` without a churn event by then.
    """
    train = features_at(users, raw_events, fit_at, vocab)
    churned = churned_between(raw_events, fit_at, apply_at, vocab).withColumn("label", F.lit(1.0))
    train = train.join(churned, "user_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=5, seed=seed),
        ]
    )
    # The trainer passes over its input several times (metadata, splits, bagging); keep the
    # features instead of rebuilding them from the log each time.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(features_at(users, raw_events, apply_at, vocab))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
