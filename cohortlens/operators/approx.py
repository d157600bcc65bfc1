"""Approximate active users for very large logs.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group instead of
the set of user ids. Map tasks build partial sketches and only the sketches
are shuffled, so the shuffle is one fixed-size sketch per group and task,
independent of the number of users; repeated rows cannot raise an estimate.
With a relative standard deviation of 1% a sketch is about 12 KB, and small
groups are counted almost exactly (linear counting).

Stickiness uses Spark's mergeable HLL sketches (``hll_sketch_agg``): a
month's estimate is the union of its days' sketches, so one pass over the log
yields both DAU and MAU.

Cohort retention keeps its cohort sizes exact. Its active users are
estimated per cell from the distinct user-months of known users; the
user-month reduction runs first so that the join with the users carries at
most one row per user and month, however hot an account is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import month_start
from cohortlens.operators.activity import engagement_events, user_months
from cohortlens.operators.cohorts import cohort_activity_from, cohort_sizes

DEFAULT_RSD = 0.01


def approx_daily_active_users(
    events: DataFrame, rsd: float = DEFAULT_RSD, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """``activity_date, dau_estimate`` for every day with engagement."""
    return (
        engagement_events(events, vocab)
        .groupBy("activity_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
    )


def approx_monthly_active_users(
    events: DataFrame, rsd: float = DEFAULT_RSD, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """``activity_month, mau_estimate`` for every month with engagement."""
    return (
        engagement_events(events, vocab)
        .groupBy("activity_month")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("mau_estimate"))
    )


def lg_config_k(rsd: float) -> int:
    """Sketch size for a relative standard deviation: about ``1.04 / sqrt(2 ** k)`` (k from 4 to 21).

    An error that the largest sketch can't reach is refused.
    """
    k = math.ceil(2 * math.log2(1.04 / rsd))
    if k > 21:
        raise ValueError(f"a relative error of {rsd} needs a larger sketch than there is; ask for {1.04 / 2**10.5:.5f} or more")
    return max(4, k)


def daily_sketches(events: DataFrame, rsd: float = DEFAULT_RSD, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``activity_date, activity_month, sketch``: a mergeable HLL sketch of each day's engaged users."""
    return (
        engagement_events(events, vocab)
        .groupBy("activity_date")
        .agg(F.hll_sketch_agg("user_id", lg_config_k(rsd)).alias("sketch"))
        .withColumn("activity_month", month_start("activity_date"))
    )


def approx_stickiness(events: DataFrame, rsd: float = DEFAULT_RSD, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Estimated DAU over estimated MAU per day, unrounded (it may exceed 1 by estimation error).

    The log is read once: each day gets a mergeable sketch, and a month's
    estimate is the union of its days' sketches (one small row per day).
    """
    days = daily_sketches(events, rsd, vocab)
    months = days.groupBy("activity_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("mau_estimate")
    )
    return days.join(F.broadcast(months), "activity_month").select(
        "activity_date",
        "activity_month",
        (F.hll_sketch_estimate("sketch").cast("double") / F.col("mau_estimate")).alias("stickiness_estimate"),
    )


def approx_cohort_retention(
    users: DataFrame, events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Retention cells with ``cohort_users``, active users and their unrounded quotient.

    Users are already distinct by month here, so a plain count costs less than a sketch and has no error.
    """
    cells = (
        cohort_activity_from(users, user_months(events, vocab))
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count("*").cast("double").alias("active_users_estimate"))
    )
    return cells.join(F.broadcast(cohort_sizes(users)), "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_users",
        "active_users_estimate",
        (F.col("active_users_estimate") / F.col("cohort_users")).alias("retention_estimate"),
    )
