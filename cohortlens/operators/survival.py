"""How long users stay, with users who are still being observed counted for as long as they were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import month_label


def retention_survival(users: DataFrame, events: DataFrame, data_end: dt.date, idle_days: int = 45, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The share of users not yet lapsed by days since signup, for all users and each signup month.

    ``segment, days_since_signup, at_risk, lapsed_users, survival, lower_95, upper_95``, one row for each day at
    which someone lapsed. Whoever was last active ``idle_days`` or more before ``data_end`` lapsed on that
    day; everyone else leaves the sample at that point without having lapsed (a Kaplan-Meier
    estimate with Greenwood's bounds). Without users there are no rows.

    Users are counted by month and day first, so the estimate itself runs over calendar days.
    """
    watched = F.date_sub(F.lit(data_end), idle_days)
    engaged = events.where(F.col("event_type").isin(*vocab.engagement) & (F.col("event_date") <= F.lit(data_end)))
    last = engaged.groupBy("user_id").agg(F.max("event_date").alias("engaged_on"))
    active_until = F.greatest("signup_date", "engaged_on")
    stays = users.where(F.col("signup_date") <= watched).join(last, "user_id", "left").select(
        month_label("signup_date").alias("cohort"), F.datediff(F.least(active_until, watched), "signup_date").alias("days_since_signup"), (active_until <= watched).alias("lapsed")
    )
    counts = stays.groupBy("cohort", "days_since_signup").agg(F.count("*").alias("left"), F.count_if("lapsed").alias("lapsed_users"))
    segments = F.explode(F.array(F.lit(vocab.all_users_label), "cohort")).alias("segment")
    days = counts.select(segments, "days_since_signup", "left", "lapsed_users").groupBy("segment", "days_since_signup").agg(F.sum("left").alias("left"), F.sum("lapsed_users").alias("lapsed_users"))

    # One row for each day since signup and segment, so these windows stay small at any number of users.
    by_day = Window.partitionBy("segment").orderBy("days_since_signup")
    staying = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = days.withColumn("at_risk", F.sum("left").over(staying)).where("lapsed_users > 0")
    stayed = F.col("at_risk") - F.col("lapsed_users")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "survival": F.product(1 - F.col("lapsed_users") / F.col("at_risk")).over(so_far),
        "variance": F.sum(F.col("lapsed_users") / F.nullif(F.col("at_risk") * stayed, F.lit(0))).over(so_far),
    })
    margin = F.when(F.col("survival") > 0, 1.96 * F.col("survival") * F.sqrt("variance"))
    return rows.select(
        "segment", "days_since_signup", "at_risk", "lapsed_users", "survival",
        F.when(margin.isNotNull(), F.greatest(F.col("survival") - margin, F.lit(0.0))).alias("lower_95"),
        F.when(margin.isNotNull(), F.least(F.col("survival") + margin, F.lit(1.0))).alias("upper_95"),
    )
