"""The dashboard's KPIs as they stood at the end of each month.

A KPI table computed today includes rows that arrived late, so its early months can't be
compared with what was known then. Here every fact carries the month in which it became
known. The log is reduced once to user-days; each KPI then counts its facts by that month,
and only these counts, which the calendar bounds, are repeated for all later month ends.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import month_offset, month_start, wall_date
from cohortlens.functions.rates import mean_rate_rounded, rate
from cohortlens.operators.cohorts import cohort_sizes
from cohortlens.operators.digest import ENGAGED
from cohortlens.operators.kpis import SUMMARY_COLUMNS


def arrivals(raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``user_id, event_date, kind, known``: each user's days by kind of event, and the month the first such row arrived."""
    kind = F.col("event_type")
    return (
        raw_events.where(kind.isin(*vocab.engagement, vocab.churn, vocab.signup, vocab.key_action))
        .groupBy("user_id", wall_date("event_time").alias("event_date"), F.when(kind.isin(*vocab.engagement), ENGAGED).otherwise(kind).alias("kind"))
        .agg(F.min(month_start("received_at")).alias("known"))
    )


def arrival_months(raw_events: DataFrame) -> list[dt.date]:
    """The months in which rows arrived."""
    return [r.month for r in raw_events.select(month_start("received_at").alias("month")).distinct().orderBy("month").collect() if r.month]


def kpi_history(users: DataFrame, facts: DataFrame, months: list[dt.date], vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``as_of_month`` and the columns of the dashboard summary, one row for each of ``months``.

    ``facts`` are those of :func:`arrivals`, best read from a written table, as several
    metrics use them. Users count from their signup month on.
    """
    later = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: m >= F.col("known"))

    def standing(counts: DataFrame, *keys: str) -> DataFrame:
        """Add up ``counts``, which have a column ``known``, as of each month end."""
        values = [c for c in counts.columns if c not in (*keys, "known")]
        return counts.withColumn("as_of_month", F.explode(later)).groupBy("as_of_month", *keys).agg(*[F.sum(c).alias(c) for c in values])

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("known")))

    def counted(rows: DataFrame, *keys: str, **known: Column) -> DataFrame:
        """Rows by ``keys`` and the month in which each of the named facts became known."""
        each = [F.struct(month.alias("known"), *[F.lit(int(n == name)).alias(n) for n in known]) for name, month in known.items()]
        return rows.select(*keys, F.inline(F.array(*each))).where("known IS NOT NULL").groupBy(*keys, "known").agg(*[F.sum(n).alias(n) for n in known])

    people = users.select("user_id", F.col("signup_month").alias("cohort_month"))
    engaged = facts.where((F.col("kind") == ENGAGED) & F.col("event_date").isNotNull())
    days = standing(counted(engaged, "event_date", dau=F.col("known")), "event_date")

    user_months = (
        facts.where("event_date IS NOT NULL")
        .groupBy("user_id", month_start("event_date").alias("activity_month"))
        .agg(first(ENGAGED).alias("active"), first(vocab.churn).alias("churned"))
    )
    by_month = standing(counted(user_months, "activity_month", mau=F.col("active"), churned=F.col("churned")), "activity_month").where("mau > 0")
    before = F.lag("mau").over(Window.partitionBy("as_of_month").orderBy("activity_month"))
    churn = by_month.withColumn("before", before).withColumn("rate", F.coalesce(rate("churned", "before"), F.lit(0.0)))

    active = user_months.where("active IS NOT NULL").join(people, "user_id").withColumn("offset", month_offset("activity_month", "cohort_month"))
    cells = standing(
        counted(active.where(F.col("offset").isin(1, 3)), "cohort_month", "offset", users=F.greatest("active", "cohort_month")), "cohort_month", "offset"
    )
    retention = cells.join(F.broadcast(cohort_sizes(users)), "cohort_month").withColumn("rate", rate("users", "cohort_users"))

    flags = facts.groupBy("user_id").agg(first(vocab.signup).alias("signed"), first(vocab.key_action).alias("acted")).join(people, "user_id")
    since = lambda c: F.when(F.col(c).isNotNull(), F.greatest(c, "cohort_month"))
    funnel = standing(counted(flags, signed=since("signed"), acted=since("acted")))

    parts = [
        users.sparkSession.createDataFrame([(m,) for m in months], "as_of_month date"),
        standing(counted(people, total_users=F.col("cohort_month"))),
        days.groupBy("as_of_month").agg(F.max_by("dau", "event_date").alias("latest_dau")),
        churn.groupBy("as_of_month").agg(F.max_by("mau", "activity_month").alias("latest_mau"), F.max_by("rate", "activity_month").alias("latest_month_churn_rate")),
        retention.groupBy("as_of_month").agg(
            *[mean_rate_rounded(F.when(F.col("offset") == n, F.col("rate"))).alias(f"average_month_{n}_retention") for n in (1, 3)]
        ),
        funnel.select("as_of_month", rate("acted", "signed").alias("first_key_action_conversion")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = rows.groupBy("as_of_month").agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS if c in rows.columns])
    return (
        found.withColumn("latest_dau_mau_stickiness", rate("latest_dau", "latest_mau"))
        .fillna({"total_users": 0, "first_key_action_conversion": 0.0})
        .select("as_of_month", *SUMMARY_COLUMNS)
    )
