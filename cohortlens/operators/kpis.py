"""One-row KPI tables: latest activity, retention averages, the dashboard summary.

Each KPI is a small aggregate of a metric table. The one-row results are
assembled without joins: every part is projected into its own columns, the
parts are stacked with ``unionByName`` and a single global aggregate picks each
column from the part that defines it. "Latest" values use ``max_by`` over the
period, which ignores rows without a period, so no sort runs.

Means of rates are computed over integer rate units, so they do not depend on
row order (see :mod:`cohortlens.functions.rates`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.rates import mean_rate, mean_rate_rounded, rate
from cohortlens.functions.sql_text import ENGAGED_CTE, USERS_CTE, rate_sql, units_sql, with_ctes
from cohortlens.operators.activity import ACTIVE_DAYS_CTE
from cohortlens.operators.churn import CHURN_PIECES
from cohortlens.operators.cohorts import RETENTION_PIECES
from cohortlens.operators.funnel import EXTREMES_CTE, funnel_pieces, segment_extremes


def _stack(*parts: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def latest_parts(dau: DataFrame, mau: DataFrame, churn: DataFrame) -> list[DataFrame]:
    return [
        dau.select(F.col("activity_date").alias("_day"), F.col("dau").alias("_dau")),
        mau.select(F.col("activity_month").alias("_month"), F.col("mau").alias("_mau")),
        churn.select(F.col("activity_month").alias("_churn_month"), F.col("churn_rate").alias("_churn")),
    ]


def latest_aggs() -> dict:
    return {
        "latest_date": F.max("_day"),
        "latest_dau": F.max_by("_dau", "_day"),
        "latest_month": F.max("_month"),
        "latest_mau": F.max_by("_mau", "_month"),
        "latest_month_churn_rate": F.max_by("_churn", "_churn_month"),
    }


def latest_kpis(dau: DataFrame, mau: DataFrame, churn: DataFrame) -> DataFrame:
    """DAU of the last active day, MAU of the last active month, their ratio and the last churn rate."""
    return (
        _stack(*latest_parts(dau, mau, churn))
        .agg(*[c.alias(n) for n, c in latest_aggs().items()])
        .select(
            "latest_date",
            "latest_dau",
            "latest_month",
            "latest_mau",
            rate("latest_dau", "latest_mau").alias("latest_dau_mau_stickiness"),
            "latest_month_churn_rate",
        )
    )


def average_retention(retention: DataFrame, months: Sequence[int] = (1, 3)) -> DataFrame:
    """Per offset in ``months``: cells, and the unweighted mean of their rates, rounded again.

    Every requested offset gets a row; with no cell the mean is null.
    """
    spark = retention.sparkSession
    wanted = spark.createDataFrame([(int(m),) for m in months], "months_since_signup int")
    means = (
        retention.where(F.col("months_since_signup").isin(*months))
        .groupBy("months_since_signup")
        .agg(F.count("*").alias("cohorts"), mean_rate_rounded("retention_rate").alias("average_retention"))
    )
    return wanted.join(F.broadcast(means), "months_since_signup", "left").select(
        "months_since_signup",
        F.coalesce("cohorts", F.lit(0)).cast("long").alias("cohorts"),
        "average_retention",
    )


def recent_cohort_retention(retention: DataFrame, month: int = 1, last: int = 6) -> DataFrame:
    """Mean rate at offset ``month`` of the ``last`` latest cohorts with such a cell, not rounded again."""
    latest = (
        retention.where(F.col("months_since_signup") == month)
        .orderBy(F.desc("cohort_month"))
        .limit(last)
    )
    return latest.agg(
        F.count("*").alias("cohorts"), mean_rate("retention_rate").alias(f"recent_month_{month}_retention")
    )


def _summary_parts(users, dau, mau, retention, churn, funnel, vocab: Vocabulary) -> list[DataFrame]:
    offset = F.col("months_since_signup")
    key_action = vocab.stages[2].label
    return [
        users.agg(F.count("*").alias("_total_users")),
        *latest_parts(dau, mau, churn),
        retention.agg(
            mean_rate_rounded(F.when(offset == 1, F.col("retention_rate"))).alias("_m1"),
            mean_rate_rounded(F.when(offset == 3, F.col("retention_rate"))).alias("_m3"),
        ),
        funnel.where((F.col("segment") == vocab.all_users_label) & (F.col("stage") == key_action)).agg(
            F.max("conversion_from_signup").alias("_fka")
        ),
    ]


SUMMARY_COLUMNS = (
    "total_users",
    "latest_dau",
    "latest_mau",
    "latest_dau_mau_stickiness",
    "average_month_1_retention",
    "average_month_3_retention",
    "latest_month_churn_rate",
    "first_key_action_conversion",
)


def dashboard_summary(
    users: DataFrame,
    dau: DataFrame,
    mau: DataFrame,
    retention: DataFrame,
    churn: DataFrame,
    funnel: DataFrame,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """The dashboard's one-row KPI table; a value with nothing to compute from is null."""
    latest = latest_aggs()
    return (
        _stack(*_summary_parts(users, dau, mau, retention, churn, funnel, vocab))
        .agg(
            F.max("_total_users").alias("total_users"),
            latest["latest_dau"].alias("latest_dau"),
            latest["latest_mau"].alias("latest_mau"),
            F.max("_m1").alias("average_month_1_retention"),
            F.max("_m3").alias("average_month_3_retention"),
            latest["latest_month_churn_rate"].alias("latest_month_churn_rate"),
            F.max("_fka").alias("first_key_action_conversion"),
        )
        .withColumn("latest_dau_mau_stickiness", rate("latest_dau", "latest_mau"))
        .select(*SUMMARY_COLUMNS)
    )


def insight_metrics(
    summary: DataFrame,
    retention: DataFrame,
    funnel: DataFrame,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Every number the findings report quotes, as one row of numbers (no formatted text)."""
    total = (F.col("segment") == vocab.all_users_label)
    onboarding, key_action = vocab.stages[1].label, vocab.stages[2].label
    parts = [
        summary,
        funnel.where(total).agg(
            F.max(F.when(F.col("stage") == onboarding, F.col("conversion_from_signup"))).alias("onboarding_rate"),
            F.max(F.when(F.col("stage") == key_action, F.col("dropoff_rate_from_signup"))).alias(
                "key_action_dropoff"
            ),
        ),
        segment_extremes(funnel, key_action, vocab),
        recent_cohort_retention(retention).select("recent_month_1_retention"),
    ]
    columns = (
        *SUMMARY_COLUMNS,
        "onboarding_rate",
        "key_action_dropoff",
        "weakest_segment",
        "weakest_conversion",
        "strongest_segment",
        "strongest_conversion",
        "recent_month_1_retention",
    )
    return _stack(*parts).agg(*[F.max(c).alias(c) for c in columns])


def dashboard_measures(summary: DataFrame, retention: DataFrame) -> DataFrame:
    """The BI model's seven measures over the dashboard tables.

    The stickiness is the unrounded quotient (null when MAU is 0 or null), and
    the retention means are plain means of the rounded cell rates, not rounded
    again.
    """
    offset = F.col("months_since_signup")
    parts = [
        summary.agg(
            F.max("total_users").alias("total_users"),
            F.max("latest_dau").alias("latest_dau"),
            F.max("latest_mau").alias("latest_mau"),
            F.max("latest_month_churn_rate").alias("latest_month_churn_rate"),
        ),
        retention.agg(
            mean_rate(F.when(offset == 1, F.col("retention_rate"))).alias("month_1_retention"),
            mean_rate(F.when(offset == 3, F.col("retention_rate"))).alias("month_3_retention"),
        ),
    ]
    cols = ("total_users", "latest_dau", "latest_mau", "latest_month_churn_rate", "month_1_retention", "month_3_retention")
    return (
        _stack(*parts)
        .agg(*[F.max(c).alias(c) for c in cols])
        .select(
            "total_users",
            "latest_dau",
            "latest_mau",
            F.try_divide(F.col("latest_dau").cast("double"), F.nullif(F.col("latest_mau"), F.lit(0)).cast("double")).alias(
                "dau_mau_stickiness"
            ),
            "latest_month_churn_rate",
            "month_1_retention",
            "month_3_retention",
        )
    )


# Reference SQL (DuckDB, tables as views under their names).

LATEST_CTE = """latest AS (
  SELECT max(activity_date) AS latest_date, CAST(arg_max(users, activity_date) AS BIGINT) AS latest_dau,
         max(activity_month) AS latest_month,
         (SELECT arg_max(active_users, activity_month) FROM churn) AS latest_mau,
         (SELECT arg_max(churn_rate, activity_month) FROM churn) AS latest_month_churn_rate
  FROM active_days
)"""

LATEST_KPIS_SQL = f"""
{with_ctes(*CHURN_PIECES, ACTIVE_DAYS_CTE, LATEST_CTE)}
SELECT latest_date, latest_dau, latest_month, latest_mau,
       {rate_sql('latest_dau', 'latest_mau')} AS latest_dau_mau_stickiness, latest_month_churn_rate
FROM latest
"""


def _mean_rounded_sql(offset: int) -> str:
    u = units_sql("retention_rate")
    return (
        f"(SELECT {rate_sql(f'sum({u})', 'count(*) * 10000')} FROM ret WHERE months_since_signup = {offset})"
    )


def _mean_sql(offset: int) -> str:
    u = units_sql("retention_rate")
    return (
        f"(SELECT CAST(sum({u}) AS DOUBLE) / (count(*) * 10000.0) FROM ret WHERE months_since_signup = {offset})"
    )


AVERAGE_RETENTION_SQL = f"""
{with_ctes(*RETENTION_PIECES)}
SELECT m.months_since_signup, CAST(count(r.retention_rate) AS BIGINT) AS cohorts,
       {rate_sql(f"sum({units_sql('r.retention_rate')})", 'count(r.retention_rate) * 10000')} AS average_retention
FROM (SELECT CAST(unnest([1, 3]) AS INTEGER) AS months_since_signup) m
LEFT JOIN ret r ON r.months_since_signup = m.months_since_signup
GROUP BY m.months_since_signup
"""

RECENT_COHORT_RETENTION_SQL = f"""
{with_ctes(*RETENTION_PIECES)},
recent AS (SELECT retention_rate FROM ret WHERE months_since_signup = 1 ORDER BY cohort_month DESC LIMIT 6)
SELECT CAST(count(*) AS BIGINT) AS cohorts,
       CASE WHEN count(*) > 0 THEN CAST(sum({units_sql('retention_rate')}) AS DOUBLE) / (count(*) * 10000.0) END
       AS recent_month_1_retention
FROM recent
"""

SUMMARY_CTE = f"""summary AS (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM usr) AS total_users,
         latest.latest_dau, latest.latest_mau,
         {rate_sql('latest.latest_dau', 'latest.latest_mau')} AS latest_dau_mau_stickiness,
         {_mean_rounded_sql(1)} AS average_month_1_retention,
         {_mean_rounded_sql(3)} AS average_month_3_retention,
         latest.latest_month_churn_rate,
         (SELECT max(conversion_from_signup) FROM funnel
          WHERE segment = 'All Users' AND stage = 'First key action') AS first_key_action_conversion
  FROM latest
)"""

_SUMMARY_PIECES = (
    ENGAGED_CTE,
    USERS_CTE,
    *CHURN_PIECES,
    ACTIVE_DAYS_CTE,
    LATEST_CTE,
    *RETENTION_PIECES,
    *funnel_pieces("channel"),
    SUMMARY_CTE,
)

DASHBOARD_SUMMARY_SQL = f"""
{with_ctes(*_SUMMARY_PIECES)}
SELECT * FROM summary
"""

INSIGHT_METRICS_SQL = f"""
{with_ctes(*_SUMMARY_PIECES, EXTREMES_CTE)}
SELECT summary.*,
       (SELECT max(conversion_from_signup) FROM funnel
        WHERE segment = 'All Users' AND stage = 'Completed onboarding') AS onboarding_rate,
       (SELECT max(dropoff_rate_from_signup) FROM funnel
        WHERE segment = 'All Users' AND stage = 'First key action') AS key_action_dropoff,
       extremes.*,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(sum({units_sql('retention_rate')}) AS DOUBLE) / (count(*) * 10000.0)
               END
        FROM (SELECT retention_rate FROM ret WHERE months_since_signup = 1
              ORDER BY cohort_month DESC LIMIT 6)) AS recent_month_1_retention
FROM summary, extremes
"""

DASHBOARD_MEASURES_SQL = f"""
{with_ctes(*_SUMMARY_PIECES)}
SELECT total_users, latest_dau, latest_mau,
       CAST(latest_dau AS DOUBLE) / NULLIF(latest_mau, 0) AS dau_mau_stickiness,
       latest_month_churn_rate,
       {_mean_sql(1)} AS month_1_retention,
       {_mean_sql(3)} AS month_3_retention
FROM summary
"""
