"""Approximate metrics against exact ones, and the churn model's held-out quality."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortlens.operators import scoring
from cohortlens.plans import jobs
from cohortlens.sources.tables import Tables


def _errors(approx_df, exact_df, key, est, exact):
    joined = exact_df.join(approx_df, key, "full")
    assert joined.where(F.col(est).isNull() | F.col(exact).isNull()).count() == 0, "row sets differ"
    errs = joined.select((F.abs(F.col(est) - F.col(exact)) / F.col(exact)).alias("e"))
    row = errs.agg(F.max("e").alias("max"), F.avg("e").alias("mean")).first()
    return row["max"], row["mean"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_dau_mau(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    mx, mean = _errors(jobs.approx_daily_active_users(spark, d), jobs.daily_active_users(spark, d),
                       "activity_date", "dau_estimate", "dau")
    assert mx <= 0.10 and mean <= 0.03
    mx, mean = _errors(jobs.approx_monthly_active_users(spark, d), jobs.monthly_active_users(spark, d),
                       "activity_month", "mau_estimate", "mau")
    assert mx <= 0.10 and mean <= 0.03


def test_approx_stickiness(spark, sf001):
    exact = jobs.stickiness(spark, sf001).select(
        "activity_date", "activity_month", (F.col("dau") / F.col("mau")).alias("ratio")
    )
    approx = jobs.approx_stickiness(spark, sf001)
    mx, mean = _errors(approx.drop("activity_month"), exact.drop("activity_month"), "activity_date",
                       "stickiness_estimate", "ratio")
    assert mx <= 0.20 and mean <= 0.05


def test_approx_cohort_retention(spark, sf001):
    exact = jobs.cohort_retention(spark, sf001)
    approx = jobs.approx_cohort_retention(spark, sf001)
    key = ["cohort_month", "months_since_signup"]
    sizes = exact.select(*key, "cohort_users").join(approx.select(*key, F.col("cohort_users").alias("c2")), key)
    assert sizes.where(F.col("cohort_users") != F.col("c2")).count() == 0
    mx, mean = _errors(approx.select(*key, "active_users_estimate"), exact.select(*key, "active_users"), key,
                       "active_users_estimate", "active_users")
    assert mx <= 0.10 and mean <= 0.03


def test_churn_scores_rank_next_quarter(spark, data_root):
    d = f"{data_root}/sf0.1"
    scores = jobs.churn_risk_scores(spark, d)
    t = Tables(spark, d)
    eligible = scoring.features_at(t.users(), t.raw_events(), jobs.CHURN_APPLY_AT).select("user_id")
    assert scores.count() == eligible.count() == scores.select("user_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    future = scoring.churned_between(t.raw_events(), jobs.CHURN_APPLY_AT, dt.date(2026, 3, 31)).withColumn(
        "label", F.lit(1.0)
    )
    labelled = scores.join(future, "user_id", "left").select(
        F.coalesce("label", F.lit(0.0)).alias("label"), F.col("churn_probability").alias("rawPrediction")
    )
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(labelled)
    assert auc >= 0.70, auc
