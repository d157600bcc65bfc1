"""Named analytics jobs over a dataset folder.

Each job takes a session and a folder holding ``app_users.parquet``,
``app_events.parquet`` and ``event_catalog.parquet``, reads the tables with
their declared schemas and returns the lazy result DataFrame. Parameters that
describe the product's data (the end of the data, the onboarding deadline)
are module constants, so a job can be rerun unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import activity, approx, backfill, churn, cohorts, funnel, growth, kpis, lifecycle, paths, quality, ranges, scoring, survival
from cohortlens.operators.digest import ActivityDigest, activity_digest
from cohortlens.plans import batch, incremental, ingest
from cohortlens.plans.workspace import fresh_dir, job_dir
from cohortlens.sources.files import read_back, write_table
from cohortlens.sources.tables import Tables

# Last day of the product's activity data; idle users are measured at it.
DATA_END = dt.date(2026, 3, 31)
# First instant after the data; onboarding deadlines are checked at it.
DATA_END_CLOCK = dt.datetime(2026, 4, 1, 0, 0, 0)
IDLE_DAYS = 45
ONBOARDING_HOURS = 24


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _digest(t: Tables) -> ActivityDigest:
    """One pass over the log shared by every metric of a query that needs several."""
    return activity_digest(t.events())


# Activity


def engagement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.engagement_events(_t(spark, data_dir).events())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(_t(spark, data_dir).events())


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_users(_t(spark, data_dir).events())


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _digest(_t(spark, data_dir))
    return activity.stickiness_from(g.daily_active_users(), g.monthly_active_users())


def user_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_months(_t(spark, data_dir).events())


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _digest(_t(spark, data_dir))
    return activity.calendar_from(g.daily_active_users(), g.monthly_active_users())


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    g = _digest(t)
    return activity.monthly_overview_from(t.users(), g.monthly_active_users(), g.monthly_churned_users())


def unlisted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return activity.unlisted_event_types(t.raw_events(), t.catalog())


# Cohorts


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.signup_cohorts(_t(spark, data_dir).users())


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_t(spark, data_dir).users())


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.cohort_activity(t.users(), t.events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.cohort_retention(t.users(), t.events())


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_matrix(cohort_retention(spark, data_dir))


def retention_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_milestones(cohort_retention(spark, data_dir))


def chart_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.heatmap_cells(cohort_retention(spark, data_dir))


def sliced_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cohorts.sliced_retention(t.users(), t.events())


def monthly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_new_users(_t(spark, data_dir).users())


# Churn


def monthly_churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.monthly_churned_users(_t(spark, data_dir).events())


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_from_counts(_digest(_t(spark, data_dir)).monthly_counts())


def churn_summary_null_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_from_counts(_digest(_t(spark, data_dir)).monthly_counts(), first_rate=None)


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return churn.inactive_users(t.users(), t.events(), DATA_END, IDLE_DAYS)


def onboarding_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.onboarding_overdue(_t(spark, data_dir).events(), DATA_END_CLOCK, ONBOARDING_HOURS)


# Funnel


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.event_flags(_t(spark, data_dir).raw_events())


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.user_engagement(_t(spark, data_dir).raw_events())


def user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.user_stages(t.users(), t.raw_events())


def dropoff_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.dropoff_funnel(t.users(), t.raw_events(), "channel")


def dropoff_funnel_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.dropoff_funnel(t.users(), t.raw_events(), "plan")


def dropoff_funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.dropoff_funnel(t.users(), t.raw_events(), "country")


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.funnel_by_segment(t.users(), t.raw_events(), "channel")


def segment_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.segment_dropoff(dropoff_funnel(spark, data_dir), "First key action")


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.segment_extremes(dropoff_funnel(spark, data_dir), "First key action")


def chart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.chart_funnel(dropoff_funnel(spark, data_dir))


# KPIs


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _digest(_t(spark, data_dir))
    return kpis.latest_kpis(
        g.daily_active_users(), g.monthly_active_users(), churn.churn_from_counts(g.monthly_counts())
    )


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.average_retention(cohort_retention(spark, data_dir), (1, 3))


def recent_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.recent_cohort_retention(cohort_retention(spark, data_dir), 1, 6)


def _summary(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    users, g = t.users(), _digest(t)
    retention = cohorts.cohort_retention_from(users, g.active_months())
    long_funnel = funnel.funnel_from_stages(funnel.user_stages_from(users, g.stage_flags()), "channel")
    summary = kpis.dashboard_summary(
        users,
        g.daily_active_users(),
        g.monthly_active_users(),
        retention,
        churn.churn_from_counts(g.monthly_counts()),
        long_funnel,
    )
    return summary, retention, long_funnel


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(_t(spark, data_dir))[0]


def insight_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, retention, long_funnel = _summary(_t(spark, data_dir))
    return kpis.insight_metrics(summary, retention, long_funnel)


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, retention, _ = _summary(_t(spark, data_dir))
    return kpis.dashboard_measures(summary, retention)


# Loading and input checks


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).users()


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).events().select(
        "user_id", "event_time", "event_type", "feature", "event_date", "activity_month"
    )


def user_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    result = quality.user_validation(t.raw_users(), t.users())
    return ingest.write_user_validation(result, job_dir(spark, "user_validation", data_dir))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    result = quality.event_validation(t.raw_events(), t.users())
    return ingest.write_event_validation(result, job_dir(spark, "event_validation", data_dir))


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    dedup = quality.deduplicated_events(t.raw_events())
    path = f"{job_dir(spark, 'deduplicated_events', data_dir)}/events"
    write_table(dedup, path)
    return read_back(spark, path, dedup.schema)


def event_ingest_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{job_dir(spark, 'event_ingest_partitioned', data_dir)}/events"
    ingest.ingest_partitioned(_t(spark, data_dir).raw_events(), path)
    return ingest.partition_summary(ingest.read_partitioned(spark, path))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lifecycle.user_lifecycle(t.users(), t.events())


def churn_summary_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return growth.churn_summary_by_channel(t.users(), t.events())


def cohort_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return growth.cohort_active_days(t.users(), t.events())


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_accounting(_t(spark, data_dir).events())


def activation_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return growth.activation_speed(t.users(), t.events())


def retention_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return growth.retention_drivers(t.users(), t.events())


# Batch run, export and incremental merges


def kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's KPIs as of each month end, replacing the earlier history."""
    t, root = _t(spark, data_dir), job_dir(spark, "kpi_backfill", data_dir)
    facts = backfill.arrivals(t.raw_events())
    write_table(facts, f"{root}/arrivals")
    history = backfill.kpi_history(t.users(), read_back(spark, f"{root}/arrivals", facts.schema), backfill.arrival_months(t.raw_events()))
    write_table(history, f"{root}/kpi_history")
    return read_back(spark, f"{root}/kpi_history", history.schema)


def dashboard_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    raw_users, raw_events = t.raw_users(), t.raw_events()
    return batch.dashboard_batch_run(raw_users, raw_events, f"{job_dir(spark, 'dashboard_batch_run', data_dir)}/tables")


def dashboard_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    raw_users, raw_events = t.raw_users(), t.raw_events()
    root = job_dir(spark, "dashboard_dataset_export", data_dir)
    batch.dashboard_batch_run(raw_users, raw_events, f"{root}/tables").collect()
    # The calendar comes from the written DAU and MAU tables, not from another pass over the log.
    written = {name: spark.read.parquet(f"{root}/tables/{name}") for name in batch.DASHBOARD_TABLES}
    calendar = activity.calendar_from(
        written["daily_active_users"].select("activity_date", "dau"), written["monthly_active_users"]
    )
    write_table(calendar, f"{root}/tables/calendar_activity")
    names = (*batch.DASHBOARD_TABLES, "calendar_activity")
    schemas = {name: spark.read.parquet(f"{root}/tables/{name}").schema for name in names}
    tables = {name: read_back(spark, f"{root}/tables/{name}", schemas[name]) for name in names}
    return batch.export_and_verify(spark, tables, f"{root}/csv")


def _merge_in_runs(spark: SparkSession, data_dir: str, job: str, merge) -> DataFrame:
    raw = _t(spark, data_dir).raw_events()
    state = fresh_dir(spark, job, data_dir)
    for through in incremental.arrival_cutoffs(raw, MERGE_RUNS):
        merge(raw, state, through)
    # A repeated run finds no pending batch and leaves the table as it is.
    return merge(raw, state, None)


# Merge runs the incremental jobs make over the log's arrival days.
MERGE_RUNS = 4


def dau_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_in_runs(spark, data_dir, "dau_incremental_merge", incremental.merge_daily_active_users)


def user_activity_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_in_runs(spark, data_dir, "user_activity_state_merge", incremental.merge_activity_state)


# Approximate metrics and scoring

# The churn model is fitted at the end of one quarter and applied at the next.
CHURN_FIT_AT = dt.date(2025, 9, 30)
CHURN_APPLY_AT = dt.date(2025, 12, 31)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_t(spark, data_dir).events())


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_users(_t(spark, data_dir).events())


def approx_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_stickiness(_t(spark, data_dir).events())


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return approx.approx_cohort_retention(t.users(), t.events())


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return scoring.churn_risk_scores(t.users(), t.raw_events(), CHURN_FIT_AT, CHURN_APPLY_AT)


# Order and duration


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return paths.ordered_funnel(t.users(), t.raw_events())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.user_sessions(_t(spark, data_dir).raw_events())


def retention_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return survival.retention_survival(t.users(), t.events(), DATA_END, IDLE_DAYS)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that answers any range of days, and read the rolling counts from it."""
    path = f"{job_dir(spark, 'rolling_active_users', data_dir)}/return_days"
    returns = ranges.return_days(_t(spark, data_dir).raw_events())
    write_table(returns, path)
    return ranges.rolling_active_users(read_back(spark, path, returns.schema))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ranges.unusual_days(t.users(), t.raw_events())
