"""The dashboard batch run and its CSV export.

The batch run computes the seven dashboard tables from the users and the
event log and overwrites them in an output folder. The five base tables are
one lazy graph over the activity digest (see
:mod:`cohortlens.operators.digest`): the log is read and reduced to distinct
user-day rows once, persisted for the run and released at the end, and DAU,
MAU, retention, churn and the funnel flags are all small aggregations over it.
The five are written as concurrent jobs.

The retention matrix and the KPI summary are then computed from the written
base tables, which also cuts their lineage.

Persisted blocks are recomputed from lineage if an executor is lost; the
lineage is a few stages long, so no checkpoint is needed. Inputs are resolved
before anything is written, so a missing input fails the run with nothing
written.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.operators import activity, churn, cohorts, funnel, kpis
from cohortlens.operators.digest import activity_digest
from cohortlens.sources.files import read_back, run_concurrently, write_table
from cohortlens.sources.tables import load_events, load_users

# Output tables of the batch run, in the order they are written and reported.
DASHBOARD_TABLES = (
    "daily_active_users",
    "monthly_active_users",
    "cohort_retention",
    "cohort_retention_matrix",
    "churn_summary",
    "dropoff_funnel",
    "dashboard_summary",
)


BASE_TABLES = ("daily_active_users", "monthly_active_users", "cohort_retention", "churn_summary", "dropoff_funnel")


def base_tables(
    users: DataFrame, raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The five tables computed from the inputs, as lazy DataFrames, plus the persisted digest.

    The caller unpersists the returned frames once the tables are written.
    """
    g = activity_digest(load_events(raw_events), vocab).persist()
    dau, mau = g.daily_active_users(), g.monthly_active_users()
    tables = {
        "daily_active_users": activity.stickiness_from(dau, mau),
        "monthly_active_users": mau,
        "cohort_retention": cohorts.cohort_retention_from(users, g.active_months()),
        "churn_summary": churn.churn_from_counts(g.monthly_counts()),
        "dropoff_funnel": funnel.funnel_from_stages(funnel.user_stages_from(users, g.stage_flags()), "channel", vocab),
    }
    return tables, [g.rows]


def derived_tables(users: DataFrame, base: dict[str, DataFrame], vocab: Vocabulary = DEFAULT_VOCABULARY):
    """The retention matrix and the KPI summary, computed from the (written) base tables."""
    retention = base["cohort_retention"]
    return {
        "cohort_retention_matrix": cohorts.retention_matrix(retention),
        "dashboard_summary": kpis.dashboard_summary(
            users,
            base["daily_active_users"],
            base["monthly_active_users"],
            retention,
            base["churn_summary"],
            base["dropoff_funnel"],
            vocab,
        ),
    }


def write_concurrently(tables: dict[str, DataFrame], out_dir: str, fmt: str) -> None:
    """Write independent tables as concurrent Spark jobs."""
    run_concurrently([partial(write_table, df, f"{out_dir}/{name}", fmt) for name, df in tables.items()])


def _row_counts(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame], fmt: str) -> DataFrame:
    parts = [
        read_back(spark, f"{out_dir}/{name}", df.schema, fmt).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.lit(i).alias("_order")
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("_order").drop("_order")


def dashboard_batch_run(
    raw_users: DataFrame,
    raw_events: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute and overwrite the seven dashboard tables under ``out_dir``.

    The five base tables are written first, as concurrent jobs over the shared
    persisted intermediates; the matrix and the summary are then computed from
    the written tables, which are a few hundred rows, instead of from the log.
    Returns ``table_name, rows`` for each written table, read back from the
    output. A rerun on the same input writes the same tables.
    """
    spark = raw_users.sparkSession
    users = load_users(raw_users)
    base, cached = base_tables(users, raw_events, vocab)
    try:
        write_concurrently(base, out_dir, fmt)
    finally:
        for df in cached:
            df.unpersist()
    written = {name: read_back(spark, f"{out_dir}/{name}", df.schema, fmt) for name, df in base.items()}
    derived = derived_tables(users, written, vocab)
    write_concurrently(derived, out_dir, fmt)
    tables = {**base, **derived}
    return _row_counts(spark, out_dir, {name: tables[name] for name in DASHBOARD_TABLES}, fmt)


def export_and_verify(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as header CSV in its own folder, read it back with its schema, compare.

    Returns ``table_name, rows_written, rows_read, matches``; ``matches`` is
    true when the rows read back equal the source rows as a multiset (both
    ``exceptAll`` directions are empty).
    """
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}", "csv")
    parts = []
    for i, (name, df) in enumerate(tables.items()):
        back = read_back(spark, f"{out_dir}/{name}", df.schema, "csv")
        diff = df.exceptAll(back).unionByName(back.exceptAll(df))
        stacked = (
            df.agg(F.count("*").alias("rows_written"))
            .unionByName(back.agg(F.count("*").alias("rows_read")), allowMissingColumns=True)
            .unionByName(diff.agg(F.count("*").alias("diff")), allowMissingColumns=True)
        )
        parts.append(
            stacked.agg(
                F.max("rows_written").alias("rows_written"),
                F.max("rows_read").alias("rows_read"),
                F.max("diff").alias("diff"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_written",
                "rows_read",
                (F.col("diff") == 0).alias("matches"),
                F.lit(i).alias("_order"),
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("_order").drop("_order")


# Reference SQL (DuckDB, tables as views under their names).


def dashboard_table_sql() -> dict[str, str]:
    """Reference SQL of each dashboard table and of the calendar."""
    from cohortlens.operators import activity as a
    from cohortlens.operators import churn as c
    from cohortlens.operators import cohorts as h
    from cohortlens.operators import funnel as f
    from cohortlens.operators import kpis as k

    return {
        "daily_active_users": a.STICKINESS_SQL,
        "monthly_active_users": a.MONTHLY_ACTIVE_USERS_SQL,
        "cohort_retention": h.COHORT_RETENTION_SQL,
        "cohort_retention_matrix": h.RETENTION_MATRIX_SQL,
        "churn_summary": c.CHURN_SUMMARY_SQL,
        "dropoff_funnel": f.dropoff_funnel_sql("channel"),
        "dashboard_summary": k.DASHBOARD_SUMMARY_SQL,
        "calendar_activity": a.CALENDAR_ACTIVITY_SQL,
    }


def _counts_sql(names, export: bool) -> str:
    sql = dashboard_table_sql()
    parts = []
    for name in names:
        body = sql[name].strip()
        if export:
            parts.append(
                f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, "
                f"CAST(count(*) AS BIGINT) AS rows_read, TRUE AS matches FROM ({body}) t"
            )
        else:
            parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({body}) t")
    return "\nUNION ALL\n".join(parts)


DASHBOARD_BATCH_RUN_SQL = _counts_sql(DASHBOARD_TABLES, export=False)
DASHBOARD_DATASET_EXPORT_SQL = _counts_sql((*DASHBOARD_TABLES, "calendar_activity"), export=True)
