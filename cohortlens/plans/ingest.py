"""Writing the event log and its checked forms as tables.

``ingest_partitioned`` lays the raw log out by activity month so that metric
jobs prune whole months. Rows are range-partitioned on
``(activity_month, event_time)`` before the write: each task covers a narrow,
contiguous slice of one month, so a month gets a few large files instead of
one small file per task, and a month holding a third of all rows is still
split over many tasks. A rerun replaces the whole table, so it leaves no partition
doubled and none of a month that the input no longer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.dates import month_start, wall_date
from cohortlens.operators.quality import EventValidation, UserValidation
from cohortlens.sources.files import read_back, run_concurrently, write_table
from cohortlens.sources.tables import EVENTS_SCHEMA, EVENTS_TABLE, USERS_TABLE, Tables, table_path

PARTITIONED_EVENTS_SCHEMA = T.StructType(EVENTS_SCHEMA.fields + [T.StructField("activity_month", T.DateType())])


def write_by_month(rows: DataFrame, out_path: str, replace: str = "dynamic") -> None:
    """Write rows carrying ``activity_month`` into one folder per month, a few contiguous files each.

    ``replace="dynamic"`` replaces only the months present in ``rows``;
    ``"static"`` replaces the whole table, for outputs recomputed from all input.
    """
    (
        rows.repartitionByRange("activity_month", "event_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy("activity_month")
        .parquet(out_path)
    )


def ingest_partitioned(raw_events: DataFrame, out_path: str) -> None:
    """Write every event row once, repeats included, into the partition of its activity month."""
    write_by_month(raw_events.withColumn("activity_month", month_start("event_time")), out_path, replace="static")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned log; filters on ``activity_month`` prune partitions."""
    return spark.read.schema(PARTITIONED_EVENTS_SCHEMA).parquet(path)


def partition_summary(partitioned: DataFrame) -> DataFrame:
    """``activity_month, rows, users`` per partition (null month for rows without a time)."""
    return partitioned.groupBy("activity_month").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")
    )


def import_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Land the CSV exports below ``source`` as typed tables below ``target``, and return the events.

    Rows land as they are, repeats included; the returned events also have their
    ``event_date`` and ``activity_month``. A missing export fails before anything is
    written, and so does the write of a table with a date or time that can't be read.
    """
    exports = Tables(spark, source, "csv")
    tables = {USERS_TABLE: exports.raw_users(), EVENTS_TABLE: exports.raw_events()}
    for name, rows in tables.items():
        if not rows.inputFiles():
            raise FileNotFoundError(f"{source} has no CSV file of {name}")
    for name, rows in tables.items():
        write_table(rows, table_path(target, name))
    return Tables(spark, target).raw_events().withColumns({"event_date": wall_date("event_time"), "activity_month": month_start("event_time")})


def write_event_validation(result: EventValidation, out_dir: str) -> DataFrame:
    """Materialize the classified groups once, then write the clean and quarantine tables concurrently.

    Returns the per-reason report, computed from the materialized groups.
    """
    spark = result.groups.sparkSession
    groups_path = f"{out_dir}/classified_groups"
    write_table(result.groups, groups_path)
    groups = EventValidation(read_back(spark, groups_path, result.groups.schema))
    clean = groups.clean().withColumn("activity_month", month_start("event_time"))
    run_concurrently(
        [
            lambda: write_by_month(clean, f"{out_dir}/clean_events", replace="static"),
            lambda: write_table(groups.quarantine(), f"{out_dir}/quarantined_events"),
        ]
    )
    return groups.report()


def write_user_validation(result: UserValidation, out_dir: str) -> DataFrame:
    """Write valid users (one row per user) and quarantined rows; return the check report."""
    write_table(result.valid, f"{out_dir}/valid_users")
    write_table(result.quarantine, f"{out_dir}/quarantined_users")
    return result.report


# Reference SQL (DuckDB, tables as views under their names).

EVENT_INGEST_PARTITIONED_SQL = """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS activity_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM app_events GROUP BY 1
"""
