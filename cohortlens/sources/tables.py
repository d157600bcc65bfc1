"""Declared schemas and readers for the two input tables and the event catalog.

Inputs are always read with an explicit schema, never inferred, so a changed
export fails loudly instead of silently changing types. A missing path fails
when the DataFrame is created, before any job runs or anything is written.

``read_*`` return the rows as stored. ``load_users`` and ``load_events`` apply
the input rules every metric relies on:

* users: one row per ``user_id`` (repeated export rows are identical copies and
  collapse), rows without ``user_id`` or ``signup_date`` dropped, and the
  cohort month derived from ``signup_date`` because the stored ``signup_month``
  can be missing or wrong;
* events: every row kept (metrics count distinct users, so repeats are
  harmless there), with the wall-clock ``event_date`` and ``activity_month``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.dates import month_start, wall_date
from cohortlens.sources.files import read_back

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("signup_month", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("counts_as_activity", T.BooleanType()),
        T.StructField("funnel_stage", T.IntegerType()),
        T.StructField("stage_label", T.StringType()),
    ]
)

USERS_TABLE = "app_users"
EVENTS_TABLE = "app_events"
CATALOG_TABLE = "event_catalog"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema. CSV input must have a header row."""
    return read_back(spark, path, schema, fmt)


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, USERS_SCHEMA, fmt)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, EVENTS_SCHEMA, fmt)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, CATALOG_SCHEMA, fmt)


def load_users(raw_users: DataFrame) -> DataFrame:
    """One typed row per user, with ``signup_month`` derived from ``signup_date``.

    Deduplicating on ``user_id`` leaves the result hash-partitioned by
    ``user_id``, which the per-user joins downstream reuse without another
    shuffle.
    """
    return (
        raw_users.where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
        .dropDuplicates(["user_id"])
        .select(
            "user_id",
            "signup_date",
            month_start("signup_date").alias("signup_month"),
            "channel",
            "plan",
            "country",
        )
    )


def load_events(raw_events: DataFrame) -> DataFrame:
    """Every event row with its wall-clock ``event_date`` and ``activity_month``."""
    return raw_events.select(
        "user_id",
        "event_time",
        "event_type",
        "feature",
        wall_date("event_time").alias("event_date"),
        month_start("event_time").alias("activity_month"),
    )


class Tables:
    """The input tables of one dataset folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def _path(self, name: str) -> str:
        if self.fmt == "parquet":
            return table_path(self.data_dir, name)
        return os.path.join(self.data_dir, name)

    def raw_users(self) -> DataFrame:
        return read_users(self.spark, self._path(USERS_TABLE), self.fmt)

    def raw_events(self) -> DataFrame:
        return read_events(self.spark, self._path(EVENTS_TABLE), self.fmt)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self._path(CATALOG_TABLE), self.fmt)

    def users(self) -> DataFrame:
        return load_users(self.raw_users())

    def events(self) -> DataFrame:
        return load_events(self.raw_events())


# Reference SQL (DuckDB, tables as views under their names).

LOAD_USERS_SQL = """
SELECT DISTINCT user_id, signup_date, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
       channel, plan, country
FROM app_users WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
"""

LOAD_EVENTS_SQL = """
SELECT user_id, event_time, event_type, feature, CAST(event_time AS DATE) AS event_date,
       CAST(date_trunc('month', event_time) AS DATE) AS activity_month
FROM app_events
"""
