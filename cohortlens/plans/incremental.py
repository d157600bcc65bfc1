"""Incremental merges: keep a table current as the log grows, one arrival day at a time.

Rows arrive in batches, one per calendar date of ``received_at``. A merge run
takes every finished batch that arrived after the last committed one and upserts
the keys those rows touch. A date is finished when the caller says so with ``through``, or
else when rows of a later date have arrived; rows still to come on the latest date are
left to a later run. Untouched
keys keep their rows. Processing several pending batches in one run gives the
same table as processing them one by one.

A run reads the pending rows plus, from earlier arrivals, only the rows of
the event days the pending rows touch. Those days are bounded by the calendar
(a few weeks when rows arrive up to 20 days late), so the run collects them
and filters the log by one ``event_time`` range for each run of adjacent days, which
Parquet statistics can skip on. A row that a bad clock stamped decades ago adds a range
of one day and doesn't stretch the others. Pending rows are found by a range of
``received_at`` itself, so the scan can skip files of older arrivals:

* DAU: each touched day is recounted over its rows received so far;
* per-user activity state: first and last active day and the row count
  combine with the old state directly; active days grow by the pending
  user-days that no earlier arrival already had.

Each run writes the rows of the keys it touched, and nothing else, as a new version
folder. It then appends one row in one file to a commit log, with the last batch it covers.
Readers take the latest row of each key. After ``RUNS_BEFORE_COMPACTION`` such runs the
next one writes the whole table, and readers start from there. A run that stops before its
commit leaves an orphan version that no reader uses; the next run starts again from
the last committed batch, so no batch is counted twice. Folders below ``versions`` that
:meth:`VersionedTable.live_versions` doesn't name can be removed once no query reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import wall_date

#: Runs that write touched keys only, before one writes the whole table.
RUNS_BEFORE_COMPACTION = 16

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("whole", T.BooleanType()),
    ]
)

DAU_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("batches", T.LongType()),
    ]
)

ACTIVITY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_active_date", T.DateType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("engagement_events", T.LongType()),
    ]
)


class VersionedTable:
    """A table stored as immutable versions of changed rows, plus a commit log of the batches each version covers.

    The first column of ``schema`` is the key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key, *self.values = schema.names

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(self._commits_path)
        except Exception as e:  # no commit yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def last_commit(self) -> dt.date | None:
        """Last committed batch date."""
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("batch_date")).first()[0]

    def live_versions(self) -> list[str]:
        """The versions that hold the table, oldest first: the last whole one and those after it."""
        commits = self._commits()
        if commits is None:
            return []
        start = commits.where("whole").agg(F.max("batch_date").alias("start"))
        return [r.version for r in commits.join(start, F.col("batch_date") >= F.col("start")).orderBy("batch_date").collect()]

    def current(self) -> DataFrame:
        """The latest row of each key."""
        return self.read(self.live_versions())

    def read(self, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.root}/versions/{v}").withColumn("nth", F.lit(i)) for i, v in enumerate(versions)]
        if len(parts) == 1:
            return parts[0].drop("nth")
        latest = reduce(DataFrame.unionByName, parts).groupBy(self.key).agg(F.max_by(F.struct(*self.values), "nth").alias("latest"))
        return latest.select(self.key, "latest.*")

    def write_version(self, df: DataFrame) -> str:
        version = uuid.uuid4().hex
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.root}/versions/{version}"
        )
        return version

    def commit(self, through: dt.date, version: str, whole: bool) -> None:
        """Make ``version`` the current one; a single file, so a stopped run commits all of it or nothing."""
        row = self.spark.range(1).select(
            F.lit(through).alias("batch_date"), F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"), F.lit(whole).alias("whole")
        )
        row.coalesce(1).write.mode("append").parquet(self._commits_path)


def _engaged_arrivals(raw_events: DataFrame, vocab: Vocabulary) -> DataFrame:
    return raw_events.where(
        F.col("event_type").isin(*vocab.engagement) & F.col("event_time").isNotNull()
    ).select(
        "user_id",
        "event_time",
        "received_at",
        wall_date("event_time").alias("activity_date"),
        wall_date("received_at").alias("batch_date"),
    )


def _arrived(arrivals: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    """Rows of the arrival dates after ``after`` and up to ``through``."""
    found = arrivals.where(F.col("received_at") < _ntz(_next_midnight(through)))
    return found if after is None else found.where(F.col("received_at") >= _ntz(_next_midnight(after)))


def _next_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def _on_days(arrivals: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows whose event day is one of the sorted ``days``; the time ranges let the scan skip other files."""
    in_range, first = F.lit(False), days[0]
    for day, after in zip(days, [*days[1:], None], strict=True):
        if after is None or (after - day).days > 1:
            lo, hi = dt.datetime.combine(first, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            in_range = in_range | ((F.col("event_time") >= _ntz(lo)) & (F.col("event_time") < _ntz(hi)))
            first = after
    return arrivals.where(in_range)


def _ntz(t: dt.datetime) -> F.Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _merge_run(table: VersionedTable, arrivals: DataFrame, through: dt.date | None, merge) -> DataFrame:
    """One run: find pending batches and touched days, write the rows of ``merge(...)`` as a new version, commit."""
    last = table.last_commit()
    if through is None:
        latest = arrivals.agg(F.max("received_at")).first()[0]
        if latest is None:
            return table.current()
        through = latest.date() - dt.timedelta(days=1)
    pending = _arrived(arrivals, last, through)
    touched = pending.groupBy("activity_date").agg(F.max("batch_date").alias("newest")).collect()
    if not touched:
        return table.current()
    days, newest = sorted(r.activity_date for r in touched), max(r.newest for r in touched)
    history = _on_days(_arrived(arrivals, None, newest), days)
    prior = history.limit(0) if last is None else _arrived(history, None, last)
    versions = table.live_versions()
    old = table.read(versions)
    changed = merge(history, prior, pending, old)
    whole = not versions or len(versions) > RUNS_BEFORE_COMPACTION
    if whole:
        changed = old.join(changed.select(table.key), table.key, "left_anti").unionByName(changed)
    table.commit(newest, table.write_version(changed), whole)
    return table.current()


def merge_daily_active_users(
    raw_events: DataFrame, state_root: str, through: dt.date | None = None, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """One merge run of the DAU table: ``activity_date, dau, batches``.

    ``batches`` counts the distinct arrival days that carried engagement rows
    for the date; each run adds the pending days it covers.
    """

    def merge(history: DataFrame, prior: DataFrame, pending: DataFrame, old: DataFrame) -> DataFrame:
        dau = history.groupBy("activity_date").agg(F.count_distinct("user_id").alias("dau"))
        added = pending.groupBy("activity_date").agg(F.count_distinct("batch_date").alias("added"))
        return (
            dau.join(added, "activity_date")
            .join(old.select("activity_date", F.col("batches").alias("before")), "activity_date", "left")
            .select(
                "activity_date",
                "dau",
                (F.coalesce("before", F.lit(0)) + F.col("added")).cast("long").alias("batches"),
            )
        )

    table = VersionedTable(raw_events.sparkSession, state_root, DAU_SCHEMA)
    return _merge_run(table, _engaged_arrivals(raw_events, vocab), through, merge)


def merge_activity_state(
    raw_events: DataFrame, state_root: str, through: dt.date | None = None, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """One merge run of the per-user activity state (first/last active day, active days, engagement rows)."""

    def merge(history: DataFrame, prior: DataFrame, pending: DataFrame, old: DataFrame) -> DataFrame:
        pending_days = pending.select("user_id", "activity_date").distinct()
        seen_days = prior.select("user_id", "activity_date").distinct()
        new_days = (
            pending_days.join(seen_days, ["user_id", "activity_date"], "left_anti")
            .groupBy("user_id")
            .agg(F.count("*").alias("new_days"))
        )
        delta = pending.groupBy("user_id").agg(
            F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"), F.count("*").alias("rows")
        )
        return (
            delta.join(new_days, "user_id", "left")
            .join(old, "user_id", "left")
            .select(
                "user_id",
                F.least("first_active_date", "lo").alias("first_active_date"),
                F.greatest("last_active_date", "hi").alias("last_active_date"),
                (F.coalesce("active_days", F.lit(0)) + F.coalesce("new_days", F.lit(0))).cast("long").alias(
                    "active_days"
                ),
                (F.coalesce("engagement_events", F.lit(0)) + F.col("rows")).cast("long").alias("engagement_events"),
            )
        )

    table = VersionedTable(raw_events.sparkSession, state_root, ACTIVITY_STATE_SCHEMA)
    return _merge_run(table, _engaged_arrivals(raw_events, vocab), through, merge)


def arrival_cutoffs(raw_events: DataFrame, runs: int) -> list[dt.date]:
    """``runs`` arrival dates that split the log's arrival days into equal spans (the last is the final day)."""
    days = raw_events.select(wall_date("received_at").alias("d"))
    stats = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if stats["lo"] is None:
        return []
    lo, hi = stats["lo"], stats["hi"]
    span = (hi - lo).days
    cuts = sorted({lo + dt.timedelta(days=(span * (i + 1)) // runs) for i in range(runs)})
    return cuts


# Reference SQL (DuckDB, tables as views under their names).

DAU_INCREMENTAL_MERGE_SQL = """
SELECT CAST(event_time AS DATE) AS activity_date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(DISTINCT CAST(received_at AS DATE)) AS BIGINT) AS batches
FROM app_events
WHERE event_type IN ('session_start', 'feature_used', 'report_viewed', 'project_updated') AND event_time IS NOT NULL
GROUP BY 1
"""
