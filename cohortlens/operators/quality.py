"""Input checks: user export validation, event validation and exact deduplication.

Event validation works on groups of identical rows rather than on rows: the
log is grouped by all five columns once (nulls compare equal, so copies of a
row with a null field still collapse), which removes the duplicate check's
window and gives every check one row per distinct event. The unknown-user
check looks up distinct ids only. The few that no user has are joined back with
the events. Each of them stands in several parts of that join, so the events of one
very busy account are spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.dates import month_start
from cohortlens.functions.sql_text import USERS_CTE, month_sql, quoted, with_ctes

EVENT_COLUMNS = ("user_id", "event_time", "event_type", "feature", "received_at")

# Event validation reasons, in the order they are checked; the first match wins.
EVENT_REASONS = ("null_event_time", "epoch_event_time", "unknown_event_type", "unknown_user", "duplicate", "valid")

# User export checks, in report order. Each row is tested against all of them.
USER_CHECKS = (
    "null_user_id",
    "null_signup_date",
    "repeated_user_id",
    "null_signup_month",
    "signup_month_mismatch",
    "null_channel",
)

EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# Parts into which the events of each user are dealt to look up unknown users.
USER_PARTS = 32


def deduplicated_events(raw_events: DataFrame) -> DataFrame:
    """One row per distinct event row (all five columns, nulls equal) with its number of ``copies``.

    The shuffle is keyed by the whole row, so it spreads a hot user's rows
    evenly; exact copies are combined map-side before it.
    """
    return raw_events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))


def with_reasons(groups: DataFrame, rows: DataFrame, users: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Add the first failing check of each event as ``reason``, null when it passes all.

    ``groups`` are the distinct events of ``rows``; ``users`` has one row per known ``user_id``.
    """
    # One aggregate instead of an anti-join, which Spark would run on all rows before it makes them distinct.
    seen = rows.select("user_id", F.lit(False).alias("_known")).union(users.select("user_id", F.lit(True)))
    unknown = seen.groupBy("user_id").agg(F.bool_or("_known").alias("_known")).where("NOT _known")
    parts = unknown.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1))).alias("_part"), F.lit(True).alias("_unknown_user"))
    part = F.pmod(F.hash(*EVENT_COLUMNS[1:]), F.lit(USER_PARTS))
    marked = groups.withColumn("_part", part).join(parts, ["user_id", "_part"], "left").drop("_part")
    t = F.col("event_time")
    reason = (
        F.when(t.isNull(), F.lit("null_event_time"))
        .when(t == F.lit(EPOCH.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"), F.lit("epoch_event_time"))
        .when(~F.col("event_type").isin(*vocab.known_types) | F.col("event_type").isNull(), F.lit("unknown_event_type"))
        .when(F.col("user_id").isNull() | F.col("_unknown_user"), F.lit("unknown_user"))
    )
    return marked.withColumn("reason", reason).drop("_unknown_user")


@dataclass(frozen=True)
class EventValidation:
    """Distinct event rows with their copies and the reason of the group (null when valid)."""

    groups: DataFrame

    def clean(self) -> DataFrame:
        """Valid rows, one copy each."""
        return self.groups.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every rejected input row with its reason: all copies of bad rows, extra copies of good ones."""
        bad = self.groups.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason", F.col("copies").alias("_n"))
        dup = self.groups.where(F.col("reason").isNull() & (F.col("copies") > 1)).select(
            *EVENT_COLUMNS, F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("_n")
        )
        return (
            bad.unionByName(dup)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
            .drop("_n", "_copy")
        )

    def report(self) -> DataFrame:
        """``reason, rows, users`` for every reason that occurs; rows sum to the input rows."""
        g = self.groups
        parts = F.when(
            F.col("reason").isNotNull(),
            F.array(F.struct(F.col("reason").alias("r"), F.col("copies").alias("n"))),
        ).otherwise(
            F.filter(
                F.array(
                    F.struct(F.lit("valid").alias("r"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("duplicate").alias("r"), (F.col("copies") - 1).alias("n")),
                ),
                lambda s: s["n"] > 0,
            )
        )
        return (
            g.select("user_id", F.inline(parts))
            .groupBy(F.col("r").alias("reason"))
            .agg(F.sum("n").cast("long").alias("rows"), F.count_distinct("user_id").alias("users"))
        )


def event_validation(raw_events: DataFrame, users: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> EventValidation:
    """Classify every event row: the first failing check, ``duplicate`` for extra copies, else valid."""
    return EventValidation(with_reasons(deduplicated_events(raw_events), raw_events, users, vocab))


@dataclass(frozen=True)
class UserValidation:
    report: DataFrame
    valid: DataFrame
    quarantine: DataFrame


def user_validation(raw_users: DataFrame, valid_users: DataFrame) -> UserValidation:
    """Count the export rows failing each check (always all six) and split off unusable rows.

    ``valid_users`` is the loaded user table (one row per ``user_id`` with a
    signup date). Repeats are counted from per-id row counts, a partial
    aggregate, so even an id repeated millions of times stays one small group.
    """
    row_checks = raw_users.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("signup_date").isNull()).alias("null_signup_date"),
        F.count_if(F.col("signup_month").isNull()).alias("null_signup_month"),
        F.count_if(
            F.col("signup_month").isNotNull() & (F.col("signup_month") != month_start("signup_date"))
        ).alias("signup_month_mismatch"),
        F.count_if(F.col("channel").isNull()).alias("null_channel"),
    )
    repeats = (
        raw_users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_user_id"))
    )
    wide = row_checks.unionByName(repeats, allowMissingColumns=True).agg(
        *[F.max(c).cast("long").alias(c) for c in USER_CHECKS]
    )
    report = wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("failed_rows")) for c in USER_CHECKS]))
    )
    quarantine = raw_users.where(F.col("user_id").isNull() | F.col("signup_date").isNull()).withColumn(
        "check", F.when(F.col("user_id").isNull(), F.lit("null_user_id")).otherwise(F.lit("null_signup_date"))
    )
    return UserValidation(report, valid_users, quarantine)


# Reference SQL (DuckDB, tables as views under their names).

_KNOWN_TYPES_SQL = quoted(DEFAULT_VOCABULARY.known_types)

EVENT_VALIDATION_SQL = f"""
{with_ctes(USERS_CTE)},
g AS (
  SELECT user_id, event_time, event_type, feature, received_at, count(*) AS copies
  FROM app_events GROUP BY ALL
),
r AS (
  SELECT g.*,
         CASE WHEN event_time IS NULL THEN 'null_event_time'
              WHEN event_time = TIMESTAMP '1970-01-01 00:00:00' THEN 'epoch_event_time'
              WHEN event_type IS NULL OR event_type NOT IN ({_KNOWN_TYPES_SQL}) THEN 'unknown_event_type'
              WHEN NOT EXISTS (SELECT 1 FROM usr WHERE usr.user_id = g.user_id) THEN 'unknown_user'
         END AS reason
  FROM g
),
parts AS (
  SELECT reason, user_id, copies AS n FROM r WHERE reason IS NOT NULL
  UNION ALL SELECT 'valid', user_id, 1 FROM r WHERE reason IS NULL
  UNION ALL SELECT 'duplicate', user_id, copies - 1 FROM r WHERE reason IS NULL AND copies > 1
)
SELECT reason, CAST(sum(n) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM parts GROUP BY reason
"""

DEDUPLICATED_EVENTS_SQL = """
SELECT user_id, event_time, event_type, feature, received_at, CAST(count(*) AS BIGINT) AS copies
FROM app_events GROUP BY ALL
"""

USER_VALIDATION_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE signup_date IS NULL) AS null_signup_date,
         (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM app_users
                                              WHERE user_id IS NOT NULL GROUP BY user_id)) AS repeated_user_id,
         count(*) FILTER (WHERE signup_month IS NULL) AS null_signup_month,
         count(*) FILTER (WHERE signup_month IS NOT NULL AND signup_month <> {month_sql('signup_date')})
           AS signup_month_mismatch,
         count(*) FILTER (WHERE channel IS NULL) AS null_channel
  FROM app_users
)
SELECT "check", CAST(failed_rows AS BIGINT) AS failed_rows
FROM (
{" UNION ALL ".join(f"SELECT '{c}' AS \"check\", {c} AS failed_rows FROM c" for c in USER_CHECKS)}
)
"""
