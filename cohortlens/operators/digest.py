"""One pass over the event log for every dashboard metric.

A dashboard needs DAU, MAU, churned users, retention cells and funnel flags.
Built one by one, each scans the log; over a large log the scan is the cost.
The digest reduces the log once to distinct
``(user_id, activity_date, activity_month, kind)`` rows, where ``kind`` is
``engaged`` for every engagement type and the type itself for the lifecycle
types, prefixed with ``undated:`` when the row has no event time. Each
metric is then a small aggregation over the digest, which holds about one row
per active user-day.

Within one query Spark computes the digest's shuffle once and reuses it for
every metric, because the exchanges are identical. These habits keep them
identical:

* metrics pick rows with conditional aggregates (``count_if``), not filters:
  Catalyst pushes a filter on a grouping column below the digest's aggregate,
  which gives that metric a scan of its own;
* flags are counts compared with 0, not ``max``: Catalyst drops a distinct
  below an aggregate that ignores duplicates, which again means another scan;
* the digest's key columns are never null, so a join on them (``user_id`` for
  retention and the funnel, the month for stickiness and churn) has no
  ``IS NOT NULL`` filter to infer and push into one metric's scan. Rows
  without a ``user_id`` belong to no user and are left out; rows with a null
  ``event_time`` get the placeholder day ``UNDATED`` in place of a null day
  and month, and their ``undated:`` kind keeps them out of every dated metric;
* each metric reads the same columns, so column pruning leaves the shared
  shuffles alike (this is why datedness is part of ``kind``).

Undated rows count for the funnel flags, which ignore time, and for no dated
metric.

Per-user metrics (user-months, funnel flags, retention's join to the users)
read the digest hash-partitioned by ``user_id``, one shuffle they all share,
after which none of them shuffles again. This is safe for a hot account: the
distinct has already cut any user to at most one row per day and kind.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary

ENGAGED = "engaged"
# Kind prefix and placeholder day and month of rows without an event time.
UNDATED_PREFIX = "undated:"
UNDATED = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class ActivityDigest:
    """Distinct ``(user_id, activity_date, activity_month, kind)`` rows of the log."""

    rows: DataFrame
    vocab: Vocabulary = DEFAULT_VOCABULARY

    def persist(self) -> ActivityDigest:
        """Keep the digest for several queries (a batch run); call :meth:`unpersist` after."""
        return ActivityDigest(self.rows.persist(StorageLevel.MEMORY_AND_DISK), self.vocab)

    def unpersist(self) -> None:
        self.rows.unpersist()

    def by_user(self) -> DataFrame:
        """The digest hash-partitioned by ``user_id``, for per-user aggregations and joins."""
        return self.rows.repartition("user_id")

    def _dated(self, kind: str) -> F.Column:
        return F.col("kind") == kind

    def _any_time(self, kind: str) -> F.Column:
        return F.col("kind").isin(kind, UNDATED_PREFIX + kind)

    def daily_active_users(self) -> DataFrame:
        """``activity_date, dau``."""
        return (
            self.rows.groupBy("activity_date")
            .agg(F.count_if(self._dated(ENGAGED)).alias("dau"))
            .where(F.col("dau") > 0)
        )

    def user_months(self) -> DataFrame:
        """Per user-month with a digest row: ``active`` and ``churned`` (dated), and the funnel flags.

        ``signup``, ``onboarding_completed``, ``first_key_action`` and
        ``became_active`` count undated rows too; the placeholder month holds
        a user's undated rows. Every per-user metric reads this one table, so
        they share one shuffle.
        """
        v = self.vocab

        def seen(cond: F.Column) -> F.Column:
            return F.count_if(cond) > 0

        return self.by_user().groupBy("user_id", "activity_month").agg(
            seen(self._dated(ENGAGED)).alias("active"),
            seen(self._dated(v.churn)).alias("churned"),
            seen(self._any_time(v.signup)).alias("signup"),
            seen(self._any_time(v.onboarding)).alias("onboarding_completed"),
            seen(self._any_time(v.key_action)).alias("first_key_action"),
            seen(self._any_time(ENGAGED)).alias("became_active"),
        )

    def active_months(self) -> DataFrame:
        """Distinct engaged ``user_id, activity_month``, the base of retention."""
        return self.user_months().where(F.col("active")).select("user_id", "activity_month")

    def monthly_counts(self) -> DataFrame:
        """``activity_month, active_users, churned_users`` for every month with an engaged or churned user."""
        return (
            self.user_months()
            .groupBy("activity_month")
            .agg(F.count_if("active").alias("active_users"), F.count_if("churned").alias("churned_users"))
            .where((F.col("active_users") > 0) | (F.col("churned_users") > 0))
        )

    def monthly_active_users(self) -> DataFrame:
        """``activity_month, mau``."""
        return (
            self.monthly_counts()
            .where(F.col("active_users") > 0)
            .select("activity_month", F.col("active_users").alias("mau"))
        )

    def monthly_churned_users(self) -> DataFrame:
        """``activity_month, churned_users``."""
        return self.monthly_counts().where(F.col("churned_users") > 0).select("activity_month", "churned_users")

    def stage_flags(self) -> DataFrame:
        """Per user in the log: the four 0/1 funnel flags (any time, null times included)."""
        flags = ("signup", "onboarding_completed", "first_key_action", "became_active")
        return self.user_months().groupBy("user_id").agg(
            *[(F.count_if(f) > 0).cast("int").alias(f) for f in flags]
        )


def activity_digest(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> ActivityDigest:
    """Digest of loaded events (with ``event_date`` and ``activity_month``); other types are dropped."""
    t = F.col("event_type")
    kind = F.when(t.isin(*vocab.engagement), F.lit(ENGAGED)).otherwise(t)
    kind = F.when(F.col("event_time").isNull(), F.concat(F.lit(UNDATED_PREFIX), kind)).otherwise(kind)
    undated = F.lit(UNDATED)
    rows = (
        events.where(t.isin(*vocab.engagement, *vocab.lifecycle) & F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.coalesce("event_date", undated).alias("activity_date"),
            F.coalesce("activity_month", undated).alias("activity_month"),
            kind.alias("kind"),
        )
        .distinct()
    )
    return ActivityDigest(rows, vocab)
