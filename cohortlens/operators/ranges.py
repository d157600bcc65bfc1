"""Active users over any range of days, and days on which they are unusual."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.operators.paths import timed_engagement


def return_days(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``activity_date, previous_date, users``: each day's active users by the day they were active before (null: never).

    A user active in a range of days has exactly one active day in it whose previous one lies before the
    range. So this table, at most one row for each pair of days, answers any range exactly; see ``active_between``.
    """
    days = timed_engagement(events, vocab).select("user_id", F.col("event_time").cast("date").alias("activity_date")).distinct()
    before = F.lag("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    return days.withColumn("previous_date", before).groupBy("activity_date", "previous_date").agg(F.count("*").alias("users"))


def active_between(returns: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``active_users`` from ``first`` to ``last``, both included, in one row."""
    new = F.col("previous_date").isNull() | (F.col("previous_date") < F.lit(first))
    return returns.where(F.col("activity_date").between(F.lit(first), F.lit(last)) & new).agg(F.coalesce(F.sum("users"), F.lit(0)).cast("long").alias("active_users"))


def calendar(dates: DataFrame) -> Column:
    """Every day from the first to the last ``activity_date`` of a table, as an array; null if it has none."""
    return dates.select(F.expr("sequence(min(activity_date), max(activity_date))")).scalar()


def rolling_active_users(returns: DataFrame, spans: Sequence[int] = (7, 28, 90)) -> DataFrame:
    """``activity_date`` and ``active_N_days``: the users active on that day or the N - 1 before, for each calendar day.

    Each row of ``return_days`` counts from its day, or from when the previous one leaves the range, until the
    day itself leaves it; the counts are running totals of these changes.
    """
    day, before, names = F.col("activity_date"), F.col("previous_date"), [f"active_{n}_days" for n in spans]

    def change(at: Column, name: str, users: Column) -> Column:
        return F.struct(at.alias("day"), *((users if c == name else F.lit(0).cast("long")).alias(c) for c in names))

    changes = []
    for n, name in zip(spans, names, strict=True):
        start, stop = F.greatest(day, F.date_add(before, n)), F.date_add(day, n)
        changes += [F.when(start < stop, change(at, name, users)) for at, users in ((start, F.col("users")), (stop, -F.col("users")))]
    moved = returns.select(F.inline(F.array_compact(F.array(*changes)))).groupBy("day").agg(*(F.sum(c).alias(c) for c in names))
    days = returns.sparkSession.range(1).select(F.explode(calendar(returns)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    return days.join(moved, "day", "left").select(F.col("day").alias("activity_date"), *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in names))


def unusual_days(users: DataFrame, events: DataFrame, weeks: int = 8, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Days whose active users break from the same weekday's level in the ``weeks`` before, for all users and by channel.

    ``segment, activity_date, dau, expected_dau, allowed_gap, is_unusual``. The level is a median and the gap
    follows from the median distance to it, so one outage doesn't shift either. The first ``weeks`` have no rows.
    """
    active = timed_engagement(events, vocab).select("user_id", F.col("event_time").cast("date").alias("activity_date")).distinct()
    counts = active.join(users.select("user_id", "channel"), "user_id", "left").groupBy("activity_date", "channel").agg(F.count("*").alias("users"))
    everyone = F.lit(vocab.all_users_label)
    channels = users.where("channel IS NOT NULL").select(F.lit(1).alias("part"), F.col("channel").alias("segment")).distinct()
    segments = channels.union(users.sparkSession.range(1).select(F.lit(0), everyone))
    days = segments.select("part", "segment", F.explode(calendar(active)).alias("activity_date"))
    found = counts.select("activity_date", F.lit(0).alias("part"), everyone.alias("segment"), "users").union(counts.where("channel IS NOT NULL").select("activity_date", F.lit(1), "channel", "users"))
    dau = found.groupBy("part", "segment", "activity_date").agg(F.sum("users").alias("dau"))

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))) / 2

    by_day = Window.partitionBy("part", "segment").orderBy("activity_date")  # one row per calendar day
    rows = days.join(dau, ["part", "segment", "activity_date"], "left").withColumn("dau", F.coalesce("dau", F.lit(0)))
    rows = rows.withColumn("before", F.array(*(F.lag("dau", 7 * i).over(by_day) for i in range(1, weeks + 1)))).where(F.element_at("before", -1).isNotNull())
    rows = rows.withColumn("expected_dau", median(F.col("before")))
    spread = median(F.transform("before", lambda n: F.abs(n - F.col("expected_dau"))))
    rows = rows.withColumn("allowed_gap", 4 * F.greatest(1.4826 * spread, F.sqrt("expected_dau"), F.lit(1.0)))
    return rows.select("segment", "activity_date", "dau", "expected_dau", "allowed_gap", (F.abs(F.col("dau") - F.col("expected_dau")) > F.col("allowed_gap")).alias("is_unusual"))
