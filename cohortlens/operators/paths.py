"""What users do in order: the activation funnel step by step, and sessions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.rates import rate
from cohortlens.operators.growth import microseconds_between, segments_of


def timed_engagement(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Engagement rows with a usable time; 1970-01-01 00:00:00 comes from unset clocks."""
    unset = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return events.where(F.col("event_type").isin(*vocab.engagement) & (F.col("event_time") != unset))


def ordered_stages(events: DataFrame, days: int = 30, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``user_id, reached``: the last funnel stage, from 1, that a user reached in order and within ``days`` of a signup.

    Equal times are in order. Of several signups the latest one that got a user to a stage leaves the
    most time for the next, so one running maximum per stage finds the best match. Only
    events within the time limit of a signup are sorted at all.
    """
    kind, time, limit = F.col("event_type"), F.col("event_time"), F.make_dt_interval(days=F.lit(days))
    stage = F.when(kind == vocab.signup, 1).when(kind == vocab.onboarding, 2).when(kind == vocab.key_action, 3).when(kind.isin(*vocab.engagement), 4)
    steps = events.where(time.isNotNull()).select("user_id", "event_time", stage.alias("stage")).where("stage IS NOT NULL")
    signups = steps.where("stage = 1").distinct()
    starts = signups.select(F.col("user_id").alias("starter"), F.col("event_time").alias("signed"))
    later = steps.where("stage > 1").join(starts, (F.col("user_id") == F.col("starter")) & time.between(F.col("signed"), F.col("signed") + limit), "left_semi")

    so_far = Window.partitionBy("user_id").orderBy("event_time", "stage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = signups.union(later.distinct()).withColumn("start_1", F.max(F.when(F.col("stage") == 1, time)).over(so_far))
    for k in (2, 3, 4):
        start = F.col(f"start_{k - 1}")
        rows = rows.withColumn(f"start_{k}", F.max(F.when((F.col("stage") == k) & (time <= start + limit), start)).over(so_far))
    return rows.groupBy("user_id").agg(F.max(F.when(F.col("start_4").isNotNull(), 4).when(F.col("start_3").isNotNull(), 3).when(F.col("start_2").isNotNull(), 2).otherwise(1)).alias("reached"))


def ordered_funnel(users: DataFrame, events: DataFrame, days: int = 30, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The activation funnel in which stages count only in order and in time, for all users and by channel.

    ``segment, stage_order, stage, users, conversion_from_signup, conversion_from_previous``; each segment has all stages.
    """
    reached = users.select("user_id", "channel").join(ordered_stages(events, days, vocab), "user_id", "left")
    counts = [F.count_if(F.col("reached") >= s.order).alias(s.flag) for s in vocab.stages]
    per_channel = reached.groupBy("channel").agg(*counts)
    # Without any user, all users are still a segment.
    nobody = reached.sparkSession.range(1).select(F.lit(None).cast("string"), *[F.lit(0).cast("long")] * len(counts))
    totals = per_channel.union(nobody).select(F.inline(segments_of(F.col("channel"), vocab)), *per_channel.columns[1:]).groupBy("part", "segment").agg(*(F.sum(s.flag).alias(s.flag) for s in vocab.stages))

    def converted(n: str, base: str) -> Column:
        return F.coalesce(rate(n, base), F.lit(0.0))

    flags = [s.flag for s in vocab.stages]
    stages = [
        F.struct(
            F.lit(s.order).alias("stage_order"), F.lit(s.label).alias("stage"), F.col(s.flag).alias("users"), converted(s.flag, flags[0]).alias("conversion_from_signup"),
            (converted(s.flag, flags[i - 1]) if i else F.lit(None).cast("double")).alias("conversion_from_previous"),
        )
        for i, s in enumerate(vocab.stages)
    ]
    return totals.select("segment", F.inline(F.array(*stages)))


def user_sessions(events: DataFrame, minutes: int = 30, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Engagement grouped into sessions that end with ``minutes`` of inactivity.

    ``user_id, session_start, session_end, events, duration_seconds``. Repeated rows count once;
    midnight doesn't end a session. Days are cut into sessions first and those are then joined across
    midnight, so an account with very many events is dealt out by day. Each of the two steps sorts its rows
    once and reads the sessions off in that order, without a table of groups in memory.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        """Join parts ``start, end, events`` that follow each other closely enough."""
        order = Window.partitionBy(*keys).orderBy("start")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        marked = parts.withColumns({
            "opens": F.coalesce(F.col("start") >= F.lag("end").over(order) + gap, F.lit(True)),
            "closes": F.coalesce(F.lead("start").over(order) >= F.col("end") + gap, F.lit(True)),
            "total": F.sum("events").over(so_far),
        })
        first = F.when(F.col("opens"), F.struct("start", (F.col("total") - F.col("events")).alias("before")))
        closing = marked.withColumn("first", F.last(first, ignorenulls=True).over(so_far)).where("closes")
        return closing.select(*keys, "first.start", "end", (F.col("total") - F.col("first.before")).alias("events"))

    # The day bounds the first windows; null users are kept together as one.
    time, rest = F.col("event_time"), ["event_type", "feature", "received_at"]
    rows = timed_engagement(events, vocab).select("user_id", time.cast("date").alias("day"), time.alias("start"), *rest)
    in_order = Window.partitionBy("user_id", "day").orderBy("start", *rest)
    repeated = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in ("start", *rest)])
    once = rows.withColumn("repeated", repeated).where("NOT repeated")
    moments = once.select("user_id", "day", "start", F.col("start").alias("end"), F.lit(1).cast("long").alias("events"))
    sessions = joined(joined(moments, ["user_id", "day"]).drop("day"), ["user_id"])
    seconds = microseconds_between(F.col("start"), F.col("end")) / 1e6
    return sessions.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events", seconds.alias("duration_seconds"))
