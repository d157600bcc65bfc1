"""Onboarding notices: one timer for each user, set to the deadline after signup.

Each user has one small state with the earliest signup and onboarding seen so far
and what was last reported. The timer goes off when the stream's clock, the latest
``received_at``, has reached the deadline. Events that arrive later can only correct
the report; they never send a second notice. Each user's state is read and written
once for a batch, and a user who is known to have onboarded in time has no timer.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.operators.growth import microseconds_between
from cohortlens.streaming.metrics import AVAILABLE_NOW, StreamingJob, start_query
from cohortlens.streaming.sinks import EpochLog, EpochTable

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPORT_SCHEMA = "user_id long, signed long, overdue boolean, notice boolean"


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(time: Column) -> Column:
    """A wall-clock time as microseconds since 1970."""
    return microseconds_between(epoch(), time)


def wall_time(value: Column) -> Column:
    """The time that ``micros`` made a number of."""
    return epoch() + F.make_dt_interval(secs=(value / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)"))


@contextmanager
def timer_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers need; other queries keep the session's setting."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


class DeadlineProcessor(StatefulProcessor):
    """Report a user when the deadline has passed without onboarding, and again if a late event changes that."""

    def __init__(self, hours: int):
        self.allowed = hours * 3_600_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The earliest signup and onboarding, the signup of the last report (null if it was taken back), and whether a notice was sent.
        self.state = handle.getValueState("times", "signed long, onboarded long, reported long, noticed boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.state.get() or (None, None, None, False)
        signed, onboarded = before[:2]
        for row in rows:
            if row.signed is not None and (signed is None or row.signed < signed):
                signed = row.signed
            if row.onboarded is not None and (onboarded is None or row.onboarded < onboarded):
                onboarded = row.onboarded
        clock = timerValues.getCurrentWatermarkInMs()
        if signed is not None and signed != before[0]:
            deadline = signed + self.allowed
            if deadline > clock * 1000 and (onboarded is None or onboarded > deadline):
                self.handle.registerTimer(-(-deadline // 1000))
        yield from self.report(key, before, (signed, onboarded, *before[2:]), clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        known = self.state.get()
        yield from self.report(key, known, known, timerValues.getCurrentWatermarkInMs())

    def report(self, key, before: tuple, known: tuple, clock: int) -> Iterator[Row]:
        """Keep what is ``known``; a row if that differs at ``clock`` (in milliseconds) from the last report."""
        signed, onboarded, reported, noticed = known
        deadline = None if signed is None else signed + self.allowed
        overdue = deadline is not None and deadline <= clock * 1000 and (onboarded is None or onboarded > deadline)
        now = signed if overdue else None
        after = (signed, onboarded, now, noticed or overdue)
        if after != before:
            self.state.update(after)
        if now != reported:
            yield Row(user_id=key[0], signed=signed, overdue=overdue, notice=overdue and not noticed)

    def close(self) -> None:
        pass


def stream_onboarding_overdue(
    stream: DataFrame,
    state_dir: str,
    hours: int = 24,
    trigger: dict = AVAILABLE_NOW,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
) -> StreamingJob:
    """Users whose onboarding deadline has passed at the stream's clock: ``user_id, signup_time, deadline``.

    The deadline is ``hours`` after the earliest signup; onboarding at or before it, even before the
    signup, is in time. ``extras["notified"]`` has one notice for each user who was ever reported, sent
    once. Events without a time or user are left out. Arrivals are expected in order of ``received_at``;
    the clock has milliseconds.
    """
    kind, time = F.col("event_type"), F.col("event_time")
    # The clock is part of the condition, so that it is read from all rows before any is left out.
    needed = F.when(F.col("clock").isNotNull(), kind.isin(vocab.signup, vocab.onboarding) & time.isNotNull() & F.col("user_id").isNotNull())
    rows = stream.withColumn("clock", F.timestamp_micros(micros(F.col("received_at")))).withWatermark("clock", "0 seconds").where(needed)
    times = rows.select("user_id", "clock", F.when(kind == vocab.signup, micros(time)).alias("signed"), F.when(kind == vocab.onboarding, micros(time)).alias("onboarded"))
    reports = times.groupBy("user_id").transformWithState(DeadlineProcessor(hours), REPORT_SCHEMA, "Update", "EventTime")

    log = EpochLog(stream.sparkSession, f"{state_dir}/onboarding")
    schema = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("signup_time", T.TimestampNTZType()), T.StructField("deadline", T.TimestampNTZType()),
        T.StructField("overdue", T.BooleanType()), T.StructField("notice", T.BooleanType()),
    ])
    table = EpochTable(log, "reports", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        signup_time = wall_time(F.col("signed"))
        found = batch.select("user_id", signup_time.alias("signup_time"), (signup_time + F.make_dt_interval(hours=F.lit(hours))).alias("deadline"), "overdue", "notice")
        log.run(batch_id, lambda attempt: table.write(found, batch_id, attempt))

    with timer_state(stream.sparkSession):
        query = start_query(reports, "update", handle, f"{state_dir}/onboarding/_checkpoint", trigger, "onboarding")
    columns = ["user_id", "signup_time", "deadline"]
    return StreamingJob([query], lambda: table.latest(["user_id"]).where("overdue").select(columns), {"notified": lambda: table.rows().where("notice").select(columns)})
