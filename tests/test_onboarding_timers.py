"""Onboarding notices on a small made-up stream that is stopped and restarted between arrivals."""

import datetime as dt
import os

from cohortlens.sources.tables import EVENTS_SCHEMA
from cohortlens.streaming.onboarding import stream_onboarding_overdue


def at(day, hour=0, **more):
    return dt.datetime(2025, 3, day, hour, **more)


def test_each_overdue_user_is_notified_once(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    arrivals = [
        # All sign up on day 1; user 2 onboards in time, user 5 in the last moment, user 6 just after it.
        [(u, at(1), "signup", at(1)) for u in (1, 2, 3, 4, 5, 6)] + [(2, at(1, 9), "onboarding_completed", at(1, 9))],
        # Another event moves the clock to the deadline.
        [(5, at(2), "onboarding_completed", at(2)), (6, at(2, second=1), "onboarding_completed", at(2)), (9, at(2), "session_start", at(2))],
        # Late rows: user 3 had onboarded in time, user 4 had signed up earlier, user 7's signup and deadline are long past.
        [(3, at(1, 5), "onboarding_completed", at(4)), (4, at(1) - dt.timedelta(days=3), "signup", at(4)), (7, at(1), "signup", at(4)), (8, None, "signup", at(4)), (None, at(1), "signup", at(4))],
    ]
    overdue, notified = [], []
    for i, rows in enumerate([*arrivals, None]):
        if rows:
            spark.createDataFrame([(u, t, k, None, r) for u, t, k, r in rows], EVENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        stream = spark.readStream.schema(EVENTS_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        job = stream_onboarding_overdue(stream, state)
        job.await_termination()
        overdue.append(sorted((r.user_id, r.signup_time) for r in job.result().collect()))
        notified.append(sorted(r.user_id for r in job.extras["notified"]().collect()))
    assert overdue[0] == [] and notified[0] == []
    assert overdue[1] == [(u, at(1)) for u in (1, 3, 4, 6)] and notified[1] == [1, 3, 4, 6]
    assert overdue[2] == overdue[3] == [(1, at(1)), (4, at(1) - dt.timedelta(days=3)), (6, at(1)), (7, at(1))]
    assert notified[2] == notified[3] == [1, 3, 4, 6, 7]
