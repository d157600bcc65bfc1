"""Ordered funnel, sessions, survival, date ranges and unusual days against plain Python, on made-up events."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from cohortlens.config import DEFAULT_VOCABULARY as V
from cohortlens.operators import paths, ranges, survival
from cohortlens.sources.tables import EVENTS_SCHEMA, USERS_SCHEMA, load_events

DAY0, UNSET = dt.datetime(2025, 1, 1), dt.datetime(1970, 1, 1)
DAYS = 100
KINDS = [V.signup, V.onboarding, V.key_action, *V.engagement, V.churn, "Session_Start"]


def build():
    chosen = random.Random(7)
    users = [(i, (DAY0 + dt.timedelta(days=chosen.randrange(60))).date(), None, chosen.choice(["Email", "Social", None, "email"]), "Free", "India") for i in range(60)]
    rows = []
    for user in [*range(70), None]:
        for _ in range(chosen.randrange(40)):
            # Few distinct minutes, so that times are often equal or exactly at a limit.
            time = DAY0 + dt.timedelta(days=chosen.randrange(DAYS), minutes=chosen.choice([0, 15, 30, 59, 1410, 1439]))
            rows.append((user, chosen.choice([time] * 20 + [None, UNSET]), chosen.choice(KINDS), None, DAY0))
    rows += [(5, DAY0 + dt.timedelta(minutes=7 * i), "session_start", None, DAY0) for i in range(2000)]
    return users, rows + rows[::9]


USERS, EVENTS = build()
ENGAGED = [(u, t) for u, t, k, *_ in EVENTS if k in V.engagement and t not in (None, UNSET)]


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USERS_SCHEMA)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, EVENTS_SCHEMA).repartition(4)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def segments():
    return {"All Users": lambda c: True} | {c: lambda x, c=c: x == c for c in {u[3] for u in USERS} - {None}}


def test_funnel_counts_stages_in_order_only(users, events):
    def reached(user):
        times = [[t for u, t, k, *_ in EVENTS if u == user and t and k in kinds] for kinds in ([V.signup], [V.onboarding], [V.key_action], V.engagement)]
        best, limit = 0, dt.timedelta(days=30)
        for start in times[0]:
            at, stage = start, 1
            for later in times[1:]:
                at = min((t for t in later if at <= t <= start + limit), default=None)
                if at is None:
                    break
                stage += 1
            best = max(best, stage)
        return best

    stage_of, expected = {u[0]: reached(u[0]) for u in USERS}, {}
    for name, holds in segments().items():
        for stage in (1, 2, 3, 4):
            expected[name, stage] = sum(stage_of[u[0]] >= stage for u in USERS if holds(u[3]))
    found = {(r.segment, r.stage_order): r for r in paths.ordered_funnel(users, events).collect()}
    assert {k: r.users for k, r in found.items()} == expected
    assert found["All Users", 4].users > 0 and found["All Users", 1].conversion_from_previous is None
    assert found["All Users", 2].conversion_from_previous == pytest.approx(expected["All Users", 2] / expected["All Users", 1], abs=5e-5)


def test_funnel_without_users_has_all_stages(users, events):
    assert [(r.segment, r.users, r.conversion_from_signup) for r in paths.ordered_funnel(users.limit(0), events).collect()] == [("All Users", 0, 0.0)] * 4


def test_sessions_end_with_inactivity(events):
    """Sessions go on over midnight, and a gap of exactly the limit ends one."""
    times, expected = defaultdict(list), []
    for user, time, kind, feature, _ in set(EVENTS):
        if kind in V.engagement and time not in (None, UNSET):
            times[user].append(time)
    for user, found in times.items():
        parts = []
        for time in sorted(found):
            if parts and time - parts[-1][-1] < dt.timedelta(minutes=30):
                parts[-1].append(time)
            else:
                parts.append([time])
        expected += [(user, p[0], p[-1], len(p), (p[-1] - p[0]).total_seconds()) for p in parts]
    assert rows_of(paths.user_sessions(events)) == sorted(expected, key=str)
    assert any(start.date() < end.date() for _, start, end, *_ in expected)
    assert paths.user_sessions(events.limit(0)).count() == 0


def test_sessions_count_whole_repeats_once(spark):
    """Rows that differ in one column only, or in a null, are different events of the same moment."""
    late, kinds = DAY0 + dt.timedelta(days=1), V.engagement[:2]
    rows = [(user, DAY0, kind, feature, received) for user in (1, None) for kind in kinds for feature in ("reporting", "", None) for received in (DAY0, late)]
    found = paths.user_sessions(spark.createDataFrame(rows * 3, EVENTS_SCHEMA).repartition(4))
    assert rows_of(found) == [(1, DAY0, DAY0, 12, 0.0), (None, DAY0, DAY0, 12, 0.0)]


def test_survival_counts_users_as_long_as_they_were_watched(users, events):
    end = dt.date(2025, 3, 15)
    watched, expected = end - dt.timedelta(days=20), []
    last = {u[0]: max([u[1], *(t.date() for x, t, k, *_ in EVENTS if x == u[0] and k in V.engagement and t and t.date() <= end)]) for u in USERS}
    stays = [(u[1].strftime("%Y-%m"), (min(last[u[0]], watched) - u[1]).days, last[u[0]] <= watched) for u in USERS if u[1] <= watched]
    for segment in {"All Users"} | {c for c, *_ in stays}:
        own, share, variance = [s for s in stays if segment in ("All Users", s[0])], 1.0, 0.0
        for days in sorted({d for _, d, lapsed in own if lapsed}):
            risk, lapsed = sum(d >= days for _, d, _ in own), sum(d == days and gone for _, d, gone in own)
            share *= 1 - lapsed / risk
            variance += lapsed / (risk * (risk - lapsed)) if risk > lapsed else 0
            margin = 1.96 * share * math.sqrt(variance)
            expected.append((segment, days, risk, lapsed, share, *((max(share - margin, 0), min(share + margin, 1)) if share else (None, None))))
    found = survival.retention_survival(users, load_events(events), end, 20).collect()
    assert len(found) == len(expected) > 5
    for row, other in zip(sorted(found, key=lambda r: r[:2]), sorted(expected, key=lambda r: r[:2]), strict=True):
        assert tuple(row[:4]) == other[:4] and list(row[4:]) == [None if v is None else pytest.approx(v) for v in other[4:]]


def test_any_range_of_days_follows_from_the_table(events):
    returns = ranges.return_days(events)
    active = lambda first, last: len({u for u, t in ENGAGED if first <= t.date() <= last})
    days = [DAY0.date() + dt.timedelta(days=i) for i in range(DAYS)]
    for first, last in ((0, 0), (3, 40), (50, 99), (0, 99), (20, 10)):
        assert ranges.active_between(returns, days[first], days[last]).first()[0] == active(days[first], days[last])
    found = ranges.rolling_active_users(returns, (1, 7, 28)).collect()
    assert [tuple(r) for r in sorted(found)] == [(d, *(active(d - dt.timedelta(days=n - 1), d) for n in (1, 7, 28))) for d in days]
    assert ranges.rolling_active_users(ranges.return_days(events.limit(0))).count() == 0


def test_unusual_days_differ_from_their_weekday(users, events):
    channel, expected = {u[0]: u[3] for u in USERS}, []
    for name, holds in segments().items():
        dau = [len({u for u, t in ENGAGED if (t - DAY0).days == i and (name == "All Users" or holds(channel.get(u)))}) for i in range(DAYS)]
        for i in range(56, DAYS):
            before = [dau[i - 7 * k] for k in range(1, 9)]
            level = median(before)
            allowed = 4 * max(1.4826 * median(abs(n - level) for n in before), math.sqrt(level), 1)
            expected.append((name, DAY0.date() + dt.timedelta(days=i), dau[i], level, pytest.approx(allowed), abs(dau[i] - level) > allowed))
    found = sorted(tuple(r) for r in ranges.unusual_days(users, events).collect())
    assert found == sorted(expected, key=lambda r: r[:2])


def test_an_outage_is_unusual_and_a_weekend_is_not(spark, users):
    """Invented traffic: 40 users on weekdays, 5 on weekends, and one silent Wednesday."""
    outage = 70
    rows = []
    for i in range(90):
        time = DAY0 + dt.timedelta(days=i, hours=9)
        rows += [(u, time, "session_start", None, time) for u in range(5 if time.weekday() > 4 else 40) if i != outage]
    found = ranges.unusual_days(users, spark.createDataFrame(rows, EVENTS_SCHEMA)).where("segment = 'All Users' AND is_unusual").collect()
    assert [(r.activity_date, r.dau) for r in found] == [((DAY0 + dt.timedelta(days=outage)).date(), 0)]
