"""Plan properties that matter at scale: combined queries read the event log once, sessions hold no groups in memory."""

import pytest

from cohortlens.plans import jobs

COMBINED = (
    "stickiness",
    "calendar_activity",
    "monthly_overview",
    "latest_kpis",
    "dashboard_summary",
    "insight_metrics",
    "approx_stickiness",
)


def _event_scans(df) -> int:
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum(1 for line in final.splitlines() if "FileScan" in line and "app_events" in line)


@pytest.mark.parametrize("name", COMBINED)
def test_one_scan_of_the_event_log(spark, sf0001, name):
    assert _event_scans(getattr(jobs, name)(spark, sf0001)) == 1


def test_sessions_hold_no_groups_in_memory(spark, sf0001):
    plan = jobs.user_sessions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
