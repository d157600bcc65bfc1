"""Fragments of DuckDB SQL shared by the reference queries beside each operator.

The reference SQL states what an operator returns in a second, independent
engine. These fragments keep the common parts (engagement rows, deduplicated
users, the exact rate formula) written once.
"""

from __future__ import annotations

from cohortlens.config import DEFAULT_VOCABULARY


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


ENGAGEMENT_TYPES_SQL = quoted(DEFAULT_VOCABULARY.engagement)


def month_sql(expr: str) -> str:
    """First day of the month of a timestamp or date, as a DATE."""
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def rate_units_sql(n: str, d: str) -> str:
    return (
        f"((20000 * CAST({n} AS BIGINT) + CASE WHEN CAST({n} AS BIGINT) < 0 THEN -CAST({d} AS BIGINT) "
        f"ELSE CAST({d} AS BIGINT) END) // NULLIF(2 * CAST({d} AS BIGINT), 0))"
    )


def rate_sql(n: str, d: str) -> str:
    """``n / d`` rounded to 4 places, ties away from zero, as DOUBLE; NULL when d is 0."""
    return f"(CAST({rate_units_sql(n, d)} AS DOUBLE) / 10000.0)"


def units_sql(r: str) -> str:
    return f"CAST(round({r} * 10000) AS BIGINT)"


# Engagement rows: the four exact engagement types with a known time.
ENGAGED_CTE = f"""engaged AS (
  SELECT user_id,
         CAST(event_time AS DATE) AS activity_date,
         {month_sql('event_time')} AS activity_month
  FROM app_events
  WHERE event_type IN ({ENGAGEMENT_TYPES_SQL}) AND event_time IS NOT NULL
)"""

# One row per user, with the cohort month derived from signup_date.
USERS_CTE = f"""usr AS (
  SELECT DISTINCT user_id, signup_date, {month_sql('signup_date')} AS cohort_month,
         channel, plan, country
  FROM app_users
  WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
)"""


def with_ctes(*pieces: str) -> str:
    """``WITH`` clause of the given CTEs in order, each listed once."""
    seen: list[str] = []
    for p in pieces:
        if p not in seen:
            seen.append(p)
    return "WITH " + ",\n".join(seen)
