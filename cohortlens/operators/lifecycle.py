"""Per-user lifecycle and activity state.

Both tables are one grouped pass over the events keyed by ``user_id``
(map-side partial aggregation keeps a hot account to one row per task), then,
for the lifecycle, a left join onto the users so that users without events
appear too and unknown users drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.sql_text import ENGAGEMENT_TYPES_SQL, USERS_CTE, with_ctes


def user_lifecycle(users: DataFrame, events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per user: cohort, first lifecycle times, activity span, engagement volume, churn."""
    t, ts = F.col("event_type"), F.col("event_time")
    engaged = t.isin(*vocab.engagement)
    per_user = events.groupBy("user_id").agg(
        F.min(F.when(t == vocab.signup, ts)).alias("signup_time"),
        F.min(F.when(t == vocab.onboarding, ts)).alias("onboarding_time"),
        F.min(F.when(t == vocab.key_action, ts)).alias("key_action_time"),
        F.min(F.when(engaged & ts.isNotNull(), F.col("event_date"))).alias("first_active_date"),
        F.max(F.when(engaged & ts.isNotNull(), F.col("event_date"))).alias("last_active_date"),
        F.count_if(engaged).alias("engagement_events"),
        F.max(t == vocab.churn).alias("churned"),
    )
    return users.select("user_id", F.col("signup_month").alias("cohort_month"), "channel").join(
        per_user, "user_id", "left"
    ).select(
        "user_id",
        "cohort_month",
        "channel",
        "signup_time",
        "onboarding_time",
        "key_action_time",
        "first_active_date",
        "last_active_date",
        F.coalesce("engagement_events", F.lit(0)).cast("long").alias("engagement_events"),
        F.coalesce("churned", F.lit(False)).alias("churned"),
    )


def activity_state(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per engaged user: first and last active date, active days and engagement rows (repeats counted)."""
    return (
        events.where(F.col("event_type").isin(*vocab.engagement) & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_date").alias("first_active_date"),
            F.max("event_date").alias("last_active_date"),
            F.count_distinct("event_date").alias("active_days"),
            F.count("*").alias("engagement_events"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names).

USER_LIFECYCLE_SQL = f"""
{with_ctes(USERS_CTE)},
e AS (
  SELECT user_id,
         min(CASE WHEN event_type = 'signup' THEN event_time END) AS signup_time,
         min(CASE WHEN event_type = 'onboarding_completed' THEN event_time END) AS onboarding_time,
         min(CASE WHEN event_type = 'first_key_action' THEN event_time END) AS key_action_time,
         min(CASE WHEN event_type IN ({ENGAGEMENT_TYPES_SQL}) AND event_time IS NOT NULL
                  THEN CAST(event_time AS DATE) END) AS first_active_date,
         max(CASE WHEN event_type IN ({ENGAGEMENT_TYPES_SQL}) AND event_time IS NOT NULL
                  THEN CAST(event_time AS DATE) END) AS last_active_date,
         count(*) FILTER (WHERE event_type IN ({ENGAGEMENT_TYPES_SQL})) AS engagement_events,
         bool_or(event_type = 'churned') AS churned
  FROM app_events GROUP BY user_id
)
SELECT usr.user_id, usr.cohort_month, usr.channel, e.signup_time, e.onboarding_time, e.key_action_time,
       e.first_active_date, e.last_active_date, CAST(coalesce(e.engagement_events, 0) AS BIGINT) AS engagement_events,
       coalesce(e.churned, false) AS churned
FROM usr LEFT JOIN e USING (user_id)
"""

ACTIVITY_STATE_SQL = f"""
SELECT user_id, min(CAST(event_time AS DATE)) AS first_active_date, max(CAST(event_time AS DATE)) AS last_active_date,
       CAST(count(DISTINCT CAST(event_time AS DATE)) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS engagement_events
FROM app_events
WHERE event_type IN ({ENGAGEMENT_TYPES_SQL}) AND event_time IS NOT NULL
GROUP BY user_id
"""
