"""Per-user flags and the activation funnel.

Funnel stages are independent "ever did it" flags, not a sequence: a user can
be active without a signup event, so a later stage can hold more users than
the first and a conversion can exceed 1.

Scale notes. Events are aggregated to one row per user before anything is
joined (a map-side partial aggregate, so a hot account costs one row per map
task), and only then left-joined onto the users. Several distinct counts in
one aggregate would multiply rows through ``Expand``, so funnels sum 0/1
flags instead. The long funnel computes the total and the per-segment rows in
one ``rollup`` pass and unpivots the four stages with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_VOCABULARY, Vocabulary
from cohortlens.functions.rates import rate
from cohortlens.functions.sql_text import ENGAGEMENT_TYPES_SQL, USERS_CTE, rate_sql, with_ctes


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def event_flags(raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per user in the log, a 0/1 column per known event type (fixed columns)."""
    t = F.col("event_type")
    return raw_events.groupBy("user_id").agg(*[_flag(t == name).alias(name) for name in vocab.known_types])


def user_engagement(raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per user in the log: engagement rows (repeats included, any time) and ``became_active``."""
    n = F.count_if(F.col("event_type").isin(*vocab.engagement))
    return raw_events.groupBy("user_id").agg(
        n.alias("engagement_events"), F.when(n > 0, 1).otherwise(0).alias("became_active")
    )


def stage_flags(raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per user in the log: the signup, onboarding, key-action and became-active flags."""
    t = F.col("event_type")
    relevant = [vocab.signup, vocab.onboarding, vocab.key_action, *vocab.engagement]
    return (
        raw_events.where(t.isin(*relevant))
        .groupBy("user_id")
        .agg(
            _flag(t == vocab.signup).alias("signup"),
            _flag(t == vocab.onboarding).alias("onboarding_completed"),
            _flag(t == vocab.key_action).alias("first_key_action"),
            _flag(t.isin(*vocab.engagement)).alias("became_active"),
        )
    )


STAGE_FLAG_COLUMNS = ("signup", "onboarding_completed", "first_key_action", "became_active")


def user_stages(users: DataFrame, raw_events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every user with channel, plan, country and the four stage flags (0 without events)."""
    return user_stages_from(users, stage_flags(raw_events, vocab))


def user_stages_from(users: DataFrame, flags: DataFrame) -> DataFrame:
    """Join per-user stage flags onto every user; users without flags get 0."""
    return users.select("user_id", "channel", "plan", "country").join(flags, "user_id", "left").select(
        "user_id",
        "channel",
        "plan",
        "country",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in STAGE_FLAG_COLUMNS],
    )


def funnel_from_stages(stages: DataFrame, by: str = "channel", vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Long funnel: ``segment, stage_order, stage, users, conversion_from_signup, dropoff_rate_from_signup``.

    One segment holds every user; the others are the non-null values of ``by``
    (a null value is counted in the total but gets no segment). Conversion and
    drop-off are relative to the segment's signed-up users, and are 0.0 and 1.0
    when nobody signed up.
    """
    flags = [s.flag for s in vocab.stages]
    grouped = stages.rollup(by).agg(F.grouping(by).cast("int").alias("is_total"), *[F.sum(f).cast("long").alias(f) for f in flags])
    # Without users the rollup has no total; an empty one keeps its segment.
    nobody = stages.sparkSession.range(1).select(
        F.lit(None).cast("string").alias(by), F.lit(1).alias("is_total"), *[F.lit(0).cast("long").alias(f) for f in flags]
    )
    totals = (
        grouped.union(nobody)
        .groupBy(by, "is_total")
        .agg(*[F.sum(f).alias(f) for f in flags])
        .where((F.col("is_total") == 1) | F.col(by).isNotNull())
        .select(
            F.when(F.col("is_total") == 1, F.lit(vocab.all_users_label)).otherwise(F.col(by)).alias("segment"),
            "is_total",
            *flags,
        )
    )
    signed = F.col(vocab.stages[0].flag)
    stage_structs = F.array(
        *[
            F.struct(
                F.lit(s.order).alias("stage_order"),
                F.lit(s.label).alias("stage"),
                F.col(s.flag).alias("users"),
                signed.alias("signed"),
            )
            for s in vocab.stages
        ]
    )
    return (
        totals.select("segment", "is_total", F.inline(stage_structs))
        .select(
            "segment",
            "stage_order",
            "stage",
            "users",
            F.coalesce(rate("users", "signed"), F.lit(0.0)).alias("conversion_from_signup"),
            F.coalesce(rate(F.col("signed") - F.col("users"), "signed"), F.lit(1.0)).alias(
                "dropoff_rate_from_signup"
            ),
            "is_total",
        )
        .orderBy(F.desc("is_total"), "segment", "stage_order")
        .drop("is_total")
    )


def dropoff_funnel(
    users: DataFrame, raw_events: DataFrame, by: str = "channel", vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """The long activation funnel for all users and each value of ``by``."""
    return funnel_from_stages(user_stages(users, raw_events, vocab), by, vocab)


def funnel_by_segment(
    users: DataFrame, raw_events: DataFrame, by: str = "channel", vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Wide funnel per value of ``by`` (null is a row of its own), worst drop-off first.

    Stage rates are over all users of the segment, whether or not they have a
    signup event.
    """
    agg = user_stages(users, raw_events, vocab).groupBy(by).agg(
        F.count("*").alias("signed_up_users"),
        F.sum("onboarding_completed").cast("long").alias("onboarded_users"),
        F.sum("first_key_action").cast("long").alias("first_key_action_users"),
        F.sum("became_active").cast("long").alias("active_users"),
    )
    n = F.col("signed_up_users")
    return agg.select(
        by,
        "signed_up_users",
        "onboarded_users",
        "first_key_action_users",
        "active_users",
        rate("onboarded_users", n).alias("onboarding_rate"),
        rate("first_key_action_users", n).alias("key_action_rate"),
        rate("active_users", n).alias("activation_rate"),
        rate(n - F.col("first_key_action_users"), n).alias("dropoff_before_key_action"),
    ).orderBy(F.desc("dropoff_before_key_action"), F.asc_nulls_first(by))


def segment_dropoff(funnel: DataFrame, stage: str = "First key action", vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Funnel rows of one stage for each segment other than the all-users total."""
    return funnel.where(
        (F.col("stage") == stage) & (F.col("segment") != vocab.all_users_label)
    ).select("segment", "users", "conversion_from_signup", "dropoff_rate_from_signup")


def segment_extremes(funnel: DataFrame, stage: str = "First key action", vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Weakest and strongest segment by conversion at ``stage``; ties go to the first name.

    One global aggregate; with no segment it still returns one row of nulls.
    """
    rows = segment_dropoff(funnel, stage, vocab)
    conv, seg = F.col("conversion_from_signup"), F.col("segment")
    weakest = F.min_by(F.struct(seg, conv), F.struct(conv, seg))
    strongest = F.min_by(F.struct(seg, conv), F.struct(-conv, seg))
    return rows.agg(weakest.alias("w"), strongest.alias("s")).select(
        F.col("w.segment").alias("weakest_segment"),
        F.col("w.conversion_from_signup").alias("weakest_conversion"),
        F.col("s.segment").alias("strongest_segment"),
        F.col("s.conversion_from_signup").alias("strongest_conversion"),
    )


def chart_funnel(funnel: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The all-users funnel in stage order, for the overall funnel chart."""
    return (
        funnel.where(F.col("segment") == vocab.all_users_label)
        .select("stage_order", "stage", "users")
        .orderBy("stage_order")
    )


# Reference SQL (DuckDB, tables as views under their names).

_KNOWN = DEFAULT_VOCABULARY.known_types

EVENT_FLAGS_SQL = f"""
SELECT user_id,
{",".join(f"  CAST(max(CASE WHEN event_type = '{t}' THEN 1 ELSE 0 END) AS INTEGER) AS {t}" for t in _KNOWN)}
FROM app_events GROUP BY user_id
"""

USER_ENGAGEMENT_SQL = f"""
SELECT user_id,
       CAST(count(*) FILTER (WHERE event_type IN ({ENGAGEMENT_TYPES_SQL})) AS BIGINT) AS engagement_events,
       CAST(CASE WHEN count(*) FILTER (WHERE event_type IN ({ENGAGEMENT_TYPES_SQL})) > 0 THEN 1 ELSE 0 END
            AS INTEGER) AS became_active
FROM app_events GROUP BY user_id
"""

STAGE_FLAGS_CTE = f"""stage_flags AS (
  SELECT user_id,
         max(CASE WHEN event_type = 'signup' THEN 1 ELSE 0 END) AS signup,
         max(CASE WHEN event_type = 'onboarding_completed' THEN 1 ELSE 0 END) AS onboarding_completed,
         max(CASE WHEN event_type = 'first_key_action' THEN 1 ELSE 0 END) AS first_key_action,
         max(CASE WHEN event_type IN ({ENGAGEMENT_TYPES_SQL}) THEN 1 ELSE 0 END) AS became_active
  FROM app_events GROUP BY user_id
)"""

STAGES_CTE = """stages AS (
  SELECT usr.user_id, usr.channel, usr.plan, usr.country,
         CAST(coalesce(f.signup, 0) AS INTEGER) AS signup,
         CAST(coalesce(f.onboarding_completed, 0) AS INTEGER) AS onboarding_completed,
         CAST(coalesce(f.first_key_action, 0) AS INTEGER) AS first_key_action,
         CAST(coalesce(f.became_active, 0) AS INTEGER) AS became_active
  FROM usr LEFT JOIN stage_flags f USING (user_id)
)"""

STAGES_PIECES = (USERS_CTE, STAGE_FLAGS_CTE, STAGES_CTE)

USER_STAGES_SQL = f"""
{with_ctes(*STAGES_PIECES)}
SELECT * FROM stages
"""


def funnel_pieces(by: str = "channel") -> tuple[str, ...]:
    """CTE pieces ending in ``funnel``: the long funnel segmented by ``by``."""
    stage_rows = " UNION ALL ".join(
        f"SELECT segment, {s.order} AS stage_order, '{s.label}' AS stage, {s.flag} AS users, signup AS signed "
        f"FROM funnel_segments"
        for s in DEFAULT_VOCABULARY.stages
    )
    segments = f"""funnel_segments AS (
  SELECT 'All Users' AS segment, sum(signup) AS signup, sum(onboarding_completed) AS onboarding_completed,
         sum(first_key_action) AS first_key_action, sum(became_active) AS became_active
  FROM stages
  UNION ALL
  SELECT {by}, sum(signup), sum(onboarding_completed), sum(first_key_action), sum(became_active)
  FROM stages WHERE {by} IS NOT NULL GROUP BY {by}
)"""
    funnel = f"""funnel AS (
  SELECT segment, CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(users AS BIGINT) AS users,
         coalesce({rate_sql('users', 'signed')}, 0.0) AS conversion_from_signup,
         coalesce({rate_sql('signed - users', 'signed')}, 1.0) AS dropoff_rate_from_signup
  FROM ({stage_rows}) funnel_long
)"""
    return (*STAGES_PIECES, segments, funnel)


def dropoff_funnel_sql(by: str = "channel") -> str:
    return f"{with_ctes(*funnel_pieces(by))}\nSELECT * FROM funnel"


FUNNEL_BY_SEGMENT_SQL = f"""
{with_ctes(*STAGES_PIECES)},
agg AS (
  SELECT channel, count(*) AS n, sum(onboarding_completed) AS onb, sum(first_key_action) AS fka,
         sum(became_active) AS act
  FROM stages GROUP BY channel
)
SELECT channel, CAST(n AS BIGINT) AS signed_up_users, CAST(onb AS BIGINT) AS onboarded_users,
       CAST(fka AS BIGINT) AS first_key_action_users, CAST(act AS BIGINT) AS active_users,
       {rate_sql('onb', 'n')} AS onboarding_rate, {rate_sql('fka', 'n')} AS key_action_rate,
       {rate_sql('act', 'n')} AS activation_rate, {rate_sql('n - fka', 'n')} AS dropoff_before_key_action
FROM agg
ORDER BY dropoff_before_key_action DESC, channel NULLS FIRST
"""

SEGMENT_DROPOFF_SQL = f"""
{with_ctes(*funnel_pieces('channel'))}
SELECT segment, users, conversion_from_signup, dropoff_rate_from_signup
FROM funnel WHERE stage = 'First key action' AND segment <> 'All Users'
"""

EXTREMES_CTE = """extremes AS (
  SELECT w.segment AS weakest_segment, w.c AS weakest_conversion,
         s.segment AS strongest_segment, s.c AS strongest_conversion
  FROM (SELECT 1 AS k) one
  LEFT JOIN (SELECT segment, conversion_from_signup AS c FROM funnel
             WHERE stage = 'First key action' AND segment <> 'All Users'
             ORDER BY c ASC, segment ASC LIMIT 1) w ON TRUE
  LEFT JOIN (SELECT segment, conversion_from_signup AS c FROM funnel
             WHERE stage = 'First key action' AND segment <> 'All Users'
             ORDER BY c DESC, segment ASC LIMIT 1) s ON TRUE
)"""

SEGMENT_EXTREMES_SQL = f"""
{with_ctes(*funnel_pieces('channel'), EXTREMES_CTE)}
SELECT * FROM extremes
"""

CHART_FUNNEL_SQL = f"""
{with_ctes(*funnel_pieces('channel'))}
SELECT stage_order, stage, users FROM funnel WHERE segment = 'All Users' ORDER BY stage_order
"""

__all__ = [
    "chart_funnel",
    "dropoff_funnel",
    "event_flags",
    "funnel_by_segment",
    "funnel_from_stages",
    "segment_dropoff",
    "segment_extremes",
    "stage_flags",
    "user_engagement",
    "user_stages",
]
