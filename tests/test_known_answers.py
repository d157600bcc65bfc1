"""Metrics of a small made-up product, worked out by hand.

User 4 has no events, user 5 no channel, and user 99 is unknown. User 3 is active before
signing up. January has a churn event but no activity. One event is sent twice.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.rates import rate
from cohortlens.operators import approx, backfill, funnel, quality, scoring
from cohortlens.plans import incremental, ingest, jobs
from cohortlens.plans.workspace import dataset_tag
from cohortlens.sources import files
from cohortlens.sources.files import read_back, write_table
from cohortlens.sources.tables import EVENTS_SCHEMA, USERS_SCHEMA, Tables, load_events, load_users

USERS = [
    (1, "2023-11-15", "Email", "Free", "India"),
    (2, "2023-11-30", "Social", "Pro", "Canada"),
    (3, "2023-12-10", "Email", "Starter", "India"),
    (4, "2023-12-20", "Social", "Free", "Germany"),
    (5, "2024-02-29", None, "Free", "Canada"),
]
EVENTS = [
    (1, "2023-11-15 09:00:00", "signup"),
    (1, "2023-11-15 00:00:00", "onboarding_completed"),
    (1, "2023-11-17 00:00:00", "first_key_action"),
    (1, "2023-11-30 23:59:59", "session_start"),
    (1, "2023-11-30 23:59:59", "session_start"),
    (1, "2023-12-01 00:00:00", "feature_used"),
    (1, "2024-02-10 12:00:00", "report_viewed"),
    (2, "2023-11-30 10:00:00", "signup"),
    (2, "2023-12-01 08:00:00", "project_updated"),
    (2, "2024-01-15 00:00:00", "churned"),
    (3, "2023-12-10 10:00:00", "signup"),
    (3, "2023-11-20 10:00:00", "session_start"),
    (3, "2023-12-05 10:00:00", "session_start"),
    (3, "2023-12-12 00:00:00", "first_key_action"),
    (3, "2024-02-11 00:00:00", "churned"),
    (5, "2024-02-29 06:00:00", "signup"),
    (5, "2024-02-29 07:00:00", "password_reset"),
    (99, "2024-02-10 13:00:00", "session_start"),
]


def day(text):
    return dt.date.fromisoformat(text)


def time(text):
    return dt.datetime.fromisoformat(text)


def log(spark, rows):
    """Event rows ``(user, time, type, arrival)``; without an arrival they arrive at once."""
    return spark.createDataFrame([(r[0], time(r[1]), r[2], None, time(r[3] if len(r) > 3 else r[1])) for r in rows], EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    return log(spark, EVENTS)


@pytest.fixture(scope="module")
def events(raw):
    return load_events(raw)


@pytest.fixture(scope="module")
def users(spark):
    return load_users(spark.createDataFrame([(u, day(d), None, *rest) for u, d, *rest in USERS], USERS_SCHEMA))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_funnel(users, raw):
    found = {}
    for r in funnel.dropoff_funnel(users, raw).collect():
        found.setdefault(r.segment, []).append(r.users)
    assert found == {"All Users": [4, 1, 2, 3], "Email": [2, 1, 2, 2], "Social": [1, 0, 0, 1]}


def test_funnel_without_users(users, raw):
    found = funnel.dropoff_funnel(users.limit(0), raw).collect()
    assert [(r.segment, r.stage_order, r.users, r.conversion_from_signup, r.dropoff_rate_from_signup) for r in found] == [
        ("All Users", i, 0, 0.0, 1.0) for i in range(1, 5)
    ]


def test_rates(spark):
    cases = [(1, 32, 0.0313), (57, 800, 0.0713), (-1, 32, -0.0313), (1, 0, None), (61, 369, 0.1653), (86, 465, 0.1849)]
    found = spark.createDataFrame(cases, "n long, d long, want double").select("want", rate("n", "d").alias("got")).collect()
    assert [r.got for r in found] == [r.want for r in found]


def test_churn_model_skips_users_who_had_churned(spark, users):
    """A churn event that arrives after the cutoff still counts by the day it happened."""
    late = log(spark, [(1, "2023-12-20 00:00:00", "churned", "2024-02-01 00:00:00"), (2, "2024-01-15 00:00:00", "churned")])
    assert rows(scoring.features_at(users, late, day("2023-12-31")), "user_id") == [(2,), (3,), (4,)]


def test_merge_leaves_the_unfinished_day(spark, scratch):
    """A second run on the same day must count users who arrived after the first one."""
    morning = [(1, "2024-03-01 09:00:00", "session_start"), (1, "2024-03-02 09:00:00", "session_start")]
    evening = [*morning, (2, "2024-03-02 17:00:00", "session_start"), (3, "1970-01-01 00:00:00", "session_start", "2024-03-02 18:00:00")]
    after = [*evening, (4, "2024-03-01 10:00:00", "session_start", "2024-03-03 08:00:00"), (4, "2024-03-04 08:00:00", "session_start")]
    state = f"{scratch}/dau"
    assert rows(incremental.merge_daily_active_users(log(spark, morning), state), "activity_date", "dau") == [(day("2024-03-01"), 1)]
    assert rows(incremental.merge_daily_active_users(log(spark, evening), state), "activity_date", "dau") == [(day("2024-03-01"), 1)]
    found = rows(incremental.merge_daily_active_users(log(spark, after), state), "activity_date", "dau")
    assert found == [(day("1970-01-01"), 1), (day("2024-03-01"), 2), (day("2024-03-02"), 2)]
    found = rows(incremental.merge_daily_active_users(log(spark, after), state, day("2024-03-04")), "activity_date", "dau")
    assert found[-1] == (day("2024-03-04"), 1)


def test_merge_starts_again_after_a_stop_before_the_commit(spark, scratch, monkeypatch):
    state, rows_in = f"{scratch}/state", log(spark, [(1, "2024-03-01 09:00:00", "session_start")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental.VersionedTable, "commit", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_activity_state(rows_in, state, day("2024-03-01"))
    found = incremental.merge_activity_state(rows_in, state, day("2024-03-01"))
    assert rows(found, "user_id", "active_days", "engagement_events") == [(1, 1, 1)]


def test_merges_write_touched_keys_only(spark, scratch, monkeypatch):
    """User 1 comes back every day, user 2 never; the fourth run after the first whole one writes all again."""
    monkeypatch.setattr(incremental, "RUNS_BEFORE_COMPACTION", 3)
    days = [f"2024-03-0{n}" for n in range(1, 7)]
    rows_in = log(spark, [(2, "2024-03-01 08:00:00", "session_start")] + [(1, f"{d} 09:00:00", "session_start") for d in days])
    state, sizes = incremental.VersionedTable(spark, f"{scratch}/touched", incremental.ACTIVITY_STATE_SCHEMA), []
    for n, d in enumerate(days):
        found = incremental.merge_activity_state(rows_in, state.root, day(d))
        assert rows(found, "user_id", "active_days", "last_active_date") == [(1, n + 1, day(d)), (2, 1, day(days[0]))]
        sizes.append(state.read(state.live_versions()[-1:]).count())
    assert sizes == [2, 1, 1, 1, 2, 1] and len(state.live_versions()) == 2


def test_merges_look_for_pending_rows_by_arrival_time(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    arrivals = incremental._engaged_arrivals(Tables(spark, sf0001).raw_events(), incremental.DEFAULT_VOCABULARY)
    plan = incremental._arrived(arrivals, day("2024-03-01"), day("2024-03-02"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at,2024-03-02T00:00)" in plan and "LessThan(received_at,2024-03-03T00:00)" in plan


@pytest.mark.parametrize("ansi", [True, False])
def test_csv_round_trip(spark, scratch, ansi):
    texts = [" Social", "two ", "", None, 'a "quoted", text', "line\nbreak", "back\\slash", "Ünï"]
    numbers = [0.0, 1e-7, 123456789.5, -0.03125, 1e20, None, 0.1, 5e-324]
    df = spark.createDataFrame(list(zip(texts, numbers, range(8), strict=True)), "name string, share double, n int").coalesce(1)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        write_table(df, f"{scratch}/csv", "csv")
        found = read_back(spark, f"{scratch}/csv", df.schema, "csv").orderBy("n").collect()
        plain = [r.value for r in spark.read.text(f"{scratch}/csv").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [(r.name, r.share) for r in found] == list(zip(texts, numbers, strict=True))
    assert any(",0.0000001," in line for line in plain) and any(",100000000000000000000," in line for line in plain)


def test_ingest_rerun_drops_months_that_left_the_input(spark, raw, scratch):
    path = f"{scratch}/log"
    ingest.ingest_partitioned(raw, path)
    ingest.ingest_partitioned(raw.where(F.month("event_time") != 12), path)
    assert ingest.read_partitioned(spark, path).count() == sum(not e[1].startswith("2023-12") for e in EVENTS)


def test_a_uri_names_one_folder_from_everywhere(monkeypatch, tmp_path):
    before = dataset_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == before


def test_an_error_below_the_largest_sketch_is_refused():
    assert approx.lg_config_k(0.01) == 14
    with pytest.raises(ValueError):
        approx.lg_config_k(0.0001)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kpi_history_equals_summaries_of_what_was_known(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    found = {r.as_of_month: tuple(r)[1:] for r in jobs.kpi_backfill(spark, source).collect()}
    t = Tables(spark, source)
    assert sorted(found) == backfill.arrival_months(t.raw_events())
    for month in (min(found), sorted(found)[len(found) // 2], max(found)):
        end = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        known = f"{scratch}/{month}"
        write_table(t.raw_users().where(F.col("signup_date") < F.lit(end)), f"{known}/app_users.parquet")
        write_table(t.raw_events().where(F.col("received_at") < F.lit(end).cast("timestamp_ntz")), f"{known}/app_events.parquet")
        assert found[month] == tuple(jobs.dashboard_summary(spark, known).first())


def test_large_csv_tables_get_many_files(spark, scratch, monkeypatch):
    """Each file is read by one task."""
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    df = spark.range(25).coalesce(1)
    write_table(df, f"{scratch}/csv", "csv")
    found = read_back(spark, f"{scratch}/csv", df.schema, "csv")
    assert len(found.inputFiles()) == 3 and sorted(r.id for r in found.collect()) == list(range(25))


def test_events_of_a_busy_unknown_user_are_spread(spark):
    """Looking up users must not bring all events of one account into one task."""
    events = spark.range(2000).select(F.lit(99).cast("long").alias("user_id"), F.timestamp_seconds(F.col("id") + 1_700_000_000).cast("timestamp_ntz").alias("event_time"), F.lit("signup").alias("event_type"), F.lit(None).cast("string").alias("feature"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        groups = quality.event_validation(events, spark.createDataFrame([(1,)], "user_id long")).groups
        sizes = [r["count"] for r in groups.where("reason = 'unknown_user'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_csv_import(spark, scratch):
    # Deliberately awkward texts, made up for the test.
    texts = [" two words ", "", None, 'a "quoted", text', "line\nbreak", "return\rhere", "both\r\nends", "NA", "back\\slash", "Ünï", "#no comment"]
    events = spark.createDataFrame([(i, time("2024-01-31 23:59:59.123456"), "churned", x, time("2024-02-01")) for i, x in enumerate(texts)], EVENTS_SCHEMA)
    users = spark.createDataFrame([(1, day("2024-01-31"), None, "Email", "Free", None)] * 2, USERS_SCHEMA)
    write_table(events, f"{scratch}/in/app_events", "csv")
    with pytest.raises(Exception, match="app_users"):
        ingest.import_csv(spark, f"{scratch}/in", f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")
    write_table(users, f"{scratch}/in/app_users", "csv")
    found = ingest.import_csv(spark, f"{scratch}/in", f"{scratch}/out").orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(*r, day("2024-01-31"), day("2024-01-01")) for r in events.orderBy("user_id").collect()]
    assert Tables(spark, f"{scratch}/out").raw_users().collect() == users.collect()
    write_table(events.withColumn("event_time", F.lit("31 January")), f"{scratch}/in/app_events", "csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest.import_csv(spark, f"{scratch}/in", f"{scratch}/out")
