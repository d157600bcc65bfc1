"""Write-side jobs and loaders against their reference SQL."""

import os

import pytest

from cohortlens.operators import lifecycle, quality
from cohortlens.plans import batch, incremental, ingest, jobs
from cohortlens.sources import tables
from reference import assert_same_rows

CASES = {
    "load_users": (jobs.load_users, tables.LOAD_USERS_SQL),
    "load_events": (jobs.load_events, tables.LOAD_EVENTS_SQL),
    "user_validation": (jobs.user_validation, quality.USER_VALIDATION_SQL),
    "event_validation": (jobs.event_validation, quality.EVENT_VALIDATION_SQL),
    "deduplicated_events": (jobs.deduplicated_events, quality.DEDUPLICATED_EVENTS_SQL),
    "event_ingest_partitioned": (jobs.event_ingest_partitioned, ingest.EVENT_INGEST_PARTITIONED_SQL),
    "user_lifecycle": (jobs.user_lifecycle, lifecycle.USER_LIFECYCLE_SQL),
    "dashboard_batch_run": (jobs.dashboard_batch_run, batch.DASHBOARD_BATCH_RUN_SQL),
    "dashboard_dataset_export": (jobs.dashboard_dataset_export, batch.DASHBOARD_DATASET_EXPORT_SQL),
    "dau_incremental_merge": (jobs.dau_incremental_merge, incremental.DAU_INCREMENTAL_MERGE_SQL),
    "user_activity_state_merge": (jobs.user_activity_state_merge, lifecycle.ACTIVITY_STATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_run_tables_match_reference(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} copy of the tables")
    t = tables.Tables(spark, data_dir)
    out = os.path.join(scratch, "tables")
    batch.dashboard_batch_run(t.raw_users(), t.raw_events(), out).collect()
    sql = batch.dashboard_table_sql()
    for name in batch.DASHBOARD_TABLES:
        assert_same_rows(spark.read.parquet(os.path.join(out, name)), sql[name], data_dir)
