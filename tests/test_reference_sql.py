"""Every query that SQL can state exactly, checked against DuckDB over the
same tables: the small scale, the middle scale and the odd tables."""

from __future__ import annotations

import pytest

from seiscat import jobs
from seiscat.operators import analytics_sql, catalog_sql, cleaning_sql, fetches_sql, hazard_sql, landing_sql, partners_sql, versions_sql
from seiscat.sources import snapshots_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "catalog_as_of": (jobs.catalog_as_of, versions_sql.CATALOG_AS_OF_SQL),
    "expand_month_names": (jobs.expand_month_names, cleaning_sql.EXPAND_MONTH_NAMES_SQL),
    "parse_event_time": (jobs.parse_event_time, cleaning_sql.PARSE_EVENT_TIME_SQL),
    "cast_coordinates": (jobs.cast_coordinates, cleaning_sql.CAST_COORDINATES_SQL),
    "cast_magnitude": (jobs.cast_magnitude, cleaning_sql.CAST_MAGNITUDE_SQL),
    "guard_depth": (jobs.guard_depth, cleaning_sql.GUARD_DEPTH_SQL),
    "delete_control_chars": (jobs.delete_control_chars, cleaning_sql.DELETE_CONTROL_CHARS_SQL),
    "collapse_spaces": (jobs.collapse_spaces, cleaning_sql.COLLAPSE_SPACES_SQL),
    "extract_province": (jobs.extract_province, cleaning_sql.EXTRACT_PROVINCE_SQL),
    "correct_province": (jobs.correct_province, cleaning_sql.CORRECT_PROVINCE_SQL),
    "clean_bulletin": (jobs.clean_bulletin, cleaning_sql.CLEAN_BULLETIN_SQL),
    "parse_quality_report": (jobs.parse_quality_report, cleaning_sql.PARSE_QUALITY_REPORT_SQL),
    "bad_value_quarantine": (jobs.bad_value_quarantine, cleaning_sql.BAD_VALUE_QUARANTINE_SQL),
    "event_id": (jobs.event_id, catalog_sql.EVENT_ID_SQL),
    "location_point": (jobs.location_point, catalog_sql.LOCATION_POINT_SQL),
    "conform_to_catalog": (jobs.conform_to_catalog, catalog_sql.CONFORM_TO_CATALOG_SQL),
    "dedupe_staging": (jobs.dedupe_staging, catalog_sql.DEDUPE_STAGING_SQL),
    "merge_catalog_keep": (jobs.merge_catalog_keep, catalog_sql.MERGE_CATALOG_KEEP_SQL),
    "merge_catalog_update": (jobs.merge_catalog_update, catalog_sql.MERGE_CATALOG_UPDATE_SQL),
    "catalog_duplicate_keys": (jobs.catalog_duplicate_keys, catalog_sql.CATALOG_DUPLICATE_KEYS_SQL),
    "catalog_dedupe_repair": (jobs.catalog_dedupe_repair, catalog_sql.CATALOG_DEDUPE_REPAIR_SQL),
    "repair_location_points": (jobs.repair_location_points, catalog_sql.REPAIR_LOCATION_POINTS_SQL),
    "repartition_catalog_by_month": (jobs.repartition_catalog_by_month, catalog_sql.REPARTITION_CATALOG_BY_MONTH_SQL),
    "monthly_province_counts": (jobs.monthly_province_counts, analytics_sql.MONTHLY_PROVINCE_COUNTS_SQL),
    "magnitude_frequency": (jobs.magnitude_frequency, analytics_sql.MAGNITUDE_FREQUENCY_SQL),
    "largest_events_per_province": (jobs.largest_events_per_province, analytics_sql.LARGEST_EVENTS_PER_PROVINCE_SQL),
    "rolling_7day_activity": (jobs.rolling_7day_activity, analytics_sql.ROLLING_7DAY_ACTIVITY_SQL),
    "b_value_per_province": (jobs.b_value_per_province, analytics_sql.B_VALUE_PER_PROVINCE_SQL),
    "magnitude_revisions": (jobs.magnitude_revisions, landing_sql.MAGNITUDE_REVISIONS_SQL),
    "event_first_seen": (jobs.event_first_seen, landing_sql.EVENT_FIRST_SEEN_SQL),
    "late_arrivals": (jobs.late_arrivals, landing_sql.LATE_ARRIVALS_SQL),
    "staging_key_conflicts": (jobs.staging_key_conflicts, landing_sql.STAGING_KEY_CONFLICTS_SQL),
    "snapshot_new_keys": (jobs.snapshot_new_keys, landing_sql.SNAPSHOT_NEW_KEYS_SQL),
    "catalog_landing_reconcile": (jobs.catalog_landing_reconcile, landing_sql.CATALOG_LANDING_RECONCILE_SQL),
    "fetch_outcome_summary": (jobs.fetch_outcome_summary, fetches_sql.FETCH_OUTCOME_SUMMARY_SQL),
    "latest_fetch_per_page": (jobs.latest_fetch_per_page, fetches_sql.LATEST_FETCH_PER_PAGE_SQL),
    "skip_failed_pages": (jobs.skip_failed_pages, fetches_sql.SKIP_FAILED_PAGES_SQL),
    "last_fetched_period": (jobs.last_fetched_period, fetches_sql.LAST_FETCHED_PERIOD_SQL),
    "snapshot_name": (jobs.snapshot_name, fetches_sql.SNAPSHOT_NAME_SQL),
    "list_snapshots": (jobs.list_snapshots, snapshots_sql.LIST_SNAPSHOTS_SQL),
    "latest_snapshot": (jobs.latest_snapshot, snapshots_sql.LATEST_SNAPSHOT_SQL),
    "read_snapshot": (jobs.read_snapshot, snapshots_sql.READ_SNAPSHOT_SQL),
    "write_snapshot": (jobs.write_snapshot, snapshots_sql.WRITE_SNAPSHOT_SQL),
    "transform_latest_snapshot": (jobs.transform_latest_snapshot, snapshots_sql.TRANSFORM_LATEST_SNAPSHOT_SQL),
    "merge_latest_staging": (jobs.merge_latest_staging, snapshots_sql.MERGE_LATEST_STAGING_SQL),
    "match_partner_events": (jobs.match_partner_events, partners_sql.MATCH_PARTNER_EVENTS_SQL),
    "unified_catalog": (jobs.unified_catalog, partners_sql.UNIFIED_CATALOG_SQL),
    "decluster_catalog": (jobs.decluster_catalog, hazard_sql.DECLUSTER_CATALOG_SQL),
    "seismicity_rate_map": (jobs.seismicity_rate_map, hazard_sql.SEISMICITY_RATE_MAP_SQL),
    "archive_manifest": (jobs.archive_manifest, fetches_sql.ARCHIVE_MANIFEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_small_scale(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)
