"""Compare each deterministic built-in query with its SQL on realistic and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from driftmend.queries import (
    drift,
    drift_sql,
    incremental,
    incremental_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    repair,
    repair_logs,
    repair_logs_sql,
    repair_sql,
    reporting,
    reporting_sql,
    source_files,
    source_files_sql,
    versions,
    versions_sql,
)
from tests.comparing import assert_matches_sql
from tests.samples import values

REFERENCE_SQL = {
    reporting.stage_trips: reporting_sql.STAGED_TRIPS,
    reporting.trips_report: reporting_sql.DAILY_REPORT,
    reporting.highest_grossing_day: reporting_sql.HIGHEST_GROSSING_DAY,
    reporting.top_payment_types: reporting_sql.TOP_PAYMENT_TYPES,
    reporting.row_counts: reporting_sql.ROW_COUNTS,
    reporting.adhoc_sql: reporting_sql.PAYMENTS_BY_ZONE,
    reporting.daily_revenue_view: reporting_sql.DAILY_REVENUE,
    reporting.export_json: reporting_sql.STAGED_TRIPS,
    reporting.capture_golden_snapshot: reporting_sql.NUMBERED_REPORT,
    source_files.file_month_audit: source_files_sql.PICKUPS_BY_FILE_MONTH,
    source_files.python_table_source: source_files_sql.TRIPS_OF_MONTHLY_TASKS,
    incremental.append_load: incremental_sql.RAW_AFTER_RERUN,
    incremental.append_evolving_schema: incremental_sql.HISTORY_ACROSS_SCHEMAS,
    incremental.replace_time_interval: incremental_sql.STAGING_WITH_REPLACED_INTERVAL,
    incremental.merge_trips: incremental_sql.MERGED_TRIPS,
    incremental.delete_insert_trips: incremental_sql.RAW_AFTER_DELETE_INSERT,
    incremental.full_refresh_backfill: incremental_sql.REPORT_OVER_SEVEN_YEARS,
    incremental.resume_monthly_backfill: incremental_sql.REPORT_TO_JULY,
    incremental.late_arrival_refresh: incremental_sql.REPORT_WITH_REFRESHED_DAYS,
    incremental.reset_and_rebuild: incremental_sql.REPORT_OF_PATCHED_LOAD,
    versions.dedup_latest: versions_sql.LATEST_ROWS,
    versions.dedup_primary_key: versions_sql.LATEST_BY_PRIMARY_KEY,
    versions.dedup_tie_audit: versions_sql.CONFLICTING_TIES,
    versions.trip_revisions: versions_sql.REVISIONS,
    versions.trip_id_collisions: versions_sql.TRIP_ID_COLLISIONS,
    versions.quarantine_rejected_trips: versions_sql.ROWS_BY_STAGING_OUTCOME,
    versions.late_rows_by_load: versions_sql.MONTHS_TOUCHED_BY_LOADS,
    versions.unknown_payment_origins: versions_sql.UNKNOWN_PAYMENTS,
    quality.check_suite: quality_sql.DECLARED_CHECKS,
    quality.check_not_null: quality_sql.NULLS_BY_LOAD,
    quality.check_unique: quality_sql.UNIQUENESS_VIOLATIONS,
    quality.check_primary_key: quality_sql.PRIMARY_KEY_VIOLATIONS,
    quality.check_signs: quality_sql.SIGN_VIOLATIONS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_custom: quality_sql.RULE_VIOLATIONS,
    quality.check_fare_outliers: quality_sql.FARE_OUTLIERS,
    quality.check_business_answer: quality_sql.MONTHLY_TOP_DAYS,
    profiles.profile_columns: profiles_sql.COLUMN_PROFILE,
    profiles.profile_loads: profiles_sql.LOAD_PROFILES,
    drift.detect_schema_drift: drift_sql.SCHEMA_DRIFT,
    drift.match_renames: drift_sql.RENAME_MATCHES,
    drift.retype_cast_audit: drift_sql.CAST_AUDIT,
    drift.derive_column_mapping: drift_sql.PROPOSED_MAPPING,
    drift.golden_diff: drift_sql.REPORT_DIFFERENCES,
    drift.staged_rows_diff: drift_sql.STAGED_ROW_DIFFERENCES,
    drift.lookup_shift: drift_sql.PAYMENT_NAME_SHIFT,
    drift.semantic_drift: drift_sql.NULL_AND_SCALE_DRIFT,
    drift.category_drift: drift_sql.CODE_SHARE_DRIFT,
    drift.distribution_distance: drift_sql.KS_DISTANCES,
    drift.clock_shift_estimate: drift_sql.CLOCK_SHIFTS,
    drift.clock_shift_repair: drift_sql.CLOCK_CORRECTED_LOADS,
    drift.payment_code_remaps: drift_sql.PAYMENT_CODE_REMAPS,
    drift.payment_code_repair: drift_sql.LOADS_WITH_BASELINE_CODES,
    drift.unit_change_repair: drift_sql.LOADS_IN_BASELINE_UNITS,
    drift.fare_model_drift: drift_sql.FARE_DEVIATIONS,
    repair.apply_mapping: repair_sql.CONFORMED_LOAD,
    repair.review_candidates: repair_sql.CANDIDATE_REVIEWS,
    repair.repair_attempt_loop: repair_sql.REPAIR_ATTEMPTS,
    repair.verify_repair: repair_sql.VERIFICATIONS,
    repair.repair_drifted_load: repair_sql.LOAD_REPAIR_OUTCOMES,
    repair.repair_stored_history: repair_sql.REPORT_OF_REPAIRED_HISTORY,
    repair_logs.parse_diagnoses: repair_logs_sql.DIAGNOSES,
    repair_logs.parse_fixes: repair_logs_sql.FIXES,
    repair_logs.parse_verdicts: repair_logs_sql.VERDICTS,
    repair_logs.parse_scorecards: repair_logs_sql.SCORECARDS,
    repair_logs.extract_bullets: repair_logs_sql.LIST_ITEMS,
    repair_logs.rule_review_patches: repair_logs_sql.RULE_VERDICTS,
    repair_logs.patch_line_diff: repair_logs_sql.CHANGED_LINES,
    repair_logs.replay_repair_outcomes: repair_logs_sql.REPAIR_OUTCOMES,
    repair_logs.deployed_patch_audit: repair_logs_sql.DEPLOYED_PATCHES,
    repair_logs.stale_references: repair_logs_sql.STALE_ASSETS,
    repair_logs.rewrite_stale_assets: repair_logs_sql.REWRITTEN_ASSETS,
    repair_logs.rename_blast_radius: repair_logs_sql.BLAST_RADIUS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected query comparisons concurrently, since small jobs leave most cores idle."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    }
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(compare, query)
        for query in REFERENCE_SQL
        if query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()


def test_gated_publish_matches_its_sql_and_has_distinct_audit_ids(spark, data_dir):
    decisions_df = incremental.gated_publish(spark, data_dir)
    assert_matches_sql(
        decisions_df.drop("audit_id"), incremental_sql.PUBLISHING_DECISIONS, data_dir
    )
    audit_ids = values(decisions_df, "audit_id")
    assert len(set(audit_ids)) == 8
    assert all(re.fullmatch("[0-9a-f]{6}", audit_id) for audit_id in audit_ids)


def test_describe_stored_tables_reflects_table_replacement(spark, data_dir):
    column_metadata_df = reporting.describe_stored_tables(spark, data_dir)
    assert_matches_sql(column_metadata_df, reporting_sql.STORED_COLUMNS, data_dir)


def test_deployed_patches_match_their_sql_and_have_audit_ids(spark, data_dir):
    assets_df = repair_logs.deploy_agent_patches(spark, data_dir)
    assert_matches_sql(
        assets_df.drop("audit_id"), repair_logs_sql.ASSETS_AFTER_DEPLOYMENT, data_dir
    )
    for n_deployed, audit_id in values(assets_df, "n_deployed", "audit_id"):
        assert re.fullmatch("[0-9a-f]{6}", audit_id) if n_deployed else audit_id is None
