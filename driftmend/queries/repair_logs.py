"""Queries over repair agent replies, proposed patches and SQL assets affected by a rename."""

from pyspark.sql import DataFrame, SparkSession

from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import COLUMN_RENAMES, read_table, read_tables
from driftmend.repair.assets import (
    find_impacted_assets,
    rewrite_assets,
    find_stale_references,
)
from driftmend.repair.deployment import (
    ASSETS_TABLE,
    deploy_patches,
    get_deployment_status,
)
from driftmend.repair.patches import (
    count_changed_lines,
    get_proposed_patches,
    replay_outcomes,
    review_by_rule,
    get_approved_patches,
    verify_deployments,
)
from driftmend.repair.replies import (
    extract_diagnoses,
    extract_fixes,
    extract_list_items,
    extract_scorecards,
    extract_verdicts,
)

OLD_NAME = "payment_type"
NEW_NAME = COLUMN_RENAMES[OLD_NAME]


def parse_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the diagnosis agent's replies into incident reports."""
    return extract_diagnoses(
        *read_tables(spark, data_dir, "agent_replies", "repair_incidents")
    )


def parse_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fix agent's replies into proposed SQL, summary and blast radius."""
    return extract_fixes(
        *read_tables(spark, data_dir, "agent_replies", "repair_incidents")
    )


def parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review agent's replies into verdicts, treating ambiguous replies as rejections."""
    return extract_verdicts(read_table(spark, data_dir, "agent_replies"))


def parse_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the assessment agent's replies into a score and a note per criterion."""
    return extract_scorecards(read_table(spark, data_dir, "agent_replies"))


def extract_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the acceptance criteria and review findings listed in agent replies."""
    return extract_list_items(read_table(spark, data_dir, "agent_replies"))


def rule_review_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rule-based review of each patch, rejecting partial fixes and ineffective fallbacks."""
    return review_by_rule(_read_proposed_patches(spark, data_dir))


def patch_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines changed by each proposed patch to distinguish minimal fixes from rewrites."""
    return count_changed_lines(_read_proposed_patches(spark, data_dir))


def replay_repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each repair run's outcome by replaying review and quality gates over the reply log."""
    return replay_outcomes(
        *read_tables(spark, data_dir, "repair_incidents", "agent_replies")
    )


def deployed_patch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each patch deployed by the logged runs fully applies its column rename."""
    return verify_deployments(
        *read_tables(spark, data_dir, "repair_incidents", "agent_replies")
    )


def deploy_agent_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the approved patches that pass verification and return each SQL asset's status."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(ASSETS_TABLE).replace(read_table(spark, data_dir, "sql_assets"))
    approved_patches = get_approved_patches(
        *read_tables(spark, data_dir, "repair_incidents", "agent_replies")
    )
    deploy_patches(warehouse, approved_patches)
    return get_deployment_status(warehouse)


def stale_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which SQL assets still reference the old payment column and which are fixed."""
    return find_stale_references(
        read_table(spark, data_dir, "sql_assets"), OLD_NAME, NEW_NAME
    )


def rewrite_stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite SQL assets that reference the old payment column to use the new name."""
    return rewrite_assets(read_table(spark, data_dir, "sql_assets"), OLD_NAME, NEW_NAME)


def rename_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all SQL assets broken by the payment column rename, directly or transitively."""
    return find_impacted_assets(read_table(spark, data_dir, "sql_assets"), OLD_NAME)


def _read_proposed_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_proposed_patches(
        *read_tables(spark, data_dir, "agent_replies", "repair_incidents")
    )
