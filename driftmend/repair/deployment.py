"""Deploy verified SQL patches to stored assets and write an audit record for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.operators.joins import join_salted
from driftmend.plans.warehouse import (
    APPROVE,
    AUDIT_ID_LENGTH,
    Warehouse,
    with_recorded_at,
)
from driftmend.repair.patches import is_rename_only
from driftmend.runtime import checkpoint

ASSETS_TABLE = "catalog.sql_assets"
DEPLOYMENT_LOG = "deployments"
WITHHELD = "NEEDS_HUMAN"
ATTEMPT_KEY = ["incident_id", "attempt_n"]


def deploy_patches(
    warehouse: Warehouse, patches: DataFrame, is_valid: Column | None = None
) -> None:
    """Update each stored asset with its latest valid patch, ordered by ``opened_at``.

    ``patches`` holds incidents with the ``attempt_n`` and ``patch_sql`` that passed the review and
    quality gates. ``is_valid`` is a predicate on those columns; by default a patch may only apply
    the rename. Every patch to a stored asset is logged once, as approved or needing manual review.

    The log is written first and asset updates are derived from it. No patch is deployed without an
    audit record, and rerunning after an interruption completes the work idempotently.
    """
    assets = warehouse.table(ASSETS_TABLE)
    log = warehouse.log(DEPLOYMENT_LOG)
    assets.prepare_for_writing()
    verdicts = checkpoint(
        _build_deployment_verdicts(
            patches, is_rename_only() if is_valid is None else is_valid
        )
    )
    log_entries = join_salted(
        verdicts, assets.read().select("asset_name"), ["asset_name"], "semi"
    )
    if log.exists():
        log_entries = log_entries.join(log.read(), ATTEMPT_KEY, "anti")
    log.append(with_recorded_at(log_entries))

    approved_patches = (
        log.read()
        .filter(F.col("decision") == APPROVE)
        .join(verdicts, ATTEMPT_KEY, "semi")
    )
    latest_patches = approved_patches.groupBy("asset_name").agg(
        F.max_by("patch_sql", _deployment_sort_key()).alias("_patch")
    )

    def apply_patches(stored_assets: DataFrame) -> DataFrame:
        joined = stored_assets.join(latest_patches, "asset_name", "left")
        return joined.withColumn("sql_text", F.coalesce("_patch", "sql_text")).select(
            stored_assets.columns
        )

    assets.rewrite(apply_patches)


def get_deployment_status(warehouse: Warehouse) -> DataFrame:
    """Return each asset's SQL, deployed and withheld patch counts, and latest deployment."""
    is_deployed = F.col("decision") == APPROVE
    deployment_stats = (
        warehouse.log(DEPLOYMENT_LOG)
        .read()
        .groupBy("asset_name")
        .agg(
            F.count_if(is_deployed).alias("n_deployed"),
            F.count_if(~is_deployed).alias("n_withheld"),
            F.max_by(
                F.struct(*ATTEMPT_KEY, "audit_id"),
                F.when(is_deployed, _deployment_sort_key()),
            ).alias("last"),
        )
    )
    assets = warehouse.table(ASSETS_TABLE).read().select("asset_name", "sql_text")
    return (
        assets.join(deployment_stats, "asset_name", "left")
        .fillna(0, ["n_deployed", "n_withheld"])
        .select("asset_name", "sql_text", "n_deployed", "n_withheld", "last.*")
    )


def _deployment_sort_key() -> Column:
    return F.struct("opened_at", *ATTEMPT_KEY)


def _build_deployment_verdicts(patches: DataFrame, is_valid: Column) -> DataFrame:
    rename_description = F.format_string(
        "%s renamed to %s", "renamed_from", "renamed_to"
    )
    finding = (
        F.when(F.isnull("patch_sql"), "the attempt has no patch")
        .when(F.col("sound"), "the patch passed review and verification")
        .otherwise("the patch passed review but failed verification")
    )
    audit_id = F.sha2(F.concat_ws("/", "asset_name", *ATTEMPT_KEY), 256).substr(
        1, AUDIT_ID_LENGTH
    )
    return patches.withColumn(
        "sound", F.isnotnull("patch_sql") & is_true(is_valid)
    ).select(
        audit_id.alias("audit_id"),
        F.when(F.col("sound"), APPROVE).otherwise(WITHHELD).alias("decision"),
        "asset_name",
        *ATTEMPT_KEY,
        "opened_at",
        "patch_sql",
        F.array(rename_description, finding).alias("evidence"),
    )
