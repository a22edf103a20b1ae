"""Queries that repair the drifted load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.operators.schema import conform_to_schema, union_all
from driftmend.plans.builds import rebuild_from_stored
from driftmend.plans.model import RAW, STAGING_INPUTS
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import (
    COLUMN_RENAMES,
    YEAR_2022,
    read_table,
    read_tables,
    create_seeded_warehouse,
)
from driftmend.repair.candidates import (
    deploy_first_approved,
    rank_proposals,
    review_first_n,
)
from driftmend.repair.loads import (
    HEALED,
    NEEDS_HUMAN,
    OUTCOME_SCHEMA,
    RepairOutcome,
    repair_load,
    repair_stored_loads,
)
from driftmend.repair.trials import RepairCase
from driftmend.repair.verification import (
    VERIFICATION_SCHEMA,
    Verification,
    verify_rebuild,
)
from driftmend.runtime import create_dataframe, run_concurrently

ATTEMPT_LIMITS = (3, 5)


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the drifted load to the raw schema so downstream consumers need no changes."""
    drifted = read_table(spark, data_dir, "drifted_trips")
    return conform_to_schema(
        drifted, RAW.schema, COLUMN_RENAMES, required=STAGING_INPUTS
    )


def review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each proposed payment code repair against the data and rank the results."""
    proposals = read_table(spark, data_dir, "repair_candidates")
    return rank_proposals(
        _load_repair_case(spark, data_dir, "drifted_trips"), proposals
    )


def repair_attempt_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts made until a repair is deployed or each limit (3 and 5) is reached."""
    proposals = read_table(spark, data_dir, "repair_candidates")
    reviews = review_first_n(
        _load_repair_case(spark, data_dir, "drifted_trips"),
        proposals,
        max(ATTEMPT_LIMITS),
    )
    return union_all(
        deploy_first_approved(Warehouse.in_scratch(spark), reviews, limit)
        for limit in ATTEMPT_LIMITS
    )


def verify_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and verify the baseline and the unpatched and patched drifted loads."""
    raw, drifted = read_tables(spark, data_dir, "raw_trips", "drifted_trips")
    lookup = read_table(spark, data_dir, "payment_lookup")
    patched = drifted.withColumnRenamed(COLUMN_RENAMES["payment_type"], "payment_type")
    variants = {"baseline": raw, "unpatched": drifted, "patched": patched}

    def verify_variant(name: str) -> Verification:
        return verify_rebuild(
            Warehouse.in_scratch(spark), name, variants[name], lookup, YEAR_2022
        )

    results = run_concurrently(spark, verify_variant, variants)
    return create_dataframe(spark, map(vars, results), VERIFICATION_SCHEMA).drop(
        "error"
    )


def repair_drifted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end repair on a valid load and a drifted load, and return each outcome."""

    def run_repair(load_name: str) -> RepairOutcome:
        case = _load_repair_case(spark, data_dir, load_name)
        return repair_load(Warehouse.in_scratch(spark), load_name, case)

    outcomes = run_concurrently(spark, run_repair, ["incoming_trips", "drifted_trips"])
    return create_dataframe(spark, map(vars, outcomes), OUTCOME_SCHEMA).drop("reason")


def repair_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a raw table with loads from before and after a rename; return the stored report."""
    warehouse = create_seeded_warehouse(
        *read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    )
    rebuild_from_stored(warehouse, YEAR_2022)
    warehouse.raw.append(read_table(spark, data_dir, "drifted_trips"))
    new_column = repair_stored_loads(warehouse, YEAR_2022).new_column
    return warehouse.report.read().select(
        "*",
        F.lit(HEALED if new_column else NEEDS_HUMAN).alias("final_status"),
        F.lit(new_column).cast("string").alias("new_column"),
    )


def _load_repair_case(spark: SparkSession, data_dir: str, load_name: str) -> RepairCase:
    load, raw, lookup = read_tables(
        spark, data_dir, load_name, "raw_trips", "payment_lookup"
    )
    return RepairCase(load, raw, lookup, YEAR_2022)
