"""Review a table of proposed payment code repairs and deploy the first approved one.

A proposal has a ``candidate_id``, the ``code_column`` to output as the payment code, the
``join_column`` used to look up the payment name, and an optional ``default_code`` for nulls.

The payment code is the last sort key when ranking a trip's versions, so a proposal only affects
tie-breaking. The load and baseline are therefore aggregated once, in one shuffle, into counts of
the code patterns among tied top-ranked versions. Any number of proposals can then be evaluated by
joining to those counts.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true, named
from driftmend.functions.text import ascii_lower
from driftmend.operators.ranking import add_row_numbers
from driftmend.operators.schema import get_column_types
from driftmend.plans.model import RAW, TRIP_KEY, VERSION_ORDER
from driftmend.plans.staging import select_eligible_versions, with_payment_names
from driftmend.plans.warehouse import APPROVE, REJECT, Decision, Warehouse
from driftmend.repair.mapping import deploy_mapping
from driftmend.repair.trials import RepairCase, null_if_invalid
from driftmend.runtime import create_dataframe

CODE_COLUMN = "payment_type"
MAPPING_COLUMNS = ("code_column", "join_column")
TRIAL_SCHEMA = "candidate_id bigint, changed_trips bigint, passes_checks boolean"
ATTEMPT_SCHEMA = (
    "max_attempts int, attempt_n int, candidate_id bigint, decision string, finding string, "
    "next_step string"
)


def review_proposals(case: RepairCase, proposals: DataFrame) -> DataFrame:
    """Add ``changed_trips``, ``finding`` and ``decision`` to each proposal without writing data.

    The finding is the first match among "unresolved", "failed_check", "changes_known_trips",
    "needless_default" and "none". Only proposals with the finding "none" are approved.
    """
    code_columns = [
        name
        for name, dtype in get_column_types(case.load).items()
        if dtype == RAW.schema[CODE_COLUMN]
    ]
    proposals = proposals.withColumns(
        {name: ascii_lower(F.col(name)) for name in MAPPING_COLUMNS}
    )
    is_resolved = F.col("code_column").isin(code_columns) & F.col("join_column").isin(
        code_columns
    )
    n_defaults = F.count("default_code").alias("n_defaults")
    # Safe to collect: the load's column count bounds the number of pairs, regardless of proposal count.
    column_pairs = (
        proposals.filter(is_resolved)
        .groupBy(*MAPPING_COLUMNS)
        .agg(n_defaults)
        .collect()
    )

    trials = create_dataframe(proposals.sparkSession, [], TRIAL_SCHEMA)
    if column_pairs:
        trials = _aggregate_trial_results(
            _count_code_patterns(case, column_pairs).join(
                proposals, list(MAPPING_COLUMNS)
            ),
            case.lookup,
        )
    finding = (
        F.when(F.isnull("changed_trips"), "unresolved")
        .when(~is_true(F.col("passes_checks")), "failed_check")
        .when(F.col("changed_trips") > 0, "changes_known_trips")
        .when(F.isnotnull("default_code"), "needless_default")
        .otherwise("none")
    )
    return (
        proposals.join(trials, "candidate_id", "left")
        .withColumn(
            "changed_trips", F.when(is_resolved, F.coalesce("changed_trips", F.lit(0)))
        )
        .withColumn("finding", finding)
        .withColumn(
            "decision",
            F.when(F.col("finding") == "none", "approve").otherwise("reject"),
        )
        .drop("passes_checks")
    )


def rank_proposals(case: RepairCase, proposals: DataFrame) -> DataFrame:
    """Return each proposal's verdict and rank (``place``): approved first, then fewest changed trips."""
    reviews = review_proposals(case, proposals)
    verdicts = reviews.select("candidate_id", "decision", "finding", "changed_trips")
    sort_keys = [
        F.col("decision") != "approve",
        F.asc_nulls_last("changed_trips"),
        "candidate_id",
    ]
    return add_row_numbers(verdicts, sort_keys).withColumn(
        "place", F.col("place").cast("int")
    )


def review_first_n(case: RepairCase, proposals: DataFrame, n: int) -> list[Row]:
    """Review the first ``n`` proposals in a single pass, which is cheaper than one pass each."""
    reviews = review_proposals(case, proposals.orderBy("candidate_id").limit(n))
    return sorted(reviews.collect(), key=lambda review: review.candidate_id)


def deploy_first_approved(
    warehouse: Warehouse, reviews: Sequence[Row], max_attempts: int
) -> DataFrame:
    """Deploy the first approved mapping within ``max_attempts`` and return one row per attempt.

    Nothing is deployed if no attempt is approved. Both outcomes are recorded in the audit log.
    """
    eligible_reviews = reviews[:max_attempts]
    attempts = []
    for attempt_n, review in enumerate(eligible_reviews, start=1):
        if review.decision == "approve":
            next_step = "deploy"
            deploy_mapping(warehouse, CODE_COLUMN, review.code_column)
        else:
            next_step = "needs_human" if attempt_n == len(eligible_reviews) else "fix"
        progress = {
            "max_attempts": max_attempts,
            "attempt_n": attempt_n,
            "next_step": next_step,
        }
        attempts.append({**review.asDict(), **progress})
        if next_step != "fix":
            evidence = [
                f"attempt {attempt_n}",
                f"candidate {review.candidate_id}",
                review.finding,
            ]
            decision = APPROVE if next_step == "deploy" else REJECT
            warehouse.record_decisions([Decision(CODE_COLUMN, decision, evidence)])
            break
    return create_dataframe(warehouse.spark, attempts, ATTEMPT_SCHEMA)


def _get_latest_versions_with_ties(
    case: RepairCase, column_pairs: Sequence[Row]
) -> DataFrame:
    """Return each staged trip's latest load and baseline versions, with tie-break candidates.

    The load version is ``winner`` and the baseline version is ``known``. A default can only reorder
    tied rows that have different null patterns, so each column pair only needs the top-ranked row
    per null pattern.
    """
    source_columns = sorted(
        {pair[name] for pair in column_pairs for name in MAPPING_COLUMNS}
    )
    codes = F.array(*map(named, source_columns)).cast("array<bigint>")
    load = case.load.withColumns({"codes": codes, CODE_COLUMN: F.lit(None)})
    load = select_eligible_versions(load, case.window, "codes")
    baseline = select_eligible_versions(case.known_rows(case.load), case.window)
    in_load = F.isnotnull("codes")
    rank = F.struct(*[name for name in VERSION_ORDER if name != CODE_COLUMN]).alias(
        "rank"
    )

    def aggregate_tie_candidates(pair: Row) -> Column:
        code, join_key = (
            F.col("codes")[source_columns.index(pair[name])] for name in MAPPING_COLUMNS
        )
        code_pair = F.struct(code.alias("code"), join_key.alias("name"))
        version = F.struct(rank, code_pair.alias("codes"))
        null_patterns = [F.lit(True)]
        if pair.n_defaults:
            null_patterns = [
                (code.isNull() == code_is_null) & (join_key.isNull() == key_is_null)
                for code_is_null, key_is_null in product([False, True], repeat=2)
                if code_is_null == key_is_null or pair.code_column != pair.join_column
            ]
        top_versions = [
            F.max(F.when(in_load & pattern, version)) for pattern in null_patterns
        ]
        mapping_fields = [F.lit(pair[name]).alias(name) for name in MAPPING_COLUMNS]
        return F.struct(*mapping_fields, F.array(*top_versions).alias("contenders"))

    return (
        load.unionByName(baseline, allowMissingColumns=True)
        .groupBy(*TRIP_KEY)
        .agg(
            null_if_invalid(F.max(F.when(in_load, rank))).alias("winner"),
            null_if_invalid(F.max(F.when(~in_load, F.struct(*VERSION_ORDER)))).alias(
                "known"
            ),
            F.array(*map(aggregate_tie_candidates, column_pairs)).alias("pairs"),
        )
        .filter(F.isnotnull("winner"))
    )


def _count_code_patterns(case: RepairCase, column_pairs: Sequence[Row]) -> DataFrame:
    """Count staged trips by column pair, baseline code and set of ``tied`` codes."""
    tied_versions = F.filter(
        "contenders", lambda version: version["rank"] == F.col("winner")
    )
    return (
        _get_latest_versions_with_ties(case, column_pairs)
        .select("dropoff_datetime", "winner", "known", F.inline("pairs"))
        .withColumns({"is_known": F.isnotnull("known"), "tied": tied_versions["codes"]})
        .groupBy(
            *MAPPING_COLUMNS,
            "is_known",
            F.col("known")[CODE_COLUMN].alias("old_code"),
            "tied",
        )
        .agg(
            F.count("*").alias("n_trips"),
            F.bool_and(F.isnotnull("dropoff_datetime")).alias("complete"),
            F.bool_or(F.col("winner.total_amount") > 0).alias("paid"),
        )
    )


def _aggregate_trial_results(
    proposal_patterns: DataFrame, lookup: DataFrame
) -> DataFrame:
    def fill_null_codes(codes: Column) -> Column:
        return F.struct(
            *[
                F.coalesce(codes[field], "default_code").alias(field)
                for field in ("code", "name")
            ]
        )

    trips = proposal_patterns.withColumn(
        "new", F.array_max(F.transform("tied", fill_null_codes))
    )
    for code_column, name_column in (
        ("old_code", "old_name"),
        ("new.name", "new_name"),
    ):
        trips = with_payment_names(trips, lookup, code_column).drop("payment_type_id")
        trips = trips.withColumnRenamed("payment_type_name", name_column)
    is_unchanged = F.equal_null("old_code", "new.code") & (
        F.col("old_name") == F.col("new_name")
    )
    return trips.groupBy("candidate_id").agg(
        F.sum(F.when(F.col("is_known") & ~is_unchanged, F.col("n_trips"))).alias(
            "changed_trips"
        ),
        (F.bool_and("complete") & F.bool_or("paid")).alias("passes_checks"),
    )
