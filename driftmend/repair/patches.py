"""Run rule-based checks on proposed SQL patches and reconstruct repair outcomes from the reply log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.sql_text import (
    code_lines,
    count_common,
    has_stale_reference,
    is_fixed,
    is_rename_of,
    contains_text,
)
from driftmend.functions.text import extract_code_block, default_if_empty
from driftmend.operators.joins import join_salted
from driftmend.repair.replies import (
    ASSESSOR,
    FIXER,
    REPLY_KEYS,
    REVIEWER,
    is_approval,
    to_decision_column,
    parse_overall_score,
    extract_proposals,
)

# Confidence score reported for each rule-based finding.
CONFIDENCE_BY_FINDING = {"stale_reference": 0.9, "dead_code": 0.8, "none": 0.92}
# A rename touches the select list and the join condition.
MAX_MINIMAL_LINES = 2


def get_proposed_patches(replies: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return fixer replies for known incidents, with the incident's columns and ``patch_sql``.

    Duplicates are retained so callers can deduplicate once the SQL text is no longer needed.
    """
    joined = join_salted(extract_proposals(replies), incidents, ["incident_id"])
    return joined.withColumn(
        "patch_sql", default_if_empty(F.col("fenced_sql"), F.col("current_sql"))
    )


def classify_patch(patch: Column, old_name: Column, new_name: Column) -> Column:
    """Return the rule-based finding for a patch.

    The finding is "stale_reference" if the patch is a partial fix that still uses the old name,
    "dead_code" if it wraps the new name in ``coalesce``, and "none" otherwise.
    """
    without_spaces = F.replace(patch, F.lit(" "), F.lit(""))
    return (
        F.when(has_stale_reference(patch, old_name), "stale_reference")
        .when(
            contains_text(without_spaces, F.concat(F.lit("coalesce("), new_name)),
            "dead_code",
        )
        .otherwise("none")
    )


def review_by_rule(patches: DataFrame) -> DataFrame:
    """Return ``decision``, ``finding`` and ``confidence`` per patch from :func:`get_proposed_patches`."""
    finding = classify_patch(
        F.col("patch_sql"), F.col("renamed_from"), F.col("renamed_to")
    )
    confidence_map = F.map_from_arrays(
        F.lit(list(CONFIDENCE_BY_FINDING)), F.lit(list(CONFIDENCE_BY_FINDING.values()))
    )
    findings = patches.select(*REPLY_KEYS, finding.alias("finding")).distinct()
    return findings.select(
        *REPLY_KEYS,
        to_decision_column(F.col("finding") == "none"),
        "finding",
        confidence_map[F.col("finding")].alias("confidence"),
    )


def count_changed_lines(patches: DataFrame) -> DataFrame:
    """Count the lines each patch adds and removes, ignoring order, and flag minimal patches."""
    lines_added = F.size("new_lines") - F.col("kept")
    lines_removed = F.size("old_lines") - F.col("kept")
    return (
        patches.withColumn("new_lines", code_lines(F.col("patch_sql")))
        .withColumn("old_lines", code_lines(F.col("current_sql")))
        .withColumn(
            "kept", count_common(F.col("old_lines"), F.col("new_lines")).cast("bigint")
        )
        .select(
            *REPLY_KEYS,
            lines_added.alias("lines_added"),
            lines_removed.alias("lines_removed"),
            F.greatest(lines_added, lines_removed)
            .between(1, MAX_MINIMAL_LINES)
            .alias("minimal"),
        )
        .distinct()
    )


def passes_gates(is_approved: Column, score: Column) -> Column:
    """Return whether an attempt passes its incident's review and quality gates.

    The quality gate never blocks a correct fix outright: a score below ``quality_min`` triggers a
    retry only while attempts remain, and a patch with a null score passes it.
    """
    should_retry = (score < F.col("quality_min")) & (
        F.col("attempt_n") < F.col("max_attempts")
    )
    return is_true(is_approved) & ~is_true(should_retry)


def replay_outcomes(incidents: DataFrame, replies: DataFrame) -> DataFrame:
    """Reconstruct each incident's outcome from the latest review and assessment of each attempt.

    ``outcome`` is "deployed" at the first attempt that passes both gates, "needs_human" once the
    last allowed attempt has been reviewed, and "open" otherwise. Replies are first aggregated to one
    row per attempt, so each incident's window partition has at most ``max_attempts`` rows.
    """
    attempt = F.col("attempt_n")
    is_approved = F.col("approved")
    score = F.col("score")
    first_passing_attempt = F.min(F.when(passes_gates(is_approved, score), attempt))
    run_stats = (
        _get_attempt_evaluations(replies)
        .join(
            incidents.select("incident_id", "max_attempts", "quality_min"),
            "incident_id",
        )
        .filter(attempt.between(1, F.col("max_attempts")))
        .withColumn(
            "shipped_at", first_passing_attempt.over(Window.partitionBy("incident_id"))
        )
        .filter(~is_true(attempt > F.col("shipped_at")))
        .groupBy("incident_id", "shipped_at")
        .agg(
            F.max(attempt).alias("attempts"),
            F.count_if(~is_approved).cast("int").alias("rejections"),
            F.max(F.when(attempt == F.col("shipped_at"), score)).alias("quality"),
        )
    )
    outcome = (
        F.when(F.isnotnull("shipped_at"), "deployed")
        .when(F.col("attempts") >= F.col("max_attempts"), "needs_human")
        .otherwise("open")
    )
    return (
        incidents.join(run_stats, "incident_id", "left")
        .fillna(0, ["attempts", "rejections"])
        .select(
            "incident_id", outcome.alias("outcome"), "attempts", "rejections", "quality"
        )
    )


def get_approved_patches(incidents: DataFrame, replies: DataFrame) -> DataFrame:
    """Return incidents that passed both gates, with the passing ``attempt_n`` and its ``patch_sql``.

    The patch comes from that attempt's latest fixer reply, and is null if the log has none.
    """
    passing_attempts = (
        replay_outcomes(incidents, replies)
        .filter(F.col("outcome") == "deployed")
        .select("incident_id", F.col("attempts").alias("attempt_n"))
    )
    latest_sql = F.max_by(
        extract_code_block(F.col("reply_text"), "sql"),
        F.struct("replied_at", "reply_id"),
    )
    fixes = (
        replies.filter(F.col("agent") == FIXER)
        .groupBy("incident_id", "attempt_n")
        .agg(latest_sql.alias("patch_sql"))
    )
    patch = F.when(
        F.isnotnull("patch_sql"),
        default_if_empty(F.col("patch_sql"), F.col("current_sql")),
    )
    return (
        passing_attempts.join(fixes, ["incident_id", "attempt_n"], "left")
        .join(incidents, "incident_id")
        .withColumn("patch_sql", patch)
    )


def is_rename_only() -> Column:
    """Return the default verification predicate: ``patch_sql`` applies only the incident's rename."""
    rename_pair = F.col("renamed_from"), F.col("renamed_to")
    return is_rename_of(F.col("patch_sql"), F.col("current_sql"), *rename_pair)


def verify_deployments(incidents: DataFrame, replies: DataFrame) -> DataFrame:
    """Check the patch of every deployed incident to detect incorrect approvals.

    If the log has no fix, the unchanged SQL is checked. Returns the rule-based ``finding`` and a
    ``healed`` flag, which is true if the patch uses the new name and not the old one.
    """
    patch = F.coalesce("patch_sql", "current_sql")
    rename_pair = F.col("renamed_from"), F.col("renamed_to")
    return get_approved_patches(incidents, replies).select(
        "incident_id",
        "asset_name",
        "attempt_n",
        classify_patch(patch, *rename_pair).alias("finding"),
        is_fixed(patch, *rename_pair).alias("healed"),
    )


def _get_attempt_evaluations(replies: DataFrame) -> DataFrame:
    def get_latest_value(agent: str, column: str) -> Column:
        sort_key = F.when(F.col("agent") == agent, F.struct("replied_at", "reply_id"))
        return F.max_by(column, sort_key).alias(column)

    agent, text = F.col("agent"), F.col("reply_text")
    return (
        replies.filter(agent.isin(REVIEWER, ASSESSOR))
        .withColumn("approved", F.when(agent == REVIEWER, is_approval(text)))
        .withColumn("score", F.when(agent == ASSESSOR, parse_overall_score(text)))
        .groupBy("incident_id", "attempt_n")
        .agg(
            get_latest_value(REVIEWER, "approved"), get_latest_value(ASSESSOR, "score")
        )
        .filter(F.isnotnull("approved"))
    )
