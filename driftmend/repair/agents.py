"""Batch repair of incidents with LLM agents.

All incidents are processed together, one Spark job per attempt, and the model is called from the
executors. Replies are checkpointed before they are acted on, so an executor failure can neither
rerun a completed attempt nor change its replies.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.sql_text import is_fixed
from driftmend.functions.text import extract_code_block, default_if_empty, null_to_empty
from driftmend.functions.times import timestamp_literal
from driftmend.operators.schema import union_all
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.deployment import deploy_patches
from driftmend.repair.patches import is_rename_only, passes_gates
from driftmend.repair.replies import (
    ASSESSOR,
    SCORECARD_CRITERIA,
    DIAGNOSER,
    FIXER,
    REVIEWER,
    parse_acceptance_criteria,
    is_approval,
    parse_explanation,
    parse_overall_score,
    root_cause,
)
from driftmend.run_window import utc_now
from driftmend.runtime import checkpoint

ChatFn = Callable[[str, str, str], str]
"""Given an agent's name, its system prompt and a request, return the model's reply."""

_ReplyFn = Callable[..., DataFrame]
"""Given a DataFrame, an agent's name and its prompt sections, add a column with its reply."""

SYSTEM_PROMPTS = {
    DIAGNOSER: (
        "A warehouse query has failed. Work out why, but leave the repair to others. Answer with a "
        "line 'ROOT_CAUSE: ...', a line 'WHY: ...' and a line 'ACCEPTANCE_CRITERIA:' followed by "
        "one '-' bullet for each condition that a repair must meet."
    ),
    FIXER: (
        "Repair the query so that it meets the criteria, taking any feedback into account. Touch "
        "no line that can stay. Answer with the complete query in a ```sql fence, then a line "
        "'SUMMARY: ...' and a line 'BLAST_RADIUS: ' with low, medium or high."
    ),
    REVIEWER: (
        "Decide whether the proposed query may go live. It may not if it misses a criterion, still "
        "uses the old column, or changes anything else in the original. Answer with the lines "
        "'DECISION: ' approve or reject, 'CONFIDENCE: ' from 0 to 1, 'CORRECTNESS: ' and "
        "'QUALITY: ' with findings or none, and 'RATIONALE: ...'."
    ),
    ASSESSOR: (
        "Grade how well the proposed query is written, from 1 to 10. Answer with a line "
        f"'NAME: grade - remark' for each of {', '.join(SCORECARD_CRITERIA).upper()}, then a line "
        "'OVERALL: grade' and a line 'REASON: ' with what most needs improving."
    ),
}


@dataclass(frozen=True)
class AgentRun:
    """Result of a repair run: one row per incident in ``outcomes``, plus the full reply log.

    ``shipped`` holds the patches that passed the review and quality gates, with a ``healed`` flag.
    """

    outcomes: DataFrame
    replies: DataFrame
    shipped: DataFrame

    def deploy(self, warehouse: Warehouse) -> None:
        """Apply the ``healed`` patches to the stored assets, and log every patch in ``shipped``."""
        deploy_patches(warehouse, self.shipped, F.col("healed"))


def repair_with_agents(
    incidents: DataFrame,
    chat: ChatFn,
    parallelism: int | None = None,
    sound: Column | None = None,
) -> AgentRun:
    """Diagnose each incident, then fix, review and assess until a patch passes or attempts run out.

    Each retry receives feedback from the previous attempt. A patch that passes the review and
    quality gates is marked "healed" only if it satisfies ``sound``, a validation predicate on
    ``patch_sql`` and the incident's columns. By default the patch must use the new column name
    instead of the old one and make no other change to the current query. All other incidents are
    marked "needs_human" and have a null ``patch_sql``. ``parallelism`` is the number of concurrent
    model calls.
    """
    n_partitions = parallelism or incidents.sparkSession.sparkContext.defaultParallelism
    repartitioned = incidents.repartition(n_partitions, "incident_id")
    with_attempt_limit = repartitioned.withColumn("last_attempt", F.col("max_attempts"))
    return _run_repair_loop(with_attempt_limit, partial(_call_agent, chat), sound)


def repair_from_replies(
    incidents: DataFrame, replies: DataFrame, sound: Column | None = None
) -> AgentRun:
    """Replay :func:`repair_with_agents` from a reply log, without calling a model.

    Replies are deduplicated to the latest per incident, attempt and agent. A missing fix leaves the
    query unchanged, a missing review counts as a rejection, and a missing assessment does not block
    the patch. An incident whose log ends before a patch passes is marked "needs_human".
    """
    latest_reply = F.max_by(
        null_to_empty(F.col("reply_text")), F.struct("replied_at", "reply_id")
    )
    grouped_replies = replies.groupBy("incident_id", "attempt_n", "agent")
    recorded = checkpoint(grouped_replies.agg(latest_reply.alias("reply_text")))
    last_logged_attempts = recorded.groupBy("incident_id").agg(
        F.max("attempt_n").alias("last_attempt")
    )
    last_attempt = F.least("max_attempts", F.coalesce("last_attempt", F.lit(0)))
    with_attempt_limit = incidents.join(
        last_logged_attempts, "incident_id", "left"
    ).withColumn("last_attempt", last_attempt)
    return _run_repair_loop(
        with_attempt_limit, partial(_lookup_recorded_reply, recorded), sound
    )


def _run_repair_loop(
    incidents: DataFrame, add_reply: _ReplyFn, sound: Column | None
) -> AgentRun:
    checkpoints = [checkpoint(_diagnose(incidents, add_reply))]
    while not (pending := checkpoints[-1].where(~_is_finished())).isEmpty():
        checkpoints.append(checkpoint(_run_attempt(pending, add_reply)))
    history = union_all(checkpoints)
    if sound is None:
        sound = is_rename_only() & is_fixed(
            *map(F.col, ["patch_sql", "renamed_from", "renamed_to"])
        )
    finished = history.where(_is_finished()).withColumn(
        "healed", F.col("shipped") & is_true(sound)
    )
    shipped = finished.where("shipped")
    patches = shipped.select(*incidents.columns, "attempt_n", "patch_sql", "healed")
    return AgentRun(
        _build_outcomes(finished),
        _build_reply_log(history),
        patches.drop("last_attempt"),
    )


def _call_agent(
    chat: ChatFn,
    rows: DataFrame,
    agent: str,
    sections: Mapping[str, str],
    only_if: Column | None = None,
) -> DataFrame:
    """Build a request with one titled section per column, and add the agent's reply as a column."""
    system_prompt = SYSTEM_PROMPTS[agent]

    @F.pandas_udf("string")
    def call_model(requests: pd.Series) -> pd.Series:
        return requests.map(
            lambda request: chat(agent, system_prompt, request), na_action="ignore"
        )

    section_exprs = [
        F.concat(F.lit(f"## {title}\n"), null_to_empty(F.col(column)))
        for title, column in sections.items()
    ]
    request = F.concat_ws("\n\n", *section_exprs)
    request = request if only_if is None else F.when(only_if, request)
    return rows.withColumn(agent, call_model.asNondeterministic()(request))


def _lookup_recorded_reply(
    recorded: DataFrame,
    rows: DataFrame,
    agent: str,
    _sections: Mapping[str, str],
    only_if: Column | None = None,
) -> DataFrame:
    """Add the agent's recorded reply for each row's attempt, or null if there is none."""
    join_keys = ["incident_id", "attempt_n"]
    agent_replies = recorded.where(F.col("agent") == agent).select(
        *join_keys, F.col("reply_text").alias(agent)
    )
    rows = rows.drop(agent).join(agent_replies, join_keys, "left")
    return (
        rows
        if only_if is None
        else rows.withColumn(agent, F.when(only_if, F.col(agent)))
    )


def _diagnose(incidents: DataFrame, add_reply: _ReplyFn) -> DataFrame:
    sections = {
        "Error": "error_text",
        "Column that is gone": "renamed_from",
        "Column that is new": "renamed_to",
        "Current query": "current_sql",
    }
    return add_reply(
        incidents.withColumn("attempt_n", F.lit(0)), DIAGNOSER, sections
    ).withColumns(
        {
            "root_cause": root_cause(F.col(DIAGNOSER)),
            "criteria": parse_acceptance_criteria(F.col(DIAGNOSER)),
            "shipped": F.lit(False),
            "quality": F.lit(None).cast("bigint"),
            "replied_at": timestamp_literal(utc_now()),
            **dict.fromkeys(
                [FIXER, REVIEWER, ASSESSOR, "patch_sql", "feedback"],
                F.lit(None).cast("string"),
            ),
        }
    )


def _run_attempt(pending: DataFrame, add_reply: _ReplyFn) -> DataFrame:
    common_sections = {"Diagnosis": "root_cause", "Criteria": "criteria"}
    fix_sections = {
        **common_sections,
        "Feedback": "feedback",
        "Current query": "current_sql",
    }
    review_sections = {
        **common_sections,
        "Original query": "current_sql",
        "Proposed query": "patch_sql",
    }
    review = F.col(REVIEWER)
    assessment = F.col(ASSESSOR)
    approved = is_approval(review)
    assessor_feedback = F.when(approved, parse_explanation(assessment, "REASON"))
    return (
        pending.drop(DIAGNOSER)
        .withColumn("attempt_n", F.col("attempt_n") + 1)
        .withColumn("replied_at", timestamp_literal(utc_now()))
        .transform(add_reply, FIXER, fix_sections)
        .withColumn(
            "patch_sql",
            default_if_empty(
                extract_code_block(F.col(FIXER), "sql"), F.col("current_sql")
            ),
        )
        .transform(add_reply, REVIEWER, review_sections)
        .transform(add_reply, ASSESSOR, review_sections, only_if=approved)
        .withColumn(
            "quality",
            F.when(approved & assessment.isNotNull(), parse_overall_score(assessment)),
        )
        .withColumn("shipped", passes_gates(approved, F.col("quality")))
        .withColumn(
            "feedback",
            F.concat_ws(
                "\n", parse_explanation(review, "RATIONALE"), assessor_feedback
            ),
        )
    )


def _is_finished() -> Column:
    return F.col("shipped") | (F.col("attempt_n") >= F.col("last_attempt"))


def _build_outcomes(finished: DataFrame) -> DataFrame:
    healed = F.col("healed")
    return finished.select(
        "incident_id",
        "asset_name",
        F.when(healed, "healed").otherwise("needs_human").alias("final_status"),
        F.col("attempt_n").alias("attempts"),
        "quality",
        "root_cause",
        F.when(healed, F.col("patch_sql")).alias("patch_sql"),
    )


def _build_reply_log(history: DataFrame) -> DataFrame:
    keys = ["incident_id", "attempt_n"]
    return (
        history.unpivot(
            [*keys, "replied_at"], list(SYSTEM_PROMPTS), "agent", "reply_text"
        )
        .where(F.isnotnull("reply_text"))
        .select(F.xxhash64(*keys, "agent").alias("reply_id"), "*")
    )
