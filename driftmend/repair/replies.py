"""Parse the free-text replies of the four repair agents into typed records.

A reply log has ``reply_id``, ``incident_id``, ``attempt_n``, ``agent``, ``replied_at`` and
``reply_text``, and may contain duplicates. Replies are parsed before deduplication, so only the
smaller parsed results are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.numbers import DECIMAL_NUMBER_PATTERN, parse_number
from driftmend.functions.text import (
    extract_bullets,
    extract_code_block,
    field,
    extract_first_integer,
    default_if_empty,
    null_to_empty,
    scored_note,
    trim_whitespace,
)
from driftmend.operators.joins import join_salted

DIAGNOSER = "diagnoser"
FIXER = "fixer"
REVIEWER = "reviewer"
ASSESSOR = "assessor"
REPLY_KEYS = ("reply_id", "incident_id", "attempt_n")
EXCERPT_LENGTH = 200
# Fields that may contain a list, by agent.
LIST_FIELDS = {
    DIAGNOSER: ("ACCEPTANCE_CRITERIA",),
    REVIEWER: ("CORRECTNESS", "QUALITY"),
}
# Criteria scored by the assessor.
SCORECARD_CRITERIA = (
    "correctness_contract",
    "minimality",
    "readability",
    "no_dead_code",
    "robustness",
)
# Default values for fields missing from a reply.
DEFAULT_ROOT_CAUSE = "upstream schema drift"
DEFAULT_ACCEPTANCE_CRITERIA = (
    "remove all references to the old column",
    "preserve payment_type_name",
    "preserve all not_null checks",
    "highest-grossing-day oracle returns a valid row",
)
DEFAULT_SUMMARY = "patched staging SQL"
DEFAULT_BLAST_RADIUS = "low"


def root_cause(reply: Column) -> Column:
    """Parse the root cause from a diagnosis, falling back to the default."""
    return default_if_empty(field(reply, "ROOT_CAUSE"), F.lit(DEFAULT_ROOT_CAUSE))


def parse_acceptance_criteria(reply: Column) -> Column:
    """Parse a diagnosis's acceptance criteria, one per line, falling back to the defaults."""
    criteria = F.array_join(extract_bullets(reply, "ACCEPTANCE_CRITERIA"), "\n")
    return default_if_empty(criteria, F.lit("\n".join(DEFAULT_ACCEPTANCE_CRITERIA)))


def is_approval(reply: Column) -> Column:
    """Return whether a review is an approval. Unrecognized decisions count as rejections."""
    return field(reply, "DECISION").rlike(r"(?i)\Aapprove")


def to_decision_column(is_approved: Column) -> Column:
    """Convert a boolean condition to a ``decision`` column of "approve" or "reject"."""
    return F.when(is_approved, "approve").otherwise("reject").alias("decision")


def parse_overall_score(reply: Column) -> Column:
    """Parse the overall score from a scorecard, defaulting to 0."""
    return extract_first_integer(field(reply, "OVERALL"))


def parse_explanation(reply: Column, field_name: str) -> Column:
    """Parse ``field_name``, falling back to the start of the reply if the field is empty."""
    return default_if_empty(field(reply, field_name), _excerpt(reply))


def extract_diagnoses(replies: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one incident report per diagnosis, with the truncated error text as evidence."""
    text = F.col("reply_text")
    parsed = _select_reply_fields(
        replies,
        DIAGNOSER,
        root_cause(text).alias("root_cause"),
        field(text, "WHY").alias("explanation"),
        parse_acceptance_criteria(text).alias("acceptance_criteria"),
    )
    errors = incidents.select(
        "incident_id", _excerpt(trim_whitespace(F.col("error_text"))).alias("error")
    )
    report_columns = ["root_cause", "explanation", "evidence", "acceptance_criteria"]
    return (
        join_salted(parsed, errors, ["incident_id"], "left")
        .withColumn("evidence", null_to_empty(F.col("error")))
        .select("reply_id", "incident_id", *report_columns)
        .distinct()
    )


def extract_proposals(replies: DataFrame) -> DataFrame:
    """Parse each fixer reply's ``fenced_sql``, if any, and description, without deduplicating."""
    text = F.col("reply_text")
    return _select_reply_fields(
        replies,
        FIXER,
        extract_code_block(text, "sql").alias("fenced_sql"),
        default_if_empty(field(text, "SUMMARY"), F.lit(DEFAULT_SUMMARY)).alias(
            "summary"
        ),
        default_if_empty(
            field(text, "BLAST_RADIUS"), F.lit(DEFAULT_BLAST_RADIUS)
        ).alias("blast_radius"),
    )


def extract_fixes(replies: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each fix with its ``patch_sql``, defaulting to the current SQL if the reply has none."""
    fenced_sql = F.col("fenced_sql")
    return (
        join_salted(extract_proposals(replies), incidents, ["incident_id"], "left")
        .select(
            *REPLY_KEYS,
            default_if_empty(fenced_sql, F.col("current_sql")).alias("patch_sql"),
            (fenced_sql != "").alias("from_fence"),
            "summary",
            "blast_radius",
        )
        .distinct()
    )


def extract_verdicts(replies: DataFrame) -> DataFrame:
    """Parse each review's ``decision``, ``confidence`` (0 if not numeric) and ``rationale``."""
    text = F.col("reply_text")
    parsed = _select_reply_fields(
        replies,
        REVIEWER,
        to_decision_column(is_approval(text)),
        field(text, "CONFIDENCE").alias("confidence"),
        parse_explanation(text, "RATIONALE").alias("rationale"),
    )
    confidence = parse_number(F.col("confidence"), DECIMAL_NUMBER_PATTERN)
    return parsed.withColumn(
        "confidence", F.coalesce(confidence, F.lit(0.0))
    ).distinct()


def extract_scorecards(replies: DataFrame) -> DataFrame:
    """Return a ``score`` and ``note`` per assessment and ``criterion``, including "overall"."""
    text = F.col("reply_text")
    parsed = _select_reply_fields(
        replies,
        ASSESSOR,
        *[field(text, criterion).alias(criterion) for criterion in SCORECARD_CRITERIA],
        parse_overall_score(text).alias("score"),
        parse_explanation(text, "REASON").alias("note"),
    )
    scorecards = parsed.distinct().select(
        "reply_id",
        *[
            scored_note(F.col(criterion)).alias(criterion)
            for criterion in SCORECARD_CRITERIA
        ],
        F.struct("score", "note").alias("overall"),
    )
    return scorecards.unpivot("reply_id", None, "criterion", "entry").select(
        "reply_id", "criterion", "entry.score", "entry.note"
    )


def extract_list_items(replies: DataFrame) -> DataFrame:
    """Explode acceptance criteria and review findings into rows, numbered by ``item_n`` per field."""
    list_structs = [
        F.struct(
            F.lit(field_name).alias("field_name"),
            F.when(
                F.col("agent") == agent,
                extract_bullets(F.col("reply_text"), field_name),
            ).alias("items"),
        )
        for agent, field_names in LIST_FIELDS.items()
        for field_name in field_names
    ]
    return (
        replies.filter(F.col("agent").isin(*LIST_FIELDS))
        .select("reply_id", F.inline(F.array(*list_structs)))
        .select("reply_id", "field_name", F.posexplode("items").alias("index", "item"))
        .select("reply_id", "field_name", (F.col("index") + 1).alias("item_n"), "item")
        .distinct()
    )


def _excerpt(text: Column) -> Column:
    return F.substring(null_to_empty(text), 1, EXCERPT_LENGTH)


def _select_reply_fields(replies: DataFrame, agent: str, *fields: Column) -> DataFrame:
    return replies.filter(F.col("agent") == agent).select(*REPLY_KEYS, *fields)
