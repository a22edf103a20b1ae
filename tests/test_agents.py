"""Tests for the agent loop and the chat client. All replies, URLs and API keys are fake."""

import io
import json
import urllib.error
import uuid

import pytest
from pyspark.sql import functions as F

from driftmend.repair import chat as chat_client
from driftmend.repair.agents import repair_from_replies, repair_with_agents
from driftmend.repair.deployment import ASSETS_TABLE, DEPLOYMENT_LOG
from driftmend.repair.patches import replay_outcomes
from driftmend.sinks.table import Table
from tests.samples import table, values

INCIDENT_SCHEMA = (
    "incident_id bigint, asset_name string, max_attempts int, quality_min int, error_text string, "
    "renamed_from string, renamed_to string, current_sql string"
)


def make_incidents(spark, *specs):
    """Build one incident per (scenario, max attempts, min quality); error_text is the scenario."""
    rows = [
        (
            n,
            scenario,
            max_attempts,
            min_quality,
            scenario,
            "old",
            "new",
            "select old from t join k on old = id",
        )
        for n, (scenario, max_attempts, min_quality) in enumerate(specs)
    ]
    return table(spark, INCIDENT_SCHEMA, *rows).selectExpr(
        "*", "TIMESTAMP_NTZ '2022-02-01' AS opened_at"
    )


def scripted_chat(call_log_dir):
    def chat(agent, _instructions, request):
        (call_log_dir / uuid.uuid4().hex).touch()
        if agent == "diagnoser":
            return f"ROOT_CAUSE: {request.splitlines()[1]}"
        if agent == "fixer":
            applies_feedback = "learns" in request and "finish the join" in request
            join_key = "new" if applies_feedback or "careful" in request else "old"
            return f"```sql\nselect new from t join k on {join_key} = id\n```"
        if agent == "reviewer":
            if (
                "on old" in request.partition("## Proposed query")[2]
                and "lenient" not in request
            ):
                return "DECISION: reject\nRATIONALE: finish the join"
            return "DECISION: Approved."
        return "OVERALL: 8/10"

    return chat


def test_recorded_replies_determine_incident_outcomes(spark):
    # These replies are synthetic.
    patch = "select new from t join k on new = id"
    reply_rows = [
        *[(n, 1, "fixer", f"```sql\n{patch}\n```") for n in range(3)],
        *[(n, 1, "reviewer", "DECISION: approve") for n in range(4)],
        (0, 1, "assessor", "OVERALL: 9"),
        (2, 1, "reviewer", "DECISION: reject"),
    ]
    schema = "reply_id bigint, incident_id bigint, attempt_n int, agent string, reply_text string"
    log_df = table(
        spark, schema, *[(n, *reply) for n, reply in enumerate(reply_rows)] * 2
    )
    replies_df = log_df.withColumn("replied_at", F.timestamp_seconds("reply_id"))
    run = repair_from_replies(make_incidents(spark, *[("any", 3, 8)] * 5), replies_df)
    assert values(run.outcomes.drop("asset_name", "root_cause")) == [
        (0, "healed", 1, 9, patch),
        (1, "healed", 1, None, patch),
        (2, "needs_human", 1, None, None),
        (3, "needs_human", 1, None, None),
        (4, "needs_human", 0, None, None),
    ]


def test_agent_loop_respects_stop_conditions_without_duplicate_calls(spark, tmp_path):
    incidents_df = make_incidents(
        spark,
        ("careful", 3, 0),
        ("learns", 3, 8),
        ("stubborn", 2, 0),
        ("careful", 3, 9),
        ("lenient", 3, 0),
        ("careful", 0, 0),
    )
    run = repair_with_agents(incidents_df, scripted_chat(tmp_path))
    patch = "select new from t join k on new = id"
    assert values(run.outcomes.drop("asset_name", "root_cause")) == [
        (0, "healed", 1, 8, patch),
        (1, "healed", 2, 8, patch),
        (2, "needs_human", 2, None, None),
        (3, "healed", 3, 8, patch),
        (4, "needs_human", 1, 8, None),
        (5, "needs_human", 0, None, None),
    ]
    columns = ("incident_id", "attempts", "quality")
    replayed_df = replay_outcomes(incidents_df, run.replies)
    assert values(replayed_df, *columns) == values(run.outcomes, *columns)
    assert run.replies.count() == len(list(tmp_path.iterdir())) == 30


def test_deploy_applies_only_pure_renames_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    patches = {
        "careful": "SELECT new\n  from t join k on NEW = id",
        "destructive": "DROP TABLE t -- new",
        "joinless": "select new from t",
        "refused": "select new from t join k on new = id",
    }

    def chat(agent, _instructions, request):
        scenario = request.splitlines()[1]
        is_approved = (
            scenario != "refused" and "## Original query\nselect old" in request
        )
        decision = "approve" if is_approved else "reject"
        return f"ROOT_CAUSE: {scenario}\nDECISION: {decision}\n```sql\n{patches[scenario]}\n```"

    run = repair_with_agents(
        make_incidents(spark, *[(scenario, 1, 0) for scenario in patches]), chat
    )
    assert values(run.outcomes.filter("final_status = 'healed'"), "asset_name") == [
        "careful"
    ]

    assets = warehouse.table(ASSETS_TABLE)
    rows = [("view", name, "before") for name in patches]
    assets.replace(
        table(spark, "strategy string, asset_name string, sql_text string", *rows)
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Table, "rewrite", lambda *_: 1 / 0)
        run.deploy(warehouse)
    run.deploy(warehouse)
    assert values(assets.read()) == [("view", "careful", patches["careful"]), *rows[1:]]
    assert values(warehouse.log(DEPLOYMENT_LOG).read(), "asset_name", "decision") == [
        ("careful", "APPROVE"),
        ("destructive", "NEEDS_HUMAN"),
        ("joinless", "NEEDS_HUMAN"),
    ]


def test_accepts_custom_patch_validation(spark, tmp_path):
    incidents_df = make_incidents(spark, ("careful", 1, 0), ("lenient", 1, 0))
    is_valid = F.col("patch_sql").contains("on old")
    outcomes_df = repair_with_agents(
        incidents_df, scripted_chat(tmp_path), sound=is_valid
    ).outcomes
    assert values(outcomes_df.filter("final_status = 'healed'"), "asset_name") == [
        "lenient"
    ]


@pytest.fixture
def respond_with(monkeypatch):
    """Mock ``urlopen`` to respond with the given HTTP statuses and record the requests."""

    def install_mock(*statuses):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise urllib.error.HTTPError(request.full_url, status, "", {}, None)
            return io.BytesIO(
                b'{"choices": [{"message": {"content": "DECISION: approve"}}]}'
            )

        monkeypatch.setattr(chat_client.urllib.request, "urlopen", fake_urlopen)
        monkeypatch.setattr(chat_client.time, "sleep", lambda _seconds: None)
        return requests

    return install_mock


def test_client_retries_transient_errors_and_uses_per_agent_model(respond_with):
    requests = respond_with(429, 503, 200)
    chat = chat_client.create_http_chat(
        "https://model.invalid", {"fixer": "small"}, {"Token": "made-up"}
    )
    assert chat("fixer", "instructions", "request") == "DECISION: approve"
    assert len(requests) == 3 and requests[-1].get_header("Token") == "made-up"
    payload = json.loads(requests[-1].data)
    assert payload["model"] == "small"
    assert [message["content"] for message in payload["messages"]] == [
        "instructions",
        "request",
    ]


@pytest.mark.parametrize("statuses", [(401,), (503, 503)])
def test_client_raises_on_non_retryable_error_or_exhausted_retries(
    respond_with, statuses
):
    requests = respond_with(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        chat_client.create_http_chat("https://model.invalid", "any", retries=1)(
            "fixer", "", ""
        )
    assert len(requests) == len(statuses)
