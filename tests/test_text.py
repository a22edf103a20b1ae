"""Tests for parsing replies and SQL text. All inputs are synthetic."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from driftmend.functions import sql_text, text
from tests.odd_tables import generate_reply
from tests.samples import table, values


def assert_maps(spark, column_fn, cases):
    df = table(spark, "input string", *[(case,) for case in cases])
    assert dict(df.select("input", column_fn(F.col("input"))).collect()) == cases


def test_extracts_fields(spark):
    assert_maps(
        spark,
        lambda reply: text.field(reply, "WHY"),
        {
            "why: first \r\nWHY: second": "first",
            "WHY:\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}": "a",
            "WHY: a\N{LINE SEPARATOR}b": "a\N{LINE SEPARATOR}b",
            "WHY:\n\nNEXT: line": "NEXT: line",
            " WHY: indented\n**WHY:** bold\nx\rWHY: mid-line": "",
            "WHY:": "",
            None: "",
        },
    )


def test_extracts_bullets(spark):
    assert_maps(
        spark,
        lambda reply: text.extract_bullets(reply, "K"),
        {
            "k: \r\n- a\r\n\r\n\t* **a** -\nprose\n- later": ["a", "a"],
            "K: inline\nK:\n- listed": ["listed"],
            "K: - inline\n- not a list": ["- inline"],
            "K:\n--\n": [],
            "K: NONE ": [],
            "K:\nnext line": ["next line"],
            None: [],
        },
    )


def lines_from_key(reply, key):
    """For each line starting with the key, yield its text after the colon and all later lines."""
    lines = (reply or "").split("\n")
    for i, line in enumerate(lines):
        if line.upper().startswith(f"{key}:"):
            yield [line[len(key) + 1 :], *lines[i + 1 :]]


def reference_field(reply, key):
    lines = next(lines_from_key(reply, key), [])
    return next(filter(None, map(str.strip, lines)), "")


def reference_bullets(reply, key):
    def is_bullet(line):
        return line.lstrip()[0] in "-*" and len(line.lstrip()) > 1

    for remainder, *following_lines in lines_from_key(reply, key):
        bullet_lines = list(
            itertools.takewhile(is_bullet, filter(str.strip, following_lines))
        )
        if bullet_lines and not remainder.strip():
            return list(filter(None, (line.strip(" \t\r-*") for line in bullet_lines)))
    inline_value = reference_field(reply, key)
    return [] if inline_value.lower() in ("", "none") else [inline_value]


def test_regex_parsers_match_line_by_line_reference(spark):
    rng, body = random.Random(5), F.col("body")
    df = table(spark, "body string", *[(generate_reply(rng),) for _ in range(3000)])
    parsed_df = df.select(
        body, text.field(body, "DECISION"), text.extract_bullets(body, "DECISION")
    )
    for reply, field, bullets in parsed_df.collect():
        assert field == reference_field(reply, "DECISION")
        assert bullets == reference_bullets(reply, "DECISION")


def test_extracts_fenced_code_blocks(spark):
    assert_maps(
        spark,
        lambda reply: text.extract_code_block(reply, "sql"),
        {
            "```SQL\n a\n b \n```\n```sql\nc```": "a\n b",
            "```sql\n```\n```sql\nsecond```": "",
            "```sql\nunclosed": "",
            "```\nuntagged\n```": "",
        },
    )


def test_parses_scored_notes(spark):
    assert_maps(
        spark,
        text.scored_note,
        {
            "08 - a - b": (8, "a - b"),
            "12:": (12, ""),
            "8/10": (0, "8/10"),
            "9" * 20 + " - huge": (0, "huge"),
            "": (0, ""),
        },
    )


def test_parses_long_replies_without_truncation(spark):
    reply = (
        "K:"
        + "\n" * 50_000
        + "- item\n" * 50_000
        + " " * 50_000
        + "x\nWHY: at the very end"
    )
    body = F.col("body")
    parsed_df = table(spark, "body string", (reply,)).select(
        F.size(text.extract_bullets(body, "K")), text.field(body, "WHY")
    )
    assert values(parsed_df) == [(50_000, "at the very end")]


def test_counts_stale_references_and_finds_first_line(spark):
    old_name = F.lit("fee")
    assert_maps(
        spark,
        lambda sql: F.struct(
            sql_text.count_stale_references(sql, old_name),
            sql_text.first_stale_line(sql, old_name),
        ),
        {
            "FEE": (1, 1),
            "\N{TAXI}\N{TAXI}\N{TAXI}\N{TAXI}\rfee_id\n\nprior_fee\n\nfee2": (2, 3),
            "fees": (0, None),
            None: (0, None),
        },
    )


def test_replace_word_treats_regex_metacharacters_as_literals(spark):
    assert_maps(
        spark,
        lambda sql: sql_text.replace_word(sql, F.lit("a.b"), F.lit("$1\\")),
        {"A.B,a.b\r\n": "$1\\,$1\\\r\n", "axb a.b2 _a.b": "axb a.b2 _a.b"},
    )


def test_count_common_returns_multiset_intersection_size(spark):
    rng = random.Random(4)
    line_lists = [
        rng.choices(["", "a", "A", "b"], k=rng.randrange(9)) for _ in range(400)
    ]
    pairs = zip(line_lists[::2], line_lists[1::2])
    df = table(spark, "a array<string>, b array<string>", *pairs)
    for a, b, n_common in df.select(
        "*", sql_text.count_common(F.col("a"), F.col("b"))
    ).collect():
        assert n_common == (Counter(a) & Counter(b)).total()
