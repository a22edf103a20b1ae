"""Tests for benchmark decontamination, using synthetic questions."""

import re

from driftmend.llm import queries
from driftmend.llm.decontamination import (
    SEGMENT_TOKENS,
    build_contamination_report,
    find_leaked_passages,
)
from tests.comparing import get_data_dir, executed_plans
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows, random_text
from tests.samples import table, values

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walked {} {} to the old mill and then {} walked {} {} back up the river to meet {}."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", 12, "km", "Maria", 7, "km", "Tom")
SHORT_QUESTION = "Name the driest desert on earth."


def collect_leaks(spark, texts: list[str], items: list[str | None]) -> list[tuple]:
    leaks_df = find_leaked_passages(
        make_corpus(spark, enumerate(texts)),
        table(spark, ITEM_SCHEMA, *enumerate(items)),
    )
    return values(leaks_df, "doc_id", "item_id", "first_token", "n_tokens", "verbatim")


def test_detects_copies_with_different_values_case_and_punctuation(spark):
    texts = [
        f"{random_text(0, 5)} {ORIGINAL_QUESTION} {random_text(1)}",
        QUESTION_TEMPLATE.format("Zoë", "3.5", "miles", "Zoë", "forty", "miles", "Ben"),
        ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        ORIGINAL_QUESTION.title(),
        ORIGINAL_QUESTION.lower().replace("12", "13").replace("7", "8"),
        f"{random_text(2, SEGMENT_TOKENS - 3)} {ORIGINAL_QUESTION}",
        f"{random_text(3, 9)} {SHORT_QUESTION}",
        "to the old mill and then Maria walked 7 km",
        random_text(4),
    ]
    assert collect_leaks(
        spark, texts, [ORIGINAL_QUESTION, SHORT_QUESTION, ORIGINAL_QUESTION]
    ) == [
        (0, 0, 5, 21, True),
        (1, 0, 0, 21, False),
        (2, 0, 0, 21, True),
        (3, 0, 0, 21, True),
        (4, 0, 0, 21, False),
        (5, 0, SEGMENT_TOKENS - 3, 21, True),
        (6, 1, 9, 6, True),
    ]


def test_number_slots_match_unicode_digits(spark):
    numbers = [("١٢", "٧"), ("१५", "९"), ("３０", "８")]
    texts = [
        QUESTION_TEMPLATE.format("Bo", outbound_km, "km", "Bo", return_km, "km", "Cy")
        for outbound_km, return_km in numbers
    ]
    assert collect_leaks(spark, texts, [ORIGINAL_QUESTION]) == [
        (n, 0, 0, 21, False) for n in range(3)
    ]


def test_slots_require_consistent_values_and_matching_types(spark):
    template = "If {} has {} pens and {} buys {} more then how many does {} own"
    texts = [
        template.format("Bo", 6, "Bo", 6, "Bo"),
        template.format("Bo", 6, "Cy", 2, "Di"),
        template.format(4, "Bo", 4, "Cy", 4),
    ]
    items = [
        template.format("Al", 3, "Al", 5, "Al"),
        template.format("Al", 3, "Ed", 5, "Jo"),
    ]
    assert collect_leaks(spark, [*texts, items[1]], items) == [
        (0, 0, 0, 16, False),
        (1, 1, 0, 16, False),
        (3, 1, 0, 16, True),
    ]


def test_distinguishes_same_template_items_by_values_repeated_across_windows(spark):
    template = f"{{0}} {random_text(1, 8)} {{1}} {random_text(2, 4)} {{1}} {random_text(3, 8)} {{2}}"
    items = [template.format(1, 1, 2), template.format(1, 2, 2)]
    texts = [
        template.format(7, 7, 8),
        template.format(7, 8, 8),
        template.format(7, 8, 9),
    ]
    assert collect_leaks(spark, texts, items) == [
        (0, 0, 0, 24, False),
        (1, 1, 0, 24, False),
    ]


def test_detects_question_of_mostly_numbers_names_and_units(spark):
    template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    item = template.format("Tom", 5, 20, "Ana", 3, 15)
    variant = template.format("Bo", 8, 41, "Cy", 6, 33)
    texts = [
        variant,
        item,
        f"{random_text(0, SEGMENT_TOKENS - 1)} {variant}",
        variant.replace("ran", "swam"),
    ]
    assert collect_leaks(spark, texts, [item]) == [
        (0, 0, 0, 18, False),
        (1, 0, 0, 18, True),
        (2, 0, SEGMENT_TOKENS - 1, 18, False),
    ]


def test_passage_includes_long_leading_and_trailing_slot_runs(spark):
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (10, 50)
    )
    items = [f"find the mean of {numbers}", f"{numbers} add up to what"]
    texts = [
        f"find the mean of {other_numbers}",
        f"{other_numbers} add up to what",
        items[0].replace("25", "99"),
        "find the mean of 1 2 3 4 5 6 7 8 9",
        other_numbers,
    ]
    assert collect_leaks(spark, texts, items) == [
        (0, 0, 0, 34, False),
        (1, 1, 0, 34, False),
        (2, 0, 0, 34, False),
        (3, 0, 0, 13, False),
    ]


def test_slot_only_template_requires_verbatim_match(spark):
    numbers = " ".join(map(str, range(20)))
    texts = [numbers, " ".join(map(str, range(50, 70))), "a b c"]
    assert collect_leaks(spark, texts, [numbers, None, "", "a b c"]) == [
        (0, 0, 0, 20, True)
    ]


def test_report_includes_all_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, random_text(1)),
    ]
    documents_df = make_corpus(spark, rows)
    leaks_df = find_leaked_passages(
        documents_df, table(spark, ITEM_SCHEMA, (None, ORIGINAL_QUESTION))
    )
    report = values(
        build_contamination_report(documents_df, leaks_df),
        "doc_id",
        "contaminated",
        "n_passages",
    )
    assert len(report) == len(rows)
    assert [row for row in report if row[1]] == [
        (1, True, 1),
        (1, True, 1),
        (None, True, 1),
    ]


def test_long_item_is_reported_as_single_passage(spark):
    item = " ".join(f"{random_text(n, 9)} {n}" for n in range(2000))
    assert collect_leaks(spark, [item], [item]) == [(0, 0, 0, 20_000, True)]


def test_empty_input_returns_no_leaks(spark):
    assert (
        collect_leaks(spark, [ORIGINAL_QUESTION], [])
        == collect_leaks(spark, [], [ORIGINAL_QUESTION])
        == []
    )


def test_query_flags_contaminated_documents_without_python_udfs(spark):
    def word_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(word_ngrams(text) for (text,) in load_sample_rows("benchmark", "text"))
    )
    input_rows = sorted(load_sample_rows("documents", "doc_id", "text"))
    with executed_plans(spark) as plans:
        report_df = queries.decontamination(spark, get_data_dir("sf0.01"))
        actual = values(report_df, "doc_id", "contaminated")
    assert actual == [
        (doc_id, not benchmark_ngrams.isdisjoint(word_ngrams(text)))
        for doc_id, text in input_rows
    ]
    assert any(contaminated for _, contaminated in actual)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
