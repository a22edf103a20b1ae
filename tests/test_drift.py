"""Tests for drift detection and correction on inputs with known drift."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from driftmend.drift.corrections import restore_clocks, restore_codes, restore_units
from driftmend.drift.schema import (
    audit_casts,
    propose_column_mapping,
    score_rename_candidates,
    schema_drift,
)
from driftmend.drift.values import (
    detect_clock_shifts,
    detect_code_remaps,
    compute_categorical_drift,
    compute_ks_distances,
    detect_label_shift,
    detect_null_and_scale_drift,
)
from driftmend.plans.model import TRIP_KEY
from driftmend.queries.dataset import read_table
from driftmend.queries.drift import clock_shift_repair, payment_code_repair
from tests.comparing import get_data_dir
from tests.samples import table, values


def test_identical_tables_have_no_drift(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_trips")
    args = (raw_df, raw_df, ["vendor_id"], ["fare_amount", "passenger_count"])
    assert set(values(schema_drift(raw_df, raw_df), "drift_kind")) == {"unchanged"}
    assert (
        score_rename_candidates(raw_df, raw_df).isEmpty()
        and audit_casts(raw_df, raw_df).isEmpty()
    )
    assert (
        detect_null_and_scale_drift(*args)
        .filter("nulls_drifted OR scale_drifted")
        .isEmpty()
    )
    assert set(values(compute_categorical_drift(*args), "share_distance")) == {0}
    assert set(values(compute_ks_distances(*args), "ks_distance")) == {0}
    assert set(
        values(detect_clock_shifts(*args[:3], "pickup_datetime"), "shift_hours")
    ) == {0}


def test_detects_each_kind_of_schema_drift(spark):
    baseline_df = table(
        spark, "Same int, gone int, typed int, filled int", (None, 1, 1, 1)
    )
    current_df = table(
        spark, "filled int, typed string, SAME int, `a.b` int", (None, None, None, 1)
    )
    assert dict(
        values(schema_drift(baseline_df, current_df), "column_name", "drift_kind")
    ) == {
        "same": "unchanged",
        "gone": "missing",
        "a.b": "added",
        "typed": "retyped",
        "filled": "newly_nullable",
    }


def test_ambiguous_rename_is_rejected(spark):
    one_col_df = table(spark, "a int", (1,), (None,))
    two_col_df = table(spark, "y int, x int", (1, 1), (None, None))
    assert values(score_rename_candidates(one_col_df, two_col_df)) == [
        ("a", "x", 1.0, 1, False),
        ("a", "y", 1.0, 2, False),
    ]
    assert values(score_rename_candidates(one_col_df, two_col_df.drop("y"))) == [
        ("a", "x", 1.0, 1, True)
    ]
    assert values(
        score_rename_candidates(one_col_df, two_col_df.drop("y").limit(0))
    ) == [("a", "x", 0.0, 1, False)]
    assert values(propose_column_mapping(two_col_df, one_col_df), "action") == [
        "absent",
        "absent",
    ]


def test_thresholds_are_robust_to_floating_point_error(spark, lookup):
    def with_nulls(n):
        return table(
            spark, "g int, x double", *[(None, None)] * n, *[(None, 1.0)] * (10 - n)
        )

    def with_card_payments(n):
        return table(spark, "code bigint", *[(1,)] * n, *[(2,)] * (1000 - n))

    for n_null, drifted in [(4, False), (5, True)]:
        result_df = detect_null_and_scale_drift(
            with_nulls(3), with_nulls(n_null), ["g"], ["x"]
        )
        assert values(result_df, "nulls_drifted") == [drifted]
    for n_cards, shifted in [(118, True), (117, False)]:
        result_df = detect_label_shift(
            with_card_payments(100),
            with_card_payments(n_cards),
            "code",
            lookup,
            "unknown",
        )
        assert (
            dict(values(result_df, "payment_type_name", "needs_human"))["card"]
            == shifted
        )


def test_units_are_restored_per_group(spark):
    schema = "g int, x double"
    baseline_df = table(spark, schema, (1, 10.0), (None, 10.0), (2, 10.0))
    current_df = table(
        spark, schema, (1, 1200.0), (1, -50.0), (None, 1.0), (2, 25.0), (3, None)
    )
    assert values(restore_units(baseline_df, current_df, ["g"], "x", ["x"])) == [
        (1, -0.5, 100.0),
        (1, 12.0, 100.0),
        (2, 25.0, 1.0),
        (3, None, 1.0),
        (None, 10.0, 0.1),
    ]


def make_hourly_df(spark, *hours):
    timestamps = [datetime(2022, 3, 13) + timedelta(hours=hour) for hour in hours]
    return table(spark, "g int, t timestamp_ntz", *[(None, ts) for ts in timestamps])


@pytest.mark.parametrize(
    ("new_hours", "shift"), [([2], 3), ([11], 12), ([12], -11), ([21, 1], 2)]
)
def test_clock_shifts_wrap_at_midnight_and_prefer_positive_offset_on_ties(
    spark, new_hours, shift
):
    shifts_df = detect_clock_shifts(
        make_hourly_df(spark, 23), make_hourly_df(spark, *new_hours), ["g"], "t"
    )
    assert values(shifts_df, "shift_hours") == [shift]


@pytest.mark.parametrize(
    ("new_hours", "copies", "clock"),
    [([6, 6, 7], 5, "restored"), ([6, 6, 7], 1, "undecided"), ([1, 1, 2], 5, "steady")],
)
def test_clock_correction_requires_sufficient_evidence(spark, new_hours, copies, clock):
    baseline_df = make_hourly_df(spark, *[1, 1, 2] * copies)
    current_df = make_hourly_df(spark, *new_hours * copies)
    restored_df = restore_clocks(baseline_df, current_df, ["g"], ["t"], ["t"])
    assert set(values(restored_df, "clock")) == {clock}
    assert values(restored_df, "t") == values(
        current_df if clock == "undecided" else baseline_df, "t"
    )


def test_resent_record_with_original_timestamp_is_not_shifted(spark):
    baseline_df = make_hourly_df(spark, *[1, 1, 2] * 9)
    current_df = make_hourly_df(spark, *[30, 30, 31] * 9, 2)
    restored_df = restore_clocks(baseline_df, current_df, ["g"], ["t"], ["t"])
    assert set(values(restored_df, "clock", "shift_hours")) == {
        ("restored", 5),
        ("known_record", 0),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_repairs_preserve_known_trips_and_keep_codes_distinct(spark, scale):
    input_dir = get_data_dir(scale)
    raw_df, incoming_df = (
        read_table(spark, input_dir, name) for name in ("raw_trips", "incoming_trips")
    )
    known_keys = set(values(raw_df, *TRIP_KEY))
    resent_counts = Counter(
        key for key in values(incoming_df, *TRIP_KEY) if key in known_keys
    )
    restored_counts = Counter(values(clock_shift_repair(spark, input_dir), *TRIP_KEY))
    assert resent_counts and resent_counts <= restored_counts

    repaired_df = payment_code_repair(spark, input_dir)
    code_mappings = set(values(repaired_df, "vendor_id", "payment_type", "sent_code"))
    assert len({(vendor, code) for vendor, code, _ in code_mappings}) == len(
        code_mappings
    )


@pytest.mark.parametrize(
    ("seen", "only_new", "mapping", "undecided"),
    [
        ({(1, 2): 10, (2, 1): 4}, [], {1: 2, 2: 1}, set()),
        ({(1, 2): 10, (2, 1): 4, (1, 3): 1}, [], {1: 2, 2: 1, 3: 3}, {3}),
        ({(1, 7): 10}, [], {7: 1}, set()),
        ({(1, 2): 10}, [1], {1: 1, 2: 2}, {2}),
        ({(1, 2): 10, (1, 1): 3}, [], {1: 1, 2: 2}, {2}),
        ({(1, 2): 1, (2, 1): 1}, [], {1: 1, 2: 2}, {1, 2}),
    ],
    ids=[
        "uneven swap",
        "stray correction",
        "renumbered",
        "half seen",
        "merged",
        "too few",
    ],
)
def test_code_mapping_is_never_partially_applied(
    spark, seen, only_new, mapping, undecided
):
    pairs = enumerate([*Counter(seen).elements(), *[(None, code) for code in only_new]])
    records_df = table(
        spark, "id int, g int, old int, new int", *[(n, 1, *pair) for n, pair in pairs]
    )
    baseline_df, current_df = (
        records_df.selectExpr("id", "g", f"{column} AS code")
        for column in ("old", "new")
    )
    restored_df = restore_codes(
        current_df,
        detect_code_remaps(baseline_df, current_df, ["g"], ["id"], [], "code"),
        ["g"],
        "code",
    )
    rows = values(restored_df, "sent_code", "code", "undecided")
    assert set(rows) == {
        (sent_code, code, sent_code in undecided) for sent_code, code in mapping.items()
    }


def test_swap_of_equally_frequent_codes_is_detected_only_from_matched_records(spark):
    baseline_df = spark.range(30).selectExpr(
        "id", "1 AS g", "1 AS load", "id % 3 AS code"
    )
    current_df = baseline_df.withColumn("code", F.expr("if(code = 0, 0, 3 - code)"))
    assert values(
        compute_categorical_drift(baseline_df, current_df, ["g"], ["code"]),
        "share_distance",
    ) == [0]
    remaps_df = detect_code_remaps(
        baseline_df, current_df, ["g"], ["id"], ["load"], "code"
    )
    assert values(remaps_df, "new_code", "old_code", "remapped") == [
        (0, 0, False),
        (1, 2, True),
        (2, 1, True),
    ]
    assert values(
        restore_codes(current_df, remaps_df, ["g"], "code"), *baseline_df.columns
    ) == values(baseline_df)
