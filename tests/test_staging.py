"""Tests for the transformations from raw rows to staged trips and the report."""

import hashlib
from datetime import date

import pytest

from driftmend import RunWindow
from driftmend.operators.schema import MissingColumnsError
from driftmend.plans.audits import find_dropped_rows
from driftmend.plans.model import REPORT, STAGING
from driftmend.plans.reporting import (
    get_top_payment_types,
    check_monthly_revenue,
    build_report_from_raw,
    get_top_revenue_day,
)
from driftmend.plans.staging import build_staging
from tests.samples import YEAR, make_raw_df, trip, values


@pytest.mark.parametrize(
    ("versions", "totals"),
    [
        pytest.param(
            [trip(), trip(load=2, total_amount=5.0)], [5.0], id="later load wins"
        ),
        pytest.param(
            [trip(), trip(load=2, vendor_id=None, total_amount=5.0)],
            [10.0],
            id="vendor",
        ),
        pytest.param(
            [trip(), trip(load=2, fare_amount=-8.0)], [], id="refund voids the trip"
        ),
        pytest.param(
            [trip(), trip(load=2, trip_distance=None)], [], id="null voids the trip"
        ),
        pytest.param(
            [trip(fare_amount=0.0, total_amount=0.0)], [0.0], id="zero is valid"
        ),
        pytest.param(
            [trip(total_amount=-10.0), trip()], [10.0], id="greater total wins a tie"
        ),
        pytest.param([trip(total_amount=None), trip()], [10.0], id="null loses a tie"),
        pytest.param(
            [trip(passenger_count=None)] * 2, [10.0], id="null keys are equal"
        ),
        pytest.param(
            [trip(), trip(taxi_type="Yellow")], [10.0] * 2, id="text is exact"
        ),
        pytest.param(
            [trip("2022-01-01"), trip("2023-01-01"), trip(None)], [10.0], id="bounds"
        ),
    ],
)
def test_staging_deduplicates_and_filters_trips(spark, lookup, versions, totals):
    for trips in (versions, versions[::-1]):
        assert (
            values(
                build_staging(make_raw_df(spark, *trips), lookup, YEAR), "total_amount"
            )
            == totals
        )


def test_trip_id_is_double_hex_encoded_md5_of_five_fields(spark, lookup):
    raw_df = make_raw_df(spark, trip("2022-03-13 02:30:00.250", dropoff_datetime=None))
    digest = hashlib.md5(b"yellow2022-03-13 02:30:00.2579").hexdigest()
    assert values(build_staging(raw_df, lookup, YEAR), "trip_id") == [
        digest.encode().hex()
    ]


def test_trip_ids_can_collide_for_distinct_trips(spark, lookup):
    raw_df = make_raw_df(
        spark,
        trip(pu_location_id=1, do_location_id=23),
        trip(pu_location_id=12, do_location_id=3),
        trip(pu_location_id=12, do_location_id=3, passenger_count=2.0),
    )
    trip_ids = values(build_staging(raw_df, lookup, YEAR), "trip_id")
    assert len(trip_ids) == 3 and len(set(trip_ids)) == 1


def test_missing_column_error_includes_column_name(spark, lookup):
    raw_df = make_raw_df(spark, trip()).withColumnRenamed(
        "payment_type", "payment_method"
    )
    with pytest.raises(MissingColumnsError, match="Missing column payment_type;"):
        build_staging(raw_df, lookup, YEAR)


def test_outputs_match_declared_schemas_regardless_of_input_column_case(spark, lookup):
    raw_df = make_raw_df(spark, trip())
    raw_df = raw_df.toDF(*map(str.upper, raw_df.columns))
    assert build_staging(raw_df, lookup, YEAR).dtypes == list(STAGING.schema.items())
    assert build_report_from_raw(raw_df, lookup, YEAR).dtypes == list(
        REPORT.schema.items()
    )


def test_unknown_unmatched_and_null_payment_codes_are_grouped_together(spark, lookup):
    trips = [
        trip(payment_type=code, pu_location_id=i)
        for i, code in enumerate([5, 7, None, 1])
    ]
    report_df = build_report_from_raw(make_raw_df(spark, *trips), lookup, YEAR)
    assert values(get_top_payment_types(report_df)) == [
        (1, "unknown", 3),
        (2, "card", 1),
    ]
    assert values(get_top_payment_types(report_df, k=1)) == [(1, "unknown", 3)]


@pytest.mark.parametrize(
    ("riders", "total"), [([2.5, 2.7, 3.5, None], 9), ([None], None)]
)
def test_passenger_counts_are_rounded_half_to_even_before_summing(
    spark, lookup, riders, total
):
    raw_df = make_raw_df(spark, *[trip(passenger_count=count) for count in riders])
    assert values(build_report_from_raw(raw_df, lookup, YEAR), "total_passengers") == [
        total
    ]


def test_top_revenue_day_rounds_to_cents_and_breaks_ties_by_earliest_date(
    spark, lookup
):
    raw_df = make_raw_df(
        spark, trip("2022-01-20", total_amount=10.001), trip("2022-01-05")
    )
    assert values(get_top_revenue_day(build_report_from_raw(raw_df, lookup, YEAR))) == [
        (date(2022, 1, 5), 10.0)
    ]


def test_months_without_trips_or_revenue_fail_revenue_check(spark, lookup):
    window = RunWindow.of("2022-01-01", "2022-04-01")
    raw_df = make_raw_df(
        spark, trip("2022-01-05"), trip("2022-03-05", total_amount=0.0)
    )
    assert values(
        check_monthly_revenue(build_report_from_raw(raw_df, lookup, window), window)
    ) == [
        (date(2022, 1, 1), date(2022, 1, 5), 10.0, True),
        (date(2022, 2, 1), None, None, False),
        (date(2022, 3, 1), date(2022, 3, 5), 0.0, False),
    ]
    assert get_top_revenue_day(
        build_report_from_raw(make_raw_df(spark), lookup, window)
    ).isEmpty()


def test_dropped_rows_retain_all_columns_and_first_drop_reason(spark):
    raw_df = make_raw_df(
        spark,
        trip(None, vendor_id=None, extra=1.0),
        trip("2021-05-01", vendor_id=None, extra=2.0),
        trip(vendor_id=None, extra=3.0),
        *[trip(extra=4.0)] * 3,
        trip("2022-02-01", fare_amount=None, extra=5.0),
    )
    assert values(find_dropped_rows(raw_df, YEAR), "extra", "fate") == [
        (1.0, "no_pickup"),
        (2.0, "outside_window"),
        (3.0, "no_vendor"),
        (4.0, "superseded"),
        (4.0, "superseded"),
        (5.0, "bad_amount"),
    ]
