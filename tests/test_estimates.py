"""Tests that validate sketches and models using exact counts, brute force and holdout accuracy."""

import bisect
import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from driftmend.drift.classifier import rank_drifting_columns
from driftmend.drift.code_model import fit_decision_table
from driftmend.drift.fare_model import FareModel, evaluate_fare_model, fit_fare_model
from driftmend.functions.keys import fingerprint
from driftmend.operators.sketches import (
    approx_distinct_counts,
    approx_key_overlaps,
    approx_percentiles,
)
from driftmend.plans.model import AMOUNT_COLUMNS, TRIP_KEY
from driftmend.queries import drift, profiles
from driftmend.queries.dataset import read_all_loads, read_table
from driftmend.runtime import configured
from tests.comparing import get_data_dir
from tests.samples import parse_timestamp, make_raw_df, table, trip, values


def non_null_values(df, group_col, columns):
    groups = defaultdict(list)
    for row, column in itertools.product(df.collect(), columns):
        groups[row[group_col], column] += (
            [row[column]] if row[column] is not None else []
        )
    return groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    raw_df = read_table(spark, data_dir, "raw_trips")
    exact = non_null_values(raw_df, "taxi_type", raw_df.drop("taxi_type").columns)
    estimates = profiles.approx_column_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for taxi_type, column, n_values, estimate in estimates:
        observed = exact[taxi_type, column]
        assert n_values == len(observed) and (estimate == 0) == (not observed)
        assert estimate == pytest.approx(len(set(observed)), rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = non_null_values(
        read_table(spark, data_dir, "raw_trips"), "pu_location_id", AMOUNT_COLUMNS
    )
    estimates = profiles.approx_quantile_profile(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == {
        key: 5 for key, observed in exact.items() if observed
    }
    for zone, column, pct, n_values, value in estimates:
        observed = sorted(exact[zone, column])
        ranks = range(
            bisect.bisect_left(observed, value) + 1,
            bisect.bisect_right(observed, value) + 1,
        )
        assert n_values == len(observed)
        assert (
            min(abs(rank - pct * len(observed) / 100) for rank in ranks)
            <= 0.002 * len(observed) + 1
        )


def test_load_overlaps_are_within_five_percent(spark, data_dir):
    keys_by_load = defaultdict(list)
    for row in (
        read_all_loads(spark, data_dir).select("extracted_at", *TRIP_KEY).collect()
    ):
        keys_by_load[row[0]].append(row[1:])
    pairs = profiles.approx_load_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in pairs) == list(
        itertools.combinations(sorted(keys_by_load), 2)
    )
    for pair in pairs:
        rows_a = keys_by_load[pair.load_a]
        rows_b = keys_by_load[pair.load_b]
        keys_a, keys_b = set(rows_a), set(rows_b)
        assert (pair.rows_a, pair.rows_b) == (len(rows_a), len(rows_b))
        assert (pair.trips_a, pair.trips_b) == pytest.approx(
            (len(keys_a), len(keys_b)), rel=0.05
        )
        assert pair.shared_trips == pytest.approx(
            len(keys_a & keys_b), abs=0.05 * len(keys_a | keys_b)
        )
        assert 0 <= pair.shared_trips <= min(pair.trips_a, pair.trips_b)


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 300000 AS load", "id % 400000 AS k", "id"
    )
    assert approx_distinct_counts(df, ["k"]).first()[2] == pytest.approx(
        400_000, rel=0.05
    )
    assert approx_key_overlaps(df, ["k"], "load").first()[4:] == pytest.approx(
        (300_000, 300_000, 200_000), rel=0.05
    )
    percentiles = values(approx_percentiles(df, ["id"], [1, 50]), "approx_value")
    assert percentiles == pytest.approx([6_000, 300_000], abs=0.002 * 600_000)


def make_fares_df(spark, *rides):
    start = parse_timestamp("2022-03-13 01:50")
    trips = [
        trip(str(start), trip_distance=miles, fare_amount=fare)
        | {"dropoff_datetime": start + timedelta(minutes=minutes)}
        for miles, minutes, fare in rides
    ]
    return make_raw_df(spark, *trips)


def test_fare_model_matches_ordinary_least_squares_on_valid_trips(spark):
    rides = np.random.default_rng(3).uniform(1, 90, (50, 3)).round(2)
    invalid = [
        (0.0, 5, 9.0),
        (101.0, 5, 9.0),
        (1.0, 181, 9.0),
        (1.0, 5, 501.0),
        (None, 5, 9.0),
    ]
    expected, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), rides[:, :2]]), rides[:, 2]
    )
    model = fit_fare_model(make_fares_df(spark, *rides.tolist(), *invalid))
    assert list(vars(model).values()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rides",
    [
        [],
        [(1.0, 5, 9.0), (2.0, 7, 11.0)],
        [(0.1, minutes, 9.0 + minutes) for minutes in range(1, 30)],
        [(0.1 * n, 0.3 * n + 1, 9.0 + n % 4) for n in range(1, 30)],
    ],
    ids=["no rows", "two rows", "constant distance", "collinear"],
)
def test_fare_model_predicts_null_without_unique_solution(spark, rides):
    assert fit_fare_model(make_fares_df(spark, *rides)) == FareModel()
    metrics_df = evaluate_fare_model(
        FareModel(), make_fares_df(spark, (1.0, 5, 9.0)), ["vendor_id"]
    )
    assert values(metrics_df) == [(1, 1, 9.0, None, None, None, None, None)]


def test_code_predictions_match_baseline_accuracy_on_all_and_unseen_trips(spark):
    input_dir = get_data_dir("sf0.01")
    counts_by_features = defaultdict(Counter)
    for row in (
        read_table(spark, input_dir, "raw_trips")
        .dropna(subset=["payment_type"])
        .collect()
    ):
        counts_by_features[(row.tip_amount or 0) > 0, row.passenger_count is None][
            row.payment_type
        ] += 1

    def is_baseline_correct(row):
        code_counts = counts_by_features[
            (row.gratuity_amount or 0) > 0, row.passenger_count is None
        ]
        return (
            bool(code_counts) and code_counts.most_common(1)[0][0] == row.payment_method
        )

    predictions_df = drift.predict_payment_codes(spark, input_dir).dropna(
        subset=["payment_method"]
    )
    for subset in (
        predictions_df,
        predictions_df.filter("pickup_datetime >= '2022-07-02'"),
    ):
        subset = subset.collect()
        accuracy = np.mean([row.agrees for row in subset])
        assert (
            accuracy > 0.8
            and accuracy >= np.mean(list(map(is_baseline_correct, subset))) - 0.02
        )


def test_every_row_gets_a_code_seen_in_training(spark, odd_dir):
    predictions_df = drift.predict_payment_codes(spark, odd_dir)
    input_columns = predictions_df.columns[:-2]
    training_codes = set(
        values(read_table(spark, odd_dir, "raw_trips"), "payment_type")
    ) - {None}
    assert set(values(predictions_df, "predicted_code")) <= training_codes
    assert values(predictions_df, *input_columns) == values(
        read_table(spark, odd_dir, "drifted_trips"), *input_columns
    )


def test_decision_table_falls_back_for_rare_feature_combinations(spark):
    schema = "a boolean, b boolean, code bigint"
    features = ["a", "b"]
    training_rows = [
        *[(True, False, 1)] * 5,
        (True, True, 2),
        (False, True, 4),
        (None, True, 3),
    ]
    model = fit_decision_table(table(spark, schema, *training_rows), "code", features)
    assert model.codes == [3, 3, 1, 1]

    unlabelled_df = table(spark, schema, (True, True, None))
    empty_model = fit_decision_table(unlabelled_df, "code", features)
    assert values(unlabelled_df.select(empty_model.predict())) == [(None,)]


def test_classifier_detects_correlation_drift_without_false_positives(spark):
    def make_sample(first_id):
        df = spark.range(first_id, first_id + 4000)
        return df.selectExpr(
            "id", "hash(id) % 50 AS a", "a AS b", "string(hash(id, 1) % 3) AS c"
        )

    columns = ["a", "b", "c"]
    baseline_df = make_sample(0)
    control_df = make_sample(4000)
    control_result = rank_drifting_columns(
        baseline_df, control_df, columns, ["id"]
    ).first()
    assert control_result.holdout_auc == pytest.approx(0.5, abs=0.06)

    drifted_df = control_df.withColumn("b", -F.col("a"))
    ranking = values(rank_drifting_columns(baseline_df, drifted_df, columns, ["id"]))
    assert ranking[-1][1] == "c" and ranking[0][3] > 0.9
    assert (
        rank_drifting_columns(
            baseline_df, control_df.limit(0), columns, ["id"]
        ).first()[3]
        is None
    )


@pytest.fixture
def rows_by_training_task(monkeypatch):
    partition_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            values(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return partition_sizes


def count_training_rows(df):
    return df.filter(F.pmod(fingerprint(["id"]), 5) != 0).count()


def test_classifier_splits_oversized_partition_without_dropping_rows(
    spark, rows_by_training_task
):
    baseline_df = spark.range(1_500_000, numPartitions=1).selectExpr(
        "id % 1000 AS id", "0 AS a"
    )
    current_df = spark.range(1000).selectExpr("id", "1 AS a")
    ranking_df = rank_drifting_columns(
        baseline_df, current_df, ["a"], ["id"], max_depth=1
    )
    assert values(ranking_df) == [(1, "a", 1.0, 1.0)]
    assert sum(rows_by_training_task) == count_training_rows(
        baseline_df.union(current_df)
    )
    assert max(rows_by_training_task) <= 1_000_000


def test_classifier_splits_large_file_across_partitions(
    spark, tmp_path, rows_by_training_task
):
    path = str(tmp_path / "baseline.parquet")
    ids = np.arange(200_000)
    arrow_table = pa.table({"id": ids, "a": [f"{n:0100}" for n in ids]})
    pq.write_table(arrow_table, path, row_group_size=10_000, compression="none")
    baseline_df = spark.read.parquet(path)
    current_df = spark.range(1000).selectExpr("id", "'' AS a")
    # Force the file split size Spark would use for a table far larger than the cluster.
    split_conf = {
        "spark.sql.files.openCostInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
    }
    with configured(spark, split_conf):
        rank_drifting_columns(baseline_df, current_df, ["a"], ["id"], max_depth=1)
        assert {key: spark.conf.get(key) for key in split_conf} == split_conf
    assert sum(rows_by_training_task) == count_training_rows(
        baseline_df.union(current_df)
    )
    assert max(rows_by_training_task) < sum(rows_by_training_task) / 2


def test_classifier_ranks_all_columns_of_drifted_loads(spark):
    ranking = (
        drift.drift_classifier(spark, get_data_dir("sf0.01")).orderBy("place").collect()
    )
    importances = [row.importance for row in ranking]
    assert len(ranking) == 20 and importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1) and ranking[0].holdout_auc > 0.7


def test_classifier_cannot_separate_identically_distributed_fuzz_loads(spark, odd_dir):
    assert drift.drift_classifier(spark, odd_dir).first().holdout_auc == pytest.approx(
        0.5, abs=0.1
    )
