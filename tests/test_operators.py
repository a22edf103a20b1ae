"""Tests for table-agnostic operators, using hand-written rows and brute-force reference results."""

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftmend.functions.keys import surrogate_key
from driftmend.operators import checks, lineage
from driftmend.operators.dedup import flag_latest, keep_latest
from driftmend.operators.diff import diff_by_key, diff_rows
from driftmend.operators.joins import (
    join_by_size,
    join_null_safe,
    join_salted,
    checkpoint_with_size,
)
from driftmend.operators.profile import profile_table
from driftmend.operators.quantiles import compute_exact_medians, compute_running_totals
from driftmend.operators.schema import (
    MissingColumnsError,
    conform_to_schema,
    merge_aliases,
    rename_columns,
    snake_case,
    union_all,
)
from driftmend.runtime import configured
from tests.samples import table, values


def test_snake_case():
    names = ["VendorID", "PULocationID", "Airport_fee", "cbd fee"]
    assert list(map(snake_case, names)) == [
        "vendor_id",
        "pu_location_id",
        "airport_fee",
        "cbd_fee",
    ]


def test_rename_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="several columns the name b"):
        rename_columns(table(spark, "a int, b int"), {"A": "B"})


def test_merge_aliases_coalesces_column_with_alias(spark):
    df = table(spark, "code int, new_code int", (1, 9), (None, 2), (None, None))
    assert values(merge_aliases(df, {"new_code": "code"})) == [(1,), (2,), (None,)]


def test_union_all_fills_missing_columns_and_widens_types_losslessly(spark):
    first_df = table(spark, "n bigint, code double, only int", (1, 2.0, 3))
    second_df = table(spark, "CODE string, n double", ("n/a", 1.5))
    assert values(union_all([first_df, second_df])) == [
        (1.0, "2.0", 3),
        (1.5, "n/a", None),
    ]


def test_conform_casts_only_plain_numeric_strings(spark):
    strings = [" 2 ", "2.0", "+3", "2.5", "1,5", "NaN", "1e3", "", None]
    df = table(spark, "n int, `the.text` string", *enumerate(strings))
    schema = {"n": "int", "whole": "bigint", "real": "double", "absent": "date"}
    result_df = conform_to_schema(df, schema, {"whole": "the.text", "real": "THE.TEXT"})
    assert result_df.dtypes == list(schema.items())
    expected = [(2, 2.0), (2, 2.0), (3, 3.0), (None, 2.5), *[(None, None)] * 5]
    assert [row[1:3] for row in values(result_df)] == expected


def test_conform_raises_on_missing_required_or_mapped_column(spark):
    df = table(spark, "a int")
    schema = {"a": "int", "b": "int"}
    with pytest.raises(MissingColumnsError, match="Missing column b"):
        conform_to_schema(df, schema, required=["b"])
    with pytest.raises(MissingColumnsError, match="Missing column typo"):
        conform_to_schema(df, schema, {"b": "typo"})


def test_separator_prevents_surrogate_key_collisions(spark):
    df = table(spark, "a int, b int", (1, 23), (12, 3), (None, 123))
    keys = values(
        df.select(surrogate_key(["a", "b"], "|", rehex=False).alias("key")), "key"
    )
    assert len(set(keys)) == 3 and {len(key) for key in keys} == {32}


def test_keep_latest_does_not_mix_values_across_rows(spark):
    schema = "k int, t int, a int, b int"
    df = table(spark, schema, (1, 1, 9, 9), (1, 2, None, 5), (1, 2, 1, None))
    assert values(keep_latest(df, ["k"], ["t"], count_as="n")) == [(1, 2, 1, None, 3)]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_flag_latest_marks_one_row_per_key_regardless_of_partitioning(
    spark, n_partitions
):
    rng = random.Random(1)
    data = [
        (rng.choice([None, 1, 1, 2]), rng.randrange(3), rng.randrange(2))
        for _ in range(99)
    ]
    df = table(spark, "k int, t int, v int", *data).repartition(n_partitions)
    flagged_df = flag_latest(df, ["k"], ["t"], "won")
    assert values(flagged_df.drop("won")) == values(df)
    assert values(flagged_df.filter("won").drop("won")) == values(
        keep_latest(df, ["k"], ["t"])
    )


def make_skewed_join_inputs(spark):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END")
    right = table(
        spark, "k int, label string", (1, "hot"), (None, "null"), (4, "cold"), (5, "x")
    )
    return spark.range(0, 600, 1, 8).withColumn("k", join_key), right


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_and_size_based_joins_match_null_safe_join(spark, how):
    left, right = make_skewed_join_inputs(spark)
    expected = values(join_null_safe(left, right, ["k"], how))
    assert values(join_salted(left, right, ["k"], how, hot_key_rows=50)) == expected
    assert values(join_by_size(left, right, ["k"], how)) == expected
    assert (
        values(join_by_size(left, right, ["k"], how, max_broadcast_bytes=0)) == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left, right = make_skewed_join_inputs(spark)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf):
        joined_df = join_salted(left, right, ["k"], hot_key_rows=50)
        label_partitions = joined_df.select("label", F.spark_partition_id()).collect()
    assert (
        len(
            {partition_id for label, partition_id in label_partitions if label == "hot"}
        )
        > 1
    )


def test_salted_join_splits_every_hot_key(spark):
    left = spark.range(0, 12_000, numPartitions=4).selectExpr("id % 120 AS k")
    with configured(spark, {"spark.sql.shuffle.partitions": "400"}):
        joined_df = join_salted(
            left, spark.range(120).toDF("k"), ["k"], hot_key_rows=10
        )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, {**conf, "spark.sql.shuffle.partitions": "32"}):
        key_partitions = set(joined_df.select("k", F.spark_partition_id()).collect())
    assert all(sum(key == k for key, _ in key_partitions) > 1 for k in range(120))


def test_checkpoint_size_is_zero_only_for_empty_dataframes(spark):
    counts_df = spark.range(9).groupBy("id").count()
    dfs = counts_df, counts_df.filter("count > 1"), counts_df.limit(0)
    assert [checkpoint_with_size(df).n_bytes for df in dfs] == [9 * 24, 0, 0]


def test_medians_and_running_totals_are_exact(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.lognormvariate(0, 3) * rng.choice([-1, 1]) for _ in range(3001)],
        "narrow": [1000 + rng.random() / 1e6 for _ in range(500)],
        "tied": [float(rng.randrange(3)) for _ in range(100)],
        "extreme": [-math.inf, -0.0, 0.0, math.inf],
        "single": [4.0],
    }
    data = [(group, x) for group, xs in groups.items() for x in xs]
    df = table(spark, "g string, value double", *data, ("no values", None))
    sorted_values = {group: sorted(xs) for group, xs in groups.items()}

    medians = dict(compute_exact_medians(df, ["g"], "value").collect())
    assert medians == {
        group: xs[math.ceil(len(xs) / 2) - 1] for group, xs in sorted_values.items()
    }

    counts_df = (
        df.dropna(subset=["value"]).groupBy("g", "value").agg(F.count("*").alias("n"))
    )
    totals = compute_running_totals(counts_df, ["g"], ["n"]).collect()
    assert len(totals) == len(Counter(data))
    for row in totals:
        xs = sorted_values[row.g]
        assert (row.n_upto, row.n_total) == (
            bisect.bisect_right(xs, row.value),
            len(xs),
        )


def test_medians_of_empty_input_are_empty(spark):
    assert compute_exact_medians(table(spark, "g int, x double"), ["g"], "x").isEmpty()


def test_diff_by_key_applies_tolerance_and_detects_null_changes(spark):
    schema = "k string, n int, x double"
    old = table(
        spark, schema, (None, 1, 1.0), ("gone", 1, 1.0), ("n", 1, 1.0), ("x", 1, None)
    )
    new = table(
        spark,
        schema,
        (None, 1, 1.004),
        ("new", 1, 1.0),
        ("n", None, 1.0),
        ("x", 1, 0.0),
    )
    assert values(diff_by_key(old, new, ["k"], 0.005), "k", "diff_kind") == [
        ("gone", "removed"),
        ("n", "changed"),
        ("new", "added"),
        ("x", "changed"),
    ]


def test_diff_rows_counts_duplicates(spark):
    old = table(spark, "a int", (1,), (1,), (None,))
    new = table(spark, "a int", (1,), (None,), (2,))
    assert values(diff_rows(old, new)) == [(1, 2, 1), (2, 0, 1)]


def test_each_check_type_counts_violations(spark):
    spec = checks.TableSpec(
        "t",
        {"n": "int", "s": "string"},
        [
            checks.not_null("s"),
            checks.unique("n"),
            checks.positive("n"),
            checks.non_negative("n"),
            checks.accepted_values("s", ["a"]),
            checks.custom("short", "length(s) < 5"),
        ],
    )
    df = table(
        spark,
        "n int, s string",
        (0, "a"),
        (0, ""),
        (-1, "A"),
        (None, None),
        (None, "a"),
    )
    assert values(
        checks.run_checks(df, spec), "check_name", "violations", "passed"
    ) == [
        ("accepted_values", 2, False),
        ("non_negative", 1, False),
        ("not_null", 1, False),
        ("positive", 3, False),
        ("short", 0, True),
        ("unique", 1, False),
    ]
    with pytest.raises(checks.CheckFailedError, match=r"unique\(n\) has 1"):
        checks.enforce_checks(df, spec)
    assert values(checks.run_checks(df.limit(0), spec), "passed") == [True] * 6


def test_profile_is_exact_for_large_integers_and_includes_all_null_columns(spark):
    df = table(spark, "`a.b` bigint, s string", (2**60, None), (2**60 + 1, None))
    columns = ("column_name", "n_rows", "n_null", "n_distinct", "min_text")
    assert values(profile_table(df), *columns) == [
        ("a.b", 2, 0, 2, None),
        ("s", 2, 2, 0, None),
    ]
    assert values(profile_table(df.limit(0)), "n_rows") == [0, 0]


def test_lineage_handles_long_chains_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(lineage, "HOPS_PER_COMPACTION", 3)
    chain_edges = [(f"n{i + 1}", f"n{i}") for i in range(7)]
    extra_edges = [
        ("n0", "n7"),
        ("n3", "n3"),
        ("n1", "m"),
        ("n1", None),
        ("apart", "nowhere"),
    ]
    edges = table(spark, "node string, upstream string", *chain_edges, *extra_edges)
    result_df = lineage.find_downstream_nodes(
        table(spark, "node string", ("n0",), ("m",)), edges
    )
    descendants = [(f"n{hops}", hops, "m") for hops in range(1, 8)]
    assert values(result_df) == [("m", 0, "m"), ("n0", 0, "n0"), *descendants]
