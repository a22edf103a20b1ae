"""Tests for run windows, the shared scratch directory and bounded collects."""

from datetime import date
from types import SimpleNamespace

import pytest

from driftmend import RunWindow
from driftmend.runtime import collect_bounded, new_scratch_path, get_shared_dir


def test_window_includes_all_overlapping_months():
    window = RunWindow.of("2021-12-15", "2022-02-10 06:00")
    assert window.months() == [date(2021, 12, 1), date(2022, 1, 1), date(2022, 2, 1)]
    assert window.by_month() == [
        RunWindow.of("2021-12-15", "2022-01-01"),
        RunWindow.month(date(2022, 1, 31)),
        RunWindow.of("2022-02-01", "2022-02-10 06:00"),
    ]
    assert window.whole_days() == RunWindow.of("2021-12-15", "2022-02-11")
    assert window.whole_months() == RunWindow.of("2021-12-01", "2022-03-01")


def test_window_end_is_exclusive():
    assert RunWindow.of("2022-01-01", "2022-02-01").months() == [date(2022, 1, 1)]


@pytest.mark.parametrize("end", ["2022-01-01", "2021-01-01", "2022-02-01 00:00+01:00"])
def test_window_rejects_empty_reversed_and_timezone_aware_ranges(end):
    with pytest.raises(ValueError):
        RunWindow.of("2022-01-01", end)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert (
        first_path != second_path
        and spark.conf.get("spark.checkpoint.dir") in first_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
