"""Sliced window operations match standard Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keytrail.operators.columns import repeat_rows
from keytrail.operators.sequences import (
    SLICE,
    SlicedSequences,
    with_salt,
    with_group_totals,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 600, 1, 4).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(pmod(hash(id), 60), 1)) AS key",
        "nullif(pmod(hash(id, 1), 4), 0) AS value",
    )


@pytest.fixture(
    params=["single rows", "spans", "whole", "ranges", "one key cut", "uncut"]
)
def sequences(request, rows, setting):
    if request.param == "ranges":
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return SlicedSequences.by_ranges(rows, ("key",), ("id",))
    slice_expr, is_sliced = {
        "single rows": ("id", F.lit(True)),
        "spans": ("id DIV 25", F.lit(True)),
        "whole": ("id DIV 1000", F.lit(True)),
        "one key cut": ("if(key = 0, id DIV 25, 0)", F.col("key") == 0),
        "uncut": ("0", None),
    }[request.param]
    return SlicedSequences(
        rows.withColumn(SLICE, F.expr(slice_expr)), ("key",), ("id",), is_sliced
    )


def test_with_neighbours_matches_lag_and_lead(sequences, rows):
    window = Window.partitionBy("key").orderBy("id")
    expected = rows.select(
        "*", F.lag("value").over(window), F.lead("value").over(window)
    )
    assert_same_rows(
        sequences.with_neighbours(("value",), ("value",)).drop(SLICE), expected
    )


def test_with_preceding_matches_running_aggregates(sequences, rows):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    actual = sequences.with_preceding(
        total=(F.sum, F.col("value")), peak=(F.max, F.col("value"))
    )
    assert_same_rows(actual.drop(SLICE), expected)


def test_with_totals_matches_window_sum(sequences, rows):
    actual = sequences.with_totals(("key",), total=(F.sum, F.col("value")))
    assert_same_rows(
        actual.drop(SLICE),
        rows.select("*", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_salted_group_totals(rows):
    actual = with_group_totals(
        with_salt(rows, "id", slices=7), ("key",), total=(F.sum, F.col("value"))
    )
    assert_same_rows(
        actual.select("id", "total"),
        rows.select("id", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_range_partitioning_distributes_duplicate_rows(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 4000, 1, 16).selectExpr("'a' AS key", "0 AS time")
    slice_sizes = (
        SlicedSequences.by_ranges(duplicates_df, ("key",), ("time",))
        .rows.groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) <= 1500


def test_repeat_rows(spark):
    counts_df = spark.createDataFrame(
        [(0,), (1,), (100_000,), (200_001,)], "copies bigint"
    )
    actual = repeat_rows(counts_df, F.col("copies")).groupBy("copies").count()
    assert_same_rows(actual, [(1, 1), (100_000, 100_000), (200_001, 200_001)])
