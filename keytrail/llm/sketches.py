"""Mergeable quantile sketches with a bounded relative error (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in logarithmically spaced bins and is stored as rows of
(keys..., bin, n). Merging sums the counts, so the result is independent of partitioning, and the
sketches of a new crawl can be merged with stored ones. Values from 10^-4 to 10^9 need 1,500 bins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Values below this threshold are treated as zero.
MIN_VALUE = 1e-4

_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = math.ceil(math.log(MIN_VALUE, _RATIO)) - 1


def build(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-null values in each group."""
    bin_index = F.when(value < MIN_VALUE, _ZERO_BIN).otherwise(
        F.ceil(F.log(value) / math.log(_RATIO))
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's value count ``n`` and an approximate quantile (inverse CDF) for each named probability."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    bin_value = F.when(F.col("bin") == _ZERO_BIN, 0.0).otherwise(
        2 * F.pow(_RATIO, "bin") / (_RATIO + 1)
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
