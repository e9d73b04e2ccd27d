"""Keyword rank stability, estimated with a Poisson bootstrap over visitors.

In each replicate, every visitor's revenue is weighted by a Poisson count with mean 1. The count is
derived from a hash of visitor and replicate, so it is deterministic across tasks and runs.
"""

from itertools import accumulate
from math import exp, factorial, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords, money
from keytrail.functions.aggregates import sums
from keytrail.operators.credit import last_touch_attribution
from keytrail.operators.ranking import leaders
from keytrail.schema import KEYWORD
from keytrail.session import materialize, get_shuffle_partitions

# The standard error of an estimated probability is at most 0.5 / sqrt(replicates).
REPLICATES = 256

# A larger count would occur less than once in ten billion draws.
_MAX_POISSON_COUNT = 12


def bootstrap_rank_stability(
    searches: DataFrame, shown: int = 50, top: int = 10, replicates: int = REPLICATES
) -> DataFrame:
    """Estimate the probability that each of the ``shown`` highest-revenue keywords ranks in the overall ``top``.

    Takes the output of ``credit_searches``. The reported keywords are resampled first, giving a lower bound
    on the revenue needed to rank in the top in any replicate. A keyword below that bound even with the
    maximum weight for every buyer cannot affect the result, so the long tail is pruned before resampling.
    """
    sales = searches.filter(F.col("credited") & keywords.is_known())
    visitor_revenue = materialize(
        sales.groupBy(KEYWORD, "ip").agg(*sums("revenue")), "spending"
    )
    totals = visitor_revenue.groupBy(KEYWORD).agg(
        money.cents(F.sum("revenue")).alias("cents"),
        money.cents(
            F.sum(F.greatest("revenue", F.lit(0.0))) * _MAX_POISSON_COUNT
        ).alias("at_best"),
    )
    top_keywords = materialize(_top_by_revenue(totals, shown), "leaders")
    top_resampled = materialize(
        _resample(visitor_revenue, top_keywords, replicates), "replicates"
    )

    (threshold,) = (
        _top_by_revenue(top_resampled, top, "replicate")
        .filter(F.col("place") == top)
        .agg(F.min("cents"))
        .first()
    )
    candidates = totals.filter(
        F.col("at_best") >= (-inf if threshold is None else threshold)
    )
    other_candidates = materialize(
        candidates.join(top_keywords, KEYWORD, "left_anti"), "rivals"
    )
    resampled = top_resampled.unionByName(
        _resample(visitor_revenue, other_candidates, replicates)
    )

    top_rank_counts = (
        _top_by_revenue(resampled, top, "replicate").groupBy(KEYWORD).count()
    )
    return top_keywords.join(top_rank_counts, KEYWORD, "left").selectExpr(
        KEYWORD,
        "place",
        "cents / 100 AS revenue",
        f"zeroifnull(count) / {replicates} AS top_ten_chance",
    )


def keyword_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a top-ten rank for the stored log's fifty highest-revenue keywords."""
    return bootstrap_rank_stability(last_touch_attribution(spark, data_dir))


def _top_by_revenue(revenues: DataFrame, top_n: int, *group_cols: str) -> DataFrame:
    return leaders(revenues, top_n, (F.desc("cents"), KEYWORD), group_cols)


def _resample(
    visitor_revenue: DataFrame, selected_keywords: DataFrame, replicates: int
) -> DataFrame:
    """Compute the resampled revenue in ``cents`` for each selected keyword and replicate."""
    return (
        visitor_revenue.join(selected_keywords, KEYWORD, "left_semi")
        # Range partitioning splits skewed keywords across tasks while keeping map-side aggregation effective.
        .repartitionByRange(
            get_shuffle_partitions(visitor_revenue.sparkSession), KEYWORD, "ip"
        )
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("draw", F.xxhash64("ip", "replicate"))
        .groupBy("replicate", KEYWORD)
        .agg(
            money.cents(F.sum(F.col("revenue") * _poisson_count(F.col("draw")))).alias(
                "cents"
            )
        )
    )


def _poisson_count(hash_col: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson count with mean 1 by inverse transform sampling."""
    cdf = accumulate(exp(-1) / factorial(count) for count in range(_MAX_POISSON_COUNT))
    cases = (
        F.when(hash_col < int((probability - 0.5) * 2**64), count)
        for count, probability in enumerate(cdf)
    )
    return F.coalesce(*cases, F.lit(_MAX_POISSON_COUNT))
