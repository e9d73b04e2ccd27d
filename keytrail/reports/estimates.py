"""Approximate aggregations using bounded-size sketches.

Sketches are merged before the shuffle, so a skewed keyword or engine with a third of all searches costs
no more than any other. Unless stated otherwise, the functions take the output of ``ReferrerParser.searches``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import keywords, times
from keytrail.functions.aggregates import count_as
from keytrail.operators.credit import last_touch_attribution
from keytrail.operators.engines import SearchEngines
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, scratch_folder, write_table
from keytrail.sources.tables import Tables

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

REACH_DAYS = (7, 28)
PERCENTILES = (25, 50, 75, 90, 99)
FREQUENT_SHARE = 0.005

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# Capacity of the frequent-items sketch. Count error is below 3.5 / capacity, as a fraction of the total.
_TRACKED_KEYWORDS = 10_000


def estimate_keyword_visitors(searches: DataFrame) -> DataFrame:
    """Return exact search counts and approximate distinct visitors per engine and keyword."""
    return searches.groupBy(ENGINE, KEYWORD).agg(
        count_as("searches"), F.hll_sketch_estimate(_visitor_sketch()).alias("visitors")
    )


def build_daily_visitor_sketches(searches: DataFrame) -> DataFrame:
    """Build one visitor sketch per engine and day, to be stored and passed to ``estimate_rolling_reach``."""
    return (
        searches.withColumn("search_date", times.hit_day())
        .dropna(subset=["ip", "search_date"])
        .groupBy(ENGINE, "search_date")
        .agg(count_as("searches"), _visitor_sketch().alias("audience"))
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, window_days: Sequence[int] = REACH_DAYS
) -> DataFrame:
    """Estimate each engine's visitors over trailing windows, using only ``build_daily_visitor_sketches`` output."""
    by_day = Window.partitionBy(ENGINE).orderBy(F.unix_date("search_date"))
    reach_cols = {
        f"visitors_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("audience").over(by_day.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(reach_cols).drop("audience")


def estimate_audience_overlap(searches: DataFrame, engines: SearchEngines) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of listed engines.

    Theta sketches support intersection directly, which is more accurate than inclusion-exclusion.
    """
    sketches = materialize(
        searches.filter(engines.lists(ENGINE) & F.isnotnull("ip"))
        .groupBy(ENGINE)
        .agg(F.theta_sketch_agg(F.xxhash64("ip"), SKETCH_BITS)),
        "audiences",
    )
    engine_domains = F.lit(engines.domains).cast("array<string>")
    pairs = (
        searches.sparkSession.range(1)
        .select(F.explode(engine_domains).alias("engine_a"))
        .withColumn(
            "engine_b",
            F.explode(
                F.filter(engine_domains, lambda domain: domain > F.col("engine_a"))
            ),
        )
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"engine_{side}", side), f"engine_{side}", "left"
        )
    union = F.zeroifnull(
        F.theta_sketch_estimate(
            F.coalesce(F.theta_union("a", "b", SKETCH_BITS), "a", "b")
        )
    )
    intersection = F.zeroifnull(F.theta_sketch_estimate(F.theta_intersection("a", "b")))
    return pairs.select(
        "engine_a",
        "engine_b",
        union.alias("either_visitors"),
        F.least(intersection, union).alias("shared_visitors"),
    )


def estimate_order_quantiles(
    attributed_searches: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of attributed order value per engine from the output of ``credit_searches``."""
    quantiles = F.percentile_approx(
        "revenue", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        attributed_searches.filter("credited")
        .groupBy(ENGINE)
        .agg(count_as("orders"), quantiles.alias("order_value"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(ENGINE, "orders", F.inline(F.arrays_zip("percentile", "order_value")))
        .select(ENGINE, "percentile", "orders", "order_value")
    )


def find_frequent_keywords(
    searches: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find all known keywords with at least ``min_share`` of searches. May include some just below that share."""
    threshold = min_share - 3.5 / _TRACKED_KEYWORDS
    if threshold < 1 / _TRACKED_KEYWORDS:
        raise ValueError(
            f"A share of {min_share} is below what the sketch can resolve."
        )
    top_k = F.expr(
        f"approx_top_k({KEYWORD}, {int(1 / threshold)}, {_TRACKED_KEYWORDS})"
    )
    return (
        searches.filter(keywords.is_known())
        .agg(top_k.alias("top"), count_as("total_searches"))
        .select(F.inline("top").alias(KEYWORD, "searches"), "total_searches")
        .filter(F.col("searches") >= F.col("total_searches") * threshold)
    )


def _visitor_sketch() -> Column:
    """Build an HLL sketch of non-null IPs. They are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.when(F.isnotnull("ip"), F.xxhash64("ip")), SKETCH_BITS)


def approx_keyword_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per engine and keyword in the stored log."""
    tables = Tables(spark, data_dir)
    return estimate_keyword_visitors(tables.parser.searches(tables.hits))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log's daily visitor sketches to a new table, and estimate 7- and 28-day reach from it."""
    tables = Tables(spark, data_dir)
    daily_sketches = build_daily_visitor_sketches(tables.parser.searches(tables.hits))
    return estimate_rolling_reach(
        write_table(daily_sketches, output or scratch_folder(spark, "audiences"))
    )


def approx_engine_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor overlap for each pair of listed engines in the stored log."""
    tables = Tables(spark, data_dir)
    return estimate_audience_overlap(
        tables.parser.searches(tables.hits), tables.engines
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of attributed order value per engine in the stored log."""
    return estimate_order_quantiles(last_touch_attribution(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.5% of the stored log's searches."""
    tables = Tables(spark, data_dir)
    return find_frequent_keywords(tables.parser.searches(tables.hits))
