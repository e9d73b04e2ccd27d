"""Search bidding reports: performance by word, hour of week and buyer type.

Unless stated otherwise, the functions take the output of ``credit_searches``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import keywords, times
from keytrail.functions.aggregates import count_as, sums, wilson_interval
from keytrail.operators.credit import credit_timeline, last_touch_attribution, outcomes
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.journeys import number_journeys
from keytrail.operators.ranking import total
from keytrail.operators.timeline import flag_hits
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize
from keytrail.sources.tables import STORED_LOG_RUN_DATE, Tables

MATURITY_DAYS = 30


def find_negative_keyword_candidates(searches: DataFrame) -> DataFrame:
    """Find words whose conversion rate is significantly below the baseline across all known keywords.

    A word qualifies if ``conversion_high``, the upper bound of its 95% Wilson interval, is below the baseline
    rate. ``missed_orders`` is the number of additional orders its searches would generate at that rate.
    """
    by_keyword = (
        searches.filter(keywords.is_known())
        .groupBy(KEYWORD)
        .agg(count_as("searches"), *outcomes())
    )
    by_keyword = materialize(by_keyword, "keywords")
    baseline_rate = F.try_divide(
        total(by_keyword, "orders"), total(by_keyword, "searches")
    )
    trials = F.col("searches")
    orders = F.col("orders")
    _, upper_bound = wilson_interval(orders, trials)
    return (
        by_keyword.withColumn("word", F.explode(F.array_distinct(keywords.words())))
        .groupBy("word")
        .agg(*sums("searches", "orders", "revenue"))
        .withColumns(
            {
                "conversion_high": upper_bound,
                "missed_orders": trials * baseline_rate - orders,
            }
        )
        .filter(upper_bound < baseline_rate)
    )


def conversion_by_hour_of_week(searches: DataFrame) -> DataFrame:
    """Aggregate timestamped searches by engine, ISO weekday and UTC hour, for dayparting.

    ``conversion_index`` is the hour's conversion rate divided by the engine's, or null if the engine has no orders.
    """
    engine_window = Window.partitionBy(ENGINE)
    engine_rate = F.sum("orders").over(engine_window) / F.sum("searches").over(
        engine_window
    )
    weekday = F.weekday(times.hit_day()) + 1
    hour = (times.seconds() % times.DAY / times.HOUR).cast("int")
    return (
        searches.filter(times.seconds().isNotNull())
        .groupBy(ENGINE, weekday.alias("weekday"), hour.alias("hour"))
        .agg(count_as("searches"), *outcomes())
        .withColumn(
            "conversion_index",
            F.try_divide(F.col("orders") / F.col("searches"), engine_rate),
        )
    )


def new_and_repeat_buyers(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Split each converting keyword's orders and revenue in ``hits`` into first and repeat purchases."""
    journeys = number_journeys(
        flag_hits(hits, parser), F.expr("is_search OR is_purchase")
    )
    return (
        parser.with_keyword(credit_timeline(journeys).filter("credited"))
        .groupBy(ENGINE, KEYWORD)
        .agg(
            F.expr("count_if(journey_num = 0) AS first_orders"),
            F.expr("sum(if(journey_num = 0, revenue, 0)) AS first_revenue"),
            F.expr("count_if(journey_num > 0) AS repeat_orders"),
            F.expr("sum(if(journey_num > 0, revenue, 0)) AS repeat_revenue"),
        )
    )


def maturity_curves(
    searches: DataFrame, as_of: date, max_days: int = MATURITY_DAYS
) -> DataFrame:
    """Estimate each engine's cumulative conversion rate by days since search, to show when metrics are final.

    Recent searches are right-censored, so the ``orders`` for each ``days_after`` are divided by only the
    ``searches`` at risk: those that have not converted earlier and for which that day falls before ``as_of``.
    The rate is one minus the Kaplan-Meier survival estimate.
    """
    search_date = times.hit_day()
    lag_counts = (
        searches.filter(search_date < as_of)
        .groupBy(
            ENGINE,
            F.least(F.datediff(F.lit(as_of), search_date) - 1, F.lit(max_days)).alias(
                "days_seen"
            ),
            F.datediff(times.hit_day("purchase_time"), search_date).alias("lag"),
        )
        .agg(count_as("searches"))
    )
    cumulative_window = Window.partitionBy(ENGINE).orderBy("days_after")
    return (
        lag_counts.withColumn(
            "days_after", F.explode(F.sequence(F.lit(0), F.least("days_seen", "lag")))
        )
        .groupBy(ENGINE, "days_after")
        .agg(
            *sums("searches"),
            F.expr("sum(if(lag = days_after, searches, 0)) AS orders")
        )
        .withColumn(
            "conversion_rate",
            1
            - F.product(1 - F.col("orders") / F.col("searches")).over(
                cumulative_window
            ),
        )
    )


def losing_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in the stored log's keywords that drive traffic but convert poorly."""
    return find_negative_keyword_candidates(last_touch_attribution(spark, data_dir))


def search_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search conversion by hour of week for the stored log."""
    return conversion_by_hour_of_week(last_touch_attribution(spark, data_dir))


def new_buyer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and repeat buyer revenue per keyword for the stored log."""
    tables = Tables(spark, data_dir)
    return new_and_repeat_buyers(tables.hits, tables.parser)


def conversion_maturity(
    spark: SparkSession, data_dir: str, as_of: date = STORED_LOG_RUN_DATE
) -> DataFrame:
    """Report each engine's cumulative conversion rate 0 to 30 days after a search for the stored log."""
    return maturity_curves(last_touch_attribution(spark, data_dir), as_of)
