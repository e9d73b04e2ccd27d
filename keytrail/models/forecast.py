"""One-week forecast of daily revenue for each listed search engine.

Daily revenue is sensitive to rare, very large orders, whereas order counts are not. The forecast is therefore
the product of three more stable components: recent orders per day, day-of-week seasonality in orders across
all engines, and the median of the engine's daily average order value.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import times
from keytrail.models.training import timed_searches
from keytrail.operators.credit import outcomes
from keytrail.operators.engines import ReferrerParser
from keytrail.schema import ENGINE
from keytrail.session import materialize
from keytrail.sources.tables import Tables

# The first day of the stored log's last week.
STORED_LOG_LAST_WEEK = date(2024, 3, 11)

# Half-life of the exponential decay applied to all past days when estimating the order level.
_HALF_LIFE_DAYS = 10

# Pseudo-count of orders at the baseline rate, which smooths each weekday effect toward 1.
_PRIOR_ORDERS = 200


def forecast_revenue(
    hits: DataFrame, parser: ReferrerParser, start: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` using earlier hits, and include the actual revenue."""
    daily = materialize(
        timed_searches(hits, parser, start)
        .filter(F.col("credited") & parser.lists(ENGINE))
        .groupBy(ENGINE, times.hit_day("purchase_time").alias("day"))
        .agg(*outcomes()),
        "days",
    )
    first_days = daily.groupBy(ENGINE).agg(F.min("day").alias("first_day"))
    all_days = F.sequence(
        F.least("first_day", F.lit(start)), F.lit(start + timedelta(horizon_days - 1))
    )
    calendar = (
        hits.sparkSession.range(1)
        .select(F.explode(F.lit(parser.domains).cast("array<string>")).alias(ENGINE))
        .join(first_days, ENGINE, "left")
        .select(ENGINE, F.explode(all_days).alias("day"))
    )

    # From here on there is one row per listed engine, for each day since its first order.
    day = F.col("day")
    by_engine = Window.partitionBy(ENGINE)
    by_weekday = Window.partitionBy(F.weekday("day"))
    past_orders = F.col("past_orders")
    seasonality = F.col("weekday_effect")
    weight = F.when(
        past_orders.isNotNull(),
        F.pow(0.5, F.datediff(F.lit(start), day) / _HALF_LIFE_DAYS),
    )
    observed, expected = (
        F.sum(name).over(by_weekday) + _PRIOR_ORDERS
        for name in ("past_orders", "usual")
    )
    level = F.sum(weight * past_orders).over(by_engine) / F.sum(
        weight * seasonality
    ).over(by_engine)
    order_value = F.percentile(F.try_divide("revenue", past_orders), 0.5).over(
        by_engine
    )
    return (
        calendar.join(daily, [ENGINE, "day"], "left")
        .fillna(0)
        .withColumn("past_orders", F.when(day < start, F.col("orders")))
        .withColumn(
            "usual", F.when(past_orders.isNotNull(), F.avg(past_orders).over(by_engine))
        )
        .withColumn("weekday_effect", observed / expected)
        .withColumn(
            "forecast_revenue",
            F.greatest(level * seasonality * order_value, F.lit(0.0)),
        )
        .filter(day >= start)
        .selectExpr(
            ENGINE,
            "day AS forecast_date",
            "revenue AS actual_revenue",
            "forecast_revenue",
        )
    )


def engine_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = STORED_LOG_LAST_WEEK
) -> DataFrame:
    """Backtest the forecast on the stored log's last week, returning forecast and actual revenue."""
    tables = Tables(spark, data_dir)
    return forecast_revenue(tables.hits, tables.parser, start)
