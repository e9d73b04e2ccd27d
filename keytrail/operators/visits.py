"""Sessionize each visitor's timestamped hits into visits, split by gaps of over thirty minutes.

A visitor's hits within one 30-minute tumbling window always belong to the same visit. They are pre-aggregated
into a partial visit before the shuffle, so even the most skewed IP yields at most 48 rows a day. Partial and
merged visits have the same columns, and either can be merged with more partial visits later.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import times
from keytrail.functions.aggregates import sums
from keytrail.operators.engines import SearchEngines
from keytrail.operators.timeline import flag_hits, search_sort_key
from keytrail.sources.tables import Tables

SESSION_TIMEOUT = 30 * times.MINUTE

VISIT_SCHEMA = (
    "ip string, started bigint, ended bigint, hits bigint, searches bigint, orders bigint, revenue double, "
    "first_search struct<hit_time_gmt: string, is_purchase: boolean, referrer: string>"
)


def build_partial_visits(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Aggregate timestamped hits into one ``VISIT_SCHEMA`` row per IP and 30-minute window."""
    epoch_seconds = times.seconds()
    hit_metrics = flag_hits(hits, engines).select(
        "ip",
        epoch_seconds.alias("started"),
        epoch_seconds.alias("ended"),
        F.lit(1).alias("hits"),
        F.col("is_search").cast("int").alias("searches"),
        F.col("is_purchase").cast("int").alias("orders"),
        F.col("order_value").alias("revenue"),
        search_sort_key().alias("first_search"),
    )
    half_hour = F.floor(F.col("started") / SESSION_TIMEOUT).alias("half_hour")
    return (
        hit_metrics.dropna(subset=["ip", "started"])
        .groupBy("ip", half_hour)
        .agg(*_visit_aggregates())
        .drop("half_hour")
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge partial visits that overlap or are at most ``SESSION_TIMEOUT`` apart, and add a 1-based ``visit_no``."""
    ip_window = Window.partitionBy("ip").orderBy("started", "ended")
    gap = F.col("started") - F.max("ended").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "opens", F.when(gap <= SESSION_TIMEOUT, 0).otherwise(1)
        )
        .withColumn("visit_no", F.sum("opens").over(ip_window))
        .groupBy("ip", "visit_no")
        .agg(*_visit_aggregates())
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit in the stored log with its start and end times, searches, orders and revenue."""
    tables = Tables(spark, data_dir)
    time_cols = (
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("ended").alias("ended_at"),
    )
    visits = merge_visits(build_partial_visits(tables.hits, tables.engines))
    return visits.select(
        "ip", "visit_no", *time_cols, "hits", "searches", "orders", "revenue"
    )


def _visit_aggregates() -> list[Column]:
    return [
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *sums("hits", "searches", "orders", "revenue"),
        F.min("first_search").alias("first_search"),
    ]
