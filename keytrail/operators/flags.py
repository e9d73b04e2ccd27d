"""Flag stored hits as purchases or searches."""

from pyspark.sql import DataFrame, SparkSession

from keytrail.functions import events
from keytrail.sources.tables import Tables


def purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with ``is_purchase``: whether its event list is exactly the purchase code."""
    hits = Tables(spark, data_dir).hits
    return hits.select(
        "ip",
        "hit_time_gmt",
        "event_list",
        events.is_purchase("event_list").alias("is_purchase"),
    )


def search_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with ``is_search``: whether its referrer matches a configured engine; null for a null referrer."""
    tables = Tables(spark, data_dir)
    return tables.hits.select(
        "ip",
        "hit_time_gmt",
        "referrer",
        tables.engines.matches("referrer").alias("is_search"),
    )
