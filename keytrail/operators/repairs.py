"""Optional log repairs, each of which corrects one known data quality issue in the keyword report.

The report applies its rules literally so that figures stay comparable across years. A repair
transforms the hits rather than the rules, so it can run upstream of any report or job.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events
from keytrail.operators.credit import (
    credit_searches,
    extract_touches,
    sum_revenue_by_keyword,
)
from keytrail.schema import LOG_FIELDS
from keytrail.sources.tables import Tables


def drop_repeats(hits: DataFrame) -> DataFrame:
    """Deduplicate hits within and across files. Only the log fields are kept."""
    return hits.select(
        *(name for name in hits.columns if name in LOG_FIELDS)
    ).distinct()


def times_in_seconds(hits: DataFrame) -> DataFrame:
    """Normalize numeric timestamps to ten-digit epoch seconds, so they sort numerically and millisecond values get a date."""
    hit_time = F.col("hit_time_gmt")
    return hits.withColumn(
        "hit_time_gmt",
        F.when(hit_time.rlike(r"\A[0-9]{13}\z"), F.substring(hit_time, 1, 10))
        .when(hit_time.rlike(r"\A[0-9]{1,9}\z"), F.lpad(hit_time, 10, "0"))
        .otherwise(hit_time),
    )


def purchases_among_codes(hits: DataFrame) -> DataFrame:
    """Treat any hit whose event list contains the purchase code as a purchase, dropping its other codes."""
    event_list = F.col("event_list")
    return hits.withColumn(
        "event_list",
        F.when(events.has_purchase_event(event_list), events.PURCHASE).otherwise(
            event_list
        ),
    )


def visitor_per_browser(hits: DataFrame) -> DataFrame:
    """Append the user agent to ``ip`` so that browsers sharing an IP address count as separate visitors."""
    return hits.withColumn(
        "ip", F.when(F.isnotnull("ip"), F.concat_ws("\t", "ip", "user_agent"))
    )


# The repairs by name, in the order in which they are applied.
REPAIRS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "repeats": drop_repeats,
    "times": times_in_seconds,
    "purchases": purchases_among_codes,
    "visitors": visitor_per_browser,
}


def repair(hits: DataFrame, names: Collection[str] = tuple(REPAIRS)) -> DataFrame:
    """Apply the named ``REPAIRS``."""
    if unknown := sorted(set(names) - set(REPAIRS)):
        raise ValueError(f"Unknown repairs {unknown}. Choose from {list(REPAIRS)}.")
    for name, apply_repair in REPAIRS.items():
        if name in names:
            hits = apply_repair(hits)
    return hits


def repaired_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword report from the stored log after applying all repairs."""
    tables = Tables(spark, data_dir)
    return sum_revenue_by_keyword(
        credit_searches(
            extract_touches(repair(tables.hits), tables.engines), tables.parser
        )
    )
