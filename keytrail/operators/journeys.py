"""Journeys: a visitor's hits up to and including a purchase.

The stages here (number, rank, join, summarize) produce the same report as ``credit``. They are more
expensive, but expose the intermediate results needed to audit a reported figure.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import events
from keytrail.operators.credit import credit_searches, sum_revenue_by_keyword
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.order_lines import parse_order_lines
from keytrail.operators.sequences import SLICE, SlicedSequences
from keytrail.operators.timeline import (
    HIT_ORDER,
    flag_hits,
    flag_purchases,
    build_timeline,
)
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize
from keytrail.sources.tables import Tables

JOURNEY_KEY = ("ip", "journey_num")

# Sentinel journey number assigned during ranking to a search that is superseded by a later search.
SUPERSEDED = -1


def number_journeys(
    flagged_hits: DataFrame, condition: Column | None = None, **count_flags: str
) -> SlicedSequences:
    """Add ``journey_num``, the count of the visitor's earlier purchases, to the hits that match ``condition``.

    Each ``count_flags`` entry (output column=flag column) adds a running count of earlier hits with that flag.
    """
    flags = {"journey_num": "is_purchase", **count_flags}
    timeline = build_timeline(flagged_hits, condition)
    numbered = timeline.with_preceding(
        **{name: (F.sum, F.col(flag).cast("int")) for name, flag in flags.items()}
    )
    return timeline.with_rows(numbered.fillna(0, list(flags)))


def journey_events(hits: DataFrame, engines: SearchEngines) -> SlicedSequences:
    """Return searches and purchases by journey, with only the columns needed for attribution.

    ``search_no`` numbers a visitor's searches from 0. Like ``referrer``, it is null on other hits. Searches
    with a null ip form one journey that never converts, so they get no credit but are still reported.
    """
    flagged_hits = flag_hits(
        hits, engines, events.is_purchase("event_list") & F.isnotnull("ip")
    )
    numbered = number_journeys(
        flagged_hits, F.expr("is_search OR is_purchase"), search_no="is_search"
    )
    search_exprs = (
        f"if(is_search, {name}, NULL) AS {name}" for name in ("search_no", "referrer")
    )
    columns = (
        *JOURNEY_KEY,
        SLICE,
        "hit_time_gmt",
        "is_search",
        "is_purchase",
        "order_value",
        *search_exprs,
    )
    return numbered.with_rows(numbered.rows.selectExpr(*columns))


def journey_outcome() -> list[Column]:
    """Return the ``converted`` and ``revenue`` aggregate expressions for a journey's hits."""
    return [
        F.max("is_purchase").alias("converted"),
        F.sum("order_value").alias("revenue"),
    ]


def get_latest_touches(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Return each journey's latest search, latest non-search referral and latest direct hit.

    Earlier searches are also kept, with their journey number set to ``SUPERSEDED``.
    """
    partition_cols = (*JOURNEY_KEY, "is_search")
    is_search = F.col("is_search")
    is_last = F.col("_is_last")
    journeys = number_journeys(flag_purchases(hits))
    slice_window = Window.partitionBy(*partition_cols, SLICE).orderBy(
        *map(F.desc, HIT_ORDER)
    )
    touches = (
        journeys.rows.withColumn("is_search", engines.matches("referrer"))
        .withColumn("_is_last", F.row_number().over(slice_window) == 1)
        .filter(is_last | is_search)
    )
    # Only the latest row of each slice is ranked across slices to find the latest in the journey.
    journey_window = Window.partitionBy(
        *partition_cols, F.when(~is_last, F.col(SLICE))
    ).orderBy(F.desc(SLICE))
    touches = journeys.stitch(
        touches, {"_is_last": is_last & (F.row_number().over(journey_window) == 1)}
    ).filter(is_last | is_search)

    ranked_hits = touches.withColumn(
        "journey_num", F.when(is_last, F.col("journey_num")).otherwise(SUPERSEDED)
    )
    return ranked_hits.select(
        *partition_cols, "is_purchase", "referrer", "product_list"
    )


def ranked_searches(ranked_hits: DataFrame) -> DataFrame:
    """Select the searches from the output of ``get_latest_touches``."""
    return ranked_hits.filter("is_search").select(*JOURNEY_KEY, "referrer")


def ranked_purchases(ranked_hits: DataFrame) -> DataFrame:
    """Select the purchases from numbered or ranked hits."""
    return ranked_hits.filter("is_purchase").select(*JOURNEY_KEY, "product_list")


def join_purchases(ranked_hits: DataFrame) -> DataFrame:
    """Left join each ranked search to the ``product_list`` of the purchase that ends its journey.

    Searches that are superseded or have a null ip never match. They share few join keys, so they are salted to avoid skew.
    """
    can_match = F.isnotnull("ip") & (F.col("journey_num") != SUPERSEDED)
    salt = F.when(can_match, 0).otherwise(F.hash("referrer", F.spark_partition_id()))
    searches = ranked_searches(ranked_hits).withColumn("_salt", salt)
    purchases = ranked_purchases(ranked_hits).withColumn("_salt", F.when(can_match, 0))
    return searches.join(purchases, [*JOURNEY_KEY, "_salt"], "left").drop("_salt")


def join_credited_products(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Return one row per search and attributed product; a search with none gets a single null product."""
    order_lines = parse_order_lines(
        credit_searches(hits, parser), "purchase_product_list"
    )
    return order_lines.select("referrer", "product", ENGINE, KEYWORD, "revenue")


def journey_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hit with its journey number. Hits with a null ip are treated as one visitor."""
    numbered = number_journeys(flag_purchases(Tables(spark, data_dir).hits)).rows
    return numbered.select(
        "ip", "hit_time_gmt", "referrer", "product_list", "is_purchase", "journey_num"
    )


def rank_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored log to each journey's latest hit of each type, plus its superseded searches."""
    tables = Tables(spark, data_dir)
    return get_latest_touches(tables.hits, tables.engines)


def search_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored search with the journey number it can be credited for, or ``SUPERSEDED``."""
    return ranked_searches(_rank_events(Tables(spark, data_dir)))


def purchase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored purchase with the journey that it ends."""
    return ranked_purchases(
        number_journeys(
            flag_purchases(Tables(spark, data_dir).hits), F.col("is_purchase")
        ).rows
    )


def journey_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored search to the product list of its journey's purchase."""
    return join_purchases(materialize(_rank_events(Tables(spark, data_dir)), "ranked"))


def summarize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword report's detail rows: each stored search with each product attributed to it."""
    tables = Tables(spark, data_dir)
    return join_credited_products(tables.hits, tables.parser)


def parse_referrer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the output of ``journey_join`` into one row of engine, keyword and revenue per product."""
    searches = Tables(spark, data_dir).parser.with_keyword(
        journey_join(spark, data_dir)
    )
    return parse_order_lines(searches).select(ENGINE, KEYWORD, "revenue")


def stepwise_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword report stage by stage, to reconcile against the direct report. The two must match."""
    return sum_revenue_by_keyword(parse_referrer_revenue(spark, data_dir))


def _rank_events(tables: Tables) -> DataFrame:
    flagged_hits = flag_hits(tables.hits, tables.engines)
    return get_latest_touches(
        flagged_hits.filter("is_search OR is_purchase"), tables.engines
    )
