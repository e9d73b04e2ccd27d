"""Last-touch attribution: each purchase is attributed to the last search in its journey.

Among a visitor's searches and purchases, that search is either the row before the purchase or the
purchase itself. All other hits can therefore be filtered out at the scan, and attribution needs
neither journey numbers nor a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.sequences import SlicedSequences
from keytrail.operators.timeline import flag_hits, build_timeline
from keytrail.schema import ENGINE, KEYWORD, REQUIRED_FIELDS
from keytrail.session import materialize
from keytrail.sources.tables import Tables


def extract_touches(
    hits: DataFrame, engines: SearchEngines, *extra_cols: str
) -> DataFrame:
    """Materialize the searches and purchases in ``hits``, with the required fields and ``extra_cols``.

    Attribution samples its input before reading it. That is cheap on Parquet, but text would be parsed twice.
    """
    touches = flag_hits(hits, engines).filter("is_search OR is_purchase")
    return materialize(touches.select(*extra_cols, *REQUIRED_FIELDS), "touches")


def credit_touches(
    flagged_hits: DataFrame,
    touch_col: str = "is_search",
    *,
    visitor: Sequence[str] = ("ip",),
    ties: Sequence[str] = (),
    from_purchase: Sequence[str] = (),
    from_previous: Sequence[str] = (),
) -> DataFrame:
    """Return each touch with the purchase attributed to it, if any.

    Adds ``credited``, ``revenue``, ``purchase_time`` and ``purchase_product_list``. A touch with a
    null ip is never credited.

    Args:
        flagged_hits: hits with the columns added by ``flag_purchases``.
        touch_col: the non-null boolean column that flags hits eligible for attribution.
        visitor: the columns that identify a visitor and partition the journeys.
        ties: additional log fields to keep, used as final tiebreakers when ordering hits.
        from_purchase: additional columns to copy from the attributed purchase, as ``purchase_<name>``.
        from_previous: columns to copy from the previous touch or purchase, as ``previous_<name>``.
    """
    events = build_timeline(
        flagged_hits, F.expr(f"{touch_col} OR is_purchase"), visitor, ties
    )
    return credit_timeline(
        events, touch_col, from_purchase=from_purchase, from_previous=from_previous
    )


def credit_timeline(
    events: SlicedSequences,
    touch_col: str = "is_search",
    *,
    from_purchase: Sequence[str] = (),
    from_previous: Sequence[str] = (),
) -> DataFrame:
    """Like ``credit_touches``, for a timeline that contains only touches and purchases."""
    purchase_cols = {
        f"purchase_{name}": name for name in ("product_list", *from_purchase)
    } | {"purchase_time": "hit_time_gmt"}
    lead_cols = (touch_col, "order_value", *purchase_cols.values())
    is_credited = f"ip IS NOT NULL AND (is_purchase OR next_{touch_col} IS FALSE)"

    def get_attributed_value(name: str, default: str = "NULL") -> Column:
        return F.expr(
            f"if({is_credited}, if(is_purchase, {name}, next_{name}), {default})"
        )

    attribution_cols = {
        "credited": F.expr(is_credited),
        "revenue": get_attributed_value("order_value", "0D"),
    }
    return (
        events.with_neighbours(from_previous, lead_cols)
        .filter(touch_col)
        .withColumns(
            attribution_cols
            | {
                name: get_attributed_value(source)
                for name, source in purchase_cols.items()
            }
        )
        .drop(*(f"next_{name}" for name in lead_cols))
    )


def credit_searches(
    hits: DataFrame, parser: ReferrerParser, **options: Sequence[str]
) -> DataFrame:
    """Return each search with its engine, keyword and attribution. ``options`` are passed to ``credit_touches``."""
    return parser.with_keyword(credit_touches(flag_hits(hits, parser), **options))


def parsed_events(hits: DataFrame, parser: ReferrerParser) -> SlicedSequences:
    """Build the timeline of searches and purchases with ``search_keyword``, for comparing adjacent events."""
    events = build_timeline(
        flag_hits(hits.filter(F.isnotnull("ip")), parser),
        F.expr("is_search OR is_purchase"),
    )
    return events.with_rows(parser.with_keyword(events.rows))


def credit_purchases(
    flagged_hits: DataFrame, visitor: Sequence[str] = ("ip",)
) -> DataFrame:
    """Return each purchase with the ``search_time`` and ``search_referrer`` of its credited search, or nulls."""
    is_search = F.col("is_search")
    is_purchase = F.col("is_purchase")
    lag_cols = ("is_purchase", "hit_time_gmt", "referrer")

    def get_search_value(name: str) -> Column:
        value = F.when(is_search, F.col(name)).when(
            ~F.col("previous_is_purchase"), F.col(f"previous_{name}")
        )
        return F.when(F.isnotnull("ip"), value)

    return (
        build_timeline(flagged_hits, is_search | is_purchase, visitor)
        .with_neighbours(previous=lag_cols)
        .filter(is_purchase)
        .withColumns(
            {
                "search_time": get_search_value("hit_time_gmt"),
                "search_referrer": get_search_value("referrer"),
            }
        )
        .drop(*(f"previous_{name}" for name in lag_cols))
    )


def sum_revenue_by_keyword(searches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the keyword report: total revenue grouped by the ``per`` columns, engine and keyword."""
    return searches.groupBy(*per, ENGINE, KEYWORD).agg(
        F.sum("revenue").alias("revenue")
    )


def report_per_file(
    hits: DataFrame, parser: ReferrerParser, file_col: str
) -> DataFrame:
    """Build one keyword report per value of ``file_col``. Journeys never span files."""
    return sum_revenue_by_keyword(
        credit_searches(hits, parser, visitor=("ip", file_col)), per=(file_col,)
    )


def report_order() -> list[Column]:
    """Return the sort order for published reports."""
    return [F.desc("revenue"), F.asc(ENGINE), F.asc(KEYWORD)]


def outcomes() -> list[Column]:
    """Return the ``orders`` and ``revenue`` aggregate expressions for credited touches."""
    return [F.count_if("credited").alias("orders"), F.sum("revenue").alias("revenue")]


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored search with the purchase attributed to it, if any."""
    tables = Tables(spark, data_dir)
    products = F.col("purchase_product_list").alias("product_list")
    return credit_searches(tables.hits, tables.parser).select(
        "ip",
        "hit_time_gmt",
        ENGINE,
        KEYWORD,
        "credited",
        "purchase_time",
        products,
        "revenue",
    )


def keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword report from all stored hits, without reading or writing tab-delimited files."""
    return sum_revenue_by_keyword(last_touch_attribution(spark, data_dir)).orderBy(
        *report_order()
    )
