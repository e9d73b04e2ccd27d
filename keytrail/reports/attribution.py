"""Alternatives to last-touch attribution, and attribution to engines, channels and site searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, keywords, times, urls
from keytrail.functions.aggregates import count_as, sums
from keytrail.functions.text import lower
from keytrail.operators.credit import credit_touches, last_touch_attribution, outcomes
from keytrail.operators.domains import SuffixRules
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.journeys import JOURNEY_KEY, journey_events, journey_outcome
from keytrail.operators.sequences import SLICE
from keytrail.operators.timeline import flag_hits, flag_purchases, build_timeline
from keytrail.schema import ENGINE, KEYWORD
from keytrail.sources.tables import Tables

LOOKBACK_HOURS = (1, 24, 168, 720)
HALF_LIFE = times.WEEK

# Position-based weight given to each of the first and last searches in a journey with three or more.
ENDPOINT_WEIGHT = 0.4

# Query parameter that holds the search term on the shop's own search page.
SITE_SEARCH_PARAM = "k"


def attribute_first_and_last_touch(
    hits: DataFrame, parser: ReferrerParser
) -> DataFrame:
    """Compute keyword revenue under first-touch and last-touch attribution."""
    attributed = _searches_with_journey(hits, parser).selectExpr(
        "referrer",
        "if(search_no = first_no, value, 0) AS first_touch_revenue",
        "if(search_no = last_no, value, 0) AS last_touch_revenue",
    )
    return _sum_amounts_by_keyword(parser, attributed)


def attribute_linear_and_position(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Compute keyword revenue under linear and position-based attribution."""
    value = F.col("value")
    search_count = F.expr("last_no - first_no + 1")
    position_revenue = (
        F.when(search_count <= 2, value / search_count)
        .when(F.expr("search_no IN (first_no, last_no)"), value * ENDPOINT_WEIGHT)
        .otherwise(value * (1 - 2 * ENDPOINT_WEIGHT) / (search_count - 2))
    )
    attributed = _searches_with_journey(hits, parser).select(
        "referrer",
        (value / search_count).alias("linear_revenue"),
        position_revenue.alias("position_revenue"),
    )
    return _sum_amounts_by_keyword(parser, attributed)


def attribute_time_decay(
    hits: DataFrame, parser: ReferrerParser, half_life: int = HALF_LIFE
) -> DataFrame:
    """Compute time-decay keyword revenue, halving a timestamped search's weight every ``half_life`` seconds.

    Age is measured from the journey's last search. This gives the same shares as measuring from the
    purchase, and prevents the weights from all underflowing to zero.
    """
    journeys = journey_events(hits.filter(times.seconds().isNotNull()), parser)
    searched_at = F.when(F.col("is_search"), times.seconds())
    weighted = (
        journeys.with_totals(
            JOURNEY_KEY,
            value=(F.sum, F.col("order_value")),
            latest=(F.max, searched_at),
        )
        .filter("is_search")
        .withColumn("weight", F.pow(0.5, (F.col("latest") - searched_at) / half_life))
        .select(*JOURNEY_KEY, SLICE, "referrer", "value", "weight")
    )
    shares = journeys.with_rows(weighted).with_totals(
        JOURNEY_KEY, weights=(F.sum, F.col("weight"))
    )
    return _sum_amounts_by_keyword(
        parser, shares.selectExpr("referrer", "value * weight / weights AS revenue")
    )


def attribute_by_lookback_window(
    searches: DataFrame, lookback_hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """Compute orders and revenue per keyword for each attribution window in ``lookback_hours``."""
    delay = times.seconds("purchase_time") - times.seconds("hit_time_gmt")

    def aggregate_window(window_hours: int) -> Column:
        in_window = F.col("delay") <= window_hours * times.HOUR
        return F.struct(
            F.lit(window_hours).alias("window_hours"),
            F.count_if(in_window).alias("orders"),
            F.sum(F.when(in_window, F.col("revenue")).otherwise(0.0)).alias("revenue"),
        )

    return (
        searches.withColumn("delay", delay)
        .groupBy(ENGINE, KEYWORD)
        .agg(F.array(*map(aggregate_window, lookback_hours)).alias("windows"))
        .select(ENGINE, KEYWORD, F.inline("windows"))
    )


def compare_purchase_rules(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Compare the standard keyword report with one that accepts a purchase code anywhere in the event list."""
    standard = credit_touches(flag_hits(hits, parser))
    lenient = credit_touches(
        flag_hits(hits, parser, events.has_purchase_event("event_list"))
    )
    return _sum_amounts_by_keyword(
        parser,
        standard.selectExpr("referrer", "revenue AS standard_revenue"),
        lenient.filter("credited").selectExpr(
            "referrer", "revenue AS any_event_revenue"
        ),
    )


def compare_visitor_rules(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Compare keyword revenue with visitors keyed by IP alone and by IP and user agent."""
    flagged = flag_hits(hits, parser)
    by_browser = credit_touches(flagged, visitor=("ip", "user_agent"))
    return _sum_amounts_by_keyword(
        parser,
        credit_touches(flagged).selectExpr("referrer", "revenue AS ip_revenue"),
        by_browser.filter("credited").selectExpr(
            "referrer", "revenue AS browser_revenue"
        ),
    )


def count_closes_and_assists(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Count last-touch (closed) and assisted conversions per keyword, and sum their revenue."""
    return (
        parser.with_keyword(_searches_with_journey(hits, parser).filter("converted"))
        .groupBy(*JOURNEY_KEY, ENGINE, KEYWORD)
        .agg(
            F.expr("any(search_no = last_no) AS closes"), F.max("value").alias("value")
        )
        .groupBy(ENGINE, KEYWORD)
        .agg(
            F.expr("count_if(closes) AS closed_orders"),
            F.expr("count_if(NOT closes) AS assisted_orders"),
            F.expr("sum(if(closes, value, 0)) AS closed_revenue"),
            F.expr("sum(if(closes, 0, value)) AS assisted_revenue"),
        )
    )


def compute_shapley_values(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Compute each engine's Shapley value, valuing a coalition at the revenue of journeys that use only its engines.

    This game is a sum of unanimity games, one per journey, and the Shapley value of a unanimity game
    is an even split among its members, so coalitions never need to be enumerated.
    """
    journeys = journey_events(hits, parser)
    by_engine = parser.with_engine(journeys.rows).groupBy(
        *JOURNEY_KEY, "is_search", ENGINE
    )
    journey_engines = journeys.with_rows(
        by_engine.agg(*journey_outcome(), F.max(SLICE).alias(SLICE))
    ).with_totals(
        JOURNEY_KEY,
        won=(F.max, F.col("converted")),
        value=(F.sum, F.col("revenue")),
        engines=(F.sum, F.col("is_search").cast("int")),
    )
    return (
        journey_engines.filter("is_search")
        .groupBy(ENGINE)
        .agg(
            F.count_if("won").alias("orders"),
            F.expr("sum(value / engines) AS shapley_revenue"),
        )
    )


def with_channel(hits: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Add ``channel``: the lowercase referrer domain for external referrals, otherwise null."""
    df = hits
    for url_col, domain_col in (("referrer", "_from"), ("page_url", "_to")):
        df = suffixes.with_domain(
            df,
            F.when(may_have_external_referrer(), lower(urls.host(url_col))),
            domain_col,
        )
    return df.selectExpr(
        *hits.columns,
        "if(_from != '' AND _to != '' AND _from != _to, _from, NULL) AS channel"
    )


def may_have_external_referrer() -> Column:
    """Return a cheap prefilter that matches every hit with a channel, with few false positives."""
    return ~urls.shares_authority_prefix("referrer", "page_url")


def attribute_channels(hits: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Attribute each purchase's revenue to its last external referrer, or to '(direct)' if there is none."""
    is_entry = F.isnotnull("channel")
    is_purchase = F.col("is_purchase")
    candidates = build_timeline(
        flag_purchases(hits),
        may_have_external_referrer() | is_purchase,
        ties=("page_url",),
    )
    touches = with_channel(candidates.rows, suffixes).filter(is_entry | is_purchase)
    with_previous = candidates.with_rows(touches).with_neighbours(
        previous=("channel", "is_purchase")
    )

    last_entry = F.coalesce(
        "channel", F.when(~F.col("previous_is_purchase"), F.col("previous_channel"))
    )
    attributed_channel = F.when(
        is_purchase,
        F.coalesce(F.when(F.isnotnull("ip"), last_entry), F.lit("(direct)")),
    )
    return (
        with_previous.withColumn("earner", attributed_channel)
        .selectExpr(
            "stack(2, channel, 1, 0, 0D, earner, 0, 1, order_value) AS (channel, entries, orders, revenue)"
        )
        .filter(F.isnotnull("channel"))
        .groupBy("channel")
        .agg(*sums("entries", "orders", "revenue"))
    )


def attribute_site_searches(
    hits: DataFrame, query_param: str = SITE_SEARCH_PARAM
) -> DataFrame:
    """Compute last-touch attribution for on-site search terms."""
    with_terms = flag_purchases(hits).withColumn(
        "typed", urls.raw_param("page_url", query_param)
    )
    flagged = with_terms.withColumn(
        "is_site_search", F.coalesce(F.col("typed") != "", F.lit(False))
    )
    return (
        credit_touches(flagged, "is_site_search", ties=("page_url",))
        .groupBy(keywords.normalize_keyword(urls.form_decode("typed")).alias("term"))
        .agg(count_as("searches"), *outcomes())
    )


def _searches_with_journey(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Return searches with the journey-level aggregates ``converted``, ``value``, ``first_no`` and ``last_no``."""
    enriched = journey_events(hits, engines).with_totals(
        JOURNEY_KEY,
        converted=(F.max, F.col("is_purchase")),
        value=(F.sum, F.col("order_value")),
        first_no=(F.min, F.col("search_no")),
        last_no=(F.max, F.col("search_no")),
    )
    return enriched.filter("is_search")


def _sum_amounts_by_keyword(
    parser: ReferrerParser, df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Union (referrer, amounts...) DataFrames and sum their amount columns by engine and keyword."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    amount_cols = [name for name in df.columns if name != "referrer"]
    agg_exprs = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in amount_cols
    )
    return parser.with_keyword(df).groupBy(ENGINE, KEYWORD).agg(*agg_exprs)


def first_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch and last-touch revenue for the stored log."""
    tables = Tables(spark, data_dir)
    return attribute_first_and_last_touch(tables.hits, tables.parser)


def multi_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report linear and position-based revenue for the stored log."""
    tables = Tables(spark, data_dir)
    return attribute_linear_and_position(tables.hits, tables.parser)


def time_decay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time-decay revenue for the stored log, using a one-week half-life."""
    tables = Tables(spark, data_dir)
    return attribute_time_decay(tables.hits, tables.parser)


def lookback_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for the stored log under 1-hour, 1-day, 7-day and 30-day lookback windows."""
    return attribute_by_lookback_window(last_touch_attribution(spark, data_dir))


def any_event_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the revenue that the stored log's report misses by requiring the purchase code to be the only event."""
    tables = Tables(spark, data_dir)
    return compare_purchase_rules(tables.hits, tables.parser)


def browser_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the stored log's report changes when the visitor key includes the user agent."""
    tables = Tables(spark, data_dir)
    return compare_visitor_rules(tables.hits, tables.parser)


def keyword_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last-touch and assisted conversions per keyword for the stored log."""
    tables = Tables(spark, data_dir)
    return count_closes_and_assists(tables.hits, tables.parser)


def shapley_engine_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the stored log's search revenue to engines by Shapley value."""
    tables = Tables(spark, data_dir)
    return compute_shapley_values(tables.hits, tables.parser)


def referrer_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all revenue in the stored log by referring site, to compare engines with other traffic."""
    tables = Tables(spark, data_dir)
    return attribute_channels(tables.hits, tables.suffixes)


def site_search_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored log's revenue by last on-site search term."""
    return attribute_site_searches(Tables(spark, data_dir).hits)
