"""Keyword and search engine performance reports.

Unless noted otherwise, the functions take the output of ``credit_searches``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import keywords, money, times
from keytrail.functions.aggregates import count_as, sums, wilson_interval
from keytrail.operators.credit import (
    credit_timeline,
    credit_searches,
    credit_touches,
    last_touch_attribution,
    outcomes,
    parsed_events,
)
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.ranking import leaders, total
from keytrail.operators.sequences import SlicedSequences
from keytrail.operators.timeline import flag_hits
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize
from keytrail.sources.tables import Tables

REFORMULATION_WINDOW_SECONDS = 30 * times.MINUTE
GEO_COLUMNS = ("geo_country", "geo_region", "geo_city")


def engine_shares(searches: DataFrame, engines: SearchEngines) -> DataFrame:
    """Compute each engine's traffic, revenue and share of total search revenue."""
    by_engine = materialize(_with_keyword_count(searches, ENGINE), "engines")
    return by_engine.select(
        ENGINE,
        engines.lists(ENGINE).alias("listed"),
        "searches",
        "keywords",
        "orders",
        "revenue",
        money.share(F.col("revenue"), total(by_engine, "revenue")).alias(
            "revenue_share"
        ),
    )


def conversion_rates(searches: DataFrame) -> DataFrame:
    """Compute conversion rates per engine and keyword, with a Wilson lower bound that penalizes small samples."""
    trials = F.col("searches")
    orders = F.col("orders")
    lower_bound, _ = wilson_interval(orders, trials)
    return (
        searches.groupBy(ENGINE, KEYWORD)
        .agg(
            count_as("searches"), F.count_distinct("ip").alias("visitors"), *outcomes()
        )
        .withColumns(
            {
                "conversion_rate": orders / trials,
                "conversion_low": lower_bound,
                "average_order": F.try_divide("revenue", orders),
            }
        )
    )


def get_top_keywords(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each engine's ``top_n`` known keywords by revenue, among those earning at least one cent."""
    positive_revenue = revenue_in_cents(searches, ENGINE).filter("cents > 0")
    top_keywords = leaders(
        positive_revenue, top_n, (F.desc("cents"), KEYWORD), per=(ENGINE,)
    )
    return top_keywords.selectExpr(ENGINE, "place", KEYWORD, "cents / 100 AS revenue")


def revenue_in_cents(searches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum revenue as whole ``cents``, grouped by ``group_cols`` and known keyword."""
    known_searches = searches.filter(keywords.is_known())
    return known_searches.groupBy(*group_cols, KEYWORD).agg(
        money.cents(F.sum("revenue")).alias("cents")
    )


def cumulative_revenue_shares(searches: DataFrame) -> DataFrame:
    """Rank all known keywords by revenue, with cumulative revenue and its share of the total."""
    ranking = SlicedSequences.by_ranges(
        revenue_in_cents(searches), key=(), order=(F.desc("cents"), KEYWORD)
    )
    ranked = ranking.with_preceding(
        ahead=(F.sum, F.lit(1)), cents_ahead=(F.sum, F.col("cents"))
    )
    cumulative_cents = F.col("cents_ahead") + F.col("cents")
    return ranked.fillna(0, ["ahead", "cents_ahead"]).select(
        KEYWORD,
        (F.col("cents") / 100).alias("revenue"),
        (F.col("ahead") + 1).alias("place"),
        (cumulative_cents / 100).alias("running_revenue"),
        money.share(cumulative_cents, total(ranking.rows, "cents")).alias(
            "running_share"
        ),
    )


def daily_trend(searches: DataFrame) -> DataFrame:
    """Aggregate searches and revenue by engine, keyword and search date, with trailing seven-day totals."""
    trailing_window = (
        Window.partitionBy(ENGINE, KEYWORD)
        .orderBy(F.unix_date("search_date"))
        .rangeBetween(-6, 0)
    )
    return (
        searches.withColumn("search_date", times.hit_day())
        .filter(F.isnotnull("search_date"))
        .groupBy(ENGINE, KEYWORD, "search_date")
        .agg(count_as("searches"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                f"{metric}_7d": F.sum(metric).over(trailing_window)
                for metric in ("searches", "revenue")
            }
        )
    )


def weekly_movers(searches: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the keywords with the largest week-over-week revenue gains and losses, where both weeks have sales."""
    with_week = searches.withColumn(
        "week_start", times.week_of(times.hit_day("purchase_time"))
    )
    weekly_revenue = materialize(
        revenue_in_cents(with_week.filter(F.isnotnull("week_start")), "week_start"),
        "weeks",
    )

    # Emit each week's revenue twice: as that week's current value and as the next week's previous value.
    stacked = weekly_revenue.selectExpr(
        KEYWORD,
        "stack(2, week_start, cents, NULL, date_add(week_start, 7), NULL, cents) AS (week_start, now, before)",
    )
    weeks = stacked.groupBy("week_start").agg(
        F.expr("count(now) > 0 AND count(before) > 0 AS is_comparable")
    )
    changes = (
        stacked.fillna(0)
        .groupBy("week_start", KEYWORD)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .filter("now != before")
        .join(weeks.filter("is_comparable"), "week_start", "left_semi")
        .withColumn("direction", F.expr("if(now > before, 'up', 'down')"))
    )
    top_movers = leaders(
        changes,
        top_n,
        (F.expr("abs(now - before)").desc(), KEYWORD),
        per=("week_start", "direction"),
    )
    return top_movers.selectExpr(
        "week_start",
        "direction",
        "place",
        KEYWORD,
        "before / 100 AS previous_revenue",
        "now / 100 AS revenue",
        "(now - before) / 100 AS delta",
    )


def term_revenue(searches: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue for each unigram and bigram in known keywords."""
    words = F.col("words")
    return (
        searches.filter(keywords.is_known())
        .groupBy(KEYWORD)
        .agg(count_as("searches"), *outcomes())
        .withColumn("words", keywords.words())
        .withColumn("term", F.explode(F.array_union(words, keywords.bigrams(words))))
        .groupBy(
            "term", F.when(F.col("term").contains(" "), 2).otherwise(1).alias("words")
        )
        .agg(count_as("keywords"), *sums("searches", "orders", "revenue"))
    )


def landing_pages(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Aggregate search traffic and revenue in ``hits`` by engine and landing page."""
    return _with_keyword_count(
        credit_searches(hits, parser, ties=("pagename",)), ENGINE, "pagename"
    )


def roll_up_by_geo(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Roll up search traffic and revenue in ``hits`` by city, region and country, with a grand total.

    ``depth`` is the number of geo columns grouped on, which distinguishes a subtotal from an unknown location.
    """
    return (
        credit_touches(flag_hits(hits, engines), ties=GEO_COLUMNS)
        .groupBy(*GEO_COLUMNS, "ip")
        .agg(count_as("searches"), *outcomes())
        .rollup(*GEO_COLUMNS)
        .agg(
            (len(GEO_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_distinct("ip").alias("visitors"),
            *sums("searches", "orders", "revenue"),
        )
        .select("depth", *GEO_COLUMNS, "searches", "visitors", "orders", "revenue")
    )


def reformulations(
    hits: DataFrame,
    parser: ReferrerParser,
    max_gap_seconds: int = REFORMULATION_WINDOW_SECONDS,
) -> DataFrame:
    """Count how often one known keyword directly follows another in a journey, with the resulting orders and revenue."""
    searches = credit_timeline(
        parsed_events(hits, parser),
        from_previous=(KEYWORD, "hit_time_gmt", "is_purchase"),
    )
    is_reformulation = (
        ~F.col("previous_is_purchase")
        & keywords.is_known(f"previous_{KEYWORD}")
        & keywords.is_known()
        & (F.col(f"previous_{KEYWORD}") != F.col(KEYWORD))
        & (times.seconds() - times.seconds("previous_hit_time_gmt") <= max_gap_seconds)
    )
    return (
        searches.filter(is_reformulation)
        .groupBy(
            F.col(f"previous_{KEYWORD}").alias("from_keyword"),
            F.col(KEYWORD).alias("to_keyword"),
        )
        .agg(
            count_as("reformulations"),
            F.count_distinct("ip").alias("visitors"),
            *outcomes(),
        )
    )


def _with_keyword_count(searches: DataFrame, *group_cols: str) -> DataFrame:
    known_keyword_count = F.count_distinct(
        F.when(keywords.is_known(), F.col(KEYWORD))
    ).alias("keywords")
    return searches.groupBy(*group_cols).agg(
        count_as("searches"), known_keyword_count, *outcomes()
    )


def engine_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share per engine for the stored log."""
    tables = Tables(spark, data_dir)
    return engine_shares(credit_searches(tables.hits, tables.parser), tables.engines)


def keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, conversion rate and average order value for every keyword in the stored log."""
    return conversion_rates(last_touch_attribution(spark, data_dir))


def top_keywords_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's top ten keywords by revenue in the stored log."""
    return get_top_keywords(last_touch_attribution(spark, data_dir))


def keyword_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored log's keywords by revenue, with their cumulative revenue share."""
    return cumulative_revenue_shares(last_touch_attribution(spark, data_dir))


def daily_keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily searches and revenue for the stored log's keywords."""
    return daily_trend(last_touch_attribution(spark, data_dir))


def weekly_keyword_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty keywords by revenue gain and by revenue loss for each week of the stored log."""
    return weekly_movers(last_touch_attribution(spark, data_dir))


def keyword_term_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by keyword unigram and bigram for the stored log."""
    return term_revenue(last_touch_attribution(spark, data_dir))


def landing_page_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search revenue by landing page for the stored log."""
    tables = Tables(spark, data_dir)
    return landing_pages(tables.hits, tables.parser)


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's search revenue by location, with subtotals."""
    tables = Tables(spark, data_dir)
    return roll_up_by_geo(tables.hits, tables.engines)


def keyword_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored log's query reformulations made within 30 minutes of the previous search."""
    tables = Tables(spark, data_dir)
    return reformulations(tables.hits, tables.parser)
