"""Reports on visitor journeys from search to purchase."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import events, times
from keytrail.functions.aggregates import count_as
from keytrail.operators.credit import last_touch_attribution
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.journeys import (
    JOURNEY_KEY,
    journey_events,
    journey_outcome,
    number_journeys,
)
from keytrail.operators.sequences import (
    SLICE,
    SlicedSequences,
    with_salt,
    with_group_totals,
)
from keytrail.operators.timeline import (
    clear_browsing_fields,
    flag_hits,
    search_sort_key,
)
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, scratch_folder, write_table
from keytrail.sources.tables import Tables

PATH_SEPARATOR = " > "


def summarize_journeys(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Return one row per journey with its time range, first and last search, and outcome."""
    numbered_hits = number_journeys(
        clear_browsing_fields(flag_hits(hits.filter(F.isnotnull("ip")), parser))
    ).rows
    journeys = (
        numbered_hits.withColumns(
            {"second": times.seconds(), "search": search_sort_key()}
        )
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.timestamp_seconds(F.min("second")).alias("started_at"),
            F.timestamp_seconds(F.max("second")).alias("ended_at"),
            count_as("hits"),
            F.count_if("is_search").alias("searches"),
            F.min("search")["referrer"].alias("first_referrer"),
            F.max("search")["referrer"].alias("last_referrer"),
            *journey_outcome(),
        )
    )
    for prefix in ("first", "last"):
        parsed = parser.with_keyword(
            journeys.withColumnRenamed(f"{prefix}_referrer", "referrer")
        ).drop("referrer")
        journeys = parsed.withColumnsRenamed(
            {KEYWORD: f"{prefix}_keyword", ENGINE: f"{prefix}_engine"}
        )
    return journeys.select(
        *JOURNEY_KEY,
        "started_at",
        "ended_at",
        "hits",
        "searches",
        "first_keyword",
        "last_keyword",
        "last_engine",
        "converted",
        "revenue",
    )


def build_funnel(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Count the journeys that reach each funnel stage in order, grouped by the engine of the first search.

    Hits without a timestamp are excluded. A search, view, cart and checkout sequence exists if the
    first view at or after the search is no later than the last cart add at or before the last checkout.
    Checking from both ends takes two passes instead of four.
    """
    hit_time = F.col("second")
    stages = {
        "view": events.PRODUCT_VIEW,
        "cart": events.CART_ADD,
        "checkout": events.CHECKOUT,
    }
    timestamped_hits = hits.withColumn("second", times.seconds()).dropna(
        subset=["ip", "second"]
    )
    flagged_hits = clear_browsing_fields(
        flag_hits(timestamped_hits, parser)
    ).withColumns(
        {
            stage: F.when(events.has_event("event_list", code), hit_time)
            for stage, code in stages.items()
        }
    )
    timeline = number_journeys(
        flagged_hits,
        F.col("is_search") | F.col("is_purchase") | F.coalesce(*stages).isNotNull(),
    )
    funnel_events = timeline.rows.select(
        *JOURNEY_KEY, SLICE, *stages, "is_purchase", search_sort_key().alias("search")
    )

    view_time = F.col("view")
    cart_time = F.col("cart")
    first_search_agg = (F.min, F.col("search.hit_time_gmt").cast("bigint"))
    journeys = (
        timeline.with_rows(funnel_events)
        .with_totals(
            JOURNEY_KEY,
            searched=first_search_agg,
            last_checkout=(F.max, F.col("checkout")),
        )
        .filter(F.isnotnull("searched"))
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.min("search")["referrer"].alias("referrer"),
            F.min(F.when(view_time >= F.col("searched"), view_time)).alias("view"),
            F.max(cart_time).alias("cart"),
            F.max(F.when(cart_time <= F.col("last_checkout"), cart_time)).alias(
                "cart_taken"
            ),
            F.max("is_purchase").alias("converted"),
        )
    )
    checked_out = view_time <= F.col("cart_taken")
    return (
        parser.with_engine(journeys)
        .groupBy(ENGINE)
        .agg(
            count_as("journeys"),
            F.count(view_time).alias("viewed"),
            F.count_if(view_time <= cart_time).alias("carted"),
            F.count_if(checked_out).alias("checked_out"),
            F.count_if(checked_out & F.col("converted")).alias("bought"),
        )
    )


def summarize_purchase_delays(searches: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum time to purchase per engine.

    Percentiles are derived from a cumulative count over the distinct delays.
    """
    delay, orders = F.col("delay"), F.col("orders")
    histogram = materialize(
        searches.withColumn(
            "delay", times.seconds("purchase_time") - times.seconds("hit_time_gmt")
        )
        .filter(delay.isNotNull())
        .groupBy(ENGINE, "delay")
        .agg(count_as("orders"))
        .withColumn(SLICE, F.floor(delay / times.DAY)),
        "delays",
    )
    with_totals = with_group_totals(histogram, (ENGINE,), all_orders=(F.sum, orders))
    cumulative = SlicedSequences(
        with_totals, (ENGINE,), ("delay",), is_cut=F.lit(True)
    ).with_preceding(quicker=(F.sum, orders))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (F.col("quicker") + orders) * 100 >= F.col("all_orders") * percent,
                delay,
            )
        )

    return (
        cumulative.fillna({"quicker": 0})
        .groupBy(ENGINE)
        .agg(
            F.sum(orders).alias("orders"),
            (F.sum(delay.cast("double") * orders) / F.sum(orders)).alias(
                "mean_seconds"
            ),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def summarize_engine_paths(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Aggregate journeys, orders and revenue by engine sequence, collapsing consecutive duplicates.

    Duplicates are collapsed within each slice first, so the array collected for a journey is not
    much larger than its final path.
    """
    slice_window = Window.partitionBy(*JOURNEY_KEY, SLICE).orderBy("search_no")
    is_engine_change = F.col("is_search") & ~F.col(ENGINE).eqNullSafe(
        F.lag(ENGINE).over(slice_window)
    )
    engines = F.col("engines")
    journeys = (
        parser.with_engine(journey_events(hits.filter(F.isnotnull("ip")), parser).rows)
        .withColumn("step", F.when(is_engine_change, F.struct("search_no", ENGINE)))
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.sort_array(F.collect_list("step"))[ENGINE].alias("engines"),
            *journey_outcome(),
        )
        .filter(F.size(engines) > 0)
    )
    collapsed_path = F.filter(
        engines, lambda engine, index: ~engine.eqNullSafe(F.get(engines, index - 1))
    )
    return journeys.groupBy(
        F.concat_ws(PATH_SEPARATOR, collapsed_path).alias("path")
    ).agg(
        count_as("journeys"),
        F.count_if("converted").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def build_cohorts(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Aggregate weekly activity and revenue from each visitor's first search onward, by acquisition engine and week."""
    hit_time = F.col("second")
    flagged_hits = flag_hits(
        hits.withColumn("second", times.seconds()).dropna(subset=["ip", "second"]),
        parser,
    )

    # Keep purchase timestamps so that purchases before the first search can be excluded.
    week = times.week_of(times.day_of(hit_time))
    purchase_time = F.when(F.col("is_purchase"), hit_time)
    activity = flagged_hits.groupBy(
        "ip", week.alias("week"), purchase_time.alias("bought_at")
    ).agg(
        F.max(hit_time).alias("last_seen"),
        F.sum("order_value").alias("revenue"),
        F.min(search_sort_key()).alias("search"),
    )
    activity = materialize(with_salt(activity, "bought_at"), "activity")
    with_first_search = with_group_totals(
        activity, ("ip",), first=(F.min, F.col("search"))
    )
    acquired_at = F.col("first.hit_time_gmt").cast("bigint")
    visitor_weeks = (
        with_first_search.filter(F.col("last_seen") >= acquired_at)
        .groupBy(
            "ip",
            "week",
            F.col("first.referrer"),
            times.week_of(times.day_of(acquired_at)).alias("cohort_week"),
        )
        .agg(F.max("bought_at").alias("bought_at"), F.sum("revenue").alias("revenue"))
    )
    return (
        parser.with_engine(visitor_weeks)
        .groupBy(
            ENGINE,
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count_as("active"),
            F.count("bought_at").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active").over(Window.partitionBy(ENGINE, "cohort_week")),
        )
        .select(
            ENGINE,
            "cohort_week",
            "week_no",
            "cohort_size",
            "active",
            "buyers",
            "revenue",
        )
    )


def journey_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored log's journeys to a new table at ``output`` and return that table."""
    tables = Tables(spark, data_dir)
    return write_table(
        summarize_journeys(tables.hits, tables.parser),
        output or scratch_folder(spark, "journeys"),
    )


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search-to-purchase funnel per engine for the stored log."""
    tables = Tables(spark, data_dir)
    return build_funnel(tables.hits, tables.parser)


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from last search to purchase per engine for the stored log."""
    return summarize_purchase_delays(last_touch_attribution(spark, data_dir))


def engine_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored log's journeys by search engine sequence."""
    tables = Tables(spark, data_dir)
    return summarize_engine_paths(tables.hits, tables.parser)


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity and revenue by first-search cohort for the stored log."""
    tables = Tables(spark, data_dir)
    return build_cohorts(tables.hits, tables.parser)
