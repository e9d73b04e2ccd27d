"""Audits of the keyword report: data quality issues in the log, and the effects of the report's own rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import events, keywords, money, products, times, urls
from keytrail.functions.aggregates import count_as, sums
from keytrail.functions.digests import fingerprint
from keytrail.functions.text import lower
from keytrail.operators.credit import credit_purchases, credit_searches, credit_touches
from keytrail.operators.engines import DEFAULT_PARAM, ReferrerParser, SearchEngines
from keytrail.operators.order_lines import parse_order_lines
from keytrail.operators.referrers import explode_params
from keytrail.operators.timeline import flag_hits, flag_purchases, build_timeline
from keytrail.reports.attribution import may_have_external_referrer, with_channel
from keytrail.schema import ENGINE, KEYWORD, LOG_FIELDS
from keytrail.session import materialize, scratch_folder, write_table
from keytrail.sources.tables import Tables

# An IP is considered shared if it has at least this many browsers, or this many hits in one minute.
SHARED_IP_BROWSER_THRESHOLD = 5
SHARED_IP_HITS_PER_MINUTE = 20

# Minimum number of distinct known keywords for a query parameter to count as a keyword parameter.
MIN_KNOWN_KEYWORDS = 3


def count_issues_per_file(hits: DataFrame) -> DataFrame:
    """Count the data quality issues that distort attribution in each source file."""
    is_purchase = events.is_purchase("event_list")
    issue_flags = {
        "null_ips": F.isnull("ip"),
        "untimed": times.seconds().isNull(),
        "no_referrer": F.isnull("referrer") | (F.col("referrer") == ""),
        "missed_purchases": ~is_purchase & events.has_purchase_event("event_list"),
        "malformed_orders": is_purchase & products.has_malformed("product_list"),
    }
    # Detect duplicates by row hash to reduce the amount of shuffled data.
    row_hash = fingerprint(*map(F.col, LOG_FIELDS))
    return (
        hits.withColumns({"digest": row_hash, **issue_flags})
        .groupBy("source_file")
        .agg(
            count_as("hits"),
            (F.count("*") - F.count_distinct("digest")).alias("repeated_rows"),
            *(F.count_if(name).alias(name) for name in issue_flags),
        )
    )


def find_malformed_lines(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Return order lines with unparseable revenue. Those in attributed purchases fail a strict run."""
    return (
        parse_order_lines(credit_purchases(flag_hits(hits, engines)))
        .filter(F.isnotnull("reason"))
        .withColumn("credited", F.isnotnull("search_referrer"))
        .select("ip", "hit_time_gmt", "product_no", "product", "reason", "credited")
    )


def reconcile_purchases(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Aggregate all purchases by day and outcome: credited to a search, or the reason they are unattributed."""
    is_search = F.col("is_search")
    is_purchase = F.col("is_purchase")
    touches = build_timeline(
        flag_hits(hits, engines), is_search | is_purchase
    ).with_preceding(
        has_searched=(F.max, is_search),
        previous=(F.max, F.struct("hit_time_gmt", "is_purchase")),
    )
    outcome = (
        F.when(F.isnull("ip"), "no_ip")
        .when(is_search | ~F.col("previous.is_purchase"), "credited")
        .when(F.col("has_searched"), "earlier_search")
        .otherwise("no_search")
    )
    return (
        touches.filter(is_purchase)
        .groupBy(times.hit_day().alias("purchase_date"), outcome.alias("outcome"))
        .agg(count_as("orders"), F.sum("order_value").alias("revenue"))
    )


def compare_file_scopes(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Return keywords whose revenue differs by at least a cent when each file is processed independently."""
    flagged = flag_hits(hits, parser)
    full_log = (
        credit_touches(flagged)
        .filter("credited")
        .selectExpr("referrer", "revenue AS whole", "0D AS per_file")
    )
    per_file = credit_touches(flagged, visitor=("ip", "source_file")).filter("credited")
    return (
        parser.with_keyword(
            full_log.unionByName(
                per_file.selectExpr("referrer", "0D AS whole", "revenue AS per_file")
            )
        )
        .groupBy(ENGINE, KEYWORD)
        .agg(*(money.cents(F.sum(name)).alias(name) for name in ("whole", "per_file")))
        .filter("whole != per_file")
        .selectExpr(
            ENGINE,
            KEYWORD,
            "whole / 100 AS whole_revenue",
            "per_file / 100 AS per_file_revenue",
            "(whole - per_file) / 100 AS difference",
        )
    )


def audit_engine_matches(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Aggregate hits and revenue by referring domain and by why loose engine matching included or missed it."""
    flagged = flag_hits(hits, parser)
    searches = credit_touches(flagged).select("referrer", "is_search", "revenue")
    others = flagged.filter("NOT is_search AND referrer IS NOT NULL").selectExpr(
        "referrer", "is_search", "0D AS revenue"
    )
    host_totals = (
        searches.unionByName(others)
        .groupBy(urls.host("referrer").alias("host"), "is_search")
        .agg(count_as("hits"), F.sum("revenue").alias("revenue"))
    )
    is_search = F.col("is_search")
    is_listed = parser.lists("domain", ignore_case=True)
    match_type = (
        F.when(~is_search, "missed")
        .when(is_listed, "listed")
        .when(parser.matches("host"), "host_match")
    )
    return (
        parser.suffixes.with_domain(host_totals, lower("host"), "domain")
        .filter(is_search | is_listed)
        .groupBy(match_type.otherwise("elsewhere").alias("verdict"), "domain")
        .agg(*sums("hits", "revenue"))
    )


def suggest_engines(
    hits: DataFrame, parser: ReferrerParser, min_keywords: int = MIN_KNOWN_KEYWORDS
) -> DataFrame:
    """Find query parameters of unlisted referrers whose values match keywords seen on listed engines."""
    known_searches = parser.searches(hits).filter(
        parser.lists(ENGINE) & keywords.is_known()
    )
    vocabulary = materialize(
        known_searches.select(F.col(KEYWORD).alias("value")).distinct(), "vocabulary"
    )

    is_candidate = F.col("referrer").contains("?") & may_have_external_referrer()
    entries = with_channel(hits.filter(is_candidate), parser.suffixes).filter(
        ~parser.lists("channel", ignore_case=True)
    )
    value_counts = (
        explode_params(entries.filter(F.isnotnull("channel")), "referrer")
        .groupBy(
            F.col("channel").alias("domain"),
            "param_name",
            keywords.normalize_keyword("param_value").alias("value"),
        )
        .count()
    )
    return (
        value_counts.join(
            vocabulary.withColumn("familiar", F.lit(True)), "value", "left"
        )
        .groupBy("domain", "param_name")
        .agg(
            F.sum("count").alias("hits"),
            count_as("distinct_values"),
            F.count("familiar").alias("familiar_values"),
        )
        .filter(F.col("familiar_values") >= min_keywords)
    )


def explain_missing_keywords(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Report the count, revenue and share of searches with no keyword, by engine, week and reason."""
    keyword_params = sorted({DEFAULT_PARAM, *parser.params.values()})
    reason = (
        F.when(keywords.is_known(), None)
        .when(F.col(KEYWORD) == "", "blank")
        .when(urls.query("referrer") == "", "no_query")
        .when(parser.raw_keyword() != "", "typed")
        .when(
            F.concat(*(urls.raw_param("referrer", name) for name in keyword_params))
            != "",
            "other_param",
        )
        .otherwise("no_value")
    )
    weekly_searches = F.sum("searches").over(Window.partitionBy(ENGINE, "week_start"))
    return (
        credit_searches(hits, parser)
        .groupBy(
            ENGINE,
            times.week_of(times.hit_day()).alias("week_start"),
            reason.alias("reason"),
        )
        .agg(count_as("searches"), F.sum("revenue").alias("revenue"))
        .withColumn("search_share", F.col("searches") / weekly_searches)
        .filter(F.isnotnull("reason"))
    )


def find_shared_ips(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Find IPs likely used by many people or a bot, and measure their cross-browser attribution."""
    hits_with_ip = hits.filter(F.isnotnull("ip"))
    hits_per_minute = (
        hits_with_ip.groupBy(
            "ip", F.floor(times.seconds() / times.MINUTE).alias("minute")
        )
        .count()
        .selectExpr(
            "ip", "count AS hits", "if(minute IS NULL, 0, count) AS peak_minute"
        )
    )
    browsers = (
        hits_with_ip.select("ip", "user_agent")
        .dropna()
        .distinct()
        .selectExpr("ip", "1 AS browsers")
    )
    attributed_orders = (
        credit_touches(
            flag_hits(hits_with_ip, engines),
            ties=("user_agent",),
            from_purchase=("user_agent",),
        )
        .filter("credited")
        .selectExpr(
            "ip",
            "1 AS orders",
            "revenue",
            "if(user_agent != purchase_user_agent, 1, 0) AS crossed_orders",
            "if(user_agent != purchase_user_agent, revenue, 0) AS crossed_revenue",
        )
    )
    metrics = (
        "hits",
        "browsers",
        "peak_minute",
        "orders",
        "revenue",
        "crossed_orders",
        "crossed_revenue",
    )
    return (
        hits_per_minute.unionByName(browsers, allowMissingColumns=True)
        .unionByName(attributed_orders, allowMissingColumns=True)
        .groupBy("ip")
        .agg(
            *(
                F.zeroifnull(
                    F.max(name) if name == "peak_minute" else F.sum(name)
                ).alias(name)
                for name in metrics
            )
        )
        .filter(
            (F.col("browsers") >= SHARED_IP_BROWSER_THRESHOLD)
            | (F.col("peak_minute") >= SHARED_IP_HITS_PER_MINUTE)
        )
    )


def summarize_late_hits(hits: DataFrame) -> DataFrame:
    """Aggregate timestamped hits and their revenue by how many days they precede their file's busiest day."""
    busiest_day_window = Window.partitionBy("source_file").orderBy(
        F.desc("hits"), F.desc("day")
    )
    return (
        flag_purchases(hits)
        .withColumn("day", times.hit_day())
        .filter(F.isnotnull("day"))
        .groupBy("source_file", "day")
        .agg(
            count_as("hits"),
            F.count_if("is_purchase").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
        .withColumn(
            "days_late", F.datediff(F.first("day").over(busiest_day_window), "day")
        )
        .groupBy("days_late")
        .agg(*sums("hits"), count_as("files"), *sums("orders", "revenue"))
    )


def hit_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each file of the stored log."""
    return count_issues_per_file(Tables(spark, data_dir).hits)


def rejected_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored log's malformed order lines to a new quarantine table, and return it."""
    tables = Tables(spark, data_dir)
    return write_table(
        find_malformed_lines(tables.hits, tables.engines),
        output or scratch_folder(spark, "quarantine"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored log's daily sales into search-attributed and unattributed revenue."""
    tables = Tables(spark, data_dir)
    return reconcile_purchases(tables.hits, tables.engines)


def file_boundary_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how splitting journeys at file boundaries affects the stored log's report."""
    tables = Tables(spark, data_dir)
    return compare_file_scopes(tables.hits, tables.parser)


def search_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engine matching errors in the stored log and the revenue they affect."""
    tables = Tables(spark, data_dir)
    return audit_engine_matches(tables.hits, tables.parser)


def unlisted_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrers in the stored log that appear to be unlisted search engines."""
    tables = Tables(spark, data_dir)
    return suggest_engines(tables.hits, tables.parser)


def missing_keyword_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reasons for missing search keywords in the stored log."""
    tables = Tables(spark, data_dir)
    return explain_missing_keywords(tables.hits, tables.parser)


def shared_ip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely gateway and bot IPs in the stored log."""
    tables = Tables(spark, data_dir)
    return find_shared_ips(tables.hits, tables.engines)


def late_hit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving hits in the stored log to show how long a report must accept late data."""
    return summarize_late_hits(Tables(spark, data_dir).hits)
