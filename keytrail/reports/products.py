"""Product reports: sales by keyword, view-to-purchase conversion and co-purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, products
from keytrail.functions.aggregates import sums
from keytrail.operators.columns import with_column_once
from keytrail.operators.cooccurrence import find_frequent_pairs
from keytrail.operators.credit import credit_searches
from keytrail.operators.journeys import JOURNEY_KEY, number_journeys
from keytrail.operators.order_lines import parse_order_lines
from keytrail.operators.timeline import flag_purchases
from keytrail.schema import KEYWORD
from keytrail.sources.tables import Tables


def products_by_keyword(searches: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by keyword and parseable product from ``credit_searches`` output."""
    sorted_lines = F.sort_array(products.parse_line_items("purchase_product_list"))
    orders = with_column_once(searches.filter("credited"), "lines", sorted_lines)

    def with_order_count(line: Column, index: Column) -> Column:
        """Set ``orders`` to 1 on a product's first line and 0 on the rest, so an order counts once per product."""
        is_duplicate = line["item"].eqNullSafe(F.get("lines", index - 1)["item"])
        return line.withField("orders", (~is_duplicate).cast("int"))

    return (
        orders.select(KEYWORD, F.inline(F.transform("lines", with_order_count)))
        .withColumnRenamed("quantity", "units")
        .groupBy(KEYWORD, "item.category", "item.product_name")
        .agg(*sums("orders", "units", "revenue"))
    )


def views_to_purchases(hits: DataFrame) -> DataFrame:
    """Count the journeys with a view, with a purchase, and with both for each product."""
    is_purchase = F.col("is_purchase")
    is_view_or_purchase = is_purchase | (
        events.has_event("event_list", events.PRODUCT_VIEW)
        & F.isnotnull("product_list")
    )
    lines = parse_order_lines(
        number_journeys(
            flag_purchases(hits.filter(F.isnotnull("ip"))), is_view_or_purchase
        ).rows
    )
    return (
        lines.filter(
            F.isnotnull("product_name") & (~is_purchase | (F.col("status") == "ok"))
        )
        .groupBy(*JOURNEY_KEY, "product_name")
        .agg(F.max(~is_purchase).alias("views"), F.max(is_purchase).alias("buys"))
        .groupBy("product_name")
        .agg(
            F.count_if("views").alias("viewed"),
            F.count_if("buys").alias("bought"),
            F.count_if(F.col("views") & F.col("buys")).alias("viewed_and_bought"),
        )
        .withColumn("conversion_rate", F.try_divide("viewed_and_bought", "viewed"))
    )


def find_co_purchased_products(hits: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, and compute their lift."""
    purchases = hits.filter(events.is_purchase("event_list"))
    pairs = find_frequent_pairs(
        purchases.select(products.basket("product_list").alias("items"))
    )
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together",
        "count_a AS orders_a",
        "count_b AS orders_b",
        "double(together) * baskets / (double(count_a) * count_b) AS lift",
    )


def keyword_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sales attributed to each keyword in the stored log."""
    tables = Tables(spark, data_dir)
    return products_by_keyword(credit_searches(tables.hits, tables.parser))


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's view-to-purchase conversion rate across the stored log's journeys."""
    return views_to_purchases(Tables(spark, data_dir).hits)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that appear in multiple orders in the stored log."""
    return find_co_purchased_products(Tables(spark, data_dir).hits)
