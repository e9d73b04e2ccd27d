"""Explode and parse product lists into order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, products
from keytrail.sources.tables import Tables


def explode_list(df: DataFrame, product_list_col: str = "product_list") -> DataFrame:
    """Return one row per ``product`` with its zero-based ``product_no``. A null list yields one null product."""
    product_array = F.coalesce(
        products.split_list(product_list_col), F.array(F.lit(None))
    )
    return df.select("*", F.posexplode(product_array).alias("product_no", "product"))


def parse_order_lines(
    df: DataFrame, product_list_col: str = "product_list"
) -> DataFrame:
    """Parse a product list column into one typed row per product.

    ``status`` is 'ok', 'empty' or 'malformed', and ``reason`` gives the parse error for a malformed
    product. ``revenue`` is overwritten with the line's revenue, which is 0 unless the status is 'ok'.
    """
    fields = F.col("_fields")
    parsed_lines = (
        explode_list(df, product_list_col)
        .withColumn("_fields", products.split_fields("product"))
        .withColumns(
            {
                "category": products.text(fields, products.CATEGORY),
                "product_name": products.text(fields, products.NAME),
                "quantity": products.parse_numeric_field(fields, products.QUANTITY),
                "price": products.parse_numeric_field(fields, products.PRICE),
                "event_codes": F.split(products.text(fields, products.EVENTS), r"\|"),
            }
        )
    )
    amount = F.col("quantity") * F.col("price")
    is_malformed = (F.col("product") != "") & amount.isNull()
    error_reason = (
        F.when(F.size(fields) <= products.PRICE, "too_few_fields")
        .when(F.isnull("quantity"), "bad_quantity")
        .otherwise("bad_price")
    )
    return parsed_lines.withColumns(
        {
            "status": F.when(amount.isNotNull(), "ok")
            .when(is_malformed, "malformed")
            .otherwise("empty"),
            "reason": F.when(is_malformed, error_reason),
            "revenue": F.coalesce(amount, F.lit(0.0)),
        }
    ).drop("_fields")


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product entries of every stored purchase, one per row."""
    return explode_list(_read_purchases(spark, data_dir)).drop("product_list")


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products of every stored purchase as typed order lines with their revenue."""
    return parse_order_lines(_read_purchases(spark, data_dir)).drop(
        "product_list", "product", "reason"
    )


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = Tables(spark, data_dir).hits
    return hits.filter(events.is_purchase("event_list")).select(
        "ip", "hit_time_gmt", "product_list"
    )
