"""Product recommendations by search keyword.

Most keywords have only one or two orders, which is too sparse to rank products. Each keyword is therefore
assigned to several audiences: its own, one for each of its words, and all buyers. A product's score is the sum
of its smoothed order shares in those audiences.

The top-k result is exact, but candidates are pruned to avoid scoring every product for every keyword. The
audiences' bestsellers give a lower bound on the k-th score. To reach it, any other product needs a minimum share
in at least one of the keyword's audiences, and only products that meet this threshold are looked up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords, products
from keytrail.functions.aggregates import count_as
from keytrail.models.training import STORED_LOG_CUTOFF, prefixed_tokens, timed_searches
from keytrail.operators.ranking import leaders
from keytrail.schema import KEYWORD
from keytrail.session import materialize, scratch_folder, write_table
from keytrail.sources.tables import Tables

# Pseudo-count of orders for other products, added to each audience to smooth its shares.
_PRIOR_ORDERS = 10

# Scores are rounded to this many decimal places; ties are broken by product name.
_ROUNDING_DIGITS = 9


def recommend_products(credited_searches: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products for each known keyword with a sale in the output of ``credit_searches``."""
    basket = products.basket("purchase_product_list").alias("basket")
    orders = materialize(
        credited_searches.filter(keywords.is_known()).select(KEYWORD, basket), "baskets"
    )
    orders = orders.filter(F.size("basket") > 0)
    overall_share = (F.count("*") / (orders.count() + _PRIOR_ORDERS)).alias("overall")
    overall = (
        orders.select(F.explode("basket").alias("product_name"))
        .groupBy("product_name")
        .agg(overall_share)
    )
    overall = materialize(overall, "shares")
    audience_orders = orders.withColumn("audience", F.explode(_audience_tokens()))
    shares = materialize(
        _product_shares(audience_orders).join(overall, "product_name"), "shares"
    )
    audiences = materialize(
        audience_orders.select(KEYWORD, "audience").distinct(), "audiences"
    )

    # A product that none of a keyword's audiences bought can only rank if it is in the overall top k.
    top_overall = overall.orderBy(F.desc("overall"), "product_name").limit(k)
    top_list = top_overall.agg(
        F.collect_list(F.struct("product_name", "overall"))
    ).scalar()
    fallbacks = (
        audiences.select(KEYWORD)
        .distinct()
        .withColumn("listed", top_list)
        .select(KEYWORD, F.inline("listed"))
    )

    bestsellers = leaders(
        shares, k, (F.desc("share"), "product_name"), per=("audience",)
    )
    bounds = _top_products(
        audiences.join(bestsellers, "audience").unionByName(
            fallbacks, allowMissingColumns=True
        ),
        k,
    )
    score_gap = (
        F.min("score")
        - 10**-_ROUNDING_DIGITS
        - top_overall.agg(F.min("overall")).scalar()
    )
    thresholds = bounds.groupBy(KEYWORD).agg(
        (score_gap / F.size(_audience_tokens())).alias("needed")
    )
    candidates = (
        thresholds.withColumn("audience", F.explode(_audience_tokens()))
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), _log2_bucket(F.col("needed"))))
        )
        .join(
            shares.withColumn("level", _log2_bucket(F.col("share"))),
            ["audience", "level"],
        )
        .filter("share >= needed")
        .select(fallbacks.columns)
        .union(fallbacks)
        .distinct()
    )
    exploded = candidates.withColumn("audience", F.explode(_audience_tokens()))
    return _top_products(
        exploded.join(shares.drop("overall"), ["audience", "product_name"], "left"), k
    )


def keyword_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = STORED_LOG_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write the top five products per keyword to a new table, based on the stored log before ``cutoff``."""
    tables = Tables(spark, data_dir)
    converted_searches = timed_searches(tables.hits, tables.parser, cutoff).filter(
        "past_credited"
    )
    return write_table(
        recommend_products(converted_searches),
        output or scratch_folder(spark, "recommendations"),
    )


def _audience_tokens() -> Column:
    return F.concat(
        prefixed_tokens("keyword", F.array(KEYWORD)),
        prefixed_tokens("word", keywords.words()),
    )


def _product_shares(audience_orders: DataFrame) -> DataFrame:
    sales = (
        audience_orders.withColumn("product_name", F.explode("basket"))
        .groupBy("audience", "product_name")
        .count()
    )
    share = (F.col("count") / (F.col("orders") + _PRIOR_ORDERS)).alias("share")
    order_counts = audience_orders.groupBy("audience").agg(count_as("orders"))
    return sales.join(order_counts, "audience").select(
        "audience", "product_name", share
    )


def _log2_bucket(share: Column) -> Column:
    """Bucket a share as ``floor(-log2(share))``, so that a range condition can be evaluated with an equi-join."""
    return F.floor(-F.log2(F.greatest(share, F.lit(2.0**-50)))).cast("int")


def _top_products(candidates: DataFrame, k: int) -> DataFrame:
    score = F.round(
        F.max("overall") + F.zeroifnull(F.sum("share")), _ROUNDING_DIGITS
    ).alias("score")
    scores = candidates.groupBy(KEYWORD, "product_name").agg(score)
    top_k = leaders(scores, k, (F.desc("score"), "product_name"), per=(KEYWORD,))
    return top_k.select(KEYWORD, "place", "product_name", "score")
