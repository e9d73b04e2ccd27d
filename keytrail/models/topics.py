"""Cluster related keywords into topics.

A keyword's term vector is built from its own words, its landing page titles, and the categories of the
products that its searchers view on those pages or purchase. Clustering on these vectors puts a misspelling
in the same topic as the intended word. Each term is weighted by the fraction of the keyword's searches that
contain it, and each purchased category by its fraction of the keyword's orders.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytrail.functions import keywords, money, products
from keytrail.functions.aggregates import count_as, sums
from keytrail.models.training import extract_words, with_clusters
from keytrail.operators.credit import credit_searches, outcomes
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.ranking import leaders, total
from keytrail.schema import KEYWORD
from keytrail.session import materialize
from keytrail.sources.tables import Tables

TOPICS = 24

_HASHED_FEATURES = 1 << 12
_NUM_TOP_LABELS = 3


def assign_topics(
    hits: DataFrame, parser: ReferrerParser, topics: int = TOPICS, seed: int = 0
) -> DataFrame:
    """Return each known keyword with its totals, weighted ``terms`` and assigned ``topic``."""
    searches = credit_searches(hits, parser, ties=("pagename",))
    sources = (
        keywords.words(),
        extract_words("pagename"),
        products.categories("product_list"),
    )
    viewed = F.concat(*map(_distinct_terms, sources))
    purchased = _distinct_terms(products.categories("purchase_product_list"))
    known_searches = searches.filter(keywords.is_known()).withColumns(
        {"seen": viewed, "bought": purchased}
    )
    known_searches = materialize(
        known_searches.select(KEYWORD, "credited", "revenue", "seen", "bought"),
        "searches",
    )

    # Feature hashing bounds the size of a keyword's term list. Collisions merge under the highest-weighted term.
    totals = known_searches.groupBy(KEYWORD).agg(count_as("searches"), *outcomes())
    keyword_terms = materialize(
        known_searches.selectExpr(
            KEYWORD,
            "size(seen) AS n_seen",
            "posexplode(concat(seen, bought)) AS (place, term)",
        )
        .groupBy(KEYWORD, "term")
        .agg(
            F.expr("count_if(place < n_seen) AS seen"),
            F.expr("count_if(place >= n_seen) AS bought"),
        )
        .join(totals, KEYWORD)
        .withColumn("weight", F.expr("seen / searches + bought / greatest(orders, 1)"))
        .groupBy(
            *totals.columns,
            F.pmod(F.hash("term"), F.lit(_HASHED_FEATURES)).alias("feature")
        )
        .agg(F.max(F.struct("weight", "term"))["term"].alias("term"), *sums("weight"))
        .groupBy(*totals.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "term", "weight"))).alias(
                "terms"
            )
        )
        .sortWithinPartitions(KEYWORD),
        "keywords",
    )
    vectorized = keyword_terms.withColumn(
        "weights", _sparse_vector(F.col("terms.feature"), F.col("terms.weight"))
    )
    normalized = Normalizer(inputCol="weights", outputCol="features").transform(
        vectorized
    )
    return with_clusters(normalized, "topic", topics, seed).drop("weights", "features")


def revenue_by_topic(assignments: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_topics`` per topic, with its top terms and most searched keywords."""
    assignments = materialize(assignments, "topics")

    def concat_top_labels(
        df: DataFrame, label_col: str, weight_col: str, output_col: str
    ) -> DataFrame:
        top_rows = leaders(
            df, _NUM_TOP_LABELS, (F.desc(weight_col), label_col), per=("topic",)
        )
        sorted_labels = F.sort_array(F.collect_list(F.struct("place", label_col)))[
            label_col
        ]
        return top_rows.groupBy("topic").agg(
            F.concat_ws(", ", sorted_labels).alias(output_col)
        )

    weight = F.round(F.sum("weight"), 9).alias("weight")
    terms = (
        assignments.select("topic", F.inline("terms"))
        .groupBy("topic", "term")
        .agg(weight)
    )
    metrics = assignments.groupBy("topic").agg(
        count_as("keywords"), *sums("searches", "orders", "revenue")
    )
    return (
        concat_top_labels(terms, "term", "weight", "label")
        .join(
            concat_top_labels(assignments, KEYWORD, "searches", "top_keywords"), "topic"
        )
        .join(metrics, "topic")
        .withColumn(
            "revenue_share",
            money.share(F.col("revenue"), total(assignments, "revenue")),
        )
    )


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored log's search traffic and revenue by learned topic."""
    tables = Tables(spark, data_dir)
    return revenue_by_topic(assign_topics(tables.hits, tables.parser))


def _distinct_terms(terms: Column) -> Column:
    return F.coalesce(F.array_distinct(terms), F.array())


def _sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no SQL function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(_HASHED_FEATURES),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]
