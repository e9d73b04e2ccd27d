"""Visitor segmentation by browsing, search and purchase activity."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions.aggregates import count_as
from keytrail.models.training import standardize_features, with_clusters
from keytrail.operators.engines import SearchEngines
from keytrail.operators.timeline import flag_hits
from keytrail.session import materialize
from keytrail.sources.tables import Tables

FIGURES = ("hits", "searches", "orders", "revenue")


def segment_visitors(
    hits: DataFrame, engines: SearchEngines, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Compute the ``FIGURES`` metrics per IP, and assign a ``segment`` by k-means on their standardized logarithms."""
    visitors = materialize(
        flag_hits(hits.filter(F.isnotnull("ip")), engines)
        .groupBy("ip")
        .agg(
            count_as("hits"),
            F.count_if("is_search").alias("searches"),
            F.count_if("is_purchase").alias("orders"),
            F.sum("order_value").alias("revenue"),
        ),
        "visitors",
    )
    features = standardize_features(
        visitors, [F.log1p(F.greatest(name, F.lit(0))) for name in FIGURES]
    )
    vectorized = visitors.withColumn("features", array_to_vector(F.array(*features)))
    return with_clusters(vectorized, "segment", num_segments, seed).drop("features")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored log's visitors into five segments."""
    tables = Tables(spark, data_dir)
    return segment_visitors(tables.hits, tables.engines)
