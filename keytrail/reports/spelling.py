"""Cluster keyword spelling variants by edit distance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import keywords
from keytrail.functions.aggregates import count_as
from keytrail.operators.credit import last_touch_attribution
from keytrail.operators.graphs import connected_components
from keytrail.operators.sequences import with_salt, with_group_totals
from keytrail.schema import KEYWORD
from keytrail.session import materialize

# Shorter keywords that are one edit apart are too often different words rather than typos.
MIN_FUZZY_MATCH_LENGTH = 6


def build_edit_distance_edges(texts: DataFrame) -> DataFrame:
    """Build edges (a, b) between ids of distinct ``texts`` (id, text) that connect all texts at edit distance 1.

    Texts that match after deleting the same position differ by one substitution, and each is one
    insertion away from that deletion variant. Each such group is linked as a star rather than pairwise.
    Group size is bounded by the alphabet size, and variants are shuffled as fixed-size hashes
    regardless of text length.
    """
    deletion_variants = texts.selectExpr(
        "id", "text", "explode(sequence(0, length(text))) AS deleted"
    ).selectExpr(
        "id",
        "deleted",
        "unhex(sha2(concat(left(text, deleted - 1), substr(text, deleted + 1)), 224)) AS remainder",
    )
    exact_match_id = F.min(F.when(F.col("deleted") == 0, F.col("id"))).over(
        Window.partitionBy("remainder")
    )
    min_substitution_id = F.min("id").over(Window.partitionBy("remainder", "deleted"))
    return deletion_variants.select(
        F.col("id").alias("a"),
        F.coalesce(exact_match_id, min_substitution_id).alias("b"),
    ).filter("a != b")


def cluster_spellings(searches: DataFrame) -> DataFrame:
    """Return each known keyword from ``credit_searches`` with its cluster's most frequent spelling and totals."""
    by_keyword = searches.filter(keywords.is_known()).groupBy(KEYWORD)
    totals = by_keyword.agg(count_as("searches"), F.sum("revenue").alias("revenue"))
    nodes = materialize(
        totals.withColumn("node", F.monotonically_increasing_id()), "keywords"
    )

    candidates = (
        nodes.filter(F.length(KEYWORD) >= MIN_FUZZY_MATCH_LENGTH)
        .select("node", KEYWORD)
        .toDF("id", "text")
    )
    members = nodes.join(
        connected_components(build_edit_distance_edges(candidates)), "node", "left"
    )
    clustered = with_group_totals(
        materialize(
            with_salt(
                members.withColumn("component", F.coalesce("component", "node")), "node"
            ),
            "spellings",
        ),
        ("component",),
        commonest=(F.min, F.struct((-F.col("searches")).alias("rarity"), KEYWORD)),
        group_size=(F.sum, F.lit(1)),
        group_searches=(F.sum, F.col("searches")),
        group_revenue=(F.sum, F.col("revenue")),
    )
    canonical = F.col(f"commonest.{KEYWORD}").alias("canonical")
    return clustered.select(
        KEYWORD, canonical, "group_size", "group_searches", "group_revenue"
    )


def keyword_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's keywords, with variants grouped under the most frequent spelling."""
    return cluster_spellings(last_touch_attribution(spark, data_dir))
