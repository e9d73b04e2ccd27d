"""Find item pairs that co-occur in at least two baskets, without enumerating every basket's pairs.

Three optimizations keep the cost close to the output size without missing any pair:

* Identical baskets are deduplicated and weighted by their count.
* Each item is excluded from its largest basket, unless that basket has duplicates. This is the prefix
  filter of set-similarity joins: a pair that shares two baskets is still found in the smaller one. A
  very large one-off order thus generates no pairs. A lookup join adds the excluded occurrences back.
* The remaining items of each basket are split into blocks and distributed across tasks, and pair counts
  are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.functions.aggregates import count_as
from keytrail.operators.ranking import total
from keytrail.operators.sequences import with_salt, with_group_totals
from keytrail.session import materialize, get_shuffle_partitions

_BLOCK_SIZE = 64


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Find the frequent pairs in ``baskets``, whose ``items`` must be sorted arrays without duplicates.

    Returns ``a`` and ``b``, with ``a < b``; ``together``, the number of baskets containing both; ``count_a``
    and ``count_b``, the number containing each; and ``baskets``, the number of non-empty baskets.
    """
    entries = (
        baskets.groupBy("items")
        .agg(count_as("copies"))
        .withColumn(
            "basket",
            F.expr(
                "struct(size(items) AS size, unhex(sha2(to_json(items), 256)) AS digest, copies)"
            ),
        )
        .select("basket", F.posexplode("items").alias("position", "item"))
    )
    entries = with_group_totals(
        with_salt(entries, "basket"),
        ("item",),
        count=(F.sum, F.col("basket.copies")),
        largest=(F.max, F.col("basket")),
    )
    entries = materialize(
        entries.withColumn(
            "held_from", F.expr("if(largest.copies = 1, largest, NULL)")
        ),
        "baskets",
    )

    pairs = _count_pairs(entries.filter("NOT basket <=> held_from"))
    item_stats = entries.filter("basket = largest").select("item", "count", "held_from")
    for side in "ab":
        pairs = pairs.join(
            item_stats.toDF(side, f"count_{side}", f"held_from_{side}"), side
        )

    # Of the two baskets that the items were excluded from, only the smaller can contain both items.
    lookups = pairs.withColumn(
        "basket", F.least("held_from_a", "held_from_b")
    ).withColumn("item", F.expr("if(basket = held_from_a, b, a)"))
    return (
        lookups.join(
            entries.select("basket", "item", F.lit(1).alias("missed")),
            ["basket", "item"],
            "left",
        )
        .selectExpr(
            "a", "b", "together + coalesce(missed, 0) AS together", "count_a", "count_b"
        )
        .filter("together >= 2")
        .withColumn("baskets", total(entries.filter("position = 0"), "basket.copies"))
    )


def _count_pairs(entries: DataFrame) -> DataFrame:
    """Count item pairs that share a basket. No intermediate array is larger than its source basket."""
    blocks = (
        entries.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .selectExpr(
            "basket",
            "items",
            f"explode(sequence(1, size(items) - 1, {_BLOCK_SIZE})) AS start",
        )
        .selectExpr("basket", "start", "slice(items, start, size(items)) AS rest")
    )
    return (
        blocks.repartition(
            get_shuffle_partitions(entries.sparkSession), "basket", "start"
        )
        .selectExpr(
            "basket.copies",
            "rest",
            f"posexplode(slice(rest, 1, {_BLOCK_SIZE})) AS (position, a)",
        )
        .selectExpr(
            "copies", "a", "explode(slice(rest, position + 2, size(rest))) AS b"
        )
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("together"))
    )
