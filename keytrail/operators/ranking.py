"""Top-N rankings and totals that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leaders(
    df: DataFrame, n: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every input task before the shuffle, so a group's final task receives at
    most ``n`` rows from each.
    """
    if not per:
        df = df.orderBy(*order).limit(n)
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= n)


def total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of ``value`` over ``df`` as a scalar subquery usable in any DataFrame; 0 if ``df`` is empty."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0))).scalar()
