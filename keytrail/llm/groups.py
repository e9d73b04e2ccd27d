"""Compute group aggregates and join them back to rows whose keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.session import materialize, get_shuffle_partitions

_MIN_ROWS_PER_SALT = 32


def summarize_groups(
    df: DataFrame, key: str, *aggregates: Column, having: Column | str = "true"
) -> DataFrame:
    """Materialize ``n_rows`` and ``aggregates`` for each key, with partial aggregation before the shuffle."""
    return materialize(
        df.groupBy(key).agg(F.count("*").alias("n_rows"), *aggregates).filter(having),
        "groups",
    )


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized table that has one row per ``key``, including that key's ``n_rows``.

    The largest groups, up to one per shuffle partition, are salted by the ``spread_by`` columns. No other group
    can exceed one partition's share of the rows. Only these hot keys are broadcast.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = F.broadcast(
        groups.filter(F.col("n_rows") > _MIN_ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(n_partitions)
        .select(
            key,
            F.least(
                F.ceil(F.col("n_rows") / _MIN_ROWS_PER_SALT), F.lit(n_partitions)
            ).alias("_salts"),
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated_df = groups.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts", "n_rows"), [key, "_salt"], how)
        .drop("_salt")
    )
