"""DataFrame helpers built on Spark generator expressions such as ``explode``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Spark inlines a projected expression into every filter that references it. It does not inline through a
    generator, so exploding a single-element array prevents repeated evaluation.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. Exploding in batches keeps the intermediate arrays small."""
    batch_size = 100_000
    return (
        df.withColumn("_times", num_copies)
        .filter("_times > 0")
        .selectExpr("*", f"explode(sequence(0, _times - 1, {batch_size})) AS _done")
        .selectExpr(
            "*", f"explode(sequence(1, least(_times - _done, {batch_size}))) AS _copy"
        )
        .drop("_times", "_done", "_copy")
    )
