"""Helpers for passing input rows through an operator without name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap(df: DataFrame) -> DataFrame:
    """Nest all columns in a single struct column named ``row``."""
    return df.select(F.struct("*").alias("row"))


def unwrap(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, replacing same-named columns in place and appending the rest."""
    output_columns = {
        name: F.col("row")[name] for name in wrapped.schema["row"].dataType.names
    }
    original_names = {name.lower(): name for name in output_columns}
    output_columns |= {
        original_names.get(name, name): F.col("results")[name] for name in results
    }
    with_results = wrapped.select(
        "row",
        F.struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    return with_results.select(*output_columns.values()).toDF(*output_columns)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
