"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def count_as(name: str) -> Column:
    """Return the row count, aliased as ``name``."""
    return F.count("*").alias(name)


def sums(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval of a rate. The lower bound is exactly 0 if there are no successes."""
    center = successes + Z_95**2 / 2
    denominator = trials + Z_95**2
    margin = Z_95 * F.sqrt(successes * (1 - successes / trials) + Z_95**2 / 4)
    return (
        F.when(successes > 0, (center - margin) / denominator).otherwise(0.0),
        (center + margin) / denominator,
    )
