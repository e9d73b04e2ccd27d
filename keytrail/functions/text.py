"""Locale-independent string functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower(text: Column | str) -> Column:
    """Lowercase using Unicode's default rules. Spark's ``lower`` uses the JVM locale, which may map I to dotless i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")
