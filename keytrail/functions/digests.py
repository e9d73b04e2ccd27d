"""Compact hash fingerprints for wide rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column) -> Column:
    """Return a SHA-256 digest of string columns, length-prefixed to avoid ambiguity. Null differs from empty."""
    prefixed = (
        part
        for col in columns
        for part in (F.coalesce(F.octet_length(col), F.lit(-1)).cast("string"), col)
    )
    return F.unhex(F.sha2(F.concat_ws(":", *prefixed), 256))
