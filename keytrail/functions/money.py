"""Revenue rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(revenue: Column) -> Column:
    """Convert revenue to whole cents, rounded half up, as a double that sums and compares exactly.

    Floating-point error is rounded away first, so a sum that falls on half a cent rounds the
    same way regardless of summation order.
    """
    return F.round(F.round(revenue * 100, 5), 0)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null if the total is zero within floating-point tolerance."""
    return F.when(F.round(total, 7) != 0, F.try_divide(part, total))
