"""Event codes in a hit's ``event_list``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "1"
PRODUCT_VIEW = "2"
CHECKOUT = "11"
CART_ADD = "12"

# Collectors may emit the purchase code padded, signed or with decimals.
_PURCHASE_CODE_PATTERN = r"\s*\+?0*1(?:\.[0-9]*)?\s*"


def is_purchase(event_list: Column | str) -> Column:
    """Return whether the list contains only the purchase code. Never null."""
    return _has_code(event_list, PURCHASE, rf"\A{_PURCHASE_CODE_PATTERN}\z")


def has_purchase_event(event_list: Column | str) -> Column:
    """Return whether the list contains the purchase code. Never null."""
    return _has_code(event_list, PURCHASE, rf"(?:\A|,){_PURCHASE_CODE_PATTERN}(?:,|\z)")


def has_event(event_list: Column | str, code: str) -> Column:
    """Return whether the list contains ``code``, ignoring surrounding spaces. Never null."""
    return _has_code(event_list, code, rf"(?:\A|,) *{code} *(?:,|\z)")


def _has_code(event_list: Column | str, code: str, pattern: str) -> Column:
    """Match ``pattern`` after a cheap substring check for ``code``, which lets most rows skip the regex."""
    return (
        F.isnotnull(event_list)
        & F.contains(event_list, F.lit(code))
        & F.rlike(event_list, F.lit(pattern))
    )
