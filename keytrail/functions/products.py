"""Parsing of product lists: comma-separated ``category;name;quantity;price;events`` entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytrail.functions.text import lower

CATEGORY, NAME, QUANTITY, PRICE, EVENTS = range(5)

# Stricter than a cast, which also accepts 'NaN', 'Infinity' and '1.5f'.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def split_list(product_list: Column | str) -> Column:
    """Split a product list into products, keeping empty entries."""
    return F.split(product_list, ",")


def split_fields(product: Column | str) -> Column:
    """Split a product into its fields."""
    return F.split(product, ";")


def text(fields: Column, index: int) -> Column:
    """Return a field's raw value, or null if it is missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_numeric_field(fields: Column, index: int) -> Column:
    """Parse a field as a double, returning null unless it is a finite decimal number."""
    field = F.get(fields, index)
    value = field.try_cast("double")
    return F.when(field.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def line_revenue(fields: Column) -> Column:
    """Return quantity times price, or null if either cannot be parsed."""
    return parse_numeric_field(fields, QUANTITY) * parse_numeric_field(fields, PRICE)


def order_value(product_list: Column | str) -> Column:
    """Sum the revenue of a product list, ignoring malformed products. Never null."""
    zero = F.lit(0.0)
    total = F.aggregate(
        _split_line_items(product_list),
        zero,
        lambda acc, item: acc + F.coalesce(line_revenue(item), zero),
    )
    return F.coalesce(total, zero)


def has_malformed(product_list: Column | str) -> Column:
    """Return whether any non-empty product in the list has unparseable revenue. Never null."""
    malformed = F.exists(
        split_list(product_list),
        lambda item: (item != "") & line_revenue(split_fields(item)).isNull(),
    )
    return F.coalesce(malformed, F.lit(False))


def parse_line_items(product_list: Column | str) -> Column:
    """Parse products into (item: (category, product_name), quantity, revenue) structs, dropping malformed ones."""
    line_items = F.transform(
        _split_line_items(product_list),
        lambda item: F.struct(
            F.struct(
                text(item, CATEGORY).alias("category"),
                text(item, NAME).alias("product_name"),
            ).alias("item"),
            parse_numeric_field(item, QUANTITY).alias("quantity"),
            line_revenue(item).alias("revenue"),
        ),
    )
    return F.filter(line_items, lambda item: item["revenue"].isNotNull())


def basket(product_list: Column | str) -> Column:
    """Return the sorted, distinct names of products with positive revenue, or null for a null list."""
    names = F.transform(
        _split_line_items(product_list),
        lambda item: F.when(line_revenue(item) > 0, text(item, NAME)),
    )
    return F.sort_array(F.array_distinct(F.array_compact(names)))


def categories(product_list: Column | str) -> Column:
    """Return the lowercased categories of the list's products, skipping missing ones."""
    return F.array_compact(
        F.transform(
            _split_line_items(product_list), lambda item: lower(text(item, CATEGORY))
        )
    )


def _split_line_items(product_list: Column | str) -> Column:
    return F.transform(split_list(product_list), split_fields)
