"""Search keyword normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytrail.functions import text
from keytrail.schema import KEYWORD

# Placeholder shown in reports when a search referrer has no keyword.
HIDDEN = "<error>"

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_keyword(value: Column | str) -> Column:
    """Normalize a decoded parameter value to a keyword by lowercasing it and trimming whitespace."""
    return F.btrim(text.lower(value), F.lit(_WHITE_SPACE))


def is_known(keyword_col: str = KEYWORD) -> Column:
    """Return whether the column holds an actual search term rather than a hidden or empty keyword."""
    return ~F.col(keyword_col).isin(HIDDEN, "")


def words(keyword: Column | str = KEYWORD) -> Column:
    """Split a keyword on runs of whitespace."""
    return F.split(keyword, f"[{_WHITE_SPACE}]+")


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent words in an array, joined by a space."""
    next_tokens = F.slice(tokens, 2, F.array_size(tokens))
    return F.array_compact(
        F.zip_with(
            tokens, next_tokens, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )
