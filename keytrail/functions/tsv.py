"""Parsing of tab-separated text into lines and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^\t]*+)\t'
_TAB_IN_QUOTES = r'"(?<![^\t]")[^"\t]*+(?:""[^"\t]*+)*+\t'
_FIRST_LINE = r"\A\x{FEFF}?+(?:[ \t\r\n]*[\r\n])?+([ \t]*+[^\r\n]+)"
_LINE = r"(?:\A\x{FEFF}?+|[\r\n])([ \t]*+[^\r\n]+)"


def has_text(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def first_line(content: Column | str) -> Column:
    """Return a file's first non-blank line without the byte order mark, or null if there is no such line."""
    return F.nullif(F.regexp_extract(content, _FIRST_LINE, 1), F.lit(""))


def data_lines(content: Column | str) -> Column:
    """Return a file's non-blank lines after the header. Accepts CRLF, LF and CR line endings."""
    return F.filter(
        F.regexp_extract_all(content, F.lit(_LINE), 1), lambda _, index: index > 0
    )


def fields(line: Column) -> Column:
    """Split a line into fields without unquoting them. Handles the rare case of tabs inside a quoted field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(_FIELD), 1
    )
    return F.when(line.rlike(_TAB_IN_QUOTES), quote_aware_fields).otherwise(
        F.split(line, "\t")
    )


def value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes within them. Empty values become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
