"""Lenient URL parsing.

Spark's ``parse_url`` rejects URLs with spaces or pipes, does not decode, and returns the first value of a
repeated parameter. Real referrers require accepting those URLs, decoding them and taking the last value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PREFIX = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//"

# Matches ordinary hostnames without backtracking, and all others in linear time.
_HOST = (
    r"(?:[^/?#]*@)??([^/?#@:]*+(?<!\.)|[^/?#@]*?(?<!\.))\.*+(?::[0-9]*+)?+(?![^/?#])"
)

_UNESCAPED_PERCENT = "%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD = "%[Ee][Dd](?=%[ABab])"


def authority(url: Column | str) -> Column:
    """Extract the part between ``//`` and the path, or an empty string if there is none."""
    return F.regexp_extract(url, _SCHEME_PREFIX + "([^/?#]*)", 1)


def host(url: Column | str) -> Column:
    """Extract the hostname: the authority without user info, port or trailing dots."""
    return F.regexp_extract(url, _SCHEME_PREFIX + _HOST, 1)


def shares_authority_prefix(url: str, other_url: str) -> Column:
    """Check cheaply for a same-site link. True for most internal links, and never if the authorities differ."""
    return F.startswith(url, F.concat(F.substring_index(other_url, "/", 3), F.lit("/")))


def query(url: Column | str) -> Column:
    """Extract the query string between ``?`` and the fragment, or an empty string if there is none."""
    return F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)


def form_decode(text: Column | str) -> Column:
    """Decode ``+`` and percent escapes. An unescaped ``%`` is preserved, and invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(text, _UNESCAPED_PERCENT, "%25")
    # Java replaces the three bytes of an encoded surrogate with one U+FFFD; Unicode recommends three.
    decoded = F.url_decode(F.regexp_replace(escaped, _SURROGATE_LEAD, "%FF"))
    return F.when(F.contains(text, F.lit("%")), decoded).otherwise(
        F.replace(text, F.lit("+"), F.lit(" "))
    )


def percent_decode(text: Column | str) -> Column:
    """Decode like ``form_decode``, but treat ``+`` as a literal, as in a URL path."""
    return form_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def raw_param(url: Column | str, name: str) -> Column:
    """Extract the last non-empty value of a query parameter, still encoded, or an empty string if there is none."""
    name_pattern = "".join(_char_encoding_pattern(character) for character in name)
    return F.regexp_extract(url, rf"\A[^?#]*+\?(?:[^#]*&)?{name_pattern}=([^&#]+)", 1)


def params(query_string: Column | str) -> Column:
    """Parse a query string into decoded (param_name, param_value) structs, in order, skipping empty values."""
    pairs = F.regexp_extract_all(query_string, F.lit("(?<![^&])[^&=]*+=[^&]+"), 0)
    return F.transform(
        pairs,
        lambda pair: F.struct(
            form_decode(F.substring_index(pair, "=", 1)).alias("param_name"),
            form_decode(F.substr(pair, F.instr(pair, "=") + 1)).alias("param_value"),
        ),
    )


def _char_encoding_pattern(character: str) -> str:
    """Build a regex that matches every query string encoding of one character of a parameter name."""
    escaped = "(?i:" + "".join(f"%{byte:02X}" for byte in character.encode()) + ")"
    if character in "+&=#":
        return escaped
    literal = {" ": "[ +]", "%": _UNESCAPED_PERCENT}.get(
        character, rf"\x{{{ord(character):X}}}"
    )
    return f"(?:{literal}|{escaped})"
