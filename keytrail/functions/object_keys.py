"""Object key helpers for the drop bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input folder, file extension and staging folder for hit files.
INPUT_FOLDER = "input"
HIT_FILE_EXTENSION = ".tsv"
STAGING_FOLDER = "staging"

_MAX_BASE_NAME_LENGTH = 80


def is_hit_file(key: Column) -> Column:
    """Return whether the key has the prefix and extension of a hit file."""
    return key.startswith(f"{INPUT_FOLDER}/") & key.endswith(HIT_FILE_EXTENSION)


def staged_key(key: Column) -> Column:
    """Return the base name under the staging folder, with each unsafe character replaced by ``_``."""
    return F.concat(
        F.lit(f"{STAGING_FOLDER}/"),
        F.regexp_replace(base_name(key), r"[^\p{L}\p{N}._-]", "_"),
    )


def unique_name(key: Column) -> Column:
    """Build a short, unique ASCII file name from the key's hash and its sanitized base name."""
    safe_name = F.right(
        F.regexp_replace(base_name(key), "[^A-Za-z0-9._-]", "_"),
        F.lit(_MAX_BASE_NAME_LENGTH),
    )
    return F.concat_ws("-", F.substring(F.sha2(key, 256), 1, 32), safe_name)


def base_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key, "/", -1)
