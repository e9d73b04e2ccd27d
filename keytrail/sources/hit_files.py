"""Read tab-separated hit files, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files, but headers vary between collectors. This module first reads
only each file's header to find its columns. The data lines are then read once, in parallel for large files, and
carry their file's column positions.

Bucket objects are rows with an ``object_key``. They either hold their ``content`` inline (the stored table) or
reference a file by ``uri`` and ``size`` (a drop folder).
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import object_keys, text, tsv, urls
from keytrail.operators.columns import with_column_once
from keytrail.paths import Location
from keytrail.schema import LOG_FIELDS, REQUIRED_FIELDS
from keytrail.session import materialize
from keytrail.sinks.tab_files import ONE_LINE_FOLDER, READ_OPTIONS
from keytrail.sources import folders

ACCEPTED = "accepted"

_MAX_ERRORS_SHOWN = 5

# Log directories also contain hidden marker and checksum files. Files matching this pattern are always data files.
_LOG_NAME_PATTERN = (
    rf"\.tsv(?:{'|'.join(map(re.escape, folders.COMPRESSED_EXTENSIONS))})?\z"
)


class BadHeaderError(ValueError):
    """Raised when a hit log header is missing a required column or has a duplicate log column."""


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header`` line, which is null for an empty file.

    Adds ``status`` ('accepted', 'empty' or 'bad_header'), ``missing_columns`` for an invalid header,
    ``width`` (the column count), and the ``positions`` of the log fields in the header (-1 if absent).
    """
    header_cols = F.col("_names")
    log_fields = F.lit(list(LOG_FIELDS))
    missing_cols = F.array_except(F.lit(list(REQUIRED_FIELDS)), header_cols)
    known_cols = F.filter(header_cols, lambda name: name.isin(*LOG_FIELDS))
    is_invalid = (F.size(missing_cols) > 0) | (
        known_cols != F.array_distinct(known_cols)
    )
    df = with_column_once(
        files, "_names", F.transform(tsv.fields(text.lower("header")), tsv.value)
    )
    return df.withColumns(
        {
            "status": F.when(F.isnull("header"), "empty")
            .when(is_invalid, "bad_header")
            .otherwise(ACCEPTED),
            "missing_columns": F.when(is_invalid, F.array_join(missing_cols, ",")),
            "width": F.size(header_cols),
            "positions": F.transform(
                log_fields,
                lambda name: (F.array_position(header_cols, name) - 1).cast("int"),
            ),
        }
    ).drop("_names")


def check_objects(objects: DataFrame) -> DataFrame:
    """Validate bucket objects with ``check_headers``. Objects without a hit file key get the status 'ignored'."""
    is_hit_file = object_keys.is_hit_file(F.col("object_key"))
    if "content" in objects.columns:
        headers_df = with_column_once(
            objects, "header", F.when(is_hit_file, tsv.first_line("content"))
        )
    else:
        headers_df = folders.with_first_lines(objects)
    return check_headers(headers_df).withColumn(
        "status", F.when(is_hit_file, F.col("status")).otherwise("ignored")
    )


def parse_checked(files: DataFrame, keep: Sequence[str] = ("object_key",)) -> DataFrame:
    """Parse hits from the files or objects that passed validation, retaining each file's ``keep`` columns.

    Each field is a separate expression, so Spark can prune the ones a job does not use.
    """
    accepted_df = files.filter(F.col("status") == ACCEPTED)
    if "content" in files.columns:
        lines = accepted_df.withColumn("line", F.explode(tsv.data_lines("content")))
    else:
        lines = folders.read_data_lines(accepted_df, (*keep, "positions")).filter(
            tsv.has_text(F.col("line"))
        )
    field_exprs = (
        tsv.value(F.expr(f"get(_fields, positions[{index}])")).alias(name)
        for index, name in enumerate(LOG_FIELDS)
    )
    return with_column_once(lines, "_fields", tsv.fields(F.col("line"))).select(
        *keep, *field_exprs
    )


def parse_objects(objects: DataFrame) -> DataFrame:
    """Validate bucket objects and return the hits from accepted ones, each with its ``object_key``."""
    return parse_checked(check_objects(objects))


def with_digests(objects: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each bucket object's content."""
    if "content" in objects.columns:
        return objects.withColumn("digest", F.unhex(F.sha2("content", 256)))
    return folders.with_sha256(objects)


def read_hit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all twelve hit fields from a file, directory or glob. Raises ``BadHeaderError`` for invalid headers."""
    files = materialize(_list_log_files(spark, path), "headers")
    _raise_on_bad_headers(files.filter("status = 'bad_header'").take(_MAX_ERRORS_SHOWN))
    return parse_checked(files, keep=())


def read_exported_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read hits like ``read_hit_log``, allowing line breaks in quoted fields. Raises ``BadHeaderError``.

    Quoted empty fields become empty strings and unquoted ones null. Files with the same layout share one CSV scan.
    Spark must read each file in a single task, unless ``export_hits`` marked it as having only single-line records.
    """
    escaped_path = F.regexp_replace(
        urls.percent_decode("uri"), r"[\\*?\[\]{}]", r"\\$0"
    )
    is_multiline = ~F.col("uri").contains(f"/{ONE_LINE_FOLDER}/")
    layouts = (
        _list_log_files(spark, path)
        .filter("status != 'empty'")
        .withColumn("uri", escaped_path)
        .groupBy(
            "status",
            "missing_columns",
            "width",
            "positions",
            "line_end",
            is_multiline.alias("may_break"),
        )
        .agg(F.min("uri").alias("uri"), F.collect_list("uri").alias("paths"))
        .collect()
    )
    _raise_on_bad_headers(
        [layout for layout in layouts if layout.status != ACCEPTED][:_MAX_ERRORS_SHOWN]
    )

    def read_layout(layout: Row) -> DataFrame:
        names_by_index = dict(zip(layout.positions, LOG_FIELDS, strict=True))
        schema = ", ".join(
            f"{names_by_index.get(index, f'unknown_{index}')} string"
            for index in range(layout.width)
        )
        overrides = {
            "multiLine": layout.may_break,
            "lineSep": layout.line_end or "\n",
            "enforceSchema": True,
        }
        return (
            spark.read.schema(schema)
            .options(**READ_OPTIONS | overrides)
            .csv(layout.paths)
        )

    empty_df = (
        spark.range(0)
        .select(*(F.lit(None).cast("string").alias(name) for name in LOG_FIELDS))
        .limit(0)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, True), map(read_layout, layouts), empty_df
    ).select(*LOG_FIELDS)


def _list_log_files(spark: SparkSession, path: str) -> DataFrame:
    files = folders.list_files(spark, Location(spark, path).matches())
    is_marker = F.col("uri").rlike(r"/[._][^/]*\z") & ~F.col("uri").rlike(
        _LOG_NAME_PATTERN
    )
    return check_headers(folders.with_first_lines(files.filter(~is_marker)))


def _raise_on_bad_headers(invalid_files: list[Row]) -> None:
    def describe_error(file: Row) -> str:
        return (
            f"lacks the columns {file.missing_columns}"
            if file.missing_columns
            else "names a column twice"
        )

    if invalid_files:
        raise BadHeaderError(
            "; ".join(f"{file.uri} {describe_error(file)}" for file in invalid_files)
        )
