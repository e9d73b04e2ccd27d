"""Tab-separated output for hit logs and the dated keyword report."""

import shutil
from collections.abc import Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.operators.credit import report_order
from keytrail.paths import Location
from keytrail.schema import ENGINE, KEYWORD, REPORT
from keytrail.session import many_files, scratch_folder, get_shuffle_partitions
from keytrail.sinks.objects import for_each_partition, whole_file
from keytrail.sources.folders import open_file

REPORT_NAME = "keyword_revenue"

# Partition directory where ``export_hits`` writes single-line records.
ONE_LINE_FOLDER = "one_line=true"

_HEADER = f"{ENGINE}\t{KEYWORD}\trevenue\n".encode()

# Fields with a tab, quote or line break are quoted, with inner quotes doubled. Whitespace is preserved.
_DIALECT = {
    "sep": "\t",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "header": True,
}
REPORT_WRITE_OPTIONS = {**_DIALECT, "emptyValue": ""}

# Spark reads both quoted and unquoted empty fields as null unless nullValue is set to a sentinel.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffffnull\uffff",
}


def export_hits(hits: DataFrame, path: str) -> None:
    """Write hits to a new directory of TSV files that ``read_exported_hits`` can read back losslessly.

    The few hits that span lines or look like a blank line go to separate files, so the rest remain splittable.
    """
    text = F.concat_ws("", *hits.columns)
    is_one_line = (
        text.rlike(r"[^\x00-\x20]") & ~text.contains("\n") & ~text.contains("\r")
    )
    hits.withColumn("one_line", is_one_line).write.partitionBy("one_line").options(
        **_DIALECT, extension="tsv"
    ).csv(path)


def report_fields() -> list[Column]:
    """Return the report's output columns, with revenue in plain decimal notation at full precision."""
    revenue_str = F.col("revenue").cast("string")
    plain_decimal = F.regexp_replace(
        F.format_string("%.340f", "revenue"), r"(?<=[0-9])0++\z", ""
    )
    revenue = F.when(revenue_str.contains("E"), plain_decimal).otherwise(revenue_str)
    return [F.col(ENGINE), F.col(KEYWORD), revenue.alias("revenue")]


def publish_report(
    report: DataFrame,
    folder: str,
    run_date: date,
    name: str = REPORT_NAME,
    parts: bool = False,
) -> str:
    """Publish the report as ``<folder>/output/<run date>_<name>.tab`` and return its path.

    Executors sort and format the rows in parallel, then one task concatenates the part files. With ``parts``, they stay
    separate, each with a header, in ``<run date>_<name>/version=<n>/``, and the highest version is current. In both
    cases an atomic rename replaces that date's report, so readers never see partial output. The layout does not depend
    on report size. Sorting evaluates ``report`` twice, so it should be materialized first.
    """
    spark = report.sparkSession
    stem = f"{run_date.isoformat()}_{name}"
    output_dir = Location(spark, folder) / "output"
    if (conflicting_path := output_dir / (f"{stem}.tab" if parts else stem)).exists():
        raise FileExistsError(
            f"That date's report is published as {conflicting_path}, and cannot change its layout."
        )
    writer = (
        report.orderBy(*report_order())
        .select(*report_fields())
        .write.options(**REPORT_WRITE_OPTIONS)
    )

    if parts:
        staging_dir = output_dir.draft()
        writer.option("extension", "tab").csv(str(staging_dir))
        versions_dir = output_dir / stem
        versions_dir.make_folder()
        latest_version = max(
            (int(name.removeprefix("version=")) for name in versions_dir.names()),
            default=0,
        )
        staging_dir.rename(versions_dir / f"version={latest_version + 1:06d}")
        return str(versions_dir)

    parts_dir = Location(spark, scratch_folder(spark, "parts"))
    writer.option("header", False).csv(str(parts_dir))
    sorted_parts = sorted(
        parts_dir.names(), key=lambda part: (int(part.split("-")[1]), len(part), part)
    )
    _join_files(
        spark,
        [(parts_dir / part).uri for part in sorted_parts],
        output_dir.uri,
        f"{stem}.tab",
    )
    return str(output_dir / f"{stem}.tab")


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write one report file per relative ``path``. A row with null revenue only ensures that the file is created."""
    uri = Location(reports.sparkSession, folder).uri
    line = F.concat(
        F.to_csv(F.struct(*report_fields()), REPORT_WRITE_OPTIONS | {"header": False}),
        F.lit("\n"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            with whole_file(uri, path) as stream:
                stream.write(_HEADER)
                stream.writelines(text for _, text in file_rows if text)

    repartitioned_df = reports.repartition(
        get_shuffle_partitions(reports.sparkSession), "path"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("path", *report_order())
    lines = sorted_df.select(
        "path", F.when(F.isnotnull("revenue"), line).cast("binary").alias("line")
    )
    for_each_partition(lines, write_partition)


def scan_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the report files at or under ``paths``, adding each row's source file ``path``."""
    with many_files(spark):
        df = (
            spark.read.schema(REPORT)
            .options(**READ_OPTIONS, recursiveFileLookup=True)
            .csv(paths)
        )
    return df.withColumn("path", F.col("_metadata.file_path")).fillna(
        "", [ENGINE, KEYWORD]
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report or a directory of reports, parsing ``report_date`` from each report's name."""
    date_pattern = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]*(?:/version=[^/]*/[^/]*)?\z"
    report_date = F.to_date(F.regexp_extract("path", date_pattern, 1)).alias(
        "report_date"
    )
    return scan_reports(spark, _list_current_reports(Location(spark, path))).select(
        report_date, ENGINE, KEYWORD, "revenue"
    )


def _list_current_reports(location: Location) -> list[str]:
    if str(location).endswith(".tab"):
        return [str(location)]
    names = location.names()
    if names and names[-1].startswith("version="):
        return [str(location / names[-1])]
    return [path for name in names for path in _list_current_reports(location / name)]


def _join_files(
    spark: SparkSession, source_uris: list[str], folder_uri: str, name: str
) -> None:
    def concatenate_parts(_: Iterator[pa.RecordBatch]) -> None:
        with whole_file(folder_uri, name) as stream:
            stream.write(_HEADER)
            for source_uri in source_uris:
                with open_file(source_uri) as part:
                    shutil.copyfileobj(part, stream)

    for_each_partition(spark.range(0, 1, 1, 1), concatenate_parts)
