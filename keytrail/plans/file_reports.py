"""Publish one dated keyword report per hit file, in numbered runs.

    <output>/reports/<date>/<date>_<name>.tab
    <output>/outcomes/run=<number>/

``<name>`` is unique to the file's object key. Each report is published atomically, and a run's outcomes are published
last. A run that fails before then is retried, and writes the same reports to the same paths.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, object_keys, products
from keytrail.functions.aggregates import count_as, sums
from keytrail.operators.credit import credit_searches, extract_touches
from keytrail.operators.engines import ReferrerParser
from keytrail.paths import Location
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, write_table
from keytrail.sinks.tab_files import scan_reports, write_reports
from keytrail.sources.hit_files import ACCEPTED, check_objects, parse_checked

_log = logging.getLogger(__name__)

# Columns that uniquely identify one upload of a file.
UPLOAD_KEY = ("object_key", "arrived_at", "size")

OUTCOME_SCHEMA = (
    "object_key string, arrived_at timestamp, size bigint, report_date date, run int, status string, reason string, "
    "missing_columns string, report_rows bigint, revenue double"
)


class FileReports:
    """Publishes and reads the report runs under one output directory."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._reports = Location(spark, output) / "reports"
        self._outcomes = Location(spark, output) / "outcomes"

    def runs(self) -> list[int]:
        """Return the published run numbers."""
        return [int(name.removeprefix("run=")) for name in self._outcomes.names()]

    def publish(self, objects: DataFrame, parser: ReferrerParser, strict: bool) -> None:
        """Publish the next run from bucket objects that have the ``UPLOAD_KEY`` columns and a ``report_date``.

        A file's status is 'bad_file' if it fails validation, 'bad_product' if the run is ``strict`` and
        a credited purchase has a malformed product, and 'done' otherwise. Each 'done' file gets exactly one report,
        which overwrites any earlier one for its key and date. A file with no searches gets a header-only report.
        """
        run_number = max(self.runs(), default=-1) + 1
        files = materialize(
            check_objects(objects).withColumn("run", F.lit(run_number)), "headers"
        )
        hits = extract_touches(parse_checked(files), parser, "object_key")
        hits = hits.withColumn(
            "faulty",
            events.is_purchase("event_list") & products.has_malformed("product_list"),
        )
        reports = materialize(
            credit_searches(
                hits, parser, visitor=("ip", "object_key"), from_purchase=("faulty",)
            )
            .groupBy("object_key", ENGINE, KEYWORD)
            .agg(*sums("revenue"), F.max("purchase_faulty").alias("faulty")),
            "file-reports",
        )
        temp_dir = self._outcomes.draft()
        succeeded = write_table(
            _build_file_outcomes(files, reports, strict), str(temp_dir)
        ).filter("status = 'done'")
        self._reports.make_folder()
        write_reports(
            succeeded.select("object_key", _report_path()).join(
                reports, "object_key", "left"
            ),
            str(self._reports),
        )
        temp_dir.rename(self._folder(run_number))
        _log.info("Published %s", self._folder(run_number))

    def outcomes(self) -> DataFrame:
        """Return the outcome of each file in each run. Files with a ``reason`` were rejected."""
        return self._spark.read.schema(OUTCOME_SCHEMA).parquet(
            *(str(self._folder(run)) for run in self.runs())
        )

    def read(self) -> DataFrame:
        """Read all published report rows, each with its source file's object key and report date."""
        succeeded = (
            self.outcomes()
            .filter("status = 'done'")
            .select("object_key", "report_date", _report_path())
            .distinct()
        )
        return (
            scan_reports(self._spark, [str(self._reports)] if self.runs() else [])
            .withColumn("path", F.substring_index("path", "/", -2))
            .join(succeeded, "path")
            .select("object_key", ENGINE, KEYWORD, "report_date", "revenue")
        )

    def _folder(self, run_number: int) -> Location:
        return self._outcomes / f"run={run_number:08d}"


def _build_file_outcomes(
    files: DataFrame, reports: DataFrame, strict: bool
) -> DataFrame:
    totals = reports.groupBy("object_key").agg(
        count_as("report_rows"),
        F.sum("revenue").alias("revenue"),
        F.max("faulty").alias("faulty"),
    )
    reason = F.when(F.col("status") != ACCEPTED, F.col("status"))
    status = (
        F.when(reason.isNotNull(), "bad_file")
        .when(F.col("faulty") & strict, "bad_product")
        .otherwise("done")
    )
    return files.join(totals, "object_key", "left").select(
        *UPLOAD_KEY,
        "report_date",
        "run",
        status.alias("status"),
        reason.alias("reason"),
        "missing_columns",
        *(
            F.when(status == "done", F.zeroifnull(name)).alias(name)
            for name in ("report_rows", "revenue")
        ),
    )


def _report_path() -> Column:
    report_date = F.col("report_date").cast("string")
    name = object_keys.unique_name(F.col("object_key"))
    return F.format_string("%s/%s_%s.tab", report_date, report_date, name).alias("path")
