"""Running keyword revenue totals, updated incrementally from each day's file reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import times
from keytrail.operators.credit import extract_touches, report_per_file
from keytrail.operators.engines import ReferrerParser
from keytrail.schema import ENGINE, KEYWORD, REPORT
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.store import Store, Table
from keytrail.sources.hit_files import (
    ACCEPTED,
    check_objects,
    parse_objects,
    with_digests,
)
from keytrail.sources.tables import Tables

TOTALS = Table("totals", f"{REPORT}, files bigint, first_date date, last_date date")
APPLIED_FILES = Table(
    "applied_files", "digest binary, object_key string, report_date date", "report_date"
)


def apply_files(
    objects: DataFrame, parser: ReferrerParser, store_dir: str
) -> list[date]:
    """Merge the reports of the accepted ``objects`` into the totals, and return the arrival dates of new files.

    Files are deduplicated by content digest, so replaying a file or resending it under another key has no
    effect. Each day's totals are committed atomically with the record of its applied files.
    """
    store = Store(objects.sparkSession, store_dir)
    new_files = materialize(
        with_digests(check_objects(objects).filter(F.col("status") == ACCEPTED))
        .groupBy("digest")
        .agg(F.min(F.struct("arrived_at", "object_key")).alias("first"))
        .join(store.read(APPLIED_FILES), "digest", "left_anti")
        .select(
            "digest",
            "first.object_key",
            times.utc_day("first.arrived_at").alias("report_date"),
        ),
        "new-files",
    )
    report_dates = [
        date.fromisoformat(report_date)
        for report_date in APPLIED_FILES.partitions_of(new_files)
    ]
    if not report_dates:
        return report_dates

    hits = parse_objects(objects.join(new_files, "object_key", "left_semi"))
    reports = report_per_file(
        extract_touches(hits, parser, "object_key"), parser, "object_key"
    )
    file_totals = reports.join(new_files, "object_key").selectExpr(
        ENGINE,
        KEYWORD,
        "revenue",
        "1 AS files",
        "report_date AS first_date",
        "report_date AS last_date",
        "report_date",
    )
    daily_deltas = materialize(
        _aggregate_totals(file_totals, "report_date"), "additions"
    )
    for report_date in report_dates:
        date_filter = F.col("report_date") == report_date
        delta = daily_deltas.filter(date_filter).drop("report_date")
        store.replace(TOTALS, _aggregate_totals(store.read(TOTALS).unionByName(delta)))
        store.append(APPLIED_FILES, new_files.filter(date_filter))
        store.commit()
    return report_dates


def read_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the keyword totals table."""
    return Store(spark, store_dir).read(TOTALS)


def keyword_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored bucket objects day by day, replay the last day, and return the totals."""
    tables = Tables(spark, data_dir)
    store_dir = scratch_folder(spark, "totals")
    apply_files(tables.hit_files, tables.parser, store_dir)
    arrival_date = times.utc_day("arrived_at")
    (latest_date,) = tables.hit_files.agg(F.max(arrival_date)).first()
    apply_files(
        tables.hit_files.filter(arrival_date == F.lit(latest_date)),
        tables.parser,
        store_dir,
    )
    return read_totals(spark, store_dir)


def _aggregate_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols, ENGINE, KEYWORD).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("files").alias("files"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
