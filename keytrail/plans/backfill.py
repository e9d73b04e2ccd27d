"""Backfill one report per loaded file, covering the full history in a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.operators.credit import report_per_file
from keytrail.operators.engines import ReferrerParser
from keytrail.schema import REPORT
from keytrail.session import scratch_folder
from keytrail.sinks.buckets import BucketedTable
from keytrail.sinks.store import Store
from keytrail.sources.tables import Tables

# Source files share buckets to avoid the small files problem on a long history.
FILE_REPORTS = BucketedTable(
    "file_reports", f"source_file string, {REPORT}", ("source_file",)
)


def backfill_reports(
    hits: DataFrame, parser: ReferrerParser, store_dir: str
) -> DataFrame:
    """Upsert the report for each source file in ``hits`` and return all stored reports.

    Reports for other files are unchanged. The update is a single commit, so an interrupted run is safe to retry.
    """
    store = Store(hits.sparkSession, store_dir)
    FILE_REPORTS.upsert(
        store,
        report_per_file(hits, parser, "source_file"),
        hits.select("source_file").distinct(),
    )
    store.commit()
    return FILE_REPORTS.read(store)


def read_file_report(
    spark: SparkSession, store_dir: str, source_file: str
) -> DataFrame:
    """Read the stored report for ``source_file``, scanning only its bucket."""
    key_df = spark.range(1).select(F.lit(source_file).alias("source_file"))
    return FILE_REPORTS.buckets_of(Store(spark, store_dir), key_df).filter(
        F.col("source_file") == source_file
    )


def per_file_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an independent report for each source file in the stored log."""
    tables = Tables(spark, data_dir)
    return backfill_reports(
        tables.hits, tables.parser, scratch_folder(spark, "backfill")
    )
