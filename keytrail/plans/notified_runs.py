"""Publish reports for the files named in bucket notices, and track each file's status in a ledger."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import object_keys, times
from keytrail.operators.engines import ReferrerParser
from keytrail.paths import Location
from keytrail.plans.file_reports import FileReports
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.objects import write_objects
from keytrail.sinks.store import Store, Table
from keytrail.sources.folders import list_files
from keytrail.sources.notices import created_hit_files
from keytrail.sources.tables import Tables

LEDGER = Table(
    "runs",
    "object_key string, notices bigint, status string, report_rows bigint, revenue double",
)


def run_notified_files(
    notices: DataFrame, objects: DataFrame, parser: ReferrerParser, work_dir: str
) -> DataFrame:
    """Stage each notified file not yet processed, run its report in strict mode, and return the ledger.

    ``notices`` must hold all notices received so far. Each file is processed once, even with duplicate notices.
    An 'unnotified' or 'missing' file is processed by a later call, once both the file and its notice have arrived.
    If ``objects`` come from a drop folder, only the files being processed are opened.
    """
    spark = notices.sparkSession
    reports = FileReports(spark, f"{work_dir}/output")
    key = F.col("object_key")
    notice_counts = (
        created_hit_files(notices)
        .groupBy(key)
        .agg(F.count_distinct("notice_id").alias("notices"))
    )
    available_files = objects.filter(object_keys.is_hit_file(key)).drop("content")
    known_files = materialize(
        notice_counts.join(available_files, "object_key", "full"), "notified"
    )

    pending = known_files.dropna().join(reports.outcomes(), "object_key", "left_anti")
    if not pending.isEmpty():
        pending = pending.withColumns(
            {
                "path": object_keys.unique_name(key),
                "report_date": times.utc_day("arrived_at"),
            }
        )
        staging_dir = Location(
            spark, f"{work_dir}/{object_keys.STAGING_FOLDER}/{uuid.uuid4().hex}"
        )
        write_objects(
            objects.join(pending.select(key, "path"), "object_key"), str(staging_dir)
        )
        staged_files = list_files(spark, [staging_dir.uri]).withColumn(
            "path", F.substring_index("uri", "/", -1)
        )
        reports.publish(
            staged_files.join(pending.drop("uri", "size"), "path"), parser, strict=True
        )

    unprocessed_status = F.when(F.isnull("notices"), "unnotified").otherwise("missing")
    ledger = (
        known_files.select(key, "notices")
        .join(reports.outcomes(), "object_key", "full")
        .withColumns(
            {
                "status": F.coalesce("status", unprocessed_status),
                "notices": F.zeroifnull("notices"),
            }
        )
    )
    store = Store(spark, f"{work_dir}/ledger")
    store.replace(LEDGER, ledger)
    store.commit()
    return store.read(LEDGER)


def notified_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every stored file named in a stored notice, and return the ledger."""
    tables = Tables(spark, data_dir)
    return run_notified_files(
        tables.arrival_notices,
        tables.hit_files,
        tables.parser,
        scratch_folder(spark, "runs"),
    )
