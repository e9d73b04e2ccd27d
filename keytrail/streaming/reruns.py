"""Reprocessing of corrected files: a re-upload triggers a rerun, which replaces the report only on success."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import object_keys
from keytrail.functions.aggregates import count_as, sums
from keytrail.plans.file_reports import FileReports
from keytrail.plans.intake import DropFolder
from keytrail.session import many_files, materialize, scratch_folder
from keytrail.sources.tables import Tables
from keytrail.streaming.arrivals import watch_drop_folder


def rerun_summary(reports: FileReports) -> DataFrame:
    """Return the run count, latest status and published report totals (if any) per object key and date."""
    report_keys = ["object_key", "report_date"]
    run_stats = (
        reports.outcomes()
        .groupBy(report_keys)
        .agg(
            count_as("runs"),
            F.max_by("status", "run").alias("last_status"),
            F.expr("max(status = 'done') AS published"),
        )
    )
    report_totals = (
        reports.read()
        .groupBy(report_keys)
        .agg(count_as("report_rows"), *sums("revenue"))
    )
    metrics = (
        F.when(F.col("published"), F.zeroifnull(name)).alias(name)
        for name in ("report_rows", "revenue")
    )
    upload_key = F.col("object_key").alias("upload_key")
    return run_stats.join(report_totals, report_keys, "left").select(
        upload_key, "report_date", "runs", "last_status", *metrics
    )


def corrected_file_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the stored hit files by base name, overwriting earlier versions, and process each in strict mode."""
    tables = Tables(spark, data_dir)
    key = F.col("object_key")
    folder = scratch_folder(spark, "reruns")
    drop_folder = DropFolder(spark, f"{folder}/drop", escaped=True)
    output_dir = f"{folder}/output"
    checkpoint_dir = f"{folder}/progress"

    upload_key = F.concat(
        F.lit(f"{object_keys.INPUT_FOLDER}/"), object_keys.base_name(key)
    )
    version = F.row_number().over(
        Window.partitionBy(upload_key).orderBy("arrived_at", key)
    )
    versions = materialize(
        tables.hit_files.filter(object_keys.is_hit_file(key)).select(
            key, version.alias("turn")
        ),
        "turns",
    )
    with many_files(spark):
        for index in range(versions.agg(F.max("turn")).first()[0] or 0):
            batch_files = tables.hit_files.join(
                versions.filter(F.col("turn") == index + 1), "object_key", "left_semi"
            )
            uploads = batch_files.withColumn("object_key", upload_key)
            drop_folder.deliver(uploads)
            options = {"strict": True, "reruns": True, "arrivals": uploads}
            watch_drop_folder(
                spark, tables.parser, drop_folder, output_dir, checkpoint_dir, **options
            ).awaitTermination()
    return rerun_summary(FileReports(spark, output_dir))
