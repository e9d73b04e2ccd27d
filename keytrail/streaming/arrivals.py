"""File arrival job: watch a drop folder and publish one keyword report for each new hit file.

Spark's streaming file source skips empty files and names that start with ``_`` or ``.``, so a rate stream is used
only as a polling trigger. On each trigger the executors list the folder, and files without an outcome are processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytrail.functions import times
from keytrail.operators.engines import ReferrerParser
from keytrail.plans.file_reports import UPLOAD_KEY, FileReports
from keytrail.plans.intake import DropFolder
from keytrail.session import many_files, materialize, scratch_folder
from keytrail.sources.tables import Tables
from keytrail.streaming.base import REPLAY_DELIVERIES, start_query

# Process a backlog in runs of roughly this many files to limit the work lost if the job is interrupted.
FILES_PER_RUN = 50_000


def watch_drop_folder(
    spark: SparkSession,
    parser: ReferrerParser,
    drop: DropFolder,
    output: str,
    progress: str,
    *,
    every: str | None = None,
    strict: bool = False,
    reruns: bool = False,
    files_per_run: int = FILES_PER_RUN,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Start the job. ``FileReports`` processes new files, records their outcomes and quarantines invalid ones.

    Args:
        spark: the Spark session.
        parser: the referrer parser, holding the search engines and suffix rules.
        drop: the folder to watch.
        output: the directory where reports and outcomes are published.
        progress: the checkpoint location. Losing it does not duplicate reports, since outcomes are stored separately.
        every: the polling interval, such as '1 minute'. If omitted, the job processes the available files and stops.
        strict: skip the report for any file in which an attributed purchase has a malformed product.
        reruns: reprocess a file when its modification time or size changes. Otherwise each key is processed once.
        files_per_run: the approximate number of files per run.
        arrivals: the original (object_key, arrived_at) of files that were copied after arrival. All other
            files use their last modification date as the report date.
    """
    drop.require()
    reports = FileReports(spark, output)

    def process_new_files(batch_df: DataFrame, batch_id: int) -> None:
        new_files = drop.objects().join(
            reports.outcomes(),
            list(UPLOAD_KEY) if reruns else "object_key",
            "left_anti",
        )
        arrived_at = F.col("arrived_at")
        if arrivals is not None:
            new_files = new_files.join(
                arrivals.selectExpr("object_key", "arrived_at AS first_arrival"),
                "object_key",
                "left",
            )
            arrived_at = F.coalesce("first_arrival", arrived_at)
        new_files = materialize(
            new_files.withColumn("report_date", times.utc_day(arrived_at)), "arrivals"
        )
        num_runs = -(-new_files.count() // files_per_run)
        for run in range(num_runs):
            reports.publish(
                new_files.filter(
                    F.pmod(F.xxhash64("object_key"), F.lit(num_runs)) == run
                ),
                parser,
                strict,
            )

    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_query(
        rate_stream.writeStream.foreachBatch(process_new_files), progress, every
    )


def file_arrival_reports(
    spark: SparkSession, data_dir: str, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the stored bucket objects in arrival order, run the job after each delivery, and return its reports."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "arrivals")
    drop_folder = DropFolder(spark, f"{folder}/drop", escaped=True)
    output_dir = f"{folder}/output"
    checkpoint_dir = f"{folder}/progress"

    objects = tables.hit_files
    arrival_ts = F.unix_seconds("arrived_at")
    min_ts, max_ts = objects.agg(
        F.zeroifnull(F.min(arrival_ts)), F.zeroifnull(F.max(arrival_ts))
    ).first()
    delivery_index = F.floor((arrival_ts - min_ts) * deliveries / (max_ts - min_ts + 1))
    with many_files(spark):
        for index in range(deliveries):
            drop_folder.deliver(objects.filter(delivery_index == index))
            watch_drop_folder(
                spark,
                tables.parser,
                drop_folder,
                output_dir,
                checkpoint_dir,
                arrivals=objects,
            ).awaitTermination()
    return FileReports(spark, output_dir).read()
