"""Merge incoming files into a hit history table partitioned by date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail import schema
from keytrail.functions import times
from keytrail.functions.aggregates import count_as
from keytrail.functions.digests import fingerprint
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.store import Store, Table
from keytrail.sources.hit_files import parse_objects
from keytrail.sources.tables import Tables

HISTORY = Table("hits", f"{schema.HITS}, hit_date date", "hit_date")


def hit_digest() -> Column:
    """Return a digest of the twelve log fields. Nulls and empty strings are equivalent, as they are in a file."""
    return fingerprint(
        *(F.coalesce(name, F.lit("")) for name in schema.LOG_FIELDS)
    ).alias("identity")


def init_history(hits: DataFrame, store_dir: str) -> None:
    """Initialize the history from ``hits`` without deduplicating, unless one already exists in ``store_dir``."""
    store = Store(hits.sparkSession, store_dir)
    if store.is_new:
        store.append(HISTORY, hits.withColumn("hit_date", times.hit_day()))
        store.commit()


def merge_files(objects: DataFrame, store_dir: str) -> DataFrame:
    """Deduplicate hits from the accepted ``objects``, insert those not yet stored, and return daily row counts.

    Only the affected date partitions are compared, and existing rows are never rewritten.
    """
    store = Store(objects.sparkSession, store_dir)
    existing_hits = store.read(HISTORY)
    incoming = materialize(
        parse_objects(objects)
        .groupBy(*schema.LOG_FIELDS)
        .agg(F.min("object_key").alias("source_file"), count_as("lines"))
        .select("*", times.hit_day().alias("hit_date"), hit_digest()),
        "incoming",
    )
    existing_digests = (
        store.read(HISTORY, HISTORY.partitions_of(incoming))
        .select(hit_digest())
        .distinct()
    )
    store.append(HISTORY, incoming.join(existing_digests, "identity", "left_anti"))
    store.commit()

    row_counts = (
        existing_hits.selectExpr(
            "hit_date", "1 AS stored", "0 AS inserted", "0 AS lines"
        )
        .union(store.last_written(HISTORY).selectExpr("hit_date", "0", "1", "0"))
        .union(incoming.selectExpr("hit_date", "0", "0", "lines"))
    )
    return row_counts.groupBy("hit_date").agg(
        F.sum("stored").alias("rows_before"),
        F.sum("inserted").alias("rows_inserted"),
        (F.sum("lines") - F.sum("inserted")).alias("rows_skipped"),
        (F.sum("stored") + F.sum("inserted")).alias("rows_after"),
    )


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the hit history table."""
    return Store(spark, store_dir).read(HISTORY)


def hit_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a history from the stored hits, merge in the stored bucket objects, and return daily row counts."""
    tables = Tables(spark, data_dir)
    store_dir = scratch_folder(spark, "history")
    init_history(tables.hits, store_dir)
    return merge_files(tables.hit_files, store_dir)
