"""Spark session setup and helpers for storing intermediate results in a shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late hits are never dropped, so streaming aggregation state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_ROWS_SETTING = "spark.keytrail.taskRows"
_DEFAULT_TASK_ROWS = 80_000
_STORED_BYTES_PER_ROW = 100
_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("keytrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the scratch directory.

    The table survives executor loss, supports pruning, and gives Spark size statistics for planning broadcast joins.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, prefix))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint iterative state to shared storage to truncate its lineage. Faster than a table for small data."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_source_bytes(rows: DataFrame) -> int | None:
    """Estimate the total stored size of the sources of ``rows``, or return None if unknown. Triggers no Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the sources of ``rows`` are small enough to ignore skew. Triggers no Spark job."""
    size = estimate_source_bytes(rows)
    return (
        size is not None
        and size <= get_max_task_rows(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for listing or writing many files, where file count matters as much as data size.

    By default Spark launches one listing task per path and coalesces small writes into a single task.
    Settings explicitly configured on the session are not overridden.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keytrail-"))
    return sc.getCheckpointDir()
