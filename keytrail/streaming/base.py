"""Base classes for streaming jobs over hits.

Hits may arrive out of order and late data is never dropped, so there is no watermark. State that
grows with traffic is therefore stored in time-partitioned tables, and each micro-batch rewrites only
the partitions that it affects.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytrail import schema
from keytrail.operators.engines import ReferrerParser
from keytrail.paths import Location
from keytrail.session import scratch_folder
from keytrail.sinks.store import Store

_log = logging.getLogger(__name__)

REPLAY_DELIVERIES = 3
_POLL_SECONDS = 1

# By default Spark ignores files more than a week older than the newest file it has seen.
_ANY_FILE_AGE = {"maxFileAge": "36500d"}


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_interval``, or stops once caught up if none is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


class HitStream(ABC):
    """A job that streams hits from a Parquet directory and incrementally updates tables in ``folder``.

    The batch ID is committed together with the batch's changes, so a micro-batch that Spark retries
    after a restart is applied exactly once.
    """

    # The hit columns that the job reads.
    fields: tuple[str, ...] = schema.REQUIRED_FIELDS
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, hits: DataFrame) -> DataFrame:
        """Transform the hit stream into the input rows for ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, store: Store) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def store(self) -> Store:
        """Open the job's table store as of the last committed batch."""
        return Store(self.spark, f"{self.folder}/tables")

    def read(self, source_dir: str) -> DataFrame:
        """Read the hits under ``source_dir`` as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema.HITS).options(**_ANY_FILE_AGE)
        return reader.parquet(source_dir, recursiveFileLookup=True)

    def start(
        self, source_dir: str, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries; see ``start_query``."""
        writer = (
            self.prepare(self.read(source_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_once)
        )
        return [start_query(writer, f"{self.folder}/progress", trigger_interval)]

    def run(self, source_dir: str, trigger_interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        queries = self.start(source_dir, trigger_interval)
        try:
            # Poll the queries in turn so that a failure in any of them stops the job.
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping it if it is already committed."""
        store = self.store()
        if batch_id <= store.notes.get("batch", -1):
            # Spark's state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(batch_df, store)
        store.notes["batch"] = batch_id
        store.commit()
        _log.info("Applied batch %d to %s", batch_id, self.folder)

    def replay(
        self, hits: DataFrame, n_deliveries: int = REPLAY_DELIVERIES
    ) -> DataFrame:
        """Replay stored hits through the job, restarting it for each delivery, and return its result.

        Each delivery is a hash bucket of the source files, so hits do not arrive in event-time order.
        """
        root = Location(self.spark, scratch_folder(self.spark, "replay"))
        staging_dir = root / "waiting"
        source_dir = root / "source"
        delivery_id = F.pmod(F.xxhash64("source_file"), F.lit(n_deliveries)).alias(
            "delivery"
        )
        hits.select(*self.fields, delivery_id).write.partitionBy("delivery").parquet(
            str(staging_dir)
        )
        source_dir.make_folder()
        for name in staging_dir.names():
            (staging_dir / name).rename(source_dir / name)
            self.run(str(source_dir))
        return self.result()


class SearchStream(HitStream, ABC):
    """A streaming job that parses search engines and keywords from hit referrers."""

    def __init__(
        self, spark: SparkSession, folder: str, parser: ReferrerParser
    ) -> None:
        super().__init__(spark, folder)
        self.parser = parser
