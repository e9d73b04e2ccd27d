"""Store a corpus as shards of Parquet files and reshard it with minimal data movement.

A shard is a sequence of files, and a file is a sequence of *blocks*: runs of rows with identical text that move
together. Each row stores its own byte offset in the file and that of its block. Resharding solves a minimum-cost flow
from the old shard sizes to the new capacities, which splits each old shard into one byte range per target shard.
Only files that span a range boundary are read and rewritten, without a shuffle. The new manifest references all other
files in place, so the old layout stays intact and readable.

A row's size is the UTF-8 byte length of its text plus one. The file list is held in memory, as Spark also does.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytrail.llm.flow import min_cost_flow
from keytrail.llm.rows import text_or_empty, unwrap, wrap
from keytrail.session import materialize

FILE_BYTES = 64 << 20

# Blocks larger than this fraction of the smallest new shard may be split to keep the shards balanced.
MAX_BLOCK_FRACTION = 1 / 32

_MANIFEST_SCHEMA = (
    "shard int, file_id long, path string, start long, size long, n_rows long"
)


class ShardFile(NamedTuple):
    """Manifest entry for one file of a shard. Its row offsets begin at ``start``."""

    shard: int
    file_id: int
    path: str
    start: int
    size: int
    n_rows: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus, described by its manifest."""

    spark: SparkSession
    files: list[ShardFile]
    stored_schema: StructType

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, n_shards: int, file_bytes: int = FILE_BYTES
    ) -> "Shards":
        """Write all rows of ``docs``, including duplicates, to a new ``folder`` in shards of roughly equal size.

        Rows are hash-partitioned into files by text, so duplicates are colocated. Null is treated as empty text.
        Duplicate groups that would overflow a file are salted with ``doc_id``.
        """
        text = text_or_empty("row.text")
        rows = wrap(docs).withColumns(
            {"size": F.octet_length(text).cast("long") + 1, "block": F.xxhash64(text)}
        )
        blocks = materialize(
            rows.groupBy("block").agg(F.sum("size").alias("crowd")), "blocks"
        )
        total_bytes = blocks.agg(F.sum("crowd")).first()[0] or 1
        n_files = n_shards * math.ceil(total_bytes / (n_shards * file_bytes))

        # Safe to broadcast: each skewed block exceeds the average file size, so there are fewer of them than files.
        skewed_blocks = blocks.filter(F.col("crowd") > total_bytes / n_files)
        block_key = F.when(F.isnull("crowd"), F.col("block")).otherwise(
            F.xxhash64("block", "row.doc_id")
        )
        file_window = Window.partitionBy("task").orderBy(
            F.desc("block_size"), "block", "doc_id"
        )
        running_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_block_start = ~F.lag("block").over(file_window).eqNullSafe(F.col("block"))
        sharded_rows = (
            rows.join(F.broadcast(skewed_blocks), "block", "left")
            .withColumns({"block": block_key, "doc_id": F.col("row.doc_id")})
            .withColumn("task", F.pmod("block", F.lit(n_files)).cast("int"))
            .repartitionById(n_files, "task")
            .withColumn(
                "block_size", F.sum("size").over(Window.partitionBy("task", "block"))
            )
            .withColumns(
                {
                    "offset": F.sum("size").over(running_window) - F.col("size"),
                    "opens_block": is_block_start,
                }
            )
            .withColumn(
                "block_offset",
                F.max(F.when(F.col("opens_block"), F.col("offset"))).over(
                    running_window
                ),
            )
            .withColumns(
                {
                    "file_id": F.col("task").cast("long"),
                    "shard": F.col("task") % n_shards,
                }
            )
            .select(
                "row",
                "size",
                "offset",
                "block_offset",
                "block_size",
                "file_id",
                "shard",
            )
        )
        return cls._publish(sharded_rows, [], folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the shards that ``write`` or ``reshard`` wrote to ``folder``."""
        files = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
        )
        return cls(
            spark,
            sorted(map(ShardFile._make, files)),
            spark.read.parquet(f"{folder}/schema").schema,
        )

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        sizes = [0] * (1 + max((file.shard for file in self.files), default=0))
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return shard capacities that sum to the corpus size and differ by at most one byte."""
        base_size, remainder = divmod(sum(self.sizes()), n_shards)
        return [base_size + (shard < remainder) for shard in range(n_shards)]

    def read(self) -> DataFrame:
        """Read the rows with their ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index in the shard)."""
        file_slots = []
        shard_row_counts = defaultdict(int)
        for file in self.files:
            file_slots.append((file.file_id, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.n_rows
        rows = self._join_files(
            self.files, file_slots, "file_id long, shard int, first_slot long"
        )
        return unwrap(
            rows,
            size=F.col("size"),
            shard=F.col("shard"),
            slot=F.expr("first_slot + row_index"),
        )

    def plan(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute how many bytes to transfer from each old shard to each new shard.

        ``costs[old, new]`` is the cost per byte, e.g. by rack or region. It defaults to 0 to stay and 1 for any move.
        """
        sizes = self.sizes()
        costs = (
            1 - np.eye(len(sizes), len(capacities), dtype=int)
            if costs is None
            else costs[: len(sizes)]
        )
        return min_cost_flow(sizes, capacities, costs)

    def reshard(
        self, folder: str, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> "Shards":
        """Execute the ``plan`` and write the result to a new ``folder``.

        Blocks are assigned by their midpoint, so a shard gains or loses at most half a block at each range boundary.
        """
        flow = self.plan(capacities, costs)
        reused_files = []
        files_to_split = []
        byte_ranges = []
        shard_offsets = defaultdict(int)
        for file in self.files:
            file_ranges = _overlapping_ranges(
                file, shard_offsets[file.shard], flow[file.shard].tolist()
            )
            shard_offsets[file.shard] += file.size
            if len(file_ranges) == 1:
                reused_files.append(file._replace(shard=file_ranges[0][1]))
            else:
                files_to_split.append(file)
                byte_ranges += file_ranges

        max_block_bytes = MAX_BLOCK_FRACTION * min(filter(None, capacities), default=0)
        midpoint = F.when(
            F.col("block_size") <= max_block_bytes,
            F.expr("block_offset + block_size DIV 2"),
        )
        midpoint = midpoint.otherwise(F.expr("offset + size DIV 2"))
        resharded_rows = (
            self._join_files(
                files_to_split,
                byte_ranges,
                "file_id long, shard int, begin long, end long",
            )
            .filter((F.col("begin") <= midpoint) & (midpoint < F.col("end")))
            .withColumn("file_id", F.xxhash64("file_id", "split", "shard"))
            .select(self.stored_schema.names)
        )
        return self._publish(resharded_rows, reused_files, folder)

    def _join_files(
        self, files: list[ShardFile], file_metadata: list[tuple], schema: str
    ) -> DataFrame:
        """Read ``files`` and broadcast-join their rows with ``file_metadata`` on ``file_id``."""
        rows = self.spark.read.schema(self.stored_schema).parquet(
            *(file.path for file in files)
        )
        rows = rows.selectExpr(
            "*", "_metadata.row_index", "_metadata.file_block_start AS split"
        ).drop("shard")
        return rows.join(
            F.broadcast(self.spark.createDataFrame(file_metadata, schema)), "file_id"
        )

    @classmethod
    def _publish(
        cls, rows: DataFrame, reused_files: list[ShardFile], folder: str
    ) -> "Shards":
        """Write the data files, then commit by writing the manifest. The folder cannot be opened without it."""
        spark = rows.sparkSession
        rows.limit(0).write.parquet(f"{folder}/schema")
        ordered = rows.withColumn("file", F.col("file_id")).sortWithinPartitions(
            "file", "offset"
        )
        ordered.write.option("maxRecordsPerFile", 0).parquet(
            f"{folder}/data", partitionBy="file", compression="zstd"
        )
        new_files = (
            spark.read.schema(rows.schema)
            .parquet(f"{folder}/data")
            .groupBy(
                "shard",
                "file_id",
                F.concat(
                    F.lit(f"{folder}/data/file="), F.col("file_id").cast("string")
                ),
            )
            .agg(F.min("offset"), F.sum("size"), F.count("*"))
        )
        spark.createDataFrame(reused_files, _MANIFEST_SCHEMA).union(
            new_files
        ).write.parquet(f"{folder}/manifest")
        return cls.open(spark, folder)


def _overlapping_ranges(
    file: ShardFile, shard_offset: int, transfers: list[int]
) -> list[tuple[int, int, int, int]]:
    """Return (file_id, new shard, begin, end) for each byte range of the old shard that overlaps ``file``."""
    targets = sorted(
        np.flatnonzero(transfers).tolist(), key=lambda target: target != file.shard
    )
    boundaries = list(
        accumulate(
            (transfers[target] for target in targets), initial=file.start - shard_offset
        )
    )
    return [
        (file.file_id, target, begin, end)
        for target, begin, end in zip(targets, boundaries, boundaries[1:], strict=False)
        if begin < file.start + file.size and end > file.start
    ]
