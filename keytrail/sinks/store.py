"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A commit is a small manifest file that lists the directories in
each partition. A job that fails before committing has no visible effect, and readers never see a partial
update. This module never deletes data. Each commit lists its ``superseded`` directories, which
can be removed once no reader is using an earlier commit.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from copy import copy, deepcopy
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytrail.paths import Location
from keytrail.session import many_files

# Partition name for rows whose partition expression is null.
NULL_PARTITION = "none"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, low-cardinality SQL partition expression (such as a date) and sort columns."""

    name: str
    schema: str
    divided_by: str = "'all'"
    sorted_by: tuple[str, ...] = ()

    @property
    def is_divided(self) -> bool:
        """Whether the table is partitioned."""
        return self.divided_by != Table.divided_by

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        return F.expr(f"coalesce(string({self.divided_by}), '{NULL_PARTITION}')")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that ``rows`` belong to."""
        if not self.is_divided:
            return ["all"]
        return sorted(
            name for (name,) in rows.select(self.partition()).distinct().collect()
        )


class Store:
    """The tables under a root directory as of the latest commit, plus any changes made through this instance.

    ``notes`` holds small metadata values, such as the last applied batch, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._log = Location(spark, f"{root}/commits")
        commits = self._log.names()
        state = json.loads((self._log / commits[-1]).read_text()) if commits else {}
        self._version: int = state.get("version", 0)
        self._writes: dict[str, dict[str, list[str]]] = state.get("tables", {})
        self._latest: dict[str, list[str]] = {}
        self._superseded: list[str] = []
        self.notes: dict = state.get("notes", {})

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._version == 0

    def snapshot(self) -> Self:
        """Return a snapshot for reading the current tables, isolated from later writes through this instance."""
        snapshot = copy(self)
        snapshot._writes = deepcopy(self._writes)
        return snapshot

    def partitions(self, table: Table, since: str = "") -> list[str]:
        """Return the table's sorted partition names, starting at ``since`` (inclusive)."""
        return sorted(
            name for name in self._writes.get(table.name, {}) if name >= since
        )

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the full table or the given partitions. Later changes do not affect the result."""
        write_ids = self._writes.get(table.name, {})
        names = write_ids if partitions is None else partitions
        folders = [
            self._folder(table, write_id, name)
            for name in names
            for write_id in write_ids.get(name, ())
        ]
        return self._scan(table, folders)

    def last_written(self, table: Table) -> DataFrame:
        """Read the rows from this instance's most recent write to the table."""
        return self._scan(table, self._latest[table.name])

    def append(self, table: Table, rows: DataFrame) -> list[str]:
        """Append rows and return the names of the partitions written. Large partitions are written in parallel."""
        write_id = uuid.uuid4().hex
        folder = f"{self._root}/{table.name}/{write_id}"
        schema = StructType.fromDDL(table.schema)
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        partitioned_df = typed_df.withColumn("part", table.partition())
        if table.is_divided:
            with many_files(rows.sparkSession):
                sorted_df = partitioned_df.hint(
                    "rebalance", "part"
                ).sortWithinPartitions("part", *table.sorted_by)
                sorted_df.write.parquet(folder, partitionBy="part")
        else:
            partitioned_df.write.parquet(folder, partitionBy="part")

        partitions = [
            name.removeprefix("part=") for name in Location(self._spark, folder).names()
        ]
        for name in partitions:
            self._writes.setdefault(table.name, {}).setdefault(name, []).append(
                write_id
            )
        self._latest[table.name] = [
            self._folder(table, write_id, name) for name in partitions
        ]
        return partitions

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Overwrite the full table or the given partitions with ``rows``; see ``append``."""
        for name in self.partitions(table) if partitions is None else partitions:
            write_ids = self._writes.get(table.name, {}).pop(name, ())
            self._superseded += [
                self._folder(table, write_id, name) for write_id in write_ids
            ]
        return self.append(table, rows)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        key_cols: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> list[str]:
        """Upsert ``rows``, replacing stored rows that match on non-null ``key_cols``; see ``append``.

        The key columns must determine the partition. ``keys_df`` may include keys to delete that have no new rows.
        The source of the keys (``keys_df`` if given, otherwise ``rows``) is evaluated repeatedly and should be cheap.
        """
        if not self.partitions(table):
            return self.append(table, rows)
        keys_df = (rows if keys_df is None else keys_df).select(*key_cols)
        partitions = table.partitions_of(keys_df)
        unchanged_df = self.read(table, partitions).join(
            keys_df, list(key_cols), "left_anti"
        )
        return self.replace(table, unchanged_df.unionByName(rows), partitions)

    def commit(self) -> None:
        """Commit all pending changes atomically. Fails if another writer has committed in the meantime."""
        self._version += 1
        staging_file = self._log.draft()
        state = {
            "version": self._version,
            "notes": self.notes,
            "tables": self._writes,
            "superseded": self._superseded,
        }
        staging_file.write(json.dumps(state))
        staging_file.rename(self._log / f"{self._version:010d}.json")
        self._superseded = []

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced directories: superseded versions and uncommitted writes.

        The result includes any directories that a concurrent job is still writing.
        """
        write_ids = self._writes.get(table.name, {})
        root = Location(self._spark, f"{self._root}/{table.name}")
        listed = (
            (write_id, name.removeprefix("part="))
            for write_id in root.names()
            for name in (root / write_id).names()
        )
        return [
            self._folder(table, write_id, name)
            for write_id, name in listed
            if write_id not in write_ids.get(name, ())
        ]

    def _folder(self, table: Table, write_id: str, partition: str) -> str:
        return f"{self._root}/{table.name}/{write_id}/part={partition}"

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        with many_files(self._spark):
            df = self._spark.read.schema(table.schema).parquet(*folders)
        return df if folders else df.limit(0)
