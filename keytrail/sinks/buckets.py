"""Tables hash-bucketed by key, so that lookups and upserts touch only the relevant buckets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keytrail.session import estimate_source_bytes
from keytrail.sinks.store import Store, Table

MIN_BUCKETS = 8
BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed and sorted by ``key``. The bucket count grows when buckets exceed ``BUCKET_BYTES``."""

    name: str
    schema: str
    key: tuple[str, ...]

    def read(self, store: Store) -> DataFrame:
        """Read the full table."""
        return store.read(self._table(store))

    def buckets_of(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Read the buckets for the keys in ``keys_df``, including any rows with other keys."""
        table = self._table(store)
        return store.read(
            table, table.partitions_of(keys_df) if store.partitions(table) else []
        )

    def look_up(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match the non-null keys in ``keys_df``."""
        return self.buckets_of(store, keys_df).join(
            keys_df, list(self.key), "left_semi"
        )

    def upsert(self, store: Store, rows: DataFrame, keys_df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``rows``, rebucketing if needed. The caller must commit."""
        table = self._table(store)
        written_buckets = store.upsert(table, rows, self.key, keys_df)
        if estimate_source_bytes(store.last_written(table)) <= BUCKET_BYTES * len(
            written_buckets
        ):
            return
        if load_factor := estimate_source_bytes(store.read(table)) // (
            BUCKET_BYTES * self._buckets(store)
        ):
            store.notes[self._note] = self._buckets(store) * 2 * load_factor
            store.replace(self._table(store), store.read(table))

    @property
    def _note(self) -> str:
        return f"buckets of {self.name}"

    def _buckets(self, store: Store) -> int:
        return store.notes.get(self._note, MIN_BUCKETS)

    def _table(self, store: Store) -> Table:
        return Table(
            self.name,
            self.schema,
            f"pmod(xxhash64({', '.join(self.key)}), {self._buckets(store)})",
            self.key,
        )
