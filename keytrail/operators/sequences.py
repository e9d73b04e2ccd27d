"""Skew-resistant window functions for sequences that may be too long for one task.

A window partitioned by a key sends all of that key's rows to one task. This module splits long
sequences into consecutive slices. Windows run within each slice, and only one or two rows per slice
are combined to propagate values across slice boundaries. Results match those of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keytrail.session import materialize, get_shuffle_partitions

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so the load is only balanced with several slices per task.
_RANGES_PER_TASK = 4

# An aggregate function that can merge its own partial results (sum, min, max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class SlicedSequences:
    """Rows that form one sequence per ``key``, sorted by ``order``.

    ``rows`` has a non-null ``SLICE`` column that is non-decreasing within a sequence. ``is_cut`` selects the
    sequences that may span multiple slices. It is None if there are none, which skips all cross-slice work.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[Column | str]
    is_cut: Column | None

    @classmethod
    def by_ranges(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[Column | str],
        is_cut: Column | None = None,
    ) -> Self:
        """Slice all sequences, or those that ``is_cut`` selects, using range partitioning.

        This handles any distribution, at the cost of a shuffle. Even exact duplicates are spread out, by input
        partition ID. The sampled range bounds are non-deterministic, so the sliced rows are materialized.
        """
        is_cut = F.lit(True) if is_cut is None else is_cut
        num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        with_partition_id = df.filter(is_cut).withColumn(SLICE, F.spark_partition_id())
        repartitioned = with_partition_id.repartitionByRange(
            num_ranges, *key, *order, SLICE
        )
        sliced = materialize(
            repartitioned.withColumn(SLICE, F.spark_partition_id()), "slices"
        )
        unsliced = df.filter(~is_cut.eqNullSafe(True)).withColumn(SLICE, F.lit(0))
        return cls(sliced.unionByName(unsliced), key, order, is_cut)

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy with the same sequences and slices for ``df``, which must derive from the current rows."""
        return replace(self, rows=df)

    def split(self) -> list[Self]:
        """Return the unsliced sequences, then the sliced ones if any. Windows over the former share one shuffle."""
        if self.is_cut is None:
            return [self]
        unsliced = replace(
            self, rows=self.rows.filter(~self.is_cut.eqNullSafe(True)), is_cut=None
        )
        return [unsliced, self.with_rows(self.rows.filter(self.is_cut))]

    def stitch(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Replace ``columns`` in sliced sequences only, so that all other rows avoid the shuffle."""
        if self.is_cut is None:
            return df
        return df.filter(~self.is_cut.eqNullSafe(True)).unionByName(
            df.filter(self.is_cut).withColumns(columns)
        )

    def with_neighbours(
        self, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) columns, which are null at sequence boundaries."""
        offset_exprs = {f"previous_{name}": F.lag(name) for name in previous}
        offset_exprs |= {f"next_{name}": F.lead(name) for name in following}
        slice_window = self._slices().orderBy(*self.order)
        slice_cols = {
            name: expr.over(slice_window) for name, expr in offset_exprs.items()
        }
        if self.is_cut is None:
            return self.rows.withColumns(slice_cols)

        slice_cols["_opens"] = F.lag(F.lit(False), default=True).over(slice_window)
        slice_cols["_closes"] = F.lead(F.lit(False), default=True).over(slice_window)

        # The first and last rows of a key's slices share one window partition. Interior rows stay partitioned by slice.
        is_first = F.col("_opens")
        is_last = F.col("_closes")
        boundary_window = Window.partitionBy(
            *self.key, F.when(~(is_first | is_last), F.col(SLICE))
        ).orderBy(SLICE, is_last)
        boundary_cols = {
            name: F.when(
                is_last if name.startswith("next_") else is_first,
                expr.over(boundary_window),
            ).otherwise(F.col(name))
            for name, expr in offset_exprs.items()
        }
        return self.stitch(self.rows.withColumns(slice_cols), boundary_cols).drop(
            "_opens", "_closes"
        )

    def with_preceding(self, **measures: Measure) -> DataFrame:
        """Add each measure as a running aggregate that excludes the current row; null if no rows precede it."""
        df = self.rows.withColumns(
            {name: value for name, (_, value) in measures.items()}
        )

        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: aggregate(name).over(frame)
                for name, (aggregate, _) in measures.items()
            }

        if self.is_cut is None:
            return df.withColumns(
                aggregate_preceding(self._slices().orderBy(*self.order))
            )

        # In sliced sequences, prepend one row to each slice that holds the aggregate of all earlier slices.
        prefix_totals = (
            df.filter(self.is_cut)
            .groupBy(*self.key, SLICE)
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in measures.items()
                )
            )
            .withColumns(
                {
                    **aggregate_preceding(Window.partitionBy(*self.key).orderBy(SLICE)),
                    "_carried": F.lit(True),
                }
            )
        )
        return (
            df.unionByName(prefix_totals, allowMissingColumns=True)
            .withColumns(
                aggregate_preceding(
                    self._slices().orderBy(F.desc("_carried"), *self.order)
                )
            )
            .filter(F.isnull("_carried"))
            .drop("_carried")
        )

    def with_totals(self, group_cols: Sequence[str], **measures: Measure) -> DataFrame:
        """Add each measure aggregated by ``group_cols``. Each group must lie within one sequence.

        If sequences are sliced, the rows are materialized with their per-slice totals, so drop unused
        columns first. A join then corrects the totals of the few groups that span slices.
        """
        slice_window = (
            Window.partitionBy(*group_cols)
            if self.is_cut is None
            else Window.partitionBy(*group_cols, SLICE)
        )
        df = self.rows.withColumns(
            {
                name: aggregate(value).over(slice_window)
                for name, (aggregate, value) in measures.items()
            }
        )
        if self.is_cut is None:
            return df

        df = materialize(df, "sequences")
        group_window = Window.partitionBy(*group_cols)
        totals = {
            f"_whole_{name}": aggregate(name).over(group_window)
            for name, (aggregate, _) in measures.items()
        }
        cross_slice_totals = (
            df.filter(self.is_cut)
            .select(*group_cols, SLICE, *measures)
            .distinct()
            .withColumns({**totals, "_slices": F.count("*").over(group_window)})
            .filter("_slices > 1")
            .select(*group_cols, SLICE, *totals)
        )
        return (
            _join_on_slice(
                df, materialize(cross_slice_totals, "spanning"), group_cols, "left"
            )
            .withColumns(
                {name: F.coalesce(f"_whole_{name}", name) for name in measures}
            )
            .drop(*totals)
        )

    def _slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.key)
            if self.is_cut is None
            else Window.partitionBy(*self.key, SLICE)
        )


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add each measure aggregated by ``group_cols``, without shuffling a whole group into one task.

    The ``SLICE`` column spreads large groups across tasks and can be any salt. ``df`` is read twice.
    """
    group_window = Window.partitionBy(*group_cols)
    totals = (
        df.groupBy(*group_cols, SLICE)
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            )
        )
        .withColumns(
            {
                name: aggregate(name).over(group_window)
                for name, (aggregate, _) in measures.items()
            }
        )
    )
    return _join_on_slice(df, totals, group_cols, "inner")


def with_salt(df: DataFrame, *hash_cols: str, slices: int = 1024) -> DataFrame:
    """Add a ``SLICE`` salt column for ``with_group_totals`` by hashing ``hash_cols``."""
    return df.withColumn(SLICE, F.pmod(F.xxhash64(*hash_cols), F.lit(slices)))


def _join_on_slice(
    df: DataFrame, totals: DataFrame, group_cols: Sequence[str], how: str
) -> DataFrame:
    """Join on the group columns and the slice using null-safe equality."""
    key_aliases = {name: f"_same_{name}" for name in (*group_cols, SLICE)}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(totals.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
