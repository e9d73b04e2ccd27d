"""Test helpers for running reference SQL, comparing rows and simulating job crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from math import isclose
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from keytrail import schema
from keytrail.definitions import build_standalone_sql

_TABLES = ("hits", "hit_files", "arrival_notices", "search_engines", "suffix_rules")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at(target, method_name, call=1, after=False):
    """Return a patch that raises ``SimulatedCrash`` on the given call of a method, before or after it runs."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args):
        if next(call_counter) != call:
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash

    return patch.object(target, method_name, wrapper)


def run_reference_sql(name, folder):
    """Run the SQL definition ``name`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in _TABLES:
            conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        return conn.sql(build_standalone_sql(name)).to_arrow_table()


def run_concurrently(spark, runs):
    """Run (query, folder) pairs concurrently and return completed futures holding their Arrow tables.

    On small inputs a query spends most of its time waiting, so running several takes little longer than one.
    """
    with ThreadPoolExecutor(5) as pool:
        return [
            pool.submit(lambda query, folder: query(spark, folder).toArrow(), *run)
            for run in runs
        ]


def make_hits_df(spark, hits):
    return spark.createDataFrame(hits, schema.HITS)


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list of tuples to a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in result
    ]
    return sorted(
        rows,
        key=lambda row: (
            [repr(v) for v in row if not _is_number(v)],
            [v for v in row if _is_number(v)],
        ),
    )


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def _values_match(got, wanted):
    return (
        got == wanted
        or _is_number(got)
        and _is_number(wanted)
        and isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-8)
    )
