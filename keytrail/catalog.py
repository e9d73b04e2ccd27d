"""Signature-based discovery of the queries that run on a directory of stored tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("plans", "operators", "reports", "streaming", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the library's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (importlib.import_module(f"keytrail.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def date_parameters(query: Callable[..., DataFrame]) -> list[str]:
    """Return the names of a query's date parameters, such as a run date or a model's training cutoff."""
    return [
        name
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.annotation is date
    ]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
