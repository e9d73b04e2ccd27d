"""Readers for the stored input tables."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keytrail import schema
from keytrail.operators.domains import SuffixRules
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.paths import Location

# Default run date for reports on the stored log: the day after the log ends.
STORED_LOG_RUN_DATE = date(2024, 3, 18)


class Tables:
    """Lazily loaded input tables, each stored as ``<name>.parquet`` under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @cached_property
    def hits(self) -> DataFrame:
        """The ingested hits, with all fields as strings."""
        return self._read("hits", schema.HITS)

    @cached_property
    def hit_files(self) -> DataFrame:
        """The objects in the drop bucket, including their full content."""
        return self._read("hit_files", schema.HIT_FILES)

    @cached_property
    def arrival_notices(self) -> DataFrame:
        """The bucket's event notifications."""
        return self._read("arrival_notices", schema.ARRIVAL_NOTICES)

    @cached_property
    def engines(self) -> SearchEngines:
        """The search engine configuration, collected and compiled into a single pattern for matching hits."""
        return SearchEngines(
            dict(self._read("search_engines", schema.SEARCH_ENGINES).collect())
        )

    @cached_property
    def suffixes(self) -> SuffixRules:
        """The public suffix rules."""
        return SuffixRules(self._read("suffix_rules", schema.SUFFIX_RULES))

    @cached_property
    def parser(self) -> ReferrerParser:
        """A referrer parser built from the configured search engines and the suffix rules."""
        return ReferrerParser(self.engines.params, self.suffixes)

    def has(self, name: str) -> bool:
        """Return whether a table with this name exists."""
        return Location(self._spark, f"{self._folder}/{name}.parquet").exists()

    def _read(self, name: str, schema_ddl: str) -> DataFrame:
        return self._spark.read.schema(schema_ddl).parquet(
            f"{self._folder}/{name}.parquet"
        )
