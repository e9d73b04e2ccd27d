"""Resolve hosts to registered domains using Public Suffix List rules."""

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions.text import lower
from keytrail.operators.columns import with_column_once

# The published list has about 10,000 rules. Lists above this limit are joined instead of inlined.
MAX_INLINE_RULES = 50_000


class _RuleShape(NamedTuple):
    """The structure of a suffix rule. Greater shapes take precedence: exceptions first, then longer rules."""

    is_exception: bool
    labels: int
    wildcards: tuple[bool, ...]

    def rule(self) -> Column:
        """Build the only rule of this shape that could match the host in ``_lower``, assuming it has enough labels."""
        literal_tail_len = [*reversed(self.wildcards), True].index(True)
        head = enumerate(self.wildcards[: self.labels - literal_tail_len])
        parts = [
            "'*'" if is_wildcard else _label("_lower", self.labels - index)
            for index, is_wildcard in head
        ]
        if literal_tail_len:
            parts.append(_last_labels("_lower", literal_tail_len))
        return F.expr(" || '.' || ".join(parts))

    def domain(self) -> Column:
        """Return the registered domain of a ``_host`` matching a rule of this shape; empty for a bare suffix."""
        num_labels = self.labels if self.is_exception else self.labels + 1
        has_domain = f"_labels >= {num_labels} AND {_label('_host', num_labels)} != ''"
        return F.expr(f"if({has_domain}, {_last_labels('_host', num_labels)}, '')")


class _InlineStringSet:
    """A hash set embedded in a query as a scalar subquery. An ``isin`` this large would slow down query planning."""

    def __init__(self, spark: SparkSession, values: Collection[str]) -> None:
        self._size = len(values)
        buckets = [[] for _ in values]
        for value in values:
            buckets[crc32(value.encode()) % self._size].append(value)
        self._buckets = spark.createDataFrame(pa.table({"buckets": [buckets]})).scalar()

    def contains(self, column: str) -> Column:
        """Check whether the column's value is in the set."""
        return F.array_contains(
            F.get(self._buckets, F.expr(f"int(crc32({column}) % {self._size})")),
            F.col(column),
        )


class SuffixRules:
    """The public suffixes under which domains can be registered.

    A list contains only a few rule shapes, and a host matches at most one rule of each shape. Resolving
    a host therefore takes one lookup per shape, with no row explosion and, for inlined rules, no shuffle.
    """

    def __init__(self, rules: DataFrame, max_inline: int = MAX_INLINE_RULES) -> None:
        """``rules`` has the columns ``suffix_rule`` and ``is_private``; private rules are ignored."""
        self._public = rules.filter("NOT is_private").select(
            lower(F.regexp_replace("suffix_rule", "^!", "")).alias("rule"),
            F.col("suffix_rule").startswith("!").alias("is_exception"),
        )
        collected_rules = self._public.limit(max_inline + 1).toArrow()
        can_inline = len(collected_rules) <= max_inline
        if not can_inline:
            masked_labels = F.transform(
                F.split("rule", r"\."),
                lambda label: F.when(label == "*", label).otherwise(""),
            )
            collected_rules = (
                self._public.withColumn("rule", F.array_join(masked_labels, "."))
                .distinct()
                .toArrow()
            )

        rules_by_kind, shapes = defaultdict(list), set()
        for rule, is_exception in zip(
            *collected_rules.to_pydict().values(), strict=True
        ):
            labels = rule.split(".")
            rules_by_kind[is_exception].append(rule)
            shapes.add(
                _RuleShape(
                    is_exception, len(labels), tuple(label == "*" for label in labels)
                )
            )
        self._shapes = sorted(shapes, reverse=True)
        self._inline = (
            {
                kind: _InlineStringSet(rules.sparkSession, rules_by_kind[kind])
                for kind in rules_by_kind
            }
            if can_inline
            else None
        )

    def with_domain(self, df: DataFrame, host: Column, output_col: str) -> DataFrame:
        """Add the host's registered domain, preserving case; empty if it has none, null if the host is null."""
        input_cols = df.columns
        shapes = {f"_rule_{index}": shape for index, shape in enumerate(self._shapes)}
        df = (
            with_column_once(df, "_host", host)
            .withColumns(
                {"_lower": lower("_host"), "_labels": F.expr(_label_count("_host"))}
            )
            .select(
                "*",
                *(shape.rule().alias(rule_col) for rule_col, shape in shapes.items()),
            )
        )
        domain = F.when(F.isnull("_host"), None)
        for rule_col, shape in shapes.items():
            df, is_listed = self._look_up(df, rule_col, shape.is_exception)
            domain = domain.when(
                F.expr(f"_labels >= {shape.labels}") & is_listed, shape.domain()
            )
        return with_column_once(df, output_col, domain.otherwise("")).select(
            *input_cols, output_col
        )

    def _look_up(
        self, df: DataFrame, rule_col: str, is_exception: bool
    ) -> tuple[DataFrame, Column]:
        """Return ``df``, joined to the rules if needed, and a predicate for whether ``rule_col`` is a listed rule."""
        if self._inline is not None:
            return df, self._inline[is_exception].contains(rule_col)
        listed_rules = (
            self._public.filter(F.col("is_exception") == is_exception)
            .select("rule")
            .distinct()
        )
        match_col = f"{rule_col}_found"
        return df.join(
            listed_rules.toDF(match_col), F.col(rule_col) == F.col(match_col), "left"
        ), F.isnotnull(match_col)


def _label_count(host_col: str) -> str:
    return f"octet_length({host_col}) - octet_length(replace({host_col}, '.')) + 1"


def _last_labels(host_col: str, count: int) -> str:
    return f"substring_index({host_col}, '.', -{count})"


def _label(host_col: str, from_end: int) -> str:
    return f"substring_index({_last_labels(host_col, from_end)}, '.', 1)"
