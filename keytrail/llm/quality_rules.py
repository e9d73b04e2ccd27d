"""Quality rules whose thresholds adapt to each language and source.

Typical word length and uppercase ratio vary by language and site, so no signal has a fixed cutoff. The first pass
builds a quantile sketch of every signal per (lang, source). Thresholds are Tukey's fences around the estimated
quartiles; unlike percentile cutoffs, they reject nothing when there are no outliers. The second pass joins the
thresholds to the documents. Groups with too few texts fall back to the language-level or corpus-level sketch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm import sketches
from keytrail.llm.groups import salted_join_groups
from keytrail.llm.rows import text_or_empty, unwrap, wrap
from keytrail.llm.words import (
    Words,
    byte_class,
    count_per_segment,
    coverage_mask,
    flatten,
    split_words,
    make_text_udf,
    translate,
)
from keytrail.operators.columns import with_column_once
from keytrail.session import materialize

# Base rules for every group: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Broadcast the thresholds for up to this many groups (about 400 bytes each). Above that, use a shuffle join.
MOST_BROADCAST_GROUPS = 50_000

_REPEAT_NGRAM_SIZE = 3
_COUNTED_BYTES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
}
_SPACE_OR_CONTINUATION_BYTE = byte_class(rb"[\x20\x09-\x0D\x80-\xBF]")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_BYTES,
)


@dataclass(frozen=True)
class Signal:
    """A ratio of ``COUNT_COLUMNS`` that indicates low quality when unusually high (or low, if two-sided).

    Attributes:
        name: the label listed in ``reasons`` when this signal rejects a text.
        formula: SQL expression for the ratio.
        margin: minimum distance between a fence and its quartile. Without it, a signal that is zero for most
            texts in a group would reject every text with a nonzero value.
        two_sided: whether to also apply a lower fence.
    """

    name: str
    formula: str
    margin: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", margin=1.5, two_sided=True),
    Signal("symbols", "n_symbols / n_words", margin=0.1),
    Signal("capitals", "n_capitals / word_chars", margin=0.2),
    Signal("digits", "n_digits / word_chars", margin=0.2),
    # Floor the denominator at ten lines, since one duplicate in a three-line text is weak evidence.
    Signal("duplicate_lines", "n_dup_lines / greatest(n_lines, 10)", margin=0.3),
    Signal("repeated_words", "n_repeat_words / n_words", margin=0.3),
)


def sketch_signals(docs: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Build a quantile sketch per (lang, source, signal) from the texts that pass the base rules."""
    signal_values = _compute_signals(docs, signals).select(
        "lang", "source", F.explode_outer("signals").alias("signal", "value")
    )
    return sketches.build(signal_values, ["lang", "source", "signal"], F.col("value"))


def fit_thresholds(
    signal_sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_texts: int = 100,
) -> DataFrame:
    """Compute ``n_rows`` and ``fences``, a map of signal to (low, high), per (lang, source) from ``sketch_signals``.

    Fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles of the most specific sketch that has at
    least ``min_texts`` texts.
    """
    signal_sketches = materialize(signal_sketches, "sketches")
    keys_by_level = {
        "own": ["lang", "source", "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    group_stats, language_stats, corpus_stats = (
        sketches.quantiles(
            sketches.merge(signal_sketches, keys), keys, first=0.25, third=0.75
        ).select(*keys, F.struct("n", "first", "third").alias(level))
        for level, keys in keys_by_level.items()
    )
    # Corpus statistics have only one row per signal, so they are safe to broadcast.
    fallback_stats = language_stats.join(F.broadcast(corpus_stats), "signal").select(
        _null_safe_join_key("lang", "signal"), "language", "corpus"
    )
    fallback_stats = materialize(
        fallback_stats.withColumn("n_rows", F.col("language.n")), "quartiles"
    )
    quartiles = F.coalesce(
        *(F.when(F.col(x)["n"] >= min_texts, F.col(x)) for x in ("own", "language")),
        "corpus",
    )

    def get_signal_setting(name: str) -> Column:
        values = [getattr(signal, name) for signal in signals]
        return F.map_from_arrays(
            F.lit([signal.name for signal in signals]), F.lit(values)
        )[F.col("signal")]

    distance = F.greatest(
        iqr_multiplier * (quartiles["third"] - quartiles["first"]),
        get_signal_setting("margin"),
    )
    low = F.when(get_signal_setting("two_sided"), quartiles["first"] - distance)
    high = quartiles["third"] + distance
    fence_entry = F.struct("signal", F.struct(low.alias("low"), high.alias("high")))
    return (
        salted_join_groups(
            group_stats.select("*", _null_safe_join_key("lang", "signal")),
            fallback_stats,
            "key",
            ["source"],
        )
        .groupBy("lang", "source")
        .agg(
            F.max("own.n").alias("n_rows"),
            F.map_from_entries(F.collect_list(fence_entry)).alias("fences"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``reasons`` and ``kept`` to ``docs`` (text, lang, source).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once in the text. For texts that pass the base rules, ``reasons`` lists the signals
    outside their fences. If ``thresholds`` is omitted, it is fitted on ``docs``.

    Null text is treated as empty and fails the base rules. A null language or source forms its own group. Duplicate
    rows are all counted. Groups missing from ``thresholds`` are checked against the base rules only.
    """
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(docs, signals), signals)
    fences = materialize(
        thresholds.select(_null_safe_join_key("lang", "source"), "n_rows", "fences"),
        "thresholds",
    )
    rows = _compute_signals(docs, signals).select(
        "*", _null_safe_join_key("lang", "source")
    )
    if fences.count() <= MOST_BROADCAST_GROUPS:
        rows = rows.join(F.broadcast(fences), "key", "left")
    else:
        rows = salted_join_groups(
            rows, fences, "key", ["row.doc_id", "row.text"], "left"
        )

    def is_outlier(name: Column, value: Column) -> Column:
        return (value < F.col("fences")[name]["low"]) | (
            value > F.col("fences")[name]["high"]
        )

    rows = rows.withColumn(
        "reasons",
        F.coalesce(F.map_keys(F.map_filter("signals", is_outlier)), F.array()),
    )
    rows = rows.withColumn("kept", F.expr("NOT base_failed AND size(reasons) = 0"))
    return unwrap(
        rows,
        **{
            name: F.col(name)
            for name in (*COUNT_COLUMNS, "base_failed", "reasons", "kept")
        },
    )


def drop_low_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``."""
    wrapped_docs = wrap(docs).select(
        "row", "row.doc_id", "row.text", "row.lang", "row.source"
    )
    return unwrap(evaluate_quality(wrapped_docs, thresholds).filter("kept"))


def _compute_signals(docs: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    counts_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    group_columns = (
        F.col(f"row.{name}").cast("string").alias(name) for name in ("lang", "source")
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    signal_map = F.create_map(
        *(
            part
            for signal in signals
            for part in (F.lit(signal.name), F.expr(signal.formula))
        )
    )
    return (
        with_column_once(wrap(docs), "counts", counts_udf(text_or_empty("row.text")))
        .select("row", *group_columns, "counts.*")
        .withColumns(
            {"base_failed": base_failed, "signals": F.when(~base_failed, signal_map)}
        )
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a composite join key in which nulls compare equal."""
    return F.array(*columns).alias("key")


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    data, offsets = flatten(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.counts(),
        "word_chars": np.diff(offsets)
        - count_per_segment(
            translate(data, _SPACE_OR_CONTINUATION_BYTE).view(bool), offsets
        ),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeat_words(words),
    }
    counts |= {
        name: count_per_segment(translate(data, lookup).view(bool), offsets)
        for name, lookup in _COUNTED_BYTES.items()
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are dictionary-encoded one word at a time, starting from the text's index, so their ids never collide.
    """
    vocabulary, word_ids = words.distinct()
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_ids = words.owners()[starts]
    for offset in range(_REPEAT_NGRAM_SIZE):
        prefix_keys = (
            ngram_ids.astype(np.int64) * len(vocabulary) + word_ids[starts + offset]
        )
        ngram_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return count_per_segment(
        coverage_mask(repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(word_ids)),
        words.bounds,
    )
