"""Tests for quality rule metrics, quantile sketches and thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytrail.llm import quality_rules, sketches
from keytrail.llm.quality_rules import (
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
    sketch_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    keeps_other_columns,
    random_words,
    words,
)


def make_styled_text(seed, transform_word):
    return " ".join(map(transform_word, random_words(seed, 80)))


def compound(word):
    return word * 3


def markup(word):
    return f"<{word[:2]}>"


# Long words are typical for the synthetic language "xx", and symbols are typical for the "code" source.
TYPICAL_ROWS = [
    *((n, make_styled_text(n, str), "en", "web") for n in range(400)),
    *((n, make_styled_text(n, compound), "xx", None) for n in range(400, 520)),
    *((n, make_styled_text(n, markup), "en", "code") for n in range(520, 640)),
    (640, make_styled_text(640, compound), "xx", "small"),
    (641, make_styled_text(641, str), None, None),
]
OUTLIER_CASES = {
    (700, make_styled_text(700, compound), "en", "web"): ["word_length"],
    (701, make_styled_text(701, markup), "en", "web"): ["symbols"],
    (702, make_styled_text(702, str), "xx", None): ["word_length"],
    (703, make_styled_text(703, str), "xx", "small"): ["word_length"],
    (704, make_styled_text(704, str.upper), None, None): ["capitals"],
}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [*TYPICAL_ROWS, *OUTLIER_CASES])


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 50_000, 40)),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    texts += [
        " ".join(unique_words + unique_words[:25]),
        " ".join(unique_words[:-1] + unique_words[:25]),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é#\n", "\n", "\r\n", "🙂|\t"], k=n % 90))
        for n in range(200)
    ]
    rows = [*enumerate(texts), (None, texts[8]), (8, texts[8])]
    results = evaluate_quality(documents(spark, rows)).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert as_multiset(
        [row[column] for column in columns] for row in results
    ) == as_multiset((n, *reference_quality_metrics(text)) for n, text in rows)
    assert not any(
        row.kept for row in results if row.base_failed
    ) and keeps_other_columns(results)


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_thresholds_are_fitted_per_language_and_source(
    corpus, monkeypatch, most_broadcast
):
    monkeypatch.setattr(quality_rules, "MOST_BROADCAST_GROUPS", most_broadcast)
    rejected = {
        row.doc_id: row.reasons
        for row in evaluate_quality(corpus).collect()
        if not row.kept
    }
    assert rejected == {row[0]: reasons for row, reasons in OUTLIER_CASES.items()}


def test_thresholds_from_merged_sketches_filter_new_crawl(spark, corpus):
    partial_sketches = (
        sketch_signals(corpus.filter(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    )
    thresholds_df = fit_thresholds(next(partial_sketches).union(next(partial_sketches)))
    new_crawl_df = documents(
        spark,
        [
            TYPICAL_ROWS[0],
            *OUTLIER_CASES,
            (800, make_styled_text(800, markup), "yy", "new"),
            (801, "short", "yy", "new"),
        ],
    )
    filtered_df = drop_low_quality(new_crawl_df, thresholds_df)
    assert filtered_df.columns == new_crawl_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {0, 800}


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quantiles_are_within_relative_error_bound(spark):
    values = np.append(np.zeros(500), np.random.default_rng(0).lognormal(0, 2, 4500))
    values_df = spark.createDataFrame(
        [(n % 7, x) for n, x in enumerate([*values.tolist(), None])],
        "part int, x double",
    )
    merged_df = sketches.merge(
        sketches.build(values_df, ["part"], F.col("x")).withColumn("all", F.lit(0)),
        ["all"],
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = sketches.quantiles(merged_df, ["all"], **probabilities).first()
    assert estimates.n == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
