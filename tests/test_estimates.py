"""Tests that approximate results are within tolerance of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import numpy as np
import pytest

from keytrail.operators.engines import SearchEngines
from keytrail.reports import estimates, stability
from keytrail.schema import ENGINE, KEYWORD
from keytrail.sources.tables import Tables
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module", params=["odd", "shop"])
def folder(request, odd_dir):
    return (
        odd_dir
        if request.param == "odd"
        else str(request.getfixturevalue("data_root") / "sf0.01")
    )


@pytest.fixture(scope="module")
def searches(folder):
    return run_reference_sql("journey_searches", folder).to_pylist()


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def visitors(rows):
    return {row["ip"] for row in rows} - {None}


def test_keyword_visitors(spark, folder, searches):
    expected = {
        key: (len(rows), pytest.approx(len(visitors(rows)), rel=0.03))
        for key, rows in group_rows(searches, ENGINE, KEYWORD).items()
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_keyword_visitors(spark, folder).collect()
    } == expected


def test_rolling_reach(spark, folder, searches):
    daily_rows = group_rows(
        (row for row in searches if row["ip"] is not None and row["hit_date"]),
        ENGINE,
        "hit_date",
    )

    def expected_reach(engine, end_date, window_days):
        rows = [
            row
            for offset in range(window_days)
            for row in daily_rows.get((engine, end_date - timedelta(offset)), ())
        ]
        return pytest.approx(len(visitors(rows)), rel=0.03)

    expected = {
        key: (len(rows), expected_reach(*key, 7), expected_reach(*key, 28))
        for key, rows in daily_rows.items()
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_rolling_reach(spark, folder).collect()
    } == expected


def test_engine_overlap(spark, folder, searches):
    audiences = {
        domain: visitors(group_rows(searches, ENGINE)[domain,])
        for domain in Tables(spark, folder).engines.domains
    }
    expected = {
        (a, b): (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(audiences, 2)
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_engine_overlap(spark, folder).collect()
    } == expected


def test_order_quantiles(spark, folder, searches):
    orders_by_engine = group_rows((row for row in searches if row["credited"]), ENGINE)
    actual = estimates.approx_order_quantiles(spark, folder).collect()
    assert len(actual) == 5 * len(orders_by_engine)
    for engine, percentile, count, value in actual:
        values = sorted(row["revenue"] for row in orders_by_engine[engine,])
        low = max(1, floor(count * (percentile - 0.5) / 100))
        high = min(count, ceil(count * (percentile + 0.5) / 100))
        assert (
            count == len(values)
            and values[low - 1] - 1e-9 <= value <= values[high - 1] + 1e-9
        )


def test_frequent_keywords(spark, folder, searches):
    counts = Counter(row[KEYWORD] for row in searches if row["is_known"])
    actual = estimates.approx_frequent_keywords(spark, folder).collect()
    assert {row[0] for row in actual} >= {
        keyword for keyword, count in counts.items() if count >= 0.005 * counts.total()
    }
    for keyword, estimate, total in actual:
        assert total == counts.total()
        assert (
            counts[keyword] >= 0.004 * total
            and abs(estimate - counts[keyword]) <= 0.001 * total
        )


def test_rank_stability(spark, folder, searches):
    conversions = [row for row in searches if row["credited"] and row["is_known"]]
    keywords = sorted({row[KEYWORD] for row in conversions})
    ips = sorted(visitors(conversions))
    revenue_matrix = np.zeros((len(ips), len(keywords)))
    for row in conversions:
        revenue_matrix[ips.index(row["ip"]), keywords.index(row[KEYWORD])] += row[
            "revenue"
        ]
    resampled = np.random.default_rng(0).poisson(1, (4000, len(ips))) @ revenue_matrix
    top_ten_counts = Counter(
        np.argsort(-resampled.round(2), kind="stable")[:, :10].ravel()
    )

    actual = stability.keyword_rank_stability(spark, folder).orderBy("place").collect()
    top_indices = np.argsort(
        -(revenue_matrix.sum(axis=0) + 1e-7).round(2), kind="stable"
    )[:50]
    assert [row[KEYWORD] for row in actual] == [keywords[i] for i in top_indices]
    assert [row.top_ten_chance for row in actual] == pytest.approx(
        [top_ten_counts[i] / 4000 for i in top_indices], abs=0.12
    )


def test_long_tail_pruning_preserves_rank_probabilities(spark):
    buyers_df = spark.range(1, 300).selectExpr(
        "id", "explode(sequence(1, if(id < 4, 20, 1))) AS buyer"
    )
    searches_df = buyers_df.selectExpr(
        f"concat('word ', id) AS {KEYWORD}",
        "concat(id, '-', buyer) AS ip",
        "true AS credited",
        "if(id < 4, 60, 4000 / id - 20) AS revenue",
    )
    pruned_df = stability.bootstrap_rank_stability(searches_df, shown=3, top=2)
    assert_same_rows(
        pruned_df,
        stability.bootstrap_rank_stability(searches_df, shown=300, top=2).filter(
            "place <= 3"
        ),
    )
    assert pruned_df.groupBy().sum("top_ten_chance").first()[0] < 2


def test_sketch_accuracy_in_estimation_mode(spark):
    searches_df = spark.range(0, 600_000, 1, 8).selectExpr(
        f"if(id < 300000, 'a', 'b') AS {ENGINE}",
        "string(id % 500000) AS ip",
        f"if(id % 3 = 0, 'hot', if(id % 600 IN (1, 2, 4), 'just enough', string(id))) AS {KEYWORD}",
    )
    (overlap,) = estimates.estimate_audience_overlap(
        searches_df, SearchEngines({"a": "q", "b": "q"})
    ).collect()
    assert overlap[2:] == pytest.approx((500_000, 100_000), abs=15_000)
    keyword_counts = {
        keyword: count
        for keyword, count, _ in estimates.find_frequent_keywords(searches_df).collect()
    }
    assert keyword_counts == pytest.approx(
        {"hot": 200_000, "just enough": 3000}, abs=600
    )
