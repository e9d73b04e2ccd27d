"""Tests that each query with a SQL definition matches that reference SQL."""

import pytest

from keytrail.catalog import discover_queries
from keytrail.definitions import definition_names
from keytrail.session import TASK_ROWS_SETTING
from tests import samples
from tests.support import assert_same_rows, run_reference_sql, run_concurrently

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(definition_names() & set(QUERIES))

# Each of these queries handles the slices of a skewed visitor differently.
JOURNEY_QUERIES = (
    "rank_hits",
    "time_decay_report",
    "shapley_engine_credit",
    "referrer_channel_revenue",
    "keyword_reformulations",
    "search_funnel",
    "engine_paths",
    "revenue_reconciliation",
    "new_buyer_revenue",
)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    """Run the queries selected in this test session on the edge-case tables and return their futures by name."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "odd_results" in item.fixturenames
    ]
    return dict(
        zip(
            names,
            run_concurrently(spark, [(QUERIES[name], odd_dir) for name in names]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(odd_results, odd_dir, name):
    actual = odd_results[name].result()
    expected = run_reference_sql(name, odd_dir)
    assert len(expected) > 0 and actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "keyword_revenue_report",
        "load_hits_tsv",
        "rank_hits",
        "summarize_hits",
        "stage_arrivals",
    ],
)
def test_matches_sql_on_shop_tables(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_same_rows(QUERIES[name](spark, folder), run_reference_sql(name, folder))


@pytest.mark.parametrize("name", JOURNEY_QUERIES)
def test_matches_sql_when_skewed_visitors_are_split(spark, setting, odd_dir, name):
    setting(TASK_ROWS_SETTING, "100")
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["last_touch_attribution", "rank_hits", "multi_touch_report", "engine_paths"],
)
def test_matches_sql_with_tied_timestamps_and_duplicate_hits(
    spark, setting, tmp_path, name
):
    tied_hits = [
        row | {"ip": "gateway", "hit_time_gmt": str(samples.START)}
        for row in samples.make_edge_case_hits(200, seed=3)
    ]
    duplicate_hits = [samples.search(5, "echo")] * 150 + [samples.purchase(5, 3)] * 150
    folder = samples.write_tables(
        tmp_path, samples.make_edge_case_hits(200) + tied_hits + duplicate_hits
    )
    setting(TASK_ROWS_SETTING, "20")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(QUERIES[name](spark, folder), run_reference_sql(name, folder))
