"""Tests for last-touch attribution and its physical plan."""

import re

import pytest

from keytrail.operators.credit import (
    credit_searches,
    keyword_revenue,
    sum_revenue_by_keyword,
)
from keytrail.operators.journeys import join_purchases, get_latest_touches
from keytrail.operators.order_lines import parse_order_lines
from keytrail.session import TASK_ROWS_SETTING
from tests.samples import hit, purchase, search
from tests.support import assert_same_rows, make_hits_df


def test_attributes_revenue_to_last_search(spark, parser):
    hits = [
        *(
            search(0, "overtaken"),
            search(5, "closer"),
            hit(6, event="2"),
            purchase(90_000, 10),
            purchase(90_001, 20),
        ),
        search(90_002, "too late"),
        *(purchase(7, 30, "b"), search(7, "same second", "b")),
        *(
            search(0, "before own", "c"),
            search(1, "own order", "c", event="1", products="a;b;2;20"),
        ),
        *(search(0, "no ip", None), purchase(1, 50, None)),
        *(search(0, "first copy", "d"), purchase(1, 60, "d"), purchase(1, 60, "d")),
        *(search("10", "text order", "e"), purchase("9", 70, "e")),
    ]
    revenue = dict(
        credit_searches(make_hits_df(spark, hits), parser)
        .select("search_keyword", "revenue")
        .collect()
    )
    uncredited = dict.fromkeys(("overtaken", "too late", "before own", "no ip"), 0)
    assert revenue == {
        "closer": 10,
        "same second": 30,
        "own order": 40,
        "first copy": 60,
        "text order": 70,
        **uncredited,
    }


def test_ranking_keeps_latest_touch_of_each_type(spark, parser):
    internal_url = "https://shop.example/"
    hits = [
        search(1, "a"),
        hit(2, event="2", referrer=internal_url),
        purchase(3, 1, referrer=internal_url),
    ]
    hits += [
        search(8, "b"),
        search(9, "c"),
        hit(10),
        hit(11),
        purchase(12, 2, referrer=internal_url),
    ]
    ranked_df = get_latest_touches(make_hits_df(spark, hits), parser).select(
        "journey_num", "is_search", "is_purchase"
    )
    journey_0 = [(0, True, False), (0, False, True)]
    journey_1 = [(1, True, False), (1, None, False), (1, False, True)]
    assert_same_rows(ranked_df, [*journey_0, (-1, True, False), *journey_1])


def test_chained_operators_match_keyword_revenue(spark, odd, odd_dir):
    order_lines_df = parse_order_lines(
        join_purchases(get_latest_touches(odd.hits, odd.parser))
    )
    assert_same_rows(
        sum_revenue_by_keyword(odd.parser.with_keyword(order_lines_df)),
        keyword_revenue(spark, odd_dir),
    )


@pytest.fixture
def report_plan(spark, odd_dir, capsys):
    def explain():
        keyword_revenue(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_plan_has_single_pruned_scan_and_no_joins_or_python_udfs(report_plan):
    plan = report_plan()
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "hit_time_gmt",
        "ip",
        "event_list",
        "product_list",
        "referrer",
    }
    assert not re.search("Join|Python|SinglePartition", plan)
    assert len(re.findall("hashpartitioning", plan)) == 2


def test_skewed_ip_is_split_across_partitions(report_plan, setting):
    setting(TASK_ROWS_SETTING, "200")
    plan = report_plan()
    assert not re.search("Join|Python|SinglePartition", plan)
    # One shuffle for non-skewed visitors, two for skewed visitors, and one for the aggregation.
    assert len(re.findall("hashpartitioning", plan)) == 4
    assert not re.search(r"hashpartitioning\(ip#\d+, \d+\)", plan)
