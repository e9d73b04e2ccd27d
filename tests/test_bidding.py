"""Tests for the bidding reports on small datasets."""

import random
from datetime import date

from keytrail.functions.times import DAY, HOUR
from keytrail.operators.credit import credit_searches
from keytrail.reports import bidding
from keytrail.schema import ENGINE
from tests.samples import purchase, search
from tests.support import assert_same_rows, make_hits_df


def test_negative_keyword_candidates_require_sufficient_evidence(spark, parser):
    hits = [
        row
        for ip in range(20)
        for row in (search(0, "tent", str(ip)), purchase(1, 10, str(ip)))
    ]
    hits += [search(0, "free free stuff", "idler")] * 19 + [
        search(0, "rare", None),
        *[search(0, " ", "blank")] * 30,
    ]
    result_df = bidding.find_negative_keyword_candidates(
        credit_searches(make_hits_df(spark, hits), parser)
    )
    assert_same_rows(
        result_df.select("word", "searches", "missed_orders"),
        [("free", 19, 9.5), ("stuff", 19, 9.5)],
    )


def test_hour_of_week_uses_search_time_in_utc(spark, parser):
    hits = [
        search(DAY - 1, "late"),
        purchase(DAY + HOUR, 8),
        search(3 * DAY, "early"),
        search("n/a", "untimed"),
    ]
    hourly_df = bidding.conversion_by_hour_of_week(
        credit_searches(make_hits_df(spark, hits), parser)
    )
    assert_same_rows(hourly_df.drop(ENGINE), [(5, 23, 1, 1, 8, 2), (1, 0, 1, 0, 0, 0)])


def test_unattributed_purchase_counts_toward_repeat_buyer_status(spark, parser):
    hits = [
        search(0, "tent"),
        purchase(1, 1),
        search(2, "tent"),
        purchase(3, 2),
        search(4, "unsold"),
    ]
    hits += [purchase(0, 4, "b"), search(1, "peg", "b"), purchase(2, 8, "b")]
    buyers_df = bidding.new_and_repeat_buyers(make_hits_df(spark, hits), parser)
    assert_same_rows(
        buyers_df.drop(ENGINE), [("tent", 1, 1, 1, 2), ("peg", 0, 0, 1, 8)]
    )


def test_maturity_curve_excludes_recent_searches_from_later_days(spark, parser):
    hits = [search(0, "old", "a"), purchase(DAY, 1, "a"), search(0, "old", "b")]
    hits += [
        search(DAY, "young", "c"),
        purchase(DAY, 1, "c"),
        search(DAY, "young", "d"),
        purchase(2 * DAY, 1, "d"),
    ]
    curve_df = bidding.maturity_curves(
        credit_searches(make_hits_df(spark, hits), parser), as_of=date(2024, 3, 3)
    )
    assert_same_rows(
        curve_df.drop(ENGINE), [(0, 4, 1, 0.25), (1, 2, 1, 1 - 0.75 * 0.5)]
    )


def test_maturity_curve_removes_converted_searches_from_risk_set(spark, parser):
    hits = [
        search(0, "old", "a"),
        purchase(DAY, 1, "a"),
        search(DAY, "young", "b"),
        purchase(DAY, 1, "b"),
    ]
    curve_df = bidding.maturity_curves(
        credit_searches(make_hits_df(spark, hits), parser), as_of=date(2024, 3, 3)
    )
    assert_same_rows(curve_df.drop(ENGINE), [(0, 2, 1, 0.5), (1, 1, 1, 1.0)])


def test_maturity_curve_is_monotonic_between_zero_and_one(spark, parser):
    rng, hits = random.Random(0), []
    for ip in map(str, range(300)):
        day = rng.randrange(10)
        hits += [
            search(day * DAY, "k", ip),
            purchase(rng.randrange(day, 10) * DAY, 1, ip),
        ]
    curve_df = bidding.maturity_curves(
        credit_searches(make_hits_df(spark, hits), parser), as_of=date(2024, 3, 11)
    )
    rates = [row.conversion_rate for row in curve_df.orderBy("days_after").collect()]
    assert len(rates) > 5 and [0, *rates, 1] == sorted([0, *rates, 1])
