"""Check reports against hand-calculated results for a small synthetic scenario.

Day 0 is Friday, 1 March 2024, so weeks start on days -4, 3 and 10.
"""

from datetime import UTC, date, datetime

import pytest

from keytrail.catalog import discover_queries
from keytrail.functions.times import DAY, HOUR
from tests import samples
from tests.samples import SHOP, START, hit, purchase, search
from tests.support import assert_same_rows, run_concurrently

SEEK, HUNT = "seek.example", "hunt.example"


def hunt(time, keyword, ip):
    return hit(time, ip, referrer=f"https://{HUNT}/?p={keyword}")


SCENARIO_HITS = [
    # One visitor searches three times, a week apart, then makes a purchase worth 140 with no cart event.
    *(
        search(0, "tent", "slow"),
        hunt(7 * DAY, "stove", "slow"),
        search(14 * DAY, "peg", "slow"),
    ),
    purchase(14 * DAY, 140, "slow"),
    # One visitor completes the funnel within two hours and purchases again the next week without searching.
    *(
        search(0, "tent", "quick"),
        hit(10, "quick", "2"),
        hit(20, "quick", "12"),
        hit(30, "quick", "11"),
    ),
    *(purchase(2 * HOUR, 30, "quick"), purchase(4 * DAY, 5, "quick")),
    # One visitor adds to the cart before viewing a product, and the purchase is logged twice.
    *(
        hunt(5 * DAY, "stove", "hasty"),
        hit(5 * DAY + 1, "hasty", "12"),
        hit(5 * DAY + 2, "hasty", "2"),
    ),
    *[purchase(5 * DAY + 60, 8, "hasty")] * 2,
    # Three visitors search for "stove" on the same day without converting, and one purchase has no IP address.
    *(search(9 * DAY, "stove", ip) for ip in "xyz"),
    purchase(0, 1, None),
    # An unlisted search engine refers visitors with three known keywords and a new one.
    *(
        hit(0, None, referrer=f"https://other.test/?w={keyword}", page_url=SHOP)
        for keyword in "tent Stove peg kite".split()
    ),
]


def day(offset_days):
    return timestamp_at(offset_days * DAY).date()


def timestamp_at(offset_seconds):
    return datetime.fromtimestamp(START + offset_seconds, UTC)


EXPECTED = {
    "first_touch_report": [
        (SEEK, "tent", 140 + 30, 30),
        (HUNT, "stove", 8, 8),
        (SEEK, "peg", 0, 140),
        (SEEK, "stove", 0, 0),
    ],
    "multi_touch_report": [
        (SEEK, "tent", 140 / 3 + 30, 56 + 30),
        (HUNT, "stove", 140 / 3 + 8, 28 + 8),
        (SEEK, "peg", 140 / 3, 56),
        (SEEK, "stove", 0, 0),
    ],
    # The "slow" visitor's searches have relative time-decay weights of 1, 2 and 4.
    "time_decay_report": [
        (SEEK, "tent", 20 + 30),
        (HUNT, "stove", 40 + 8),
        (SEEK, "peg", 80),
        (SEEK, "stove", 0),
    ],
    "shapley_engine_credit": [(SEEK, 2, 70 + 30), (HUNT, 2, 70 + 8)],
    "keyword_assists": [
        (SEEK, "tent", 1, 1, 30, 140),
        (HUNT, "stove", 1, 1, 8, 140),
        (SEEK, "peg", 1, 0, 140, 0),
    ],
    "lookback_window_report": [
        row
        for hours in (1, 24, 168, 720)
        for row in [
            (SEEK, "tent", hours, *((1, 30) if hours > 1 else (0, 0))),
            (SEEK, "peg", hours, 1, 140),
            (HUNT, "stove", hours, 1, 8),
            (SEEK, "stove", hours, 0, 0),
        ]
    ],
    "engine_paths": [
        (f"{SEEK} > {HUNT} > {SEEK}", 1, 1, 140),
        (SEEK, 4, 1, 30),
        (HUNT, 1, 1, 8),
    ],
    "unlisted_engines": [("other.test", "w", 4, 4, 3)],
    "search_funnel": [(SEEK, 5, 1, 1, 1, 1), (HUNT, 1, 1, 0, 0, 0)],
    "time_to_purchase": [
        (SEEK, 2, HOUR, 0, 2 * HOUR, 2 * HOUR),
        (HUNT, 1, 60, 60, 60, 60),
    ],
    "acquisition_cohorts": [
        (SEEK, date(2024, 2, 26), 0, 2, 2, 1, 30),
        (SEEK, date(2024, 2, 26), 1, 2, 2, 1, 5),
        (SEEK, date(2024, 2, 26), 2, 2, 1, 1, 140),
        (SEEK, date(2024, 3, 4), 0, 3, 3, 0, 0),
        (HUNT, date(2024, 3, 4), 0, 1, 1, 1, 16),
    ],
    "weekly_keyword_movers": [
        (day(3), "up", 1, "stove", 0, 8, 8),
        (day(3), "down", 1, "tent", 30, 0, -30),
        (day(10), "up", 1, "peg", 0, 140, 140),
        (day(10), "down", 1, "stove", 8, 0, -8),
    ],
    "revenue_reconciliation": [
        (day(0), "credited", 1, 30),
        (day(0), "no_ip", 1, 1),
        (day(4), "earlier_search", 1, 5),
        (day(5), "credited", 1, 8),
        (day(5), "earlier_search", 1, 8),
        (day(14), "credited", 1, 140),
    ],
    "stream_keyword_spikes": [("stove", day(9), 3, 2)],
    "stream_keyword_leaders": [
        (timestamp_at(offset_days * DAY - hours * HOUR), 1, *top_entry)
        for offset_days, *top_entry in [
            (0, "tent", 2),
            (5, "stove", 1),
            (7, "stove", 1),
            (9, "stove", 3),
            (14, "peg", 1),
        ]
        for hours in (0, 6, 12, 18)
    ],
    "stream_distinct_orders": [
        ("slow", timestamp_at(14 * DAY), "Camp;Tent;1;140;", 140),
        ("quick", timestamp_at(2 * HOUR), "Camp;Tent;1;30;", 30),
        ("quick", timestamp_at(4 * DAY), "Camp;Tent;1;5;", 5),
        ("hasty", timestamp_at(5 * DAY + 60), "Camp;Tent;1;8;", 8),
        (None, timestamp_at(0), "Camp;Tent;1;1;", 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = samples.write_tables(tmp_path_factory.mktemp("story"), SCENARIO_HITS)
    queries = discover_queries()
    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, [(queries[name], data_dir) for name in EXPECTED]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
