"""Check page, product, geo and file reports against hand-calculated results for two days of synthetic hits."""

from datetime import date
from math import sqrt

import pytest

from keytrail.catalog import discover_queries
from keytrail.functions.times import DAY
from tests import samples
from tests.samples import SHOP, START, hit
from tests.support import assert_same_rows, run_concurrently
from tests.test_stories import HUNT, SEEK, day, timestamp_at

ERROR_PLACEHOLDER = "<error>"
NORTH = ("NO", "North", "Ayr")
SOUTH = ("NO", "South", "Ayr")
ABROAD = ("SE", None, None)
MALFORMED_PRODUCT = "Camp;Lamp;two;9;"


def landing_hit(time, ip, referrer, location, pagename="Home", **fields):
    geo = dict(zip(("geo_country", "geo_region", "geo_city"), location, strict=True))
    return hit(
        time,
        ip,
        referrer=f"https://{referrer}",
        pagename=pagename,
        page_url=SHOP,
        **geo,
        **fields,
    )


FIRST_FILE_HITS = [
    # Five user agents share an office IP: one searches twice, three browse, and one makes a purchase worth 120.
    landing_hit(0, "office", f"{SEEK}/?q=red+tent", NORTH, user_agent="A"),
    landing_hit(60, "office", f"{SEEK}/?q=tent", NORTH, "Tents", user_agent="A"),
    hit(70, "office", "2", products="Camp;Tent;1;;", user_agent="B"),
    hit(80, "office", "2", products="Camp;Lamp;1;;", user_agent="C"),
    hit(90, "office", page_url=f"{SHOP}/find?k=Pegs", user_agent="D"),
    hit(100, "office", "1", products="Camp;Tent;1;100;,Camp;Peg;4;5;", user_agent="E"),
    # This visitor's purchase arrives a day late, in the second file.
    landing_hit(200, "late", f"{HUNT}/?p=red+tent", SOUTH),
    # A duplicated hit with no valid timestamp or IP address.
    *[landing_hit("n/a", None, "blog.test/", ABROAD)] * 2,
]
SECOND_FILE_HITS = [
    hit(
        300, "late", "1", products=f"Camp;Tent;1;50;,Camp;Peg;2;5;,{MALFORMED_PRODUCT}"
    ),
    # One purchase hit has multiple event codes, and one search has no keyword.
    landing_hit(DAY, "coded", f"{SEEK}/?q=tent", ABROAD),
    hit(DAY + 10, "coded", "1,204", products="Camp;Lamp;1;9;"),
    landing_hit(DAY + 20, "discreet", f"{SEEK}/", ABROAD),
    hit(DAY + 30, "discreet", "1", products="Camp;Lamp;1;20;"),
]

EXPECTED = {
    "any_event_purchase_report": [
        (SEEK, "red tent", 0, 0),
        (SEEK, "tent", 120, 129),
        (SEEK, ERROR_PLACEHOLDER, 20, 20),
        (HUNT, "red tent", 60, 60),
    ],
    "browser_visitor_report": [
        (SEEK, "red tent", 0, 0),
        (SEEK, "tent", 120, 0),
        (SEEK, ERROR_PLACEHOLDER, 20, 20),
        (HUNT, "red tent", 60, 60),
    ],
    "daily_keyword_trend": [
        (SEEK, "red tent", day(0), 1, 0, 1, 0),
        (SEEK, "tent", day(0), 1, 120, 1, 120),
        (SEEK, "tent", day(1), 1, 0, 2, 120),
        (SEEK, ERROR_PLACEHOLDER, day(1), 1, 20, 1, 20),
        (HUNT, "red tent", day(0), 1, 60, 1, 60),
    ],
    "engine_revenue_share": [
        (SEEK, True, 4, 2, 2, 140, 0.7),
        (HUNT, True, 1, 1, 1, 60, 0.3),
    ],
    "file_boundary_effect": [(HUNT, "red tent", 60, 0, 60)],
    "geo_revenue_rollup": [
        (0, None, None, None, 5, 4, 3, 200),
        (1, "NO", None, None, 3, 2, 2, 180),
        (2, "NO", "North", None, 2, 1, 1, 120),
        (2, "NO", "South", None, 1, 1, 1, 60),
        (3, *NORTH, 2, 1, 1, 120),
        (3, *SOUTH, 1, 1, 1, 60),
        *((depth, *ABROAD, 2, 2, 1, 20) for depth in (1, 2, 3)),
    ],
    "hit_quality_profile": [
        ("one.tsv", 9, 1, 2, 2, 4, 0, 0),
        ("two.tsv", 5, 0, 0, 0, 3, 1, 1),
    ],
    "journey_table": [
        (
            "office",
            0,
            timestamp_at(0),
            timestamp_at(100),
            6,
            2,
            "red tent",
            "tent",
            SEEK,
            True,
            120,
        ),
        (
            "late",
            0,
            timestamp_at(200),
            timestamp_at(300),
            2,
            1,
            "red tent",
            "red tent",
            HUNT,
            True,
            60,
        ),
        (
            "coded",
            0,
            timestamp_at(DAY),
            timestamp_at(DAY + 10),
            2,
            1,
            "tent",
            "tent",
            SEEK,
            False,
            0,
        ),
        (
            "discreet",
            0,
            timestamp_at(DAY + 20),
            timestamp_at(DAY + 30),
            2,
            1,
            ERROR_PLACEHOLDER,
            ERROR_PLACEHOLDER,
            SEEK,
            True,
            20,
        ),
    ],
    # 3.8416 is the square of 1.96.
    "keyword_conversion": [
        (SEEK, "red tent", 1, 1, 0, 0, 0, 0, None),
        (SEEK, "tent", 2, 2, 1, 120, 0.5, 0.5 - 0.98 / sqrt(2 + 3.8416), 120),
        (SEEK, ERROR_PLACEHOLDER, 1, 1, 1, 20, 1, 1 / (1 + 3.8416), 20),
        (HUNT, "red tent", 1, 1, 1, 60, 1, 1 / (1 + 3.8416), 60),
    ],
    "keyword_product_revenue": [
        ("tent", "Camp", "Tent", 1, 1, 100),
        ("tent", "Camp", "Peg", 1, 4, 20),
        ("red tent", "Camp", "Tent", 1, 1, 50),
        ("red tent", "Camp", "Peg", 1, 2, 10),
        (ERROR_PLACEHOLDER, "Camp", "Lamp", 1, 1, 20),
    ],
    "keyword_reformulations": [("red tent", "tent", 1, 1, 1, 120)],
    "keyword_revenue_concentration": [
        ("tent", 120, 1, 120, 2 / 3),
        ("red tent", 60, 2, 180, 1),
    ],
    "keyword_term_revenue": [
        ("tent", 1, 2, 4, 2, 180),
        ("red", 1, 1, 2, 1, 60),
        ("red tent", 2, 1, 2, 1, 60),
    ],
    "landing_page_revenue": [
        (SEEK, "Home", 3, 2, 1, 20),
        (SEEK, "Tents", 1, 1, 1, 120),
        (HUNT, "Home", 1, 1, 1, 60),
    ],
    "late_hit_profile": [(0, 11, 2, 2, 140), (1, 1, 1, 1, 60)],
    "missing_keyword_reasons": [(SEEK, date(2024, 2, 26), "no_query", 1, 20, 0.25)],
    "product_view_conversion": [
        ("Tent", 1, 2, 1, 1),
        ("Lamp", 1, 1, 0, 0),
        ("Peg", 0, 2, 0, None),
    ],
    "products_bought_together": [("Peg", "Tent", 2, 2, 2, 1.5)],
    "referrer_channel_revenue": [
        (SEEK, 4, 2, 140),
        (HUNT, 1, 1, 60),
        ("blog.test", 2, 0, 0),
    ],
    "rejected_products": [
        ("late", str(START + 300), 2, MALFORMED_PRODUCT, "bad_quantity", True)
    ],
    "search_match_audit": [("listed", SEEK, 4, 140), ("listed", HUNT, 1, 60)],
    "shared_ip_audit": [("office", 6, 5, 5, 1, 120, 1, 120)],
    "site_search_revenue": [("pegs", 1, 1, 120)],
    "top_keywords_per_engine": [(SEEK, 1, "tent", 120), (HUNT, 1, "red tent", 60)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    hits = FIRST_FILE_HITS + [
        row | {"source_file": "two.tsv"} for row in SECOND_FILE_HITS
    ]
    data_dir = samples.write_tables(tmp_path_factory.mktemp("shop"), hits)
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
