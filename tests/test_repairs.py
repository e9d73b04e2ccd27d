"""Tests that each repair corrects only the data quality issue it targets in the report."""

import pytest

from keytrail.operators.credit import credit_searches, sum_revenue_by_keyword
from keytrail.operators.repairs import repair
from tests.samples import START, hit, purchase, search
from tests.support import make_hits_df

HITS = [
    *(
        search(0, "reloaded", "a", event="1", products="a;b;1;1", source_file=name)
        for name in ("one", "two")
    ),
    *(search("99", "short time", "b"), purchase("100", 2, "b")),
    *(search(f"{START}250", "milliseconds", "c"), purchase(0, 3, "c")),
    *(search(0, "with other codes", "d"), hit(1, "d", "1,204", products="a;b;1;4")),
    *(
        search(0, "buyer", "e", user_agent="One"),
        search(1, "bystander", "e"),
        purchase(2, 5, "e", user_agent="One"),
    ),
    *(
        search(0, "no ip", None, user_agent="One"),
        purchase(1, 6, None, user_agent="One"),
    ),
]
UNREPAIRED_REVENUE = {"reloaded": 2, "bystander": 5}


@pytest.mark.parametrize(
    ("names", "earned"),
    [
        ([], UNREPAIRED_REVENUE),
        (["repeats"], UNREPAIRED_REVENUE | {"reloaded": 1}),
        (["times"], UNREPAIRED_REVENUE | {"short time": 2, "milliseconds": 3}),
        (["purchases"], UNREPAIRED_REVENUE | {"with other codes": 4}),
        (["visitors"], {"reloaded": 2, "buyer": 5}),
    ],
)
def test_each_repair_fixes_only_its_target_issue(spark, parser, names, earned):
    report_df = sum_revenue_by_keyword(
        credit_searches(repair(make_hits_df(spark, HITS), names), parser)
    )
    assert (
        dict(
            report_df.filter("revenue != 0")
            .select("search_keyword", "revenue")
            .collect()
        )
        == earned
    )


def test_unknown_repair_raises_value_error(spark):
    with pytest.raises(ValueError, match="spelling"):
        repair(make_hits_df(spark, HITS), ["spelling"])
