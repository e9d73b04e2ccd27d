"""A hot key with a third of all hits is split across tasks without changing attribution."""

import pytest
from pyspark.sql import functions as F

from keytrail.operators.credit import credit_touches
from keytrail.operators.journeys import number_journeys
from keytrail.operators.sequences import SLICE
from keytrail.operators.timeline import flag_hits, build_timeline
from keytrail.session import TASK_ROWS_SETTING
from tests.samples import START, hit
from tests.support import assert_same_rows, make_hits_df

HIT_COUNT = 24_000

# SQL expressions for the IP address, timestamp and payload ID of every third hit.
SKEW_SCENARIOS = {
    "gateway": ("'gateway'", f"{START} + id * 100", "id"),
    "no address": ("NULL", f"{START} + id * 100", "id"),
    "burst": ("'robot'", f"{START} + id DIV 400", "id"),
    "stuck clock": ("'robot'", "0", "id"),
    "no time": ("'robot'", "NULL", "id"),
    "replayed line": ("'robot'", f"{START}", "0"),
}


@pytest.fixture(params=SKEW_SCENARIOS)
def marked(request, spark, parser, setting):
    setting("spark.sql.shuffle.partitions", "12")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ip_expr, time_expr, payload_id_expr = SKEW_SCENARIOS[request.param]
    hits_df = spark.range(0, HIT_COUNT, 1, 8).selectExpr(
        f"if(id % 3 = 0, {ip_expr}, string(id DIV 9)) AS ip",
        f"string(if(id % 3 = 0, {time_expr}, {START} + id)) AS hit_time_gmt",
        f"if(id % 3 = 0, {payload_id_expr}, id) AS number",
        "if(number % 7 = 0, '1', NULL) AS event_list",
        "concat('a;b;1;', number) AS product_list",
        "if(number % 5 < 3, concat('//seek.example/?q=', number), NULL) AS referrer",
    )
    return flag_hits(hits_df, parser)


def test_hot_key_is_split_across_slices(marked, setting):
    setting(TASK_ROWS_SETTING, "500")
    slice_sizes_df = build_timeline(marked).rows.groupBy("ip", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= HIT_COUNT / 8


def test_slicing_preserves_results(marked, setting):
    def compute_results():
        return (
            credit_touches(marked).drop(SLICE).toArrow(),
            number_journeys(marked).rows.drop(SLICE).toArrow(),
        )

    unsliced_results = compute_results()
    setting(TASK_ROWS_SETTING, "500")
    for actual, expected in zip(compute_results(), unsliced_results, strict=True):
        assert_same_rows(actual, expected)


def count_shuffled_rows(node):
    """Count the shuffle records written by an executed plan node and its descendants."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def test_non_skewed_visitors_are_shuffled_only_once(marked, setting):
    setting(TASK_ROWS_SETTING, "500")
    credited_df = credit_touches(marked)
    credited_df.collect()
    touches_df = marked.filter("is_search OR is_purchase")
    skewed_row_count = touches_df.filter("try_cast(ip AS int) IS NULL").count()
    assert (
        count_shuffled_rows(credited_df._jdf.queryExecution().executedPlan())
        == touches_df.count() + skewed_row_count
    )


def test_timeline_keeps_only_log_fields_used_for_ordering(spark, parser):
    columns = build_timeline(
        flag_hits(make_hits_df(spark, [hit()]), parser), ties=("pagename",)
    ).rows.columns
    assert "pagename" in columns and "page_url" not in columns
