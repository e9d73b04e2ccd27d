"""Streaming results are independent of micro-batch boundaries and restarts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keytrail.plans import credit_ledger
from keytrail.sinks.store import Store
from keytrail.streaming import purchases, traffic
from keytrail.streaming.base import SearchStream
from tests.samples import START, hit, hits_table, make_edge_case_hits, purchase, search
from tests.support import assert_same_rows, run_reference_sql, crash_at

JOBS = {
    "stream_last_touch": purchases.LastTouchStream,
    "stream_distinct_orders": purchases.DistinctOrdersStream,
    "stream_abandoned_carts": purchases.AbandonedCartsStream,
    "stream_hourly_traffic": traffic.HourlyTrafficStream,
    "stream_keyword_leaders": traffic.TopKeywordsStream,
    "stream_keyword_spikes": traffic.KeywordSpikesStream,
    "stream_search_visits": traffic.SearchVisitsStream,
}
DAY = 86_400


@pytest.fixture
def feed(spark, parser, tmp_path):
    """Return a function that writes hits, runs a new job instance on all pending input, and returns its result."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def run_job(job_class, hits):
        pq.write_table(
            hits_table(hits), source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        )
        job = job_class(
            spark,
            str(tmp_path / "job"),
            *([parser] if issubclass(job_class, SearchStream) else []),
        )
        job.run(str(source_dir))
        return job.result()

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_restarts_match_reference(feed, odd_dir, name):
    hits = sorted(make_edge_case_hits(), key=lambda row: row["hit_time_gmt"] or "")
    early = hits[:400]
    middle = hits[400:800]
    late = hits[800:]
    with crash_at(Store, "commit"), pytest.raises(StreamingQueryException):
        feed(JOBS[name], middle[::2])
    with crash_at(Store, "commit", call=2, after=True), pytest.raises(
        StreamingQueryException
    ):
        feed(JOBS[name], early)
    assert_same_rows(
        feed(JOBS[name], late + middle[1::2]), run_reference_sql(name, odd_dir)
    )


def test_attribution_is_correct_when_visitors_exceed_broadcast_limit(
    feed, odd_dir, monkeypatch
):
    monkeypatch.setattr(credit_ledger, "fits_one_task", lambda rows: False)
    hits = make_edge_case_hits()
    feed(purchases.LastTouchStream, hits[10:])
    assert_same_rows(
        feed(purchases.LastTouchStream, hits[:10]),
        run_reference_sql("stream_last_touch", odd_dir),
    )


def test_late_hits_revise_attribution(feed):
    def run_attribution(*hits):
        return dict(
            feed(purchases.LastTouchStream, hits)
            .select("order_value", "search_keyword")
            .collect()
        )

    on_time_hits = (
        search(0, "old"),
        search(9, "first"),
        purchase(20 * DAY, 1),
        purchase(20 * DAY + 9, 2),
    )
    assert run_attribution(*on_time_hits) == {1: "first", 2: None}
    assert run_attribution(search(5 * DAY, "late")) == {1: "late", 2: None}
    assert run_attribution(purchase("1710", 3)) == {1: None, 2: None, 3: "late"}


def test_cart_alerts_wait_for_event_time_and_are_retracted_by_late_purchase(feed):
    def run_cart_alerts(*hits):
        return feed(purchases.AbandonedCartsStream, hits).select(
            "carted_at", "search_keyword"
        )

    cart_time = 5 * DAY - 1
    assert_same_rows(
        run_cart_alerts(
            search(0, "tent"),
            hit(cart_time, event="12"),
            hit(cart_time + 3599, "other"),
        ),
        [],
    )
    assert_same_rows(
        run_cart_alerts(hit(9 * DAY, "other")), [(START + cart_time, "tent")]
    )
    assert_same_rows(run_cart_alerts(purchase(cart_time + 3600, 1)), [])


def test_late_hit_merges_two_visits(feed):
    def run_visits(*hits):
        return feed(traffic.SearchVisitsStream, hits).drop("search_engine_domain")

    assert_same_rows(
        run_visits(search(DAY - 1, "a"), search(DAY + 3599, "b")),
        [("a", 1, 1, 0, 0), ("b", 1, 1, 0, 0)],
    )
    assert_same_rows(run_visits(purchase(DAY + 1799, 4)), [("a", 1, 0, 3600, 4)])


def test_late_hit_extends_long_visit_without_rewriting_other_partitions(feed, tmp_path):
    long_visit = [hit(offset_seconds) for offset_seconds in range(DAY, 4 * DAY, 1800)]
    feed(
        traffic.SearchVisitsStream,
        [*long_visit, search(2 * DAY, "aside", "b"), search(9 * DAY, "aside", "b")],
    )
    metrics_df = feed(traffic.SearchVisitsStream, [search(DAY - 1800, "opener")]).drop(
        "search_engine_domain"
    )

    assert_same_rows(metrics_df, [("opener", 1, 0, 3 * DAY, 0), ("aside", 2, 2, 0, 0)])
    write_counts = Counter(
        path.name for path in tmp_path.glob("job/tables/visits/*/part=*")
    )
    assert write_counts == {
        "part=2024-03-03": 1,
        "part=2024-03-04": 2,
        "part=2024-03-10": 1,
    }


def test_searches_without_valid_timestamps_are_quarantined(spark, feed, tmp_path):
    counts_df = feed(
        traffic.HourlyTrafficStream,
        [search(3599, "a"), search("n/a", "b"), search(None, "c"), hit("n/a")],
    )
    assert_same_rows(counts_df, [(START, "seek.example", 1, 0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/job/untimed").select("hit_time_gmt"),
        [("n/a",), (None,)],
    )
