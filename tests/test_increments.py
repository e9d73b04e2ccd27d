"""Tests that a small incremental batch reads and rewrites only the affected table partitions."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from keytrail import schema
from keytrail.functions.times import DAY
from keytrail.operators.credit import credit_searches, sum_revenue_by_keyword
from keytrail.plans import backfill, restatement
from keytrail.sinks import buckets
from keytrail.sinks.store import Store
from keytrail.streaming.purchases import AbandonedCartsStream
from tests.samples import to_tsv, hit, purchase, search
from tests.support import assert_same_rows, make_hits_df

# Searches by 60 visitors spread over 20 days, with one source file per visitor.
HISTORY = [
    search(i % 20 * DAY, f"k{i}", str(i), source_file=f"f{i}") for i in range(60)
]


@pytest.fixture
def scanned(monkeypatch):
    """Record the partitions scanned for each stored table."""
    partitions = defaultdict(set)
    original_scan = Store._scan

    def scan_spy(store, table, partition_dirs):
        partitions[table.name].update(
            re.sub(".*/part=", "", path) for path in partition_dirs
        )
        return original_scan(store, table, partition_dirs)

    monkeypatch.setattr(Store, "_scan", scan_spy)
    return partitions


def test_late_purchase_scans_one_period_and_one_bucket_per_table(
    spark, parser, scanned, tmp_path
):
    restatement.init_report(make_hits_df(spark, HISTORY), parser, str(tmp_path))
    late_hits = [purchase(12 * DAY, 30, "3")]
    scanned.clear()
    store = Store(spark, str(tmp_path))
    restatement._update_report(
        store,
        restatement._extract_touches(make_hits_df(spark, late_hits), parser),
        parser,
    )
    partition_counts = {
        table: len(partitions) for table, partitions in scanned.items() if partitions
    }
    assert partition_counts == {"touches": 1, "period_ends": 1, "report": 1}

    next_hits = [search(7 * DAY, "between", "3")]
    files_df = spark.createDataFrame(
        [("input/a.tsv", datetime.now(UTC), to_tsv(next_hits))], schema.HIT_FILES
    )
    restated_df = restatement.restate(files_df, parser, str(tmp_path)).drop(
        "revenue_before", "movement"
    )
    assert_same_rows(
        restated_df,
        sum_revenue_by_keyword(
            credit_searches(
                make_hits_df(spark, HISTORY + late_hits + next_hits), parser
            )
        ),
    )


def test_new_cart_does_not_scan_earlier_days(spark, parser, scanned, tmp_path):
    job = AbandonedCartsStream(spark, str(tmp_path), parser)
    job.apply_once(
        job.prepare(make_hits_df(spark, [*HISTORY, hit(30 * DAY, "clock")])), 0
    )
    scanned.clear()
    job.apply_once(
        job.prepare(
            make_hits_df(spark, [hit(31 * DAY, "3", "12"), hit(32 * DAY, "clock")])
        ),
        1,
    )
    assert (len(scanned["moments"]), len(scanned["last_searches"])) == (1, 1)
    assert_same_rows(job.result().select("ip", schema.KEYWORD), [("3", "k3")])


def test_buckets_scale_with_data_and_reprocessed_file_uses_one_bucket(
    spark, parser, scanned, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "BUCKET_BYTES", 600)
        backfill.backfill_reports(make_hits_df(spark, HISTORY), parser, str(tmp_path))
    assert len(scanned["file_reports"]) > 2 * buckets.MIN_BUCKETS

    old_dirs = set(tmp_path.glob("file_reports/*/part=*"))
    reports_df = backfill.backfill_reports(
        make_hits_df(spark, [search(0, "new", source_file="f3")]), parser, str(tmp_path)
    )
    assert (
        reports_df.count() == len(HISTORY)
        and len(set(tmp_path.glob("file_reports/*/part=*")) - old_dirs) == 1
    )
    reprocessed_df = backfill.read_file_report(spark, str(tmp_path), "f3")
    assert len(reprocessed_df.inputFiles()) == 1
    assert_same_rows(reprocessed_df, [("f3", "seek.example", "new", 0)])
