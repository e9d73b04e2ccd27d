"""Expiring old hits preserves the keyword report and searches still eligible for attribution."""

from datetime import date

import pytest

from keytrail.cli import main
from keytrail.functions.times import DAY
from keytrail.plans.hit_history import read_history, init_history
from keytrail.plans.retention import (
    expire_history,
    hit_history_retention,
    build_retained_report,
)
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import TASK_ROWS_SETTING
from keytrail.sinks.store import Store
from tests.samples import HIT_COLUMNS, hit, purchase, search
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    make_hits_df,
    crash_at,
)

SEEK = "seek.example"

# Hit times are offsets from 1 March, so the cutoff falls at 3 * DAY.
CUTOFF = date(2024, 3, 4)

EXPIRED_HITS = [
    *(search(0, "tent", "done"), purchase(2 * DAY, 40, "done"), hit(5, "done", "2")),
    *(search(0, "tent", "waiting"), search(2 * DAY, "stove", "waiting")),
    *(search(9, "stove", None), purchase(10, 7, None), hit("0", "stuck")),
]
RETAINED_HITS = [
    *(search(2 * DAY, "stove", "waiting"), purchase(3 * DAY, 15, "waiting")),
    *(search(None, "peg", "untimed"), purchase("n/a", 2, "untimed")),
    *(search(3 * DAY, "tent", "done"), purchase(4 * DAY, 6, "done")),
]
EXPECTED_REPORT = [
    (SEEK, "tent", 2, 0, 1, 40, 6),
    (SEEK, "stove", 2, 1, 0, 0, 15),
    (SEEK, "peg", 0, 1, 0, 0, 2),
]


@pytest.fixture
def history(spark, tmp_path):
    init_history(make_hits_df(spark, EXPIRED_HITS + RETAINED_HITS), str(tmp_path))
    return str(tmp_path)


def assert_same_hits(df, expected_hits):
    assert_same_rows(
        df.select(*HIT_COLUMNS), [tuple(row.values()) for row in expected_hits]
    )


def test_failed_expiry_preserves_history_and_next_run_lists_orphaned_dirs(
    spark, parser, history, tmp_path
):
    with crash_at(Store, "commit"), pytest.raises(SimulatedCrash):
        expire_history(spark, parser, history, date(2024, 3, 2))
    assert_same_hits(read_history(spark, history), EXPIRED_HITS + RETAINED_HITS)

    unused_dirs = expire_history(spark, parser, history, CUTOFF)
    assert_same_rows(build_retained_report(spark, parser, history), EXPECTED_REPORT)
    assert_same_hits(read_history(spark, history), RETAINED_HITS)
    assert_same_hits(
        spark.read.parquet(
            *set(map(str, tmp_path.glob("hits/*/part=*"))) - set(unused_dirs)
        ),
        RETAINED_HITS,
    )


def test_incremental_expiry_preserves_report_and_earlier_cutoff_is_noop(
    spark, parser, history, tmp_path
):
    for cutoff in (date(2024, 3, 2), CUTOFF, date(2024, 3, 2)):
        expire_history(spark, parser, history, cutoff)
    assert_same_rows(build_retained_report(spark, parser, history), EXPECTED_REPORT)
    assert len(list(tmp_path.glob("commits/*.json"))) == 3


def test_archived_and_live_revenue_match_report_with_skewed_visitors_sliced(
    spark, setting, odd_dir
):
    setting(TASK_ROWS_SETTING, "100")
    report = hit_history_retention(spark, odd_dir).toArrow()
    revenue = [
        row["archived_revenue"] + row["live_revenue"] for row in report.to_pylist()
    ]
    totals = zip(
        report[ENGINE].to_pylist(), report[KEYWORD].to_pylist(), revenue, strict=True
    )
    assert_same_rows(list(totals), run_reference_sql("keyword_revenue", odd_dir))
    counts = [
        sum(report[f"{status}_searches"].to_pylist())
        for status in ("deleted", "carried", "newer")
    ]
    assert all(counts) and sum(counts) == len(
        run_reference_sql("last_touch_attribution", odd_dir)
    )


def test_history_emptied_by_expire_command_is_not_reinitialized(
    spark, tmp_path, capsys
):
    hits_df = make_hits_df(spark, EXPIRED_HITS[:3])
    history_dir = str(tmp_path)
    command = [
        "expire",
        "--history",
        history_dir,
        "--before",
        "2024-04-01",
        "--engine",
        f"{SEEK}=q",
    ]
    assert main(command) == 1

    init_history(hits_df, history_dir)
    assert main(command) == 0
    assert_same_hits(
        spark.read.parquet(*capsys.readouterr().out.split()), EXPIRED_HITS[:3]
    )
    init_history(hits_df, history_dir)
    assert read_history(spark, history_dir).isEmpty()
