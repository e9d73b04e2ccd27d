"""Tests for the file ingestion jobs: stored output, idempotency and crash recovery."""

import os
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keytrail import schema
from keytrail.paths import Location
from keytrail.plans import backfill, hit_history, intake, keyword_totals, restatement
from keytrail.plans.file_reports import FileReports
from keytrail.plans.notified_runs import run_notified_files
from keytrail.sinks.store import Store
from keytrail.streaming.arrivals import watch_drop_folder
from keytrail.streaming.reruns import corrected_file_reruns
from tests import samples
from tests.samples import to_tsv, hit, notice, purchase, search
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    make_hits_df,
    to_sorted_rows,
    crash_at,
)

SALE_TSV = to_tsv([search(0, "tent"), purchase(1, 10)])


def objects(spark, contents):
    rows = [
        (key, datetime(2024, 3, day, tzinfo=UTC), text)
        for key, (day, text) in contents.items()
    ]
    return spark.createDataFrame(rows, schema.HIT_FILES)


@pytest.fixture(scope="module")
def merged_by_hand(odd_dir):
    """Return the stored hits, incoming hits and deduplicated new hits, computed without Spark."""
    stored = pq.read_table(f"{odd_dir}/hits.parquet").to_pylist()
    incoming = sorted(
        run_reference_sql("delivered_hits", odd_dir).to_pylist(),
        key=lambda row: row["source_file"],
    )
    first_seen = {}
    for is_new, row in [(False, row) for row in stored] + [
        (True, row) for row in incoming
    ]:
        first_seen.setdefault(
            tuple(row[name] or "" for name in schema.LOG_FIELDS), (is_new, row)
        )
    return stored, incoming, [row for is_new, row in first_seen.values() if is_new]


def test_watch_recovers_from_crash_before_and_after_publish(spark, parser, tmp_path):
    drop_dir = tmp_path / "drop é%"
    output_dir = str(tmp_path / "output")

    def write_file(key, content, day):
        (drop_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (drop_dir / key).write_text(content)
        os.utime(
            drop_dir / key, (0, datetime(2024, 3, day, 23, 59, tzinfo=UTC).timestamp())
        )

    def run_stream():
        drop_folder = intake.DropFolder(spark, str(drop_dir))
        watch_drop_folder(
            spark, parser, drop_folder, output_dir, str(tmp_path / "progress")
        ).awaitTermination()

    for key in (
        "input/a/x%20+.tsv",
        "input/b/x%20+.tsv",
        "input/skipped.txt",
        "elsewhere/skipped.tsv",
    ):
        write_file(key, SALE_TSV, 18)
    write_file("input/bad.tsv", "ip\treferrer\n", 18)
    with crash_at(Location, "rename"), pytest.raises(StreamingQueryException):
        run_stream()
    assert FileReports(spark, output_dir).read().isEmpty()
    with crash_at(Location, "rename", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_file("input/old.tsv", SALE_TSV, 1)
    run_stream()

    reports = FileReports(spark, output_dir)
    arrival_days = {
        "input/a/x%20+.tsv": 18,
        "input/b/x%20+.tsv": 18,
        "input/old.tsv": 1,
    }
    assert_same_rows(
        reports.read(),
        [
            (key, "seek.example", "tent", date(2024, 3, day), 10)
            for key, day in arrival_days.items()
        ],
    )
    rejected_df = (
        reports.outcomes()
        .filter("status != 'done'")
        .select("object_key", "reason", "missing_columns")
    )
    assert_same_rows(
        rejected_df,
        [("input/bad.tsv", "bad_header", "event_list,hit_time_gmt,product_list")],
    )


def test_backlog_is_processed_in_multiple_batches(spark, parser, tmp_path):
    drop_folder = intake.DropFolder(spark, f"{tmp_path}/drop", escaped=True)
    output_dir = f"{tmp_path}/output"
    keys = [f"input/{index}.tsv" for index in range(3)]
    drop_folder.deliver(objects(spark, dict.fromkeys(keys, (18, SALE_TSV))))
    watch_drop_folder(
        spark, parser, drop_folder, output_dir, f"{tmp_path}/progress", files_per_run=2
    ).awaitTermination()

    reports = FileReports(spark, output_dir)
    assert reports.runs() == [0, 1]
    assert_same_rows(
        reports.read().select("object_key", "revenue"), [(key, 10) for key in keys]
    )


def test_notified_files_are_processed_once_and_published_only_on_success(
    spark, parser, tmp_path
):
    invalid_tsv = to_tsv([search(0, "tent"), hit(1, event="1", products="a;b;;")])
    contents = {
        "input/a/x.tsv": (18, SALE_TSV),
        "input/b/x.tsv": (18, invalid_tsv),
        "input/quiet.tsv": (19, SALE_TSV),
    }
    notices = [notice(1, "input/a/x.tsv", "input/b/x.tsv", "input/slow.tsv")] * 2

    def run_job():
        notices_df = spark.createDataFrame(notices, schema.ARRIVAL_NOTICES)
        return run_notified_files(
            notices_df, objects(spark, contents), parser, str(tmp_path)
        )

    with crash_at(Store, "commit"), pytest.raises(SimulatedCrash):
        run_job()
    failed = ("input/b/x.tsv", 1, "bad_product", None, None)
    pending = [
        ("input/quiet.tsv", 0, "unnotified", None, None),
        ("input/slow.tsv", 1, "missing", None, None),
    ]
    assert_same_rows(run_job(), [("input/a/x.tsv", 1, "done", 1, 10), failed, *pending])

    contents["input/slow.tsv"] = (20, SALE_TSV)
    notices.append(notice(2, "input/a/x.tsv", "input/quiet.tsv"))
    done = {"input/a/x.tsv": 2, "input/quiet.tsv": 1, "input/slow.tsv": 1}
    assert_same_rows(
        run_job(),
        [failed, *((key, count, "done", 1, 10) for key, count in done.items())],
    )
    assert_same_rows(
        FileReports(spark, f"{tmp_path}/output").read().select("object_key"),
        [(key,) for key in done],
    )
    assert sorted(
        path.read_text() for path in (tmp_path / "staging").glob("*/*")
    ) == sorted([SALE_TSV] * 3 + [invalid_tsv])


def test_writes_one_dated_report_per_successful_file(spark, parser, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", "9")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sales = [
        row
        for n in range(1, 7)
        for row in (search(2 * n, f"k{n}"), purchase(2 * n + 1, n))
    ]
    contents = {
        "input/6.tsv": (18, to_tsv(sales)),
        "input/0.tsv": (19, to_tsv([hit()])),
        "input/bad.tsv": (19, ""),
    }
    notices_df = spark.createDataFrame([notice(1, *contents)], schema.ARRIVAL_NOTICES)
    run_notified_files(notices_df, objects(spark, contents), parser, str(tmp_path))

    report, empty_report = sorted((tmp_path / "output" / "reports").glob("*/*"))
    assert (report.name[:11], report.suffix, empty_report.name[:11]) == (
        "2024-03-18_",
        ".tab",
        "2024-03-19_",
    )
    assert empty_report.read_text() == "search_engine_domain\tsearch_keyword\trevenue\n"
    assert report.read_text() == empty_report.read_text() + "".join(
        f"seek.example\tk{n}\t{n}.0\n" for n in range(6, 0, -1)
    )


def test_only_notified_files_are_read(spark, parser, tmp_path):
    drop_folder = intake.DropFolder(spark, f"{tmp_path}/drop", escaped=True)
    drop_folder.deliver(objects(spark, {"input/a.tsv": (18, SALE_TSV)}))
    missing_df = (
        drop_folder.objects()
        .replace("input/a.tsv", "input/b.tsv")
        .withColumn("uri", F.lit(f"file:{tmp_path}/gone"))
    )
    notices_df = spark.createDataFrame(
        [notice(1, "input/a.tsv")], schema.ARRIVAL_NOTICES
    )
    ledger_df = run_notified_files(
        notices_df, drop_folder.objects().union(missing_df), parser, str(tmp_path)
    )
    assert_same_rows(
        ledger_df.select("object_key", "status"),
        [("input/a.tsv", "done"), ("input/b.tsv", "unnotified")],
    )


def test_corrected_upload_overwrites_same_day_report_only_on_success(spark, tmp_path):
    invalid_tsv = to_tsv([search(0, "tent"), hit(1, event="1", products="a;b;;")])
    corrected_tsv = to_tsv([search(0, "tent"), purchase(1, 12), search(2, "peg")])
    uploads = {
        "_a": [(18, SALE_TSV), (18, corrected_tsv)],
        "b": [(18, SALE_TSV), (18, invalid_tsv)],
        "c": [(18, ""), (19, to_tsv([]))],
    }
    files = [
        {
            "object_key": f"input/{index}/{name}.tsv",
            "arrived_at": datetime(2024, 3, day, tzinfo=UTC),
            "content": content,
        }
        for name, versions in (uploads | {"same": [(18, SALE_TSV)] * 2}).items()
        for index, (day, content) in enumerate(versions)
    ]
    day1, day2 = date(2024, 3, 18), date(2024, 3, 19)
    assert_same_rows(
        corrected_file_reruns(spark, samples.write_tables(tmp_path, [], files)),
        [
            ("input/_a.tsv", day1, 2, "done", 2, 12),
            ("input/b.tsv", day1, 2, "bad_product", 1, 10),
            ("input/c.tsv", day1, 1, "bad_file", None, None),
            ("input/c.tsv", day2, 1, "done", 0, 0),
            ("input/same.tsv", day1, 2, "done", 1, 10),
        ],
    )


def test_only_unescaped_plus_can_decode_to_space(spark):
    keys = (
        "input/a b c.tsv",
        "input/a+b c.tsv",
        "input/a b+c.tsv",
        "input/x+y.tsv",
        "input/x y.tsv",
    )
    notices = [
        *[notice(1, "input/x+y.tsv", "input/a%2Bb+c.tsv")] * 2,
        notice(2, "input/a+b%20c.tsv", "input/no+file.tsv"),
    ]
    notices += [notice(3, "input/a+b+c.tsv")]
    notices_df = spark.createDataFrame(notices, schema.ARRIVAL_NOTICES)
    result_df = intake.find_misencoded_notices(
        notices_df, objects(spark, dict.fromkeys(keys, (18, "")))
    ).drop("object_key")
    assert_same_rows(
        result_df,
        [(1, 1, keys[1], True), *((3, 0, key, key == keys[1]) for key in keys[:3])],
    )


def test_quarantines_invalid_notices_and_files(spark, odd, tmp_path):
    intake.write_manifest(odd.arrival_notices, f"{tmp_path}/notices")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/notices/quarantine").select("notice_id"),
        [(60,), (61,), (62,), (63,)],
    )

    intake.write_validation(odd.hit_files, f"{tmp_path}/files")
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/files/quarantine").groupBy("reason").count()
    )
    assert_same_rows(reason_counts_df, [("empty", 2), ("bad_header", 3)])


def test_backfill_overwrites_only_reprocessed_file_reports(spark, parser, tmp_path):
    initial_hits = [
        search(0, "old", source_file=name) for name in ("kept", "redone", "emptied")
    ]
    backfill.backfill_reports(make_hits_df(spark, initial_hits), parser, str(tmp_path))
    updated_df = make_hits_df(
        spark, [search(0, "new", source_file="redone"), hit(source_file="emptied")]
    )
    with crash_at(Store, "commit"), pytest.raises(SimulatedCrash):
        backfill.backfill_reports(updated_df, parser, str(tmp_path))
    assert_same_rows(
        backfill.read_file_report(spark, str(tmp_path), "redone"),
        [("redone", "seek.example", "old", 0)],
    )

    reports_df = backfill.backfill_reports(updated_df, parser, str(tmp_path))
    assert_same_rows(
        reports_df.select("source_file", "search_keyword"),
        [("kept", "old"), ("redone", "new")],
    )


def test_totals_recover_from_crash_between_daily_commits(spark, parser, tmp_path):
    other_tsv = to_tsv([search(0, "tent"), purchase(1, 5), search(2, "peg")])
    files_df = objects(
        spark,
        {
            "input/a.tsv": (18, SALE_TSV),
            "input/b.tsv": (19, other_tsv),
            "input/again.tsv": (20, SALE_TSV),
        },
    )
    day1, day2 = date(2024, 3, 18), date(2024, 3, 19)
    with crash_at(Store, "commit", call=2), pytest.raises(SimulatedCrash):
        keyword_totals.apply_files(files_df, parser, str(tmp_path))
    assert_same_rows(
        keyword_totals.read_totals(spark, str(tmp_path)),
        [("seek.example", "tent", 10, 1, day1, day1)],
    )

    assert keyword_totals.apply_files(files_df, parser, str(tmp_path)) == [day2]
    assert keyword_totals.apply_files(files_df, parser, str(tmp_path)) == []
    expected = [
        ("seek.example", "tent", 15, 2, day1, day2),
        ("seek.example", "peg", 0, 1, day2, day2),
    ]
    assert_same_rows(keyword_totals.read_totals(spark, str(tmp_path)), expected)


def test_merge_inserts_new_hits_once(spark, odd, odd_dir, merged_by_hand, tmp_path):
    def count_by_day(rows):
        timestamps = (row["hit_time_gmt"] or "" for row in rows)
        return Counter(
            (
                datetime.fromtimestamp(int(t), UTC).date()
                if len(t) == 10 and t.isdigit()
                else None
            )
            for t in timestamps
        )

    stored, incoming, new = map(count_by_day, merged_by_hand)
    expected = [
        (day, stored[day], new[day], incoming[day] - new[day], stored[day] + new[day])
        for day in stored + new
    ]
    assert_same_rows(hit_history.hit_table_merge(spark, odd_dir), expected)
    hit_history.init_history(odd.hits, str(tmp_path))
    assert_same_rows(hit_history.merge_files(odd.hit_files, str(tmp_path)), expected)

    hit_history.init_history(odd.hits, str(tmp_path))
    assert (
        hit_history.merge_files(odd.hit_files, str(tmp_path))
        .filter("rows_inserted > 0")
        .isEmpty()
    )
    history_df = hit_history.read_history(spark, str(tmp_path)).drop("hit_date")
    assert_same_rows(
        history_df, samples.hits_table(merged_by_hand[0] + merged_by_hand[2])
    )


def test_restated_report_matches_full_recompute(
    spark, odd, odd_dir, merged_by_hand, monkeypatch, tmp_path
):
    def compute_report(folder):
        return {
            (engine, keyword): revenue
            for engine, keyword, revenue in to_sorted_rows(
                run_reference_sql("keyword_revenue", folder)
            )
        }

    def classify_change(old, new):
        return (
            "new"
            if old is None
            else "same" if abs(new - old) < 1e-6 else "up" if new > old else "down"
        )

    stored, _, new = merged_by_hand
    before = compute_report(odd_dir)
    after = compute_report(samples.write_tables(tmp_path / "merged", stored + new))
    expected = [
        (*key, before.get(key), value, classify_change(before.get(key), value))
        for key, value in after.items()
    ]
    assert {row[-1] for row in expected} == {"new", "same", "up", "down"}

    store_dir = str(tmp_path / "store")
    monkeypatch.setattr(restatement, "scratch_folder", lambda *_: store_dir)
    assert_same_rows(restatement.report_restatement(spark, odd_dir), expected)
    unchanged = [(*key, value, value, "same") for key, value in after.items()]
    assert_same_rows(
        restatement.restate(odd.hit_files, odd.parser, store_dir), unchanged
    )
