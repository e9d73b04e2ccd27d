"""End-to-end tests for each CLI command, from arguments to stored output."""

import pyarrow.parquet as pq
import pytest

from keytrail import schema
from keytrail.cli import main
from keytrail.plans import (
    backfill,
    hit_history,
    keyword_totals,
    notified_runs,
    restatement,
)
from keytrail.plans.file_reports import FileReports
from keytrail.schema import KEYWORD
from keytrail.sinks.store import Store
from keytrail.sinks.tab_files import read_report
from keytrail.streaming.purchases import LastTouchStream
from tests import samples
from tests.samples import to_tsv, hit, purchase, search
from tests.support import assert_same_rows

STORED = [search(0, "old"), purchase(1, 1), search(2, "waiting")]
DELIVERED = [purchase(3, 2), search(4, "new"), purchase(5, 4)]
KEYS_WITH_HITS = (
    "input/a b.tsv",
    "input/_x.tsv",
    "input/.x.tsv",
    "input/_dir/deep/x.tsv",
)
EDGE_CASE_STATUSES = dict.fromkeys(KEYS_WITH_HITS, "done") | {
    "input/nothing.tsv": "bad_file"
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop" / "input").mkdir(parents=True)
    (tmp_path / "drop" / "input" / "a b.tsv").write_text(to_tsv(DELIVERED))
    return str(tmp_path / "drop")


@pytest.fixture
def untidy(tmp_path):
    """Create a drop folder with hidden and empty files, which Spark's built-in sources skip."""
    for key in EDGE_CASE_STATUSES:
        (tmp_path / "drop" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / key).write_text(
            to_tsv(DELIVERED) if key in KEYS_WITH_HITS else ""
        )
    return str(tmp_path / "drop")


@pytest.fixture
def tables(tmp_path):
    return samples.write_tables(
        tmp_path / "tables", STORED, notices=[samples.notice(1, "input/a%20b.tsv")]
    )


@pytest.fixture
def lookups(tmp_path):
    (tmp_path / "suffixes.txt").write_text(
        "// A list that is made up for the test.\nexample\n"
    )
    return "--engine", "seek.example=q", "--suffix-list", str(tmp_path / "suffixes.txt")


@pytest.fixture
def run(spark, output):
    def run_command(*args):
        assert main([*args, "--output", output]) == 0

    return run_command


def assert_keyword_revenue(report_df, **expected_revenue):
    assert_same_rows(report_df.select(KEYWORD, "revenue"), expected_revenue.items())


def test_report_with_custom_engines_and_repair(spark, run, lookups, output, tmp_path):
    log_path = tmp_path / "log.tsv"
    log_path.write_text(
        to_tsv([search(0, "tent"), hit(1, event="1,204", products="a;b;1;7")])
    )
    run("report", "--input", str(log_path), "--repair", "purchases", *lookups)
    assert_keyword_revenue(read_report(spark, f"{output}/output"), tent=7)


def test_invalid_header_exits_with_error(spark, lookups, output, tmp_path, capsys):
    (tmp_path / "log.tsv").write_text("ip\treferrer\n")
    assert (
        main(
            [
                "report",
                "--input",
                str(tmp_path / "log.tsv"),
                "--output",
                output,
                *lookups,
            ]
        )
        == 1
    )
    assert (
        "lacks the columns event_list,hit_time_gmt,product_list"
        in capsys.readouterr().err
    )


def test_missing_input_exits_with_error(spark, lookups, output, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                "--input",
                str(tmp_path / "absent.tsv"),
                "--output",
                output,
                *lookups,
            ]
        )
        == 1
    )
    assert "absent.tsv" in capsys.readouterr().err


def test_watch_records_one_outcome_per_file_after_checkpoint_loss(
    spark, run, untidy, lookups, output, tmp_path
):
    for checkpoint_dir in ("progress", "other"):
        run(
            "watch",
            "--drop",
            untidy,
            "--progress",
            str(tmp_path / checkpoint_dir),
            *lookups,
        )
    reports = FileReports(spark, output)
    assert_same_rows(
        reports.outcomes().select("object_key", "status"), EDGE_CASE_STATUSES.items()
    )
    assert_same_rows(
        reports.read().select("object_key", KEYWORD, "revenue"),
        [(key, "new", 4) for key in KEYS_WITH_HITS],
    )


def test_watch_requires_input_folder(spark, lookups, output, tmp_path, capsys):
    assert (
        main(
            [
                "watch",
                "--drop",
                str(tmp_path),
                "--progress",
                f"{tmp_path}/p",
                "--output",
                output,
                *lookups,
            ]
        )
        == 1
    )
    assert "There is no folder" in capsys.readouterr().err


def test_load(spark, run, untidy, output):
    run("load", "--drop", untidy)
    assert_same_rows(
        spark.read.parquet(f"{output}/hits").groupBy("object_key").count(),
        [(k, 3) for k in KEYS_WITH_HITS],
    )
    rejected_df = spark.read.parquet(f"{output}/headers").filter("status != 'accepted'")
    assert_same_rows(
        rejected_df.select("object_key", "status"), [("input/nothing.tsv", "empty")]
    )


def test_stream(spark, parser, run, lookups, output, tmp_path):
    (tmp_path / "source").mkdir()
    pq.write_table(samples.hits_table(STORED), tmp_path / "source" / "hits.parquet")
    run("stream", "last-touch", "--source", str(tmp_path / "source"), *lookups)
    assert_keyword_revenue(
        LastTouchStream(spark, output, parser)
        .result()
        .withColumnRenamed("order_value", "revenue"),
        old=1,
    )


def test_notified_does_not_require_lookup_tables(
    spark, run, untidy, lookups, output, tmp_path
):
    notices_df = spark.createDataFrame(
        [samples.notice(1, *EDGE_CASE_STATUSES)], schema.ARRIVAL_NOTICES
    )
    notices_df.write.parquet(f"{tmp_path}/arrival_notices.parquet")
    run("notified", "--tables", str(tmp_path), "--files", untidy, *lookups)
    ledger_df = Store(spark, f"{output}/ledger").read(notified_runs.LEDGER)
    assert_same_rows(
        ledger_df.select("object_key", "status"), EDGE_CASE_STATUSES.items()
    )
    reports_df = FileReports(spark, f"{output}/output").read()
    assert_same_rows(
        reports_df.select("object_key", KEYWORD, "revenue"),
        [(key, "new", 4) for key in KEYS_WITH_HITS],
    )


def test_backfill(spark, run, tables, output):
    run("backfill", "--tables", tables)
    assert_keyword_revenue(
        backfill.read_file_report(spark, output, "one.tsv"), old=1, waiting=0
    )


def test_totals(spark, run, tables, drop, output):
    run("totals", "--tables", tables, "--files", drop)
    assert_keyword_revenue(keyword_totals.read_totals(spark, output), new=4)


def test_merge(spark, run, tables, drop, output):
    run("merge", "--tables", tables, "--files", drop)
    counts_df = hit_history.read_history(spark, output).groupBy("source_file").count()
    assert_same_rows(counts_df, [("one.tsv", 3), ("input/a b.tsv", 3)])


def test_restate(spark, run, tables, drop, output):
    run("restate", "--tables", tables, "--files", drop)
    assert_keyword_revenue(
        restatement.read_stored_report(Store(spark, output)), old=1, waiting=2, new=4
    )


def test_query(spark, run, tables, output):
    run("query", "keyword_revenue", "--tables", tables)
    assert_keyword_revenue(spark.read.parquet(output), old=1, waiting=0)


def test_query_with_date(spark, run, tables, output):
    run("query", "report_sink_roundtrip", "--tables", tables, "--date", "2025-01-02")
    assert {
        row.report_date.isoformat() for row in spark.read.parquet(output).collect()
    } == {"2025-01-02"}


def test_queries_are_listed_and_documented_in_readme(capsys, pytestconfig):
    assert main(["queries"]) == 0
    listed_queries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    readme = (pytestconfig.rootpath / "README.md").read_text()
    assert "keyword_revenue" in listed_queries
    assert [name for name in listed_queries if f"`{name}`" not in readme] == []
