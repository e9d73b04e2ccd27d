"""Tests for the batch report job, its TSV input and output, and its CLI."""

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest

from keytrail import schema
from keytrail.cli import main
from keytrail.paths import Location
from keytrail.plans.report_job import MalformedProductError, run_report
from keytrail.sinks.tab_files import export_hits, publish_report, read_report
from keytrail.sources import folders
from keytrail.sources.hit_files import BadHeaderError, read_exported_hits, read_hit_log
from tests.samples import to_tsv, hit, purchase, search
from tests.support import SimulatedCrash, assert_same_rows, make_hits_df, crash_at

DAY = date(2024, 3, 18)

# Synthetic strings that exercise quoting and escaping edge cases.
SPECIAL_STRINGS = (
    *("", " a ", "null", "\\N", 'a"b', '"', '""'),
    *("a\tb", "a\nb", "a\rb", "a\r\nb", "\n", "\\", '\\"', "#a", "\0", "\ufeff"),
)


def read_tsv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, delimiter="\t"))


def test_cli_with_default_engines(spark, tmp_path, capsys):
    # The search engines are real, but these bicycle shop visits are synthetic.
    hits = [
        hit(0, "commuter", referrer="https://www.google.com/search?q=squeaky+brakes"),
        hit(40, "commuter", referrer="https://search.yahoo.com/search?p=Brake%20Pads"),
        hit(
            90, "commuter", "1", products="Parts;Brake Pad;4;7.25;,Tools;Hex Key;1;3.5;"
        ),
        purchase(5000, 11, "commuter"),
        hit(6000, "commuter", referrer="https://www.bing.com/search?q=rain+cape"),
        purchase(6100, 41.75, "commuter"),
        hit(70, "tourer", referrer="https://www.bing.com/search?q=brake+pads"),
    ]
    log_path = tmp_path / "hits.tsv"
    log_path.write_bytes(to_tsv(hits, line_end="\r\n").rstrip("\r\n").encode())

    assert (
        main(
            [
                "report",
                "--input",
                str(log_path),
                "--output",
                str(tmp_path),
                "--run-date",
                "2024-03-18",
            ]
        )
        == 0
    )
    assert read_tsv_rows(tmp_path / "output" / "2024-03-18_keyword_revenue.tab") == [
        ["search_engine_domain", "search_keyword", "revenue"],
        ["bing.com", "rain cape", "41.75"],
        ["yahoo.com", "brake pads", "32.5"],
        ["bing.com", "brake pads", "0.0"],
        ["google.com", "squeaky brakes", "0.0"],
    ]
    assert "squeaky brakes" in capsys.readouterr().out


@pytest.mark.parametrize("multiline", [False, True])
def test_headers_and_line_endings_are_detected_per_file(
    spark, parser, tmp_path, multiline
):
    reordered_columns = [
        "extra",
        *(name.upper() for name in reversed(schema.REQUIRED_FIELDS)),
    ]
    files = {
        "a.tsv": to_tsv([search(0, "tent")], line_end="\r\n").encode(),
        "b [1] 100%.tsv": (
            "\ufeff"
            + to_tsv([purchase(1, 5), search(2, "peg")], reordered_columns, "\r")
        ).encode(),
        "c.tsv.gz": gzip.compress(to_tsv([purchase(3, 2)], reordered_columns).encode()),
        "empty.tsv": b"",
        "_SUCCESS": b"done",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    result = run_report(
        spark, parser, str(tmp_path / "in"), str(tmp_path), DAY, multiline=multiline
    )
    assert_same_rows(
        result.report, [("seek.example", "tent", 5), ("seek.example", "peg", 2)]
    )
    assert result.quarantine is None


def test_glob_includes_hidden_files(spark, tmp_path):
    for name in ("_a.tsv", ".b.tsv", "c.tsv", "d.txt"):
        (tmp_path / name).write_text(to_tsv([hit(ip=name)]))
    assert_same_rows(
        read_hit_log(spark, f"{tmp_path}/*.tsv").select("ip"),
        [("_a.tsv",), (".b.tsv",), ("c.tsv",)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_file_is_split_across_tasks(spark, monkeypatch, tmp_path, line_end):
    hits = [
        search(second, f"k{second}", pagename="é" * (second % 9))
        for second in range(500)
    ]
    text = (
        line_end * 3000
        + to_tsv(hits[:250], line_end=line_end)
        + to_tsv(hits[250:], line_end=line_end)
    )
    (tmp_path / "big.tsv").write_bytes(text.encode())
    monkeypatch.setattr(folders, "STRETCH_BYTES", 53)
    expected = [(row["referrer"],) for row in hits] + [("referrer",)]
    assert_same_rows(
        read_hit_log(spark, str(tmp_path / "big.tsv")).select("referrer"), expected
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_header_error_lists_missing_columns(spark, parser, tmp_path, multiline):
    (tmp_path / "a.tsv").write_text(
        to_tsv([hit()], ("hit_time_gmt", "event_list", "product_list"))
    )
    with pytest.raises(BadHeaderError, match="a.tsv lacks the columns ip,referrer"):
        run_report(
            spark,
            parser,
            str(tmp_path / "a.tsv"),
            str(tmp_path),
            DAY,
            multiline=multiline,
        )


def test_malformed_products_are_quarantined_or_raise_in_strict_mode(
    spark, parser, tmp_path
):
    hits = [
        search(0, "tent"),
        hit(1, event="1", products="a;b;1;5,a;c;x;1"),
        hit(2, event="1", products="uncredited"),
    ]
    log_path = tmp_path / "a.tsv"
    log_path.write_text(to_tsv(hits))
    with pytest.raises(MalformedProductError):
        run_report(spark, parser, str(log_path), str(tmp_path), DAY, strict=True)
    assert not (tmp_path / "output").exists()

    result = run_report(spark, parser, str(log_path), str(tmp_path), DAY)
    assert_same_rows(result.report, [("seek.example", "tent", 5)])
    assert_same_rows(
        spark.read.parquet(result.quarantine).select("product", "reason"),
        [("a;c;x;1", "bad_quantity")],
    )


def test_duplicate_malformed_orders_are_each_quarantined(spark, parser, tmp_path):
    log_path = tmp_path / "a.tsv"
    log_path.write_text(
        to_tsv([search(0, "tent", event="1", products="a;b;1;5,a;c")] * 2)
    )
    result = run_report(spark, parser, str(log_path), str(tmp_path), DAY)
    assert_same_rows(result.report, [("seek.example", "tent", 10)])
    assert_same_rows(
        spark.read.parquet(result.quarantine).select("product", "reason"),
        [("a;c", "too_few_fields")] * 2,
    )


def test_exported_hits_round_trip(spark, tmp_path):
    rows = [(text,) * 5 for text in (None, *SPECIAL_STRINGS)] + [
        ("1", None, "", text, None) for text in SPECIAL_STRINGS
    ]
    export_hits(
        spark.createDataFrame(rows, list(schema.REQUIRED_FIELDS)), str(tmp_path / "log")
    )
    assert_same_rows(
        read_exported_hits(spark, str(tmp_path / "log")).select(
            *schema.REQUIRED_FIELDS
        ),
        rows,
    )


def test_large_export_is_read_in_multiple_partitions(spark, setting, tmp_path):
    hits_df = make_hits_df(
        spark, [search(second, "tent") for second in range(500)]
    ).select(*schema.LOG_FIELDS)
    export_hits(hits_df.coalesce(1), str(tmp_path / "log"))
    setting("spark.sql.files.maxPartitionBytes", "4000")
    actual_df = read_exported_hits(spark, str(tmp_path / "log"))
    assert actual_df.rdd.getNumPartitions() > 5
    assert_same_rows(actual_df, hits_df)


def test_published_report_is_sorted_and_lossless_without_scientific_notation(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = (1e22, 12345678.9, 1e7, 0.1 + 0.2, 1.5e-12, 0.0, -2e9)
    rows = [
        (text, text + "", amount)
        for amount in amounts
        for text in sorted(SPECIAL_STRINGS)
    ]
    path = publish_report(
        spark.createDataFrame(rows[::-1], schema.REPORT), str(tmp_path), DAY
    )

    _, *lines = read_tsv_rows(path)
    assert [
        (engine, keyword, float(amount)) for engine, keyword, amount in lines
    ] == rows
    assert all(set(amount) <= set("-.0123456789") for _, _, amount in lines)
    assert [tuple(row) for row in read_report(spark, path).collect()] == [
        (DAY, *row) for row in rows
    ]


def test_rerun_overwrites_only_its_run_date(spark, tmp_path):
    for run_date, amount in ((date(2024, 3, 17), 1.0), (DAY, 2.0), (DAY, 3.0)):
        path = publish_report(
            spark.createDataFrame([("e", "k", amount)], schema.REPORT),
            str(tmp_path),
            run_date,
        )
    assert len(list(Path(path).parent.iterdir())) == 2
    assert_same_rows(
        read_report(spark, str(tmp_path / "output")),
        [(date(2024, 3, 17), "e", "k", 1), (DAY, "e", "k", 3)],
    )


def test_multipart_report_is_sorted_and_replaced_atomically_at_any_size(
    spark, setting, tmp_path
):
    def publish(num_rows):
        rows = [("e", f"k{i}", float(-i)) for i in range(num_rows)]
        return rows, publish_report(
            spark.createDataFrame(rows, schema.REPORT), str(tmp_path), DAY, parts=True
        )

    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for num_rows in (1, 300, 2):
        rows, path = publish(num_rows)
        parts = sorted(max(Path(path).iterdir()).glob("part-*"))
        assert [
            keyword for part in parts for _, keyword, _ in read_tsv_rows(part)[1:]
        ] == [row[1] for row in rows]
        with crash_at(Location, "rename"), pytest.raises(SimulatedCrash):
            publish(7)
        assert_same_rows(
            read_report(spark, str(tmp_path / "output")), [(DAY, *row) for row in rows]
        )
    with pytest.raises(FileExistsError, match="cannot change its layout"):
        publish_report(spark.createDataFrame(rows, schema.REPORT), str(tmp_path), DAY)
