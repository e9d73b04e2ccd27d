"""Batch job that builds the dated keyword report from a tab-separated hit log."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, products
from keytrail.functions.aggregates import count_as, sums
from keytrail.operators.columns import repeat_rows
from keytrail.operators.credit import (
    credit_searches,
    extract_touches,
    last_touch_attribution,
    report_order,
    sum_revenue_by_keyword,
)
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.order_lines import parse_order_lines
from keytrail.operators.repairs import repair
from keytrail.schema import ENGINE, KEYWORD, LOG_FIELDS
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.tab_files import (
    REPORT_NAME,
    export_hits,
    publish_report,
    read_report,
)
from keytrail.sources.hit_files import read_exported_hits, read_hit_log
from keytrail.sources.tables import STORED_LOG_RUN_DATE, Tables


class MalformedProductError(ValueError):
    """Raised in strict mode when a credited purchase has a product whose revenue cannot be parsed."""


@dataclass(frozen=True)
class ReportRun:
    """The result of a run: the report, its output path, and the quarantine path if any products were malformed."""

    report: DataFrame
    path: str
    quarantine: str | None


def run_report(
    spark: SparkSession,
    parser: ReferrerParser,
    input_path: str,
    output_dir: str,
    run_date: date,
    *,
    strict: bool = False,
    multiline: bool = False,
    repairs: Collection[str] = (),
    name: str = REPORT_NAME,
    parts: bool = False,
    preview_rows: int = 20,
) -> ReportRun:
    """Credit each purchase in the log to the last preceding search, and publish revenue by keyword.

    Malformed products in credited purchases contribute no revenue and are written to a table under ``quarantine/``.

    Args:
        spark: the Spark session.
        parser: the referrer parser, holding the search engines and suffix rules.
        input_path: a hit file, or a directory or glob of files to read as one log.
        output_dir: the report is written under its ``output/``, overwriting any with the same date.
        run_date: the date used in the report's file name.
        strict: raise ``MalformedProductError`` without publishing if any product is quarantined.
        multiline: allow line breaks in quoted fields, as in files written by ``export_hits``.
        repairs: the names of the ``REPAIRS`` to apply to the log first.
        name: the suffix after the date in the report's file name.
        parts: publish a directory of sorted part files instead of a single file; useful for very large reports.
        preview_rows: the number of top report rows to print.
    """
    read_hits = read_exported_hits if multiline else read_hit_log
    hits = repair(read_hits(spark, input_path), repairs)
    report, malformed_orders = _build_report_and_malformed_orders(
        extract_touches(hits, parser), parser
    )

    quarantine_path = None
    if not malformed_orders.isEmpty():
        quarantine_path = f"{output_dir}/quarantine/run_date={run_date.isoformat()}/run={uuid.uuid4().hex}"
        rejected = parse_order_lines(malformed_orders).filter(F.isnotnull("reason"))
        rejected.select(
            "ip", "purchase_time", "product_no", "product", "reason"
        ).write.parquet(quarantine_path)
        if strict:
            raise MalformedProductError(
                f"Credited purchases have malformed products. They are listed in {quarantine_path}."
            )

    report_path = publish_report(report, output_dir, run_date, name, parts)
    if preview_rows:
        report.orderBy(*report_order()).show(preview_rows, truncate=False)
    return ReportRun(report, report_path, quarantine_path)


def keyword_revenue_report(
    spark: SparkSession, data_dir: str, run_date: date = STORED_LOG_RUN_DATE
) -> DataFrame:
    """Export the stored hits as a tab-separated log, run the batch job on it and return its report."""
    tables = Tables(spark, data_dir)
    work_dir = scratch_folder(spark, "report-job")
    export_hits(tables.hits.select(*LOG_FIELDS), f"{work_dir}/input")
    run = run_report(
        spark,
        tables.parser,
        f"{work_dir}/input",
        work_dir,
        run_date,
        multiline=True,
        preview_rows=5,
    )
    return run.report.orderBy(*report_order())


def report_sink_roundtrip(
    spark: SparkSession, data_dir: str, run_date: date = STORED_LOG_RUN_DATE
) -> DataFrame:
    """Publish the stored log's report as a single dated TSV file, then read it back."""
    report = materialize(
        sum_revenue_by_keyword(last_touch_attribution(spark, data_dir)), "report"
    )
    return read_report(
        spark, publish_report(report, scratch_folder(spark, "published"), run_date)
    )


def _build_report_and_malformed_orders(
    hits: DataFrame, parser: ReferrerParser
) -> tuple[DataFrame, DataFrame]:
    """Return the report and the credited orders with malformed products, computed in one pass over ``hits``.

    Every search contributes to its keyword's report row. A search with a malformed order also emits a row for that order.
    """
    is_malformed = events.is_purchase("event_list") & products.has_malformed(
        "product_list"
    )
    order = F.struct("ip", F.col("hit_time_gmt").alias("purchase_time"), "product_list")
    searches = credit_searches(
        hits.withColumn("fault", F.when(is_malformed, order)),
        parser,
        from_purchase=("fault",),
    )
    order_group_keys = F.when(
        F.isnotnull("purchase_fault"), F.array(F.lit(None), "purchase_fault")
    )
    totals = materialize(
        searches.withColumn("faulty_order", F.explode_outer(order_group_keys))
        .groupBy(ENGINE, KEYWORD, "faulty_order")
        .agg(*sums("revenue"), count_as("copies")),
        "report",
    )
    report = totals.filter(F.isnull("faulty_order")).select(ENGINE, KEYWORD, "revenue")
    return report, repeat_rows(
        totals.filter(F.isnotnull("faulty_order")), F.col("copies")
    ).select("faulty_order.*")
