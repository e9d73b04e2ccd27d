"""An all-history keyword report that is updated incrementally as new and late hits arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import money
from keytrail.functions.aggregates import sums
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.timeline import HIT_ORDER, flag_hits
from keytrail.plans.credit_ledger import TOUCHES, add_touches
from keytrail.plans.hit_history import hit_digest
from keytrail.schema import ENGINE, KEYWORD, REPORT
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.buckets import BucketedTable
from keytrail.sinks.store import Store
from keytrail.sources.hit_files import parse_objects
from keytrail.sources.tables import Tables

STORED_REPORT = BucketedTable("report", f"{REPORT}, orders bigint", (ENGINE, KEYWORD))


def init_report(hits: DataFrame, parser: ReferrerParser, store_path: str) -> None:
    """Initialize the report and credit ledger from ``hits``, including duplicates, unless they already exist."""
    store = Store(hits.sparkSession, store_path)
    if not store.partitions(TOUCHES):
        _update_report(store, _extract_touches(hits, parser), parser)


def restate(objects: DataFrame, parser: ReferrerParser, store_path: str) -> DataFrame:
    """Ingest deduplicated new hits from the accepted ``objects`` and return each keyword's revenue change."""
    store = Store(objects.sparkSession, store_path)
    before = read_stored_report(store).withColumnRenamed("revenue", "revenue_before")
    incoming = materialize(
        _extract_touches(parse_objects(objects), parser).distinct(), "incoming"
    )
    existing_ids = (
        store.read(TOUCHES, TOUCHES.partitions_of(incoming))
        .select("identity")
        .distinct()
    )
    _update_report(store, incoming.join(existing_ids, "identity", "left_anti"), parser)

    after = read_stored_report(store).withColumnRenamed("revenue", "revenue_after")
    old = money.cents(F.col("revenue_before"))
    new = money.cents(F.col("revenue_after"))
    movement = (
        F.when(old.isNull(), "new")
        .when(new > old, "up")
        .when(new < old, "down")
        .otherwise("same")
    )
    return before.join(after, [ENGINE, KEYWORD], "right").withColumn(
        "movement", movement
    )


def read_stored_report(store: Store) -> DataFrame:
    """Read the keyword report from ``store``."""
    return STORED_REPORT.read(store).drop("orders")


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored log's report before and after ingesting the stored bucket objects."""
    tables = Tables(spark, data_dir)
    store_path = scratch_folder(spark, "restatement")
    init_report(tables.hits, tables.parser, store_path)
    return restate(tables.hit_files, tables.parser, store_path)


def _extract_touches(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    touches = flag_hits(hits, parser).filter("is_search OR is_purchase")
    return touches.select("ip", *HIT_ORDER, "is_search", "order_value", hit_digest())


def _update_report(store: Store, touches: DataFrame, parser: ReferrerParser) -> None:
    """Add ``touches`` to the ledger and upsert keywords with new searches or changed attribution.

    Additions and retractions of equal order values cancel out before revenue is summed. A keyword with no remaining
    orders gets a revenue of exactly 0.
    """
    corrections = (
        add_touches(store, touches, parser)
        .select(ENGINE, KEYWORD, "order_value", "copies")
        .dropna()
    )
    new_searches = parser.with_keyword(store.last_written(TOUCHES).filter("is_search"))
    deltas = materialize(
        corrections.union(new_searches.selectExpr(ENGINE, KEYWORD, "0D", "0"))
        .groupBy(ENGINE, KEYWORD, "order_value")
        .agg(F.sum("copies").alias("orders"))
        .groupBy(ENGINE, KEYWORD)
        .agg(F.expr("sum(order_value * orders) AS revenue"), *sums("orders")),
        "changes",
    )
    by_keyword = (
        STORED_REPORT.look_up(store, deltas)
        .unionByName(deltas)
        .groupBy(ENGINE, KEYWORD)
    )
    restated = by_keyword.agg(
        F.expr("if(sum(orders) = 0, 0D, sum(revenue)) AS revenue"), *sums("orders")
    )
    STORED_REPORT.upsert(store, restated, deltas)
    store.commit()
