"""Expire old hits from the stored history without changing the all-history keyword report.

Revenue attributed to expired searches moves to an archive with no visitor identifiers. A visitor's last search since
their last purchase is the only old hit that a later purchase can be attributed to, so it is *carried* forward: it
stays in the history regardless of age.

Expiry removes hits from the table but does not delete files. It returns the directories that still contain them, so
that the storage owner can delete them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import times
from keytrail.functions.aggregates import count_as, sums
from keytrail.operators.credit import credit_timeline, credit_searches
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.timeline import HIT_ORDER, flag_hits, build_timeline
from keytrail.plans.hit_history import HISTORY, init_history
from keytrail.schema import ENGINE, KEYWORD, LOG_FIELDS
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.store import NULL_PARTITION, Store, Table
from keytrail.sources.tables import Tables

ARCHIVE = Table(
    "archive",
    f"{ENGINE} string, {KEYWORD} string, deleted_searches bigint, archived_revenue double",
)

# The default cutoff retains the last two weeks of the stored log.
STORED_LOG_CUTOFF = date(2024, 3, 4)

_CUTOFF_KEY = "expired_before"
_METRIC_COLUMNS = (
    "deleted_searches",
    "carried_searches",
    "newer_searches",
    "archived_revenue",
    "live_revenue",
)


def expire_history(
    spark: SparkSession, parser: ReferrerParser, store_path: str, cutoff: date
) -> list[str]:
    """Archive hits older than ``cutoff`` and return the directories that the history no longer references.

    A hit is old if its timestamp, valid or not, is null or sorts lexicographically before the cutoff, consistent with
    hit ordering. Only partitions before the cutoff and the null partition are read. History and archive are updated
    in one commit, so an interrupted run cannot lose or duplicate data. Rerunning with the same or an earlier cutoff is
    a no-op. An old hit merged in later cannot be deduplicated against expired hits: it is treated as new and expires
    on the next run.
    """
    store = Store(spark, store_path)
    if store.is_new:
        raise FileNotFoundError(f"No history is at {store_path}.")
    cutoff_ts = max(
        f"{times.date_to_epoch_seconds(cutoff):010d}", store.notes.get(_CUTOFF_KEY, "")
    )
    cutoff_partition = times.epoch_seconds_to_date(int(cutoff_ts)).isoformat()
    partitions = [
        name
        for name in store.partitions(HISTORY)
        if name < cutoff_partition or name == NULL_PARTITION
    ]

    hits = store.read(HISTORY, partitions)
    is_old = _is_before(cutoff_ts)
    searches = materialize(_attribute_searches(hits.filter(is_old), parser), "expiring")
    open_searches = searches.filter("is_open").select(hits.columns)
    has_expired_hits = hits.filter(is_old).count() > open_searches.count()
    if has_expired_hits:
        agg_exprs = count_as("deleted_searches"), F.sum("revenue").alias(
            "archived_revenue"
        )
        store.append(
            ARCHIVE,
            searches.filter("NOT is_open").groupBy(ENGINE, KEYWORD).agg(*agg_exprs),
        )
        store.replace(HISTORY, open_searches.union(hits.filter(~is_old)), partitions)
    if has_expired_hits or cutoff_ts != store.notes.get(_CUTOFF_KEY):
        store.notes[_CUTOFF_KEY] = cutoff_ts
        store.commit()
    return store.unused_folders(HISTORY)


def build_retained_report(
    spark: SparkSession, parser: ReferrerParser, store_path: str
) -> DataFrame:
    """Aggregate searches and revenue by engine and keyword, using only the archive and the retained history.

    Searches are counted as deleted, carried or newer. ``archived_revenue`` and ``live_revenue`` sum to the keyword
    report's revenue before any expiry.
    """
    store = Store(spark, store_path)
    is_carried = (
        _is_before(store.notes[_CUTOFF_KEY])
        if _CUTOFF_KEY in store.notes
        else F.lit(False)
    )
    live_metrics = credit_searches(store.read(HISTORY), parser).select(
        ENGINE,
        KEYWORD,
        is_carried.cast("long").alias("carried_searches"),
        (~is_carried).cast("long").alias("newer_searches"),
        F.col("revenue").alias("live_revenue"),
    )
    combined = store.read(ARCHIVE).unionByName(live_metrics, allowMissingColumns=True)
    return (
        combined.fillna(0, list(_METRIC_COLUMNS))
        .groupBy(ENGINE, KEYWORD)
        .agg(*sums(*_METRIC_COLUMNS))
    )


def hit_history_retention(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_LOG_CUTOFF
) -> DataFrame:
    """Initialize a history from the stored hits, expire those before ``cutoff``, and build the retained report."""
    tables = Tables(spark, data_dir)
    store_path = scratch_folder(spark, "history")
    init_history(tables.hits, store_path)
    expire_history(spark, tables.parser, store_path, cutoff)
    return build_retained_report(spark, tables.parser, store_path)


def _is_before(cutoff_ts: str) -> Column:
    return F.isnull("hit_time_gmt") | (F.col("hit_time_gmt") < cutoff_ts)


def _attribute_searches(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Return attributed searches with all their fields. ``is_open`` flags those still eligible for a later purchase."""
    tiebreakers = [
        name for name in ("source_file", *LOG_FIELDS) if name not in ("ip", *HIT_ORDER)
    ]
    timeline = build_timeline(
        flag_hits(hits, parser), F.expr("is_search OR is_purchase"), ties=tiebreakers
    )
    searches = credit_timeline(
        timeline.with_rows(timeline.with_neighbours(following=("is_purchase",)))
    )
    is_open = F.expr("ip IS NOT NULL AND NOT is_purchase AND next_is_purchase IS NULL")
    return parser.with_keyword(searches.withColumn("is_open", is_open))
