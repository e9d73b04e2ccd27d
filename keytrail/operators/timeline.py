"""Order each visitor's hits, spreading skewed IPs such as gateways and bots across tasks.

A small sample identifies IPs with too many hits for one task. Their hits are split into time slices,
with shorter slices for heavier traffic. If even a one-second slice is too large, as happens with a stuck
clock or a repeatedly replayed line, range partitioning is used instead. Sampling only affects
partitioning: results are exact regardless of the sample.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions import events, products
from keytrail.operators.engines import SearchEngines
from keytrail.operators.sequences import SLICE, SlicedSequences
from keytrail.schema import LOG_FIELDS
from keytrail.session import fits_one_task, get_shuffle_partitions, get_max_task_rows

_log = logging.getLogger(__name__)

# Timestamps sort as strings, valid or not. Purchases sort last among hits with the same timestamp.
HIT_ORDER = ("hit_time_gmt", "is_purchase", "referrer", "product_list")

# Timestamp prefix lengths that give time slices of 10,000 seconds, 100 seconds and 1 second.
_TIME_PREFIX_LENGTHS = (6, 8, 10)

_SAMPLES_PER_FULL_TASK = 20


def flag_purchases(hits: DataFrame, is_purchase: Column | None = None) -> DataFrame:
    """Add ``is_purchase`` and ``order_value``, which is 0 for non-purchase hits."""
    purchase_flag = (
        events.is_purchase("event_list") if is_purchase is None else is_purchase
    )
    order_value = F.when(purchase_flag, products.order_value("product_list")).otherwise(
        0.0
    )
    return hits.withColumns({"is_purchase": purchase_flag, "order_value": order_value})


def flag_hits(
    hits: DataFrame, engines: SearchEngines, is_purchase: Column | None = None
) -> DataFrame:
    """Add non-null ``is_search``, ``is_purchase`` and ``order_value`` columns."""
    is_search = F.coalesce(engines.matches("referrer"), F.lit(False))
    return flag_purchases(hits.withColumn("is_search", is_search), is_purchase)


def clear_browsing_fields(flagged_hits: DataFrame) -> DataFrame:
    """Null out the referrer and product list of hits that are neither searches nor purchases.

    These strings account for most of the shuffle size, but do not affect which journey such a hit belongs to.
    """
    is_touch = F.col("is_search") | F.col("is_purchase")
    return flagged_hits.withColumns(
        {name: F.when(is_touch, F.col(name)) for name in ("referrer", "product_list")}
    )


def build_timeline(
    flagged_hits: DataFrame,
    predicate: Column | None = None,
    visitor: Sequence[str] = ("ip",),
    ties: Sequence[str] = (),
) -> SlicedSequences:
    """Partition the hits matching ``predicate`` by ``visitor``, ordered by ``HIT_ORDER`` and then ``ties``.

    ``visitor`` must include the ip. Log fields not used for partitioning or ordering are dropped, so hits that
    still tie are indistinguishable and task retries are deterministic. To keep a field, list it in ``ties``.
    """
    sort_cols = (*HIT_ORDER, *ties)
    hits = flagged_hits if predicate is None else flagged_hits.filter(predicate)
    hits = hits.drop(
        *(
            name
            for name in ("source_file", *LOG_FIELDS)
            if name not in (*visitor, *sort_cols)
        )
    )

    skewed_ips = {} if fits_one_task(flagged_hits) else _find_skewed_ips(flagged_hits)
    if not skewed_ips:
        return SlicedSequences(
            hits.withColumn(SLICE, F.lit("")), visitor, sort_cols, is_cut=None
        )
    ip_hash = F.xxhash64("ip")
    is_skewed = ip_hash.isin(
        [value for hashes in skewed_ips.values() for value in hashes]
    )
    if None in skewed_ips:
        _log.info(
            "Hits of one address pile up within a second, so the busy addresses are cut at range bounds"
        )
        return SlicedSequences.by_ranges(hits, visitor, sort_cols, is_skewed)

    _log.info(
        "Spreading the hits of %d busy addresses", sum(map(len, skewed_ips.values()))
    )
    slice_keys = (
        F.when(ip_hash.isin(skewed_ips[digits]), F.substring("hit_time_gmt", 1, digits))
        for digits in skewed_ips
    )
    return SlicedSequences(
        hits.withColumn(SLICE, F.coalesce(*slice_keys, F.lit(""))),
        visitor,
        sort_cols,
        is_skewed,
    )


def search_sort_key() -> Column:
    """Return a struct that sorts searches in hit order and includes their ``referrer``; null for other hits."""
    return F.when(
        F.col("is_search"), F.struct("hit_time_gmt", "is_purchase", "referrer")
    )


def _find_skewed_ips(hits: DataFrame) -> dict[int | None, list[int]]:
    """Return skewed IP hashes, keyed by the shortest timestamp prefix length that resolves the skew, or by None.

    At most one IP per shuffle partition is returned, so any other IP has no more than an even share of the hits.
    """
    max_task_rows = get_max_task_rows(hits.sparkSession)
    num_partitions = get_shuffle_partitions(hits.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_FULL_TASK / max_task_rows)
    skew_threshold = max_task_rows * fraction
    top_ips = (
        hits.select("ip", "hit_time_gmt")
        .sample(fraction, seed=0)
        .selectExpr(
            "xxhash64(ip) AS address",
            "hit_time_gmt",
            f"explode(array{_TIME_PREFIX_LENGTHS}) AS digits",
        )
        .groupBy("address", "digits", F.left("hit_time_gmt", "digits"))
        .count()
        .groupBy("address")
        .agg(
            F.expr(f"sum(count) / {len(_TIME_PREFIX_LENGTHS)} AS hits"),
            *(
                F.expr(f"max(count) FILTER (WHERE digits = {digits}) AS peak_{digits}")
                for digits in _TIME_PREFIX_LENGTHS
            ),
        )
        .filter(F.col("hits") > skew_threshold)
        .orderBy(F.desc("hits"))
        .take(num_partitions)
    )

    max_slice_size = max(
        skew_threshold, sum(row.hits for row in top_ips) / num_partitions
    )
    hashes_by_prefix_length = defaultdict(list)
    for row in top_ips:
        if row.hits > max_slice_size:
            candidate_lengths = (
                digits
                for digits in _TIME_PREFIX_LENGTHS
                if row[f"peak_{digits}"] <= max_slice_size
            )
            hashes_by_prefix_length[next(candidate_lengths, None)].append(row.address)
    return hashes_by_prefix_length
