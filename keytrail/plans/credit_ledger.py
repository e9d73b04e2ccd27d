"""Incrementally maintained last-touch attribution that handles arbitrarily late hits.

A new search or purchase can only change its own credit and that of the next row. Credit is therefore
computed twice over the new rows' context, once without the new rows and once with them, and the delta is
applied to the stored table. The context is the visitor's rows in the periods that received new rows,
plus only the first and last row of every other period. Omitting the rows between those two introduces
the same error in both computations, so it cancels out. The boundary rows are stored in a separate table,
bucketed by visitor, so no other period is scanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.operators.credit import credit_purchases
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.timeline import HIT_ORDER
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import fits_one_task, materialize
from keytrail.sinks.buckets import BucketedTable
from keytrail.sinks.store import Store, Table


def _period_sql(time_col: str) -> str:
    """Return SQL for a timestamp's period (first five digits, about 28 hours), padded to be monotonic in hit order."""
    prefix = f"regexp_extract(coalesce({time_col}, ''), '^[0-9]{{0,5}}', 0)"
    return f"rpad({prefix}, 5, if({time_col} > concat({prefix}, '9'), '9', '0'))"


_TOUCH_SCHEMA = (
    "ip string, hit_time_gmt string, is_purchase boolean, referrer string, product_list string, "
    "is_search boolean, order_value double"
)
TOUCHES = Table(
    "touches", f"{_TOUCH_SCHEMA}, identity binary", _period_sql("hit_time_gmt")
)
PERIOD_BOUNDARIES = BucketedTable("period_ends", _TOUCH_SCHEMA, ("ip",))
CREDIT = Table(
    "credit",
    f"ip string, purchase_time string, order_value double, search_time string, {ENGINE} string, {KEYWORD} string, "
    "copies bigint",
    _period_sql("purchase_time"),
)

_TOUCH_FIELDS = (*HIT_ORDER, "is_search", "order_value")
_CREDIT_KEY = ("ip", "purchase_time", "order_value", "search_time", ENGINE, KEYWORD)


def add_touches(store: Store, touches: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Append searches and purchases in the ``TOUCHES`` schema, and update the ``CREDIT`` table.

    Returns the deltas as ``CREDIT`` rows, with negative ``copies`` where credit was retracted.
    The caller is responsible for committing.
    """
    snapshot = store.snapshot()
    affected_periods = store.append(TOUCHES, touches)
    new_touches = store.last_written(TOUCHES).select("ip", *_TOUCH_FIELDS)
    if not snapshot.partitions(TOUCHES):
        PERIOD_BOUNDARIES.upsert(
            store, _get_period_boundaries(new_touches), new_touches
        )
        store.append(
            CREDIT,
            _compute_net_credit(new_touches.withColumn("copies", F.lit(1)), parser),
        )
        return store.last_written(CREDIT)

    visitors = materialize(new_touches.select("ip").distinct(), "visitors")
    boundaries = PERIOD_BOUNDARIES.look_up(store, visitors)
    PERIOD_BOUNDARIES.upsert(
        store, _get_period_boundaries(boundaries.unionByName(new_touches)), visitors
    )
    existing_touches = snapshot.read(TOUCHES, affected_periods).select(
        "ip", *_TOUCH_FIELDS
    )
    if fits_one_task(visitors):
        # Filter only when a broadcast is possible: other visitors cancel out, and a shuffle join would skew on hot IPs.
        existing_touches = existing_touches.join(
            F.broadcast(visitors), "ip", "left_semi"
        )
    context = existing_touches.unionByName(
        boundaries.filter(~TOUCHES.partition().isin(affected_periods))
    )

    signed_touches = context.withColumn("copies", F.explode(F.lit([-1, 1])))
    signed_touches = signed_touches.unionByName(
        new_touches.withColumn("copies", F.lit(1))
    )
    deltas = materialize(_compute_net_credit(signed_touches, parser), "corrections")
    periods = CREDIT.partitions_of(deltas)
    store.replace(
        CREDIT,
        _sum_net_copies(store.read(CREDIT, periods).unionByName(deltas), *_CREDIT_KEY),
        periods,
    )
    return deltas


def _get_period_boundaries(touches: DataFrame) -> DataFrame:
    """Return the first and last touch per visitor and period."""
    touch = F.struct(*_TOUCH_FIELDS)
    return (
        touches.filter(F.isnotnull("ip"))
        .groupBy("ip", TOUCHES.partition())
        .agg(F.array_distinct(F.array(F.min(touch), F.max(touch))).alias("ends"))
        .select("ip", F.inline("ends"))
    )


def _compute_net_credit(touches: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Run attribution separately for each value of ``copies``, then sum ``copies`` per credited purchase."""
    purchases = credit_purchases(touches, visitor=("ip", "copies")).selectExpr(
        "ip",
        "hit_time_gmt AS purchase_time",
        "order_value",
        "search_time",
        "search_referrer AS referrer",
        "copies",
    )
    return parser.with_keyword(
        _sum_net_copies(purchases, *purchases.columns[:-1])
    ).select(*_CREDIT_KEY, "copies")


def _sum_net_copies(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("copies").alias("copies")).filter("copies != 0")
