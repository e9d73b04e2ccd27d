"""Streaming jobs for purchases: last-touch attribution, order deduplication and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrail.functions import events, products, times
from keytrail.operators.columns import repeat_rows
from keytrail.operators.engines import ReferrerParser
from keytrail.operators.timeline import HIT_ORDER, flag_hits, search_sort_key
from keytrail.plans.credit_ledger import CREDIT, add_touches
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import fits_one_task, materialize, scratch_folder
from keytrail.sinks.buckets import BucketedTable
from keytrail.sinks.store import Store, Table
from keytrail.sources.tables import Tables
from keytrail.streaming.base import HitStream, SearchStream

CART_ABANDONMENT_TIMEOUT = times.HOUR

_SEARCH_SCHEMA = (
    "search struct<hit_time_gmt: string, is_purchase: boolean, referrer: string>"
)


class LastTouchStream(SearchStream):
    """Attributes each purchase to its last-touch search, and re-attributes it when late hits arrive."""

    def prepare(self, hits: DataFrame) -> DataFrame:
        touchpoints = flag_hits(hits, self.parser).filter("is_search OR is_purchase")
        return touchpoints.selectExpr(
            "ip", *HIT_ORDER, "is_search", "order_value", "binary(NULL) AS identity"
        )

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        add_touches(store, batch_df, self.parser)

    def result(self) -> DataFrame:
        return repeat_rows(self.store().read(CREDIT), F.col("copies")).drop("copies")


class DistinctOrdersStream(HitStream):
    """Appends orders with a valid timestamp, deduplicating each batch against only its own date partitions."""

    fields = ("hit_time_gmt", "ip", "event_list", "product_list")
    ORDERS = Table(
        "orders",
        "ip string, ordered_at timestamp, product_list string, order_value double",
        times.day_sql("unix_seconds(ordered_at)"),
    )

    def prepare(self, hits: DataFrame) -> DataFrame:
        purchases = hits.filter(
            events.is_purchase("event_list") & times.seconds().isNotNull()
        )
        return purchases.select(
            "ip",
            F.timestamp_seconds(times.seconds()).alias("ordered_at"),
            "product_list",
        )

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        orders = materialize(batch_df.distinct(), "orders")
        existing_orders = store.read(
            self.ORDERS, self.ORDERS.partitions_of(orders)
        ).select(*orders.columns)
        new_orders = orders.subtract(existing_orders)
        store.append(
            self.ORDERS,
            new_orders.withColumn("order_value", products.order_value("product_list")),
        )

    def result(self) -> DataFrame:
        return self.store().read(self.ORDERS)


class AbandonedCartsStream(SearchStream):
    """Maintains an alert for each cart add that is not followed by a purchase or another add within an hour.

    The timeout runs on an event-time clock: the latest hit time across all visitors. A hit can affect its
    visitor's alerts from one hour before it onward, so each batch recomputes those days for its own visitors
    and for visitors with a pending cart timeout. From earlier days it needs only each day's last search,
    which is stored in a table bucketed by visitor.
    """

    MOMENTS = Table(
        "moments",
        f"ip string, second bigint, carts boolean, buys boolean, {_SEARCH_SCHEMA}",
        times.day_sql("second"),
    )
    DAYS_LAST_SEARCHES = BucketedTable(
        "last_searches", f"ip string, second bigint, {_SEARCH_SCHEMA}", ("ip",)
    )
    ALERTS = Table(
        "alerts",
        f"ip string, carted_at timestamp, {ENGINE} string, {KEYWORD} string",
        times.day_sql("unix_seconds(carted_at)"),
    )

    def prepare(self, hits: DataFrame) -> DataFrame:
        visitor_events = flag_hits(hits, self.parser).select(
            "ip",
            times.seconds().alias("second"),
            events.has_event("event_list", events.CART_ADD).alias("carts"),
            F.col("is_purchase").alias("buys"),
            search_sort_key().alias("search"),
        )
        return visitor_events.dropna(subset=["ip", "second"])

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        batch_df = materialize(batch_df, "moments")
        min_event_time, max_event_time = batch_df.agg(
            F.min("second"), F.max("second")
        ).first()
        if min_event_time is None:
            return
        store.append(
            self.MOMENTS, batch_df.filter("carts OR buys OR search IS NOT NULL")
        )
        prev_max_event_time = store.notes.get("clock", max_event_time)
        store.notes["clock"] = max(prev_max_event_time, max_event_time)

        start_date = times.epoch_seconds_to_date(
            min(min_event_time, prev_max_event_time) - CART_ABANDONMENT_TIMEOUT
        ).isoformat()
        visitors = self._affected_visitors(store, prev_max_event_time)
        earlier_searches = self._note_last_searches(store, visitors).filter(
            self.MOMENTS.partition() < start_date
        )
        visitor_events = store.read(
            self.MOMENTS, store.partitions(self.MOMENTS, start_date)
        )
        if fits_one_task(visitors):
            # This pre-filter is only an optimization, so it is not worth a shuffle that a hot IP would skew.
            visitor_events = visitor_events.join(
                F.broadcast(visitors), "ip", "left_semi"
            )
        visitor_events = visitor_events.unionByName(
            earlier_searches, allowMissingColumns=True
        )
        alerts = abandoned_carts(
            visitor_events, store.notes["clock"], self.parser
        ).join(visitors, "ip", "left_semi")
        partitions = store.partitions(self.ALERTS, start_date)
        unaffected_alerts = store.read(self.ALERTS, partitions).join(
            visitors, "ip", "left_anti"
        )
        store.replace(self.ALERTS, unaffected_alerts.unionByName(alerts), partitions)

    def result(self) -> DataFrame:
        return self.store().read(self.ALERTS)

    def _affected_visitors(self, store: Store, prev_max_event_time: int) -> DataFrame:
        """Return the IPs with a new event, or with a cart that had not timed out by ``prev_max_event_time``."""
        cutoff = prev_max_event_time - CART_ABANDONMENT_TIMEOUT
        recent_events = store.read(
            self.MOMENTS,
            store.partitions(
                self.MOMENTS, times.epoch_seconds_to_date(cutoff).isoformat()
            ),
        )
        pending_carts = recent_events.filter(
            F.col("carts") & (F.col("second") > cutoff)
        )
        return materialize(
            store.last_written(self.MOMENTS)
            .union(pending_carts)
            .select("ip")
            .distinct(),
            "visitors",
        )

    def _note_last_searches(self, store: Store, visitors: DataFrame) -> DataFrame:
        """Upsert and return the last search per day for each of ``visitors``, including the current batch."""
        new_searches = (
            store.last_written(self.MOMENTS)
            .filter(F.isnotnull("search"))
            .select("ip", "second", "search")
        )
        last_searches = (
            self.DAYS_LAST_SEARCHES.look_up(store, visitors)
            .unionByName(new_searches)
            .groupBy("ip", self.MOMENTS.partition())
            .agg(F.max("second").alias("second"), F.max("search").alias("search"))
            .select(new_searches.columns)
        )
        self.DAYS_LAST_SEARCHES.upsert(store, last_searches, visitors)
        return last_searches


def abandoned_carts(
    visitor_events: DataFrame, as_of: int, parser: ReferrerParser
) -> DataFrame:
    """Return the cart adds in ``AbandonedCartsStream.MOMENTS`` rows abandoned by ``as_of`` (epoch seconds).

    Only a visitor's last cart add or purchase in an hourly bucket can be followed by an hour of inactivity,
    so events are aggregated by second and then by hour before each visitor's buckets are compared.
    """
    action = F.when(
        F.col("carts") | F.col("buys"), F.struct("second", "buys", "search")
    )
    hourly_activity = (
        visitor_events.groupBy("ip", "second")
        .agg(*(F.max(name).alias(name) for name in ("carts", "buys", "search")))
        .withColumn("hour", F.floor(F.col("second") / CART_ABANDONMENT_TIMEOUT))
        .withColumn(
            "search",
            F.max("search").over(Window.partitionBy("ip", "hour").orderBy("second")),
        )
        .groupBy("ip", "hour")
        .agg(
            F.min(action["second"]).alias("first_action"),
            F.max(action).alias("last"),
            F.max("search").alias("search"),
        )
    )
    visitor_window = Window.partitionBy("ip").orderBy("hour")
    last_search = F.coalesce(
        "last.search",
        F.max("search").over(visitor_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    inactive_through = F.coalesce(
        F.lead("first_action").over(visitor_window) - 1, F.lit(as_of)
    )
    abandoned = (
        hourly_activity.withColumns(
            {"referrer": last_search["referrer"], "quiet_through": inactive_through}
        )
        .filter(
            ~F.col("last.buys")
            & (
                F.col("last.second") + CART_ABANDONMENT_TIMEOUT
                <= F.col("quiet_through")
            )
        )
        .select("ip", F.timestamp_seconds("last.second").alias("carted_at"), "referrer")
    )
    return parser.with_keyword(abandoned).drop("referrer")


def stream_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return each purchase with its last-touch search."""
    tables = Tables(spark, data_dir)
    return LastTouchStream(
        spark, scratch_folder(spark, "last-touch"), tables.parser
    ).replay(tables.hits)


def stream_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return the deduplicated orders."""
    return DistinctOrdersStream(spark, scratch_folder(spark, "orders")).replay(
        Tables(spark, data_dir).hits
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return each abandoned cart with its attributed search."""
    tables = Tables(spark, data_dir)
    return AbandonedCartsStream(
        spark, scratch_folder(spark, "carts"), tables.parser
    ).replay(tables.hits)
