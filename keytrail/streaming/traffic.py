"""Streaming jobs for search traffic: hourly counts, top keywords, spike detection and visit metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytrail.functions import keywords, times
from keytrail.functions.aggregates import count_as, sums
from keytrail.operators.ranking import leaders
from keytrail.operators.visits import (
    SESSION_TIMEOUT,
    VISIT_SCHEMA,
    merge_visits,
    build_partial_visits,
)
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, scratch_folder
from keytrail.sinks.store import Store, Table
from keytrail.sources.tables import Tables
from keytrail.streaming.base import SearchStream, start_query

TOP_KEYWORD_COUNT = 10

# A spike is a day with at least SPIKE_VISITORS visitors and SPIKE_FACTOR times the trailing daily mean.
SPIKE_VISITORS = 3
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 7

_SEARCH_FIELDS = ("hit_time_gmt", "ip", "referrer")


def _week_sql(timestamp: str) -> str:
    return f"trunc({times.day_sql(f'unix_seconds({timestamp})')}, 'week')"


class HourlyTrafficStream(SearchStream):
    """Counts searches per engine and hour in Spark's state store, and upserts the hours that changed.

    Searches without a valid timestamp are quarantined in the ``untimed`` table in the job's folder.
    """

    fields = ("source_file", *_SEARCH_FIELDS)
    output_mode = "update"
    HOURS = Table(
        "hours",
        f"hour_start timestamp, {ENGINE} string, searches bigint, unknown_keywords bigint",
        _week_sql("hour_start"),
    )

    def start(
        self, source_dir: str, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        quarantined = self.read(source_dir).filter(
            times.seconds().isNull() & self.parser.matches("referrer")
        )
        writer = (
            quarantined.select(*self.fields)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/untimed")
        )
        return [
            *super().start(source_dir, trigger_interval),
            start_query(writer, f"{self.folder}/untimed-progress", trigger_interval),
        ]

    def prepare(self, hits: DataFrame) -> DataFrame:
        hour_start = F.timestamp_seconds(
            F.floor(times.seconds() / times.HOUR) * times.HOUR
        )
        return (
            self.parser.searches(
                hits.withColumn("hour_start", hour_start).filter(
                    F.isnotnull("hour_start")
                )
            )
            .groupBy("hour_start", ENGINE)
            .agg(
                count_as("searches"),
                F.count_if(~keywords.is_known()).alias("unknown_keywords"),
            )
        )

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        store.upsert(self.HOURS, materialize(batch_df, "hours"), ("hour_start", ENGINE))

    def result(self) -> DataFrame:
        return self.store().read(self.HOURS)


class TopKeywordsStream(SearchStream):
    """Maintains the ten most searched keywords per 24-hour window, sliding every six hours.

    Spark's state store holds the counts. Since counts only increase, a window's new top ten can be computed
    from its previous top ten and the keywords updated in the current batch.
    """

    fields = ("hit_time_gmt", "referrer")
    output_mode = "update"
    LEADERS = Table(
        "leaders",
        f"window_start timestamp, place int, {KEYWORD} string, searches bigint",
        _week_sql("window_start"),
    )

    def prepare(self, hits: DataFrame) -> DataFrame:
        return (
            self.parser.searches(
                hits.withColumn("time", F.timestamp_seconds(times.seconds()))
            )
            .filter(keywords.is_known())
            .groupBy(F.window("time", "24 hours", "6 hours"), KEYWORD)
            .agg(count_as("searches"))
            .select(F.col("window.start").alias("window_start"), KEYWORD, "searches")
        )

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        batch_top_keywords = materialize(self._top(batch_df), "leaders")
        partitions = self.LEADERS.partitions_of(batch_top_keywords)
        candidates = (
            store.read(self.LEADERS, partitions)
            .unionByName(batch_top_keywords)
            .groupBy("window_start", KEYWORD)
        )
        store.replace(
            self.LEADERS,
            self._top(candidates.agg(F.max("searches").alias("searches"))),
            partitions,
        )

    def result(self) -> DataFrame:
        return self.store().read(self.LEADERS)

    @staticmethod
    def _top(counts: DataFrame) -> DataFrame:
        return leaders(
            counts,
            TOP_KEYWORD_COUNT,
            (F.desc("searches"), KEYWORD),
            per=("window_start",),
        )


class KeywordSpikesStream(SearchStream):
    """Maintains an alert for each day on which a keyword's unique visitors spike above the prior week's mean.

    Each batch recounts visitors for the dates it contains, and recomputes alerts from the earliest one onward.
    """

    fields = _SEARCH_FIELDS
    SEARCHERS = Table(
        "searchers", f"{KEYWORD} string, search_date date, ip string", "search_date"
    )
    AUDIENCES = Table(
        "audiences",
        f"{KEYWORD} string, search_date date, visitors bigint",
        "search_date",
    )
    ALERTS = Table(
        "alerts", f"{AUDIENCES.schema}, prior_visitors bigint", "search_date"
    )

    def prepare(self, hits: DataFrame) -> DataFrame:
        searches = self.parser.searches(hits).filter(keywords.is_known())
        return searches.select(
            KEYWORD, times.hit_day().alias("search_date"), "ip"
        ).dropna()

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        batch_dates = store.append(self.SEARCHERS, batch_df.distinct())
        if not batch_dates:
            return
        searchers = store.read(self.SEARCHERS, batch_dates).groupBy(
            KEYWORD, "search_date"
        )
        store.replace(
            self.AUDIENCES,
            searchers.agg(F.count_distinct("ip").alias("visitors")),
            batch_dates,
        )

        lookback = timedelta(SPIKE_BASELINE_DAYS)
        start_date = max(
            date.fromisoformat(batch_dates[0]),
            date.fromisoformat(store.partitions(self.AUDIENCES)[0]) + lookback,
        )
        baseline_window = (
            Window.partitionBy(KEYWORD)
            .orderBy(F.unix_date("search_date"))
            .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
        )
        visitors = F.col("visitors")
        prior_visitors = F.col("prior_visitors")
        alerts = (
            store.read(
                self.AUDIENCES,
                store.partitions(
                    self.AUDIENCES, since=(start_date - lookback).isoformat()
                ),
            )
            .withColumn(
                "prior_visitors", F.zeroifnull(F.sum(visitors).over(baseline_window))
            )
            .filter(F.col("search_date") >= start_date)
            .filter(
                (visitors >= SPIKE_VISITORS)
                & (SPIKE_BASELINE_DAYS * visitors >= SPIKE_FACTOR * prior_visitors)
            )
        )
        store.replace(
            self.ALERTS, alerts, store.partitions(self.ALERTS, since=batch_dates[0])
        )

    def result(self) -> DataFrame:
        return self.store().read(self.ALERTS)


class SearchVisitsStream(SearchStream):
    """Aggregates bounces, time on site and revenue by each visit's first search keyword.

    Visits and their metrics are partitioned by end date. A batch is merged only with partitions that
    contain a visit it could extend or merge with, so a late hit does not rewrite later partitions.
    """

    VISITS = Table("visits", VISIT_SCHEMA, times.day_sql("ended"))
    FIGURES = Table(
        "figures",
        f"end_date date, {ENGINE} string, {KEYWORD} string, "
        "visits bigint, bounces bigint, seconds bigint, revenue double",
        "end_date",
    )

    def prepare(self, hits: DataFrame) -> DataFrame:
        return hits.select(*self.fields)

    def apply(self, batch_df: DataFrame, store: Store) -> None:
        partial_visits = materialize(
            build_partial_visits(batch_df, self.parser), "fragments"
        )
        partitions = self._days_within_reach(partial_visits, store)
        store.replace(
            self.VISITS,
            merge_visits(
                store.read(self.VISITS, partitions).unionByName(partial_visits)
            ),
            partitions,
        )

        search_visits = (
            store.last_written(self.VISITS)
            .filter("searches > 0")
            .select("*", "first_search.referrer")
        )
        metrics = (
            self.parser.with_keyword(search_visits)
            .groupBy(times.day_of(F.col("ended")).alias("end_date"), ENGINE, KEYWORD)
            .agg(
                count_as("visits"),
                F.count_if(F.col("hits") == 1).alias("bounces"),
                F.sum(F.col("ended") - F.col("started")).alias("seconds"),
                F.sum("revenue").alias("revenue"),
            )
        )
        store.replace(self.FIGURES, metrics, partitions)

    def result(self) -> DataFrame:
        daily_metrics = self.store().read(self.FIGURES)
        return daily_metrics.groupBy(ENGINE, KEYWORD).agg(
            *sums("visits", "bounces", "seconds", "revenue")
        )

    def _days_within_reach(self, partial_visits: DataFrame, store: Store) -> list[str]:
        """Return partitions with a visit that shares a date with ``partial_visits`` padded by the session timeout."""
        if not store.partitions(self.VISITS):
            return []
        started, ended = F.col("started"), F.col("ended")
        date_bounds = F.array(
            times.day_of(started - SESSION_TIMEOUT),
            times.day_of(ended + SESSION_TIMEOUT),
        )
        affected_dates = [
            day
            for (day,) in partial_visits.select(F.explode(date_bounds))
            .distinct()
            .collect()
        ]
        if not affected_dates:
            return []
        candidates = store.read(
            self.VISITS,
            store.partitions(self.VISITS, since=min(affected_dates).isoformat()),
        )
        visit_ranges = candidates.select(
            times.day_of(started).alias("first"), times.day_of(ended).alias("last")
        )
        partition_ranges = visit_ranges.groupBy("last").agg(F.min("first")).collect()
        return sorted(
            end.isoformat()
            for end, start in partition_ranges
            if any(start <= day <= end for day in affected_dates)
        )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return search counts per engine and hour."""
    tables = Tables(spark, data_dir)
    return HourlyTrafficStream(
        spark, scratch_folder(spark, "hourly"), tables.parser
    ).replay(tables.hits)


def stream_keyword_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return the top ten keywords per 24-hour sliding window."""
    tables = Tables(spark, data_dir)
    return TopKeywordsStream(
        spark, scratch_folder(spark, "leaders"), tables.parser
    ).replay(tables.hits)


def stream_keyword_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return the days on which a keyword's unique visitors spiked."""
    tables = Tables(spark, data_dir)
    return KeywordSpikesStream(
        spark, scratch_folder(spark, "spikes"), tables.parser
    ).replay(tables.hits)


def stream_search_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits as a stream, and return visit metrics by first search keyword."""
    tables = Tables(spark, data_dir)
    return SearchVisitsStream(
        spark, scratch_folder(spark, "visits"), tables.parser
    ).replay(tables.hits)
