"""Bot and click fraud scoring.

The logs are unlabeled, so two complementary methods are used:

* Some bots identify themselves in their user agent. A logistic regression learns their behaviour without
  using the user agent as a feature, so it also detects bots that spoof a browser.
* Other abuse, such as paid clicks on search results, does not resemble any self-declared bot. It is detected
  as an outlier: a feature value far above the mean of all visitors.

Features are computed per browser, so a gateway IP shared by many normal users is not flagged.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import events, times
from keytrail.functions.aggregates import count_as, sums
from keytrail.models.training import standardize_features
from keytrail.operators.credit import credit_searches, sum_revenue_by_keyword
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.timeline import flag_hits
from keytrail.session import fits_one_task, materialize
from keytrail.sources.tables import Tables

# Common user agent substrings of self-declared bots.
BOT_USER_AGENT_PATTERN = r"(?i)bot\b|crawl|spider|scrape|headless"

# Per-visitor features that are higher for bots than for humans.
BOT_FEATURES = (
    "hits_per_browser",
    "hits_per_minute",
    "mean_peak_minute",
    "searches_per_deed",
)

# The z-score of a log-scaled feature at which the outlier score is 0.5.
_OUTLIER_DEVIATIONS = 7.0


def visitor_behaviour(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Aggregate hits, searches, orders and ``BOT_FEATURES`` per IP, and flag IPs with mostly declared bot hits."""
    count_cols = ("hits", "searches", "orders", "deeds")
    per_minute = (
        flag_hits(hits.filter(F.isnotnull("ip")), engines)
        .groupBy(
            "ip", "user_agent", F.floor(times.seconds() / times.MINUTE).alias("minute")
        )
        .agg(
            count_as("hits"),
            F.count_if("is_search").alias("searches"),
            F.count_if("is_purchase").alias("orders"),
            F.count_if(
                F.col("is_purchase") | events.has_event("event_list", events.CART_ADD)
            ).alias("deeds"),
        )
        .withColumn("timed", F.when(F.isnotnull("minute"), F.col("hits")))
    )
    per_browser = per_minute.groupBy("ip", "user_agent").agg(
        *sums(*count_cols, "timed"),
        F.count("minute").alias("minutes"),
        F.max("timed").alias("peak"),
    )
    bot_hits = F.sum(
        F.when(
            F.col("user_agent").rlike(BOT_USER_AGENT_PATTERN), F.col("hits")
        ).otherwise(0)
    )
    return per_browser.groupBy("ip").agg(
        *sums("hits", "searches", "orders"),
        F.avg("hits").alias("hits_per_browser"),
        F.zeroifnull(F.sum("timed") / (F.sum("minutes") + 1)).alias("hits_per_minute"),
        F.zeroifnull(F.avg("peak")).alias("mean_peak_minute"),
        (F.sum("searches") / (F.sum("deeds") + 1)).alias("searches_per_deed"),
        (bot_hits * 2 > F.sum("hits")).alias("declared_robot"),
    )


def score_visitors(behaviour: DataFrame) -> DataFrame:
    """Add ``robot_score``, ``outlier_score``, their maximum as ``score`` (all in [0, 1]), and ``is_automated``."""
    behaviour = materialize(behaviour, "behaviour")
    features = standardize_features(behaviour, [F.log1p(name) for name in BOT_FEATURES])
    outlier_score = _logistic(F.greatest(*features) - _OUTLIER_DEVIATIONS)
    return (
        behaviour.withColumns(
            {
                "robot_score": _bot_score(behaviour, features),
                "outlier_score": outlier_score,
            }
        )
        .withColumn("score", F.greatest("robot_score", "outlier_score"))
        .withColumn("is_automated", F.col("declared_robot") | (F.col("score") >= 0.5))
    )


def report_without_bots(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Build the keyword report, excluding searches from visitors classified as automated."""
    bot_ips = materialize(
        score_visitors(visitor_behaviour(hits, parser))
        .filter("is_automated")
        .select("ip"),
        "robots",
    )
    searches = credit_searches(hits, parser)
    if fits_one_task(bot_ips):
        return sum_revenue_by_keyword(
            searches.join(F.broadcast(bot_ips), "ip", "left_anti")
        )
    # Pre-aggregate per IP so that high-traffic addresses do not skew the join.
    return sum_revenue_by_keyword(
        sum_revenue_by_keyword(searches, per=("ip",)).join(bot_ips, "ip", "left_anti")
    )


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every visitor in the stored log for automated behaviour."""
    tables = Tables(spark, data_dir)
    return score_visitors(visitor_behaviour(tables.hits, tables.engines))


def human_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword report for the stored log, excluding automated traffic."""
    tables = Tables(spark, data_dir)
    return report_without_bots(tables.hits, tables.parser)


def _bot_score(behaviour: DataFrame, features: list[Column]) -> Column:
    """Fit a classifier for self-declared bots and return its probability, or 0 if either class is missing."""
    num_bots, num_visitors = behaviour.agg(
        F.count_if("declared_robot"), F.count("*")
    ).first()
    if num_bots in (0, num_visitors):
        return F.lit(0.0)

    # Bots are the minority class. Upweighting them, short of full balance, puts the boundary between the classes.
    is_bot = F.col("declared_robot")
    weight = F.when(is_bot, ((num_visitors - num_bots) / num_bots) ** 0.5).otherwise(
        1.0
    )
    examples = behaviour.select(
        array_to_vector(F.array(*features)), is_bot.cast("double"), weight
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / num_visitors, standardization=False, maxIter=30
    )
    model = estimator.fit(examples.toDF("features", "label", "weight"))
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray(), strict=True)
    )
    return _logistic(sum(terms, F.lit(model.intercept)))


def _logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
