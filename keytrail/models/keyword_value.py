"""Estimate a keyword's expected revenue per search, including for rare and unseen keywords."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords
from keytrail.functions.aggregates import count_as
from keytrail.models.training import (
    STORED_LOG_CUTOFF,
    fit_on_tokens,
    prefixed_tokens,
    timed_searches,
)
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, scratch_folder
from keytrail.sources.tables import Tables

# At about this many orders, a word's coefficient is shrunk to half its unregularized value.
_L2_PENALTY = 10.0


def train_keyword_value(searches: DataFrame, path: str) -> None:
    """Fit a model of the ``revenue`` of ``searches`` from their engine and words, and save it to ``path``.

    A logistic regression predicts the probability of positive revenue, and a linear regression predicts its amount
    on a log scale, so a bulk buyer cannot dominate a word's value. A calibration factor scales their product to
    match total revenue.
    """
    has_revenue = F.col("revenue") > 0
    by_keyword = materialize(
        searches.groupBy(ENGINE, KEYWORD)
        .agg(
            count_as("searches"),
            F.count_if(has_revenue).alias("orders"),
            F.avg(F.when(has_revenue, F.log("revenue"))).alias("log_value"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("tokens", _feature_tokens()),
        "keywords",
    )
    outcomes = by_keyword.selectExpr(
        "tokens", "stack(2, 1D, orders, 0D, searches - orders) AS (label, weight)"
    )
    fit_on_tokens(
        LogisticRegression(), outcomes.filter("weight > 0"), _L2_PENALTY
    ).save(f"{path}/chance")
    log_values = by_keyword.filter("orders > 0").selectExpr(
        "tokens", "log_value AS label", "orders AS weight"
    )
    fit_on_tokens(LinearRegression(solver="l-bfgs"), log_values, _L2_PENALTY).save(
        f"{path}/log_value"
    )
    calibration_expr = (
        "greatest(try_divide(sum(revenue), sum(searches * worth)), 0D) AS factor"
    )
    _with_predicted_value(by_keyword, path).selectExpr(calibration_expr).write.parquet(
        f"{path}/factor"
    )


def score_keyword_value(df: DataFrame, path: str) -> DataFrame:
    """Add the ``expected_value`` of each row's engine and keyword using the model saved at ``path``."""
    (calibration_factor,) = df.sparkSession.read.parquet(f"{path}/factor").first()
    scored = _with_predicted_value(df.withColumn("tokens", _feature_tokens()), path)
    return scored.select(
        *df.columns, (F.col("worth") * calibration_factor).alias("expected_value")
    )


def keyword_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_LOG_CUTOFF
) -> DataFrame:
    """Train on the stored log before ``cutoff``, and return expected value and actual revenue for later keywords."""
    tables = Tables(spark, data_dir)
    searches = timed_searches(tables.hits, tables.parser, cutoff)
    searches = materialize(
        searches.select(ENGINE, KEYWORD, "is_past", "past_revenue", "revenue"),
        "searches",
    )
    path = scratch_folder(spark, "value-model")
    train_keyword_value(
        searches.filter("is_past").withColumn("revenue", F.col("past_revenue")), path
    )
    holdout = searches.filter("NOT is_past").groupBy(ENGINE, KEYWORD)
    return score_keyword_value(
        holdout.agg(count_as("searches"), F.sum("revenue").alias("revenue")), path
    )


def _with_predicted_value(df: DataFrame, path: str) -> DataFrame:
    probabilities = PipelineModel.load(f"{path}/chance").transform(df)
    probabilities = probabilities.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("chance")
    )
    log_values = PipelineModel.load(f"{path}/log_value").transform(probabilities)
    return log_values.withColumn("worth", F.col("chance") * F.exp("prediction"))


def _feature_tokens() -> Column:
    return F.concat(
        prefixed_tokens("engine", F.array(ENGINE)),
        prefixed_tokens("word", keywords.words()),
    )
