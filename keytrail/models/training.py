"""Shared training utilities: time-based splitting, clustering, and linear models over hashed tokens."""

from datetime import date
from math import sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions import times
from keytrail.functions.text import lower
from keytrail.operators.credit import credit_searches
from keytrail.operators.engines import ReferrerParser

# Train/test split for the stored log: models train on earlier days and score from this date onward.
STORED_LOG_CUTOFF = date(2024, 3, 8)

_HASHED_FEATURES = 1 << 15


def timed_searches(
    hits: DataFrame, parser: ReferrerParser, cutoff: date, **options
) -> DataFrame:
    """Run ``credit_searches`` on timestamped hits, and add point-in-time labels as of ``cutoff``.

    ``is_past`` marks searches before the cutoff, ``past_credited`` marks those whose purchase is also before
    it, and ``past_revenue`` is the corresponding revenue. Attribution only looks ahead to the next purchase,
    so the labels are the same as if only hits before the cutoff had been used.
    """
    cutoff_seconds = times.date_to_epoch_seconds(cutoff)
    past_credited = F.coalesce(
        times.seconds("purchase_time") < cutoff_seconds, F.lit(False)
    )
    return credit_searches(
        hits.filter(times.seconds().isNotNull()), parser, **options
    ).withColumns(
        {
            "is_past": times.seconds() < cutoff_seconds,
            "past_credited": past_credited,
            "past_revenue": F.when(past_credited, F.col("revenue")).otherwise(0.0),
        }
    )


def prefixed_tokens(prefix: str, values: Column) -> Column:
    """Format an array's distinct non-null values as ``prefix=value`` tokens. Null input gives an empty array."""
    tokens = F.transform(
        F.array_distinct(F.array_compact(values)),
        lambda value: F.concat(F.lit(f"{prefix}="), value),
    )
    return F.coalesce(tokens, F.array())


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of two or more letters."""
    return F.regexp_extract_all(lower(text), F.lit(r"\p{L}{2,}"), 0)


def standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to mean 0 and population variance 1 over ``df``. Constant features become 0."""
    moments = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]


def with_clusters(
    df: DataFrame, output_col: str, num_clusters: int, seed: int
) -> DataFrame:
    """Add each row's k-means cluster based on ``features``, or 0 if there are fewer than two distinct points."""
    if len(df.select(F.xxhash64("features")).distinct().take(2)) < 2:
        return df.withColumn(output_col, F.lit(0))
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol=output_col,
    )
    return estimator.fit(df).transform(df)


def fit_on_tokens(
    estimator: LogisticRegression | LinearRegression, examples: DataFrame, l2: float
) -> PipelineModel:
    """Fit an L2-regularized model to ``examples`` (tokens, label, weight).

    The penalty is fixed at ``l2`` and does not grow with the data, so coefficients of rare tokens stay near
    zero while those of frequent tokens are barely shrunk. Two pseudo-examples with labels 0 and 1 and weight
    0.5 act as a prior on the intercept, which keeps the fit well-defined on any input.
    """
    intercept_prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(array() AS array<string>) AS tokens",
        "double(id) AS label",
        "0.5D AS weight",
    )
    examples = examples.unionByName(intercept_prior)
    sum_exprs = ("sum(weight)", "sum(weight * label)", "sum(weight * label * label)")
    total_weight, label_sum, label_sq_sum = examples.selectExpr(*sum_exprs).first()
    reg_param = l2 / total_weight
    if isinstance(estimator, LinearRegression):
        # Spark divides a linear model's penalty by the standard deviation of its labels.
        reg_param *= sqrt(label_sq_sum / total_weight - (label_sum / total_weight) ** 2)
    estimator.setParams(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(examples)
