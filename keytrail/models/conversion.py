"""Predict at landing time whether a search will convert to a purchase."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords, times
from keytrail.models.training import (
    STORED_LOG_CUTOFF,
    fit_on_tokens,
    extract_words,
    prefixed_tokens,
    timed_searches,
)
from keytrail.operators.engines import ReferrerParser
from keytrail.schema import ENGINE, KEYWORD
from keytrail.session import materialize, scratch_folder
from keytrail.sources.tables import Tables

_L2_PENALTY = 25.0
_MIN_PROBABILITY = 1e-6


def build_conversion_examples(
    hits: DataFrame, parser: ReferrerParser, cutoff: date
) -> DataFrame:
    """Return feature ``tokens`` and labels for timestamped searches that have an IP and are not purchase hits."""
    searches = timed_searches(
        hits,
        parser,
        cutoff,
        ties=("user_agent", "page_url"),
        from_previous=("is_purchase", "hit_time_gmt"),
    )
    return searches.filter("ip IS NOT NULL AND NOT is_purchase").select(
        "ip",
        "hit_time_gmt",
        ENGINE,
        KEYWORD,
        "credited",
        "is_past",
        "past_credited",
        _feature_tokens().alias("tokens"),
    )


def train_conversion(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the examples before the cutoff, and save it to ``path``."""
    train_df = examples.filter("is_past").selectExpr(
        "tokens", "double(past_credited) AS label", "1D AS weight"
    )
    fit_on_tokens(LogisticRegression(), train_df, _L2_PENALTY).save(path)


def score_conversion(examples: DataFrame, path: str) -> DataFrame:
    """Predict each example's conversion ``probability`` using the model saved at ``path``."""
    probability = vector_to_array("probability")[1]
    probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        "ip",
        "hit_time_gmt",
        ENGINE,
        KEYWORD,
        "credited",
        probability.alias("probability"),
    )


def search_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_LOG_CUTOFF
) -> DataFrame:
    """Train on the stored log before ``cutoff``, and return predictions and actual outcomes for later searches."""
    tables = Tables(spark, data_dir)
    examples = materialize(
        build_conversion_examples(tables.hits, tables.parser, cutoff), "examples"
    )
    path = scratch_folder(spark, "conversion-model")
    train_conversion(examples, path)
    return score_conversion(examples.filter("NOT is_past"), path)


def _feature_tokens() -> Column:
    """Tokenize the features available at landing time: search, device, site section and previous action."""
    section = F.regexp_extract("page_url", "//[^/?#]*/([^/?#]*)", 1)
    time_gap_digits = F.length(
        (times.seconds() - times.seconds("previous_hit_time_gmt")).cast("string")
    )
    last_action = F.when(F.col("previous_is_purchase"), "purchase").when(
        F.isnotnull("previous_is_purchase"), "search"
    )
    return F.concat(
        prefixed_tokens("engine", F.array(ENGINE)),
        prefixed_tokens("word", keywords.words()),
        prefixed_tokens("agent", extract_words("user_agent")),
        prefixed_tokens("section", F.array(section)),
        prefixed_tokens(
            "after",
            F.array(last_action, F.concat(last_action, time_gap_digits.cast("string"))),
        ),
    )
