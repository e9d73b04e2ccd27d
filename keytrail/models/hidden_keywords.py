"""Predict hidden keywords from the landing page.

The model is a decision list. A page's features are its full title, the title's unigrams and bigrams, and a
default feature shared by all pages. Each feature maps to its most frequent keyword, and the rule with the
highest confidence is applied. Unseen pages therefore get their predictions from pages with similar titles.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords, times
from keytrail.models.training import STORED_LOG_CUTOFF, extract_words, prefixed_tokens
from keytrail.operators.sequences import SLICE, with_salt
from keytrail.schema import KEYWORD
from keytrail.session import materialize, scratch_folder, get_shuffle_partitions
from keytrail.sources.tables import Tables

_MODEL_SCHEMA = "clue string, guessed_keyword string, confidence double"

# Pseudo-count of incorrect predictions, used to smooth each rule's confidence.
_PRIOR_MISSES = 4


def train_hidden_keywords(searches: DataFrame, path: str) -> None:
    """Train on the ``searches`` with a known keyword, and save the model to ``path``."""
    keyword_counts = (
        searches.filter(keywords.is_known()).groupBy("pagename", KEYWORD).count()
    )
    top_keyword = F.min(F.struct((-F.col("count")).alias("rarity"), KEYWORD))[KEYWORD]
    confidence = F.max("count") / (F.sum("count") + _PRIOR_MISSES)
    (
        keyword_counts.withColumn("clue", F.explode(_feature_tokens()))
        .groupBy("clue", KEYWORD)
        .agg(F.sum("count").alias("count"))
        .groupBy("clue")
        .agg(top_keyword.alias("guessed_keyword"), confidence.alias("confidence"))
        .write.parquet(path)
    )


def predict_keywords(searches: DataFrame, path: str) -> DataFrame:
    """Add ``guessed_keyword`` using the model saved at ``path``. Predictions depend only on ``pagename``."""
    model = searches.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    best_keyword = F.max(F.struct("confidence", "guessed_keyword"))["guessed_keyword"]
    salted = with_salt(
        searches,
        *searches.columns,
        slices=get_shuffle_partitions(searches.sparkSession)
    )
    page_salts = materialize(
        salted.groupBy("pagename").agg(F.collect_set(SLICE).alias("slices")), "pages"
    )
    page_preds = (
        page_salts.select(
            "pagename", F.explode(F.array_remove(_feature_tokens(), "")).alias("clue")
        )
        .join(model, "clue")
        .groupBy("pagename")
        .agg(best_keyword.alias("by_page"))
        .join(page_salts, "pagename")
        .select("pagename", F.explode("slices").alias(SLICE), "by_page")
    )
    pred = F.coalesce(
        "by_page", model.filter("clue = ''").select("guessed_keyword").scalar()
    )
    return salted.join(page_preds, ["pagename", SLICE], "left").select(
        *searches.columns, pred.alias("guessed_keyword")
    )


def hidden_keyword_model(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_LOG_CUTOFF
) -> DataFrame:
    """Train on the stored log before ``cutoff``, and return predicted and actual keywords for later searches."""
    tables = Tables(spark, data_dir)
    searches = tables.parser.searches(tables.hits).select(
        "ip", "hit_time_gmt", "pagename", KEYWORD
    )
    searches = materialize(searches, "searches")
    before_cutoff = times.seconds() < times.date_to_epoch_seconds(cutoff)
    path = scratch_folder(spark, "hidden-keyword-model")
    train_hidden_keywords(searches.filter(before_cutoff), path)
    return predict_keywords(searches.filter(~before_cutoff), path)


def _feature_tokens() -> Column:
    words = extract_words("pagename")
    terms = F.concat(words, keywords.bigrams(words))
    return F.concat(
        F.array(F.lit("")),
        prefixed_tokens("title", F.array("pagename")),
        prefixed_tokens("term", terms),
    )
