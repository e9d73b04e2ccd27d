"""Training data pipeline: filter, strip boilerplate, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. Documents have the columns doc_id, text, lang, source and n_chars. Every stage but the last returns
these columns and passes any others through unchanged, regardless of name. Handling of nulls, long texts and
duplicate rows follows the underlying operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.llm.decontamination import drop_contaminated
from keytrail.llm.line_templates import strip_templates
from keytrail.llm.minhash import MinHash, drop_near_duplicates
from keytrail.llm.quality_rules import drop_low_quality
from keytrail.llm.queries import read_table, tokenize
from keytrail.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source, including null and empty ones."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and drop any documents left blank.

    In a large cluster of near-duplicates every line recurs, so each template is kept in the first document that
    contains it to leave one copy intact. ``n_chars`` is recomputed.
    """
    return strip_templates(docs, keep_first=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's tokens and a hash of the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each output to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
