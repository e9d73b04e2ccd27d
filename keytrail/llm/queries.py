"""Queries that run the operators on a directory of tables, summarizing texts and lists as counts and digests."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keytrail.llm import bpe, chat, quality_rules, warc
from keytrail.llm.classifier import QualityClassifier
from keytrail.llm.decontamination import find_contamination
from keytrail.llm.line_templates import drop_template_lines
from keytrail.llm.minhash import MinHash, find_near_duplicates
from keytrail.llm.rows import text_or_empty
from keytrail.llm.sharding import Shards
from keytrail.llm.substrings import remove_repeats
from keytrail.session import scratch_folder

# The labels of one in N documents are held out from training so they can be used to evaluate the scores.
HELD_OUT_FOLDS = 5
PASSING_SCORE = 0.3

_TRANSCRIPT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's packed ``tokens``, their count and digest, and the digest of the decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "length(tokens) DIV 4 AS n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "tokens",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur earlier in the corpus, and summarize what remains of each document."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record metadata."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    )
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= PASSING_SCORE).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and return each document with the matched templates."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which benchmark items each document overlaps with, and by how many words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules per language and source, returning each document's counts, result and failure reasons."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "reasons")


def rebalance_and_locate(shards: Shards, n_shards: int) -> DataFrame:
    """Reshard into ``n_shards`` of roughly equal byte size and read back each document's location."""
    rebalanced = shards.reshard(
        scratch_folder(shards.spark, "shards"), shards.equal_capacities(n_shards)
    )
    return rebalanced.read().select(
        "doc_id",
        "size",
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def transcript_digests(events: DataFrame) -> DataFrame:
    """Replay and render chat events, then hash the turns and loss-span text parsed from the transcripts.

    Hashing needs a conversation's parts in order, but only one at a time. Single-part conversations are hashed in
    the partition where they were replayed, without another shuffle.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, 1000)):
            yield pa.RecordBatch.from_pylist(digest_batch, _TRANSCRIPT_DIGEST_SCHEMA)

    single_part, multi_part = (
        chat.render(chat.replay_events(subset))
        for subset in chat.split_by_length(events)
    )
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    schema = from_arrow_schema(_TRANSCRIPT_DIGEST_SCHEMA)
    return single_part.mapInArrow(digest_partition, schema).union(
        sorted_parts.mapInArrow(digest_partition, schema)
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in chat.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = chat.unescape(
                part["text"][span["start"] : span["start"] + span["length"]]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
