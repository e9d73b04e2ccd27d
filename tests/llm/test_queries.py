"""Tests for queries on the stored tables against reference SQL, a reference library or held-out labels."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keytrail.llm import bpe, definitions, queries
from keytrail.llm.sharding import Shards
from tests.llm.corpus import as_multiset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def quality(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.repeated_passages, definitions.REPEATED_PASSAGES),
        (queries.archive_round_trip, definitions.ARCHIVE_ROUND_TRIP),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, definition):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = conn.sql(definition)
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns and as_multiset(
            result_df
        ) == as_multiset(expected.fetchall())


def test_tokens_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_str(bpe.Vocabulary.load().definition)
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert as_multiset(queries.token_round_trip(spark, data_dir)) == as_multiset(
        expected
    )


def test_quality_scores_predict_held_out_labels(spark, data_dir, texts, quality):
    rows = queries.quality_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in texts
    }
    for label, min_recall in ((0, 0.6), (1, 0.95)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_quality_rules_agree_with_labels(spark, data_dir, quality):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    positive_flags = [
        row.kept for row in rows if quality.get(row.doc_id) == 1 and not row.base_failed
    ]
    negative_flags = [row.kept for row in rows if quality.get(row.doc_id) == 0]
    assert sum(positive_flags) > 0.97 * len(positive_flags) and sum(
        negative_flags
    ) < 0.3 * len(negative_flags)


def test_removes_frequent_lines_and_preserves_most_unique_lines(spark, data_dir, texts):
    rows = queries.boilerplate_lines(spark, data_dir).collect()
    doc_freq = as_multiset(
        line
        for text in set(texts.values())
        for line in set(text.split("\n"))
        if line.strip()
    )
    output_lines = {line for row in rows for line in row.text.split("\n")}
    frequent_lines = {line for line in doc_freq if doc_freq[line] >= 5}
    unique_lines = {line for line in doc_freq if doc_freq[line] == 1}
    assert (
        len(rows) == len(texts) and frequent_lines and not frequent_lines & output_lines
    )
    assert len(unique_lines - output_lines) < 0.01 * len(unique_lines)


def test_rebalancing_produces_evenly_sized_shards(spark, data_dir, texts, tmp_path):
    original = Shards.write(
        queries.read_table(spark, data_dir, "documents"), str(tmp_path / "old"), 5
    )
    result_pdf = queries.rebalance_and_locate(original, 8).toPandas()
    assert dict(zip(result_pdf.doc_id, result_pdf.text_crc32, strict=True)) == {
        n: zlib.crc32(texts[n].encode()) for n in texts
    }
    sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(8))
        and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    )
