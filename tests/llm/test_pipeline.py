"""Tests that each pipeline stage removes only the content it targets."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keytrail.session import materialize
from tests.llm.corpus import (
    CLASHING_NAMES,
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)

# Synthetic corpus with one test case for each stage.
BANNER = "Sign up for our newsletter"
QUESTION = " ".join(random_words("question", 14))
CLEAN = {n: " ".join(random_words(n, 120)) for n in range(12)}
ROWS = [
    *((n, f"{BANNER}\n{text}" if n < 6 else text) for n, text in CLEAN.items()),
    *((20 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (30, " ".join(random_words(30, 120)).upper()),
    (31, CLEAN[7]),
    (32, CLEAN[8] + " and more"),
    (9, CLEAN[9]),
    *(
        (40 + n, f"{CLEAN[10]}\n{name}")
        for n, name in enumerate(random_words("names", 7))
    ),
    (50, f"{' '.join(random_words(50, 120))} {QUESTION}"),
    (
        None,
        "\n".join(
            [BANNER, *(" ".join(random_words(-n, 4)) for n in range(100, 20_000))]
        ),
        None,
        None,
    ),
]
RESULT_NAMES = (
    "kept",
    "n_words",
    "n_lines",
    "templates",
    "component_id",
    "hit_words",
    "tokens",
)


def write_tables(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumns(dict.fromkeys(RESULT_NAMES, F.lit(7)))
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def test_each_stage_drops_expected_documents(outputs):
    ids_by_stage = [{row[0] for row in rows} for rows in (ROWS, *outputs)]
    dropped_ids = [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ]
    assert dropped_ids == [{*range(20, 26), 30}, set(), {31, 32}, {50}, set()]
    assert len(outputs[-1]) == len(ids_by_stage[-1])


def test_filtering_stages_preserve_document_schema(outputs):
    for row in (row for rows in outputs[:-1] for row in rows):
        assert list(row.asDict()) == [
            *DOCUMENTS.names,
            *CLASHING_NAMES,
            *RESULT_NAMES,
            "n_chars",
        ]
        assert set(row[len(DOCUMENTS) : -1]) == {7} and row.n_chars == len(row.text)


def test_final_stage_tokenizes_cleaned_text(outputs):
    expected = CLEAN | {0: f"{BANNER}\n{CLEAN[0]}"}
    digests = {
        row.doc_id: row.decoded_sha256 for row in outputs[-1] if row.doc_id in expected
    }
    assert digests == {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in expected.items()
    }


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
