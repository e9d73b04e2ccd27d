"""Tests for word splitting, array serialization and salted joins on skewed groups."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keytrail.llm.bundles import bundle, pack, unpack
from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.llm.words import lengths_to_offsets, slices, split_words, make_text_udf
from tests.llm.corpus import words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab é\n\x0b\xa0", max_size=12), min_size=1))
def test_splits_and_hashes_words_in_sliced_array(texts):
    split = split_words(pa.array(texts, pa.string())[1:])
    actual = [word.decode() for word in split.values.to_pylist()]
    assert actual == [word for text in texts[1:] for word in words(text)]
    assert split.counts().tolist() == [len(words(text)) for text in texts[1:]]

    starts = split.window_starts(2)
    bigrams = [tuple(actual[start : start + 2]) for start in starts]
    hashes = split.run_hashes(starts, 2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_with_bounded_size(sizes):
    chunks = [sizes[row_slice] for row_slice in slices(lengths_to_offsets(sizes), 10)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk) <= 10 + max(chunk) for chunk in chunks)


def test_pack_unpack_round_trip():
    arrays = [
        np.array([-1, 2**62]),
        np.empty(0, np.int32),
        np.arange(300_000, dtype=np.uint64)[::2],
        np.ones(3, "u1"),
    ]
    for expected, actual in zip(arrays, unpack(pa.scalar(pack(*arrays))), strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_bundles_reach_target_size_with_small_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    docs_df = spark.range(0, 25, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 1000) AS text"
    )
    bundled_df = bundle(
        docs_df,
        F.col("text"),
        lambda texts: "".join(texts.to_pylist()).encode(),
        10_000,
    )
    assert [
        (row.doc_ids, len(row.content)) for row in sorted(bundled_df.collect())
    ] == [([*range(10)], 10_000), ([*range(10, 20)], 10_000), ([*range(20, 25)], 5000)]


def test_text_udf_releases_freed_memory_after_batch(spark):
    retained_arrays = []

    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def allocate_and_measure(texts):
        arrays = [np.ones(50_000, np.uint8) for _ in range(2000)]
        # Retain a few arrays to fragment the heap so that it cannot shrink automatically.
        retained_arrays.extend(arrays[99::100])
        return pa.array([get_rss_mb()] * len(texts))

    peak_rss_mb = (
        make_text_udf(allocate_and_measure, "long").func(pa.array(["one"]))[0].as_py()
    )
    assert get_rss_mb() < peak_rss_mb - 80


def test_salted_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 > 0, -1, id % 500) AS key"
    )
    joined_df = salted_join_groups(
        skewed_df,
        summarize_groups(skewed_df, "key", F.min("id").alias("first")),
        "key",
        ["id"],
    )
    result_pdf = (
        joined_df.select("id", "first", F.spark_partition_id().alias("task"))
        .toPandas()
        .sort_values("id")
    )
    assert result_pdf["first"].tolist() == [
        1 if n % 3 else n % 1500 for n in range(6000)
    ]
    assert result_pdf["task"].value_counts().max() < 6000 / 4
