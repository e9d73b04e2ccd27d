"""Detect passages from benchmark items in training documents.

The items' n-grams are indexed in Wu-Manber tables and broadcast, so documents are searched within their partitions.
The benchmark is split into parts of bounded size, with one scan of the documents per part. A single part needs no
shuffle. Additional parts materialize only their matches, which are merged into the documents with one join.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keytrail.llm import wu_manber
from keytrail.llm.groups import salted_join_groups, summarize_groups
from keytrail.llm.rows import text_or_empty, unwrap, wrap
from keytrail.llm.words import (
    Words,
    byte_class,
    coverage_mask,
    lengths_to_offsets,
    ranges,
    split_words,
    make_text_udf,
)
from keytrail.session import materialize

# Maximum bytes of item text per part. The broadcast tables are about 25 times as large.
PART_BYTES = 2 << 20

_LETTERS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_MATCH_ARRAY_FIELDS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with its matches against the ``benchmark`` (item_id, text).

    A-Z is lower-cased, and words are runs of a-z, digits and non-ASCII characters. Every n-gram of ``window`` words
    in an item is a search pattern; shorter items are matched in full. Adds ``n_words``, ``hit_words`` (zero-based
    positions of the words in any match) and ``item_ids`` (ids of the matched items, sorted as strings).

    Null text is treated as empty in both tables. Items with the same id count as one, and an item with a null id
    contributes to ``hit_words`` but not ``item_ids``. Each row of ``docs`` is searched separately; its id is unused.
    """
    wrapped_df = wrap(docs)
    first_df, *extra_dfs = (
        wrapped_df.withColumn(
            "found", _build_search_column(docs, _build_index(items, window))
        ).select("row", "found.*")
        for items in _split_benchmark(benchmark, part_bytes)
    )
    matches_df = _merge_matches(first_df, extra_dfs) if extra_dfs else first_df
    return unwrap(
        matches_df, **{name: F.col(name) for name in ("n_words", *_MATCH_ARRAY_FIELDS)}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match."""
    matches_df = find_contamination(
        wrap(docs).withColumn("text", F.col("row.text")), benchmark, window
    )
    return unwrap(matches_df.filter("size(hit_words) = 0"))


def _merge_matches(matches_df: DataFrame, extra_dfs: list[DataFrame]) -> DataFrame:
    """Merge additional searches of the same rows into ``matches_df`` by digest, as equal texts have equal matches."""
    digest = F.unhex(F.sha2(text_or_empty("row.text"), 256)).alias("digest")
    hits = [
        materialize(df.select(digest, *_MATCH_ARRAY_FIELDS), "findings").filter(
            "size(hit_words) > 0"
        )
        for df in extra_dfs
    ]

    # Count clean texts too, so that a large group of duplicates is salted whether or not it is contaminated.
    combined_df = reduce(DataFrame.union, hits).unionByName(
        matches_df.select(digest), allowMissingColumns=True
    )
    aggregates = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in _MATCH_ARRAY_FIELDS
    )
    matches_by_digest = summarize_groups(
        combined_df, "digest", *aggregates, having="n_rows > 1"
    )

    keyed_df = matches_df.select("*", digest, F.spark_partition_id().alias("split"))
    merged_cols = {
        name: F.sort_array(F.array_union(name, F.coalesce(f"more_{name}", name)))
        for name in _MATCH_ARRAY_FIELDS
    }
    return salted_join_groups(
        keyed_df, matches_by_digest, "digest", ["split"], "left"
    ).withColumns(merged_cols)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more lists of items, each with at most ``part_bytes`` of text unless a single item is larger."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items = items.withColumn("size", F.octet_length("text") + 1)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    part, size = [], 0
    for item in items.repartition(total_bytes // part_bytes + 1).toLocalIterator():
        if part and size + item.size > part_bytes:
            yield part
            part, size = [], 0
        part.append(item)
        size += item.size
    yield part


def _build_index(items: list[Row], window: int) -> tuple[pa.Array, list[tuple]]:
    """Return the vocabulary and, for each n-gram length, the distinct n-grams, their search tables and item ids.

    Each length gets separate tables, because one short pattern would cap every shift at its own length.
    """
    words = _words(pa.array([item.text for item in items], pa.string()))
    item_ids = pa.array([item.item_id for item in items], pa.string())
    vocabulary, word_ids = words.distinct()
    lengths = np.minimum(words.counts(), window)
    indexes_by_length = []
    for length in np.unique(lengths[lengths > 0]):
        starts = ranges(
            words.bounds[:-1],
            np.where(lengths == length, words.counts() - length + 1, 0),
        )
        ngrams = word_ids[starts[:, None] + np.arange(length)]
        patterns, pattern_ids, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        ngram_item_ids = item_ids.take(words.owners()[starts[np.argsort(pattern_ids)]])
        tables = wu_manber.build_tables(patterns)
        indexes_by_length.append(
            (
                patterns,
                tables,
                pa.ListArray.from_arrays(lengths_to_offsets(counts), ngram_item_ids),
            )
        )
    return vocabulary, indexes_by_length


def _build_search_column(
    docs: DataFrame, index: tuple[pa.Array, list[tuple]]
) -> Column:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    return make_text_udf(
        lambda texts: _search_texts(texts, *index_bc.value), _MATCH_SCHEMA
    )(text_or_empty("row.text"))


def _search_texts(
    texts: pa.Array, vocabulary: pa.Array, indexes_by_length: list[tuple]
) -> pa.StructArray:
    words = _words(texts)
    word_ids = (
        pc.index_in(words.values, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    text_indices = words.owners()
    is_hit = np.zeros(len(word_ids), bool)
    item_ids_by_text = defaultdict(set)
    for patterns, tables, item_ids_by_pattern in indexes_by_length:
        length = patterns.shape[1]
        for starts, pattern_ids in wu_manber.search(word_ids, patterns, tables):
            in_same_text = text_indices[starts] == text_indices[starts + length - 1]
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            is_hit |= coverage_mask(starts, starts + length, len(word_ids))
            for text_index, pattern_id in set(
                zip(text_indices[starts].tolist(), pattern_ids.tolist(), strict=True)
            ):
                item_ids_by_text[text_index].update(
                    item_ids_by_pattern[pattern_id].as_py()
                )

    hits = np.flatnonzero(is_hit)
    positions = (hits - words.bounds[text_indices[hits]]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            words.counts(),
            pa.ListArray.from_arrays(np.searchsorted(hits, words.bounds), positions),
            pa.array(
                [sorted(item_ids_by_text[i] - {None}) for i in range(len(texts))],
                pa.list_(pa.string()),
            ),
        ],
        ["n_words", "hit_words", "item_ids"],
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _LETTERS)
