"""Tests that contamination detection matches a brute-force n-gram search."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest

from keytrail.llm import wu_manber
from keytrail.llm.decontamination import drop_contaminated, find_contamination
from keytrail.session import write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    as_multiset,
    documents,
    keeps_other_columns,
    get_executed_plan,
    random_words,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(rows, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            range(pos, end)
            for pos in range(len(tokens))
            for end in range(pos + 1, min(pos + window, len(tokens)) + 1)
        ]
        matches = {
            span: ngram_index.get(tuple(tokens[span.start : span.stop]), set())
            for span in spans
        }
        hit_words = sorted(
            {pos for span, item_ids in matches.items() if item_ids for pos in span}
        )
        yield doc_id, len(tokens), hit_words, sorted(
            map(str, set().union(*matches.values()) - {None})
        )


def findings(df):
    return as_multiset(df.select("doc_id", "n_words", "hit_words", "item_ids"))


@pytest.mark.parametrize("part_bytes", [100, 1 << 20])
def test_matches_brute_force_on_injected_contamination_and_edge_cases(
    spark, part_bytes
):
    long_item = random_words(1, 30)
    short_item = random_words(2, 12)
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[5:15])),
        (9, " ".join(short_item)),
        (None, "Nameless item"),
    ]
    items += [(3, "Naïve 東京"), (4, "ONE"), (5, None), (6, "?!")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "start_" + "-".join(long_item[3:16]).upper() + ". End"),
        (11, " ".join(long_item[:9])),
        (12, " ".join(long_item[9:18])),
        (13, " ".join(random_words(3, 20_000) + short_item)),
        (None, "a nameless ITEM, NAÏVE 東京"),
        (3, "one"),
        *[(14, " ".join(short_item + long_item)), (15, "a clean copy")] * 40,
    ]
    result = find_contamination(
        documents(spark, rows, partitions=1),
        benchmark(spark, items),
        part_bytes=part_bytes,
    )
    assert findings(result) == as_multiset(brute_force_contamination(rows, items, 10))
    assert keeps_other_columns(result.collect())


@pytest.mark.parametrize("part_bytes", [400, 1 << 20])
def test_finds_overlapping_matches_with_and_without_benchmark_sharding(
    spark, part_bytes
):
    rng = random.Random(0)
    items = [
        (n, " ".join(random_words(n + 0.5, rng.randrange(3, 12), vocabulary=4)))
        for n in range(30)
    ]
    rows = [
        (n, " ".join(random_words(n, rng.randrange(400), vocabulary=5)))
        for n in range(60)
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=6, part_bytes=part_bytes
    )
    assert findings(result) == as_multiset(brute_force_contamination(rows, items, 6))


def test_drops_contaminated_rows_without_shuffle(spark):
    docs = documents(spark, [(1, "so it goes on"), (2, "so it went"), (3, None)])
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, "So it goes.")]))
    assert clean_docs.columns == docs.columns and as_multiset(
        clean_docs.select("doc_id")
    ) == as_multiset([(2,), (3,)])
    assert "hashpartitioning" not in get_executed_plan(clean_docs)


def test_sharded_benchmark_does_not_materialize_text_column(spark):
    rows = [(n, " ".join(random_words(n, 50))) for n in range(20)]
    items = [(n, " ".join(random_words(n, 12))) for n in range(3)]
    with patch("keytrail.session.write_table", wraps=write_table) as write_spy:
        result = find_contamination(
            documents(spark, rows), benchmark(spark, items), part_bytes=1
        )
    assert as_multiset(
        result.filter("size(hit_words) > 0").select("doc_id")
    ) == as_multiset([(0,), (1,), (2,)])
    assert write_spy.called and not any(
        "text" in call.args[0].schema.simpleString()
        for call in write_spy.call_args_list
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert findings(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == as_multiset([(1, 2, [], [])])
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    rng = np.random.default_rng(0)
    probe_counts = []
    block_hashes = wu_manber._block_hashes
    patterns = rng.integers(1000, size=(500, 10))
    text = rng.integers(1000, size=100_000)
    tables = wu_manber.build_tables(patterns)

    def block_hashes_spy(words, starts, block):
        probe_counts.append(len(starts))
        return block_hashes(words, starts, block)

    monkeypatch.setattr(wu_manber, "_block_hashes", block_hashes_spy)
    assert not any(
        len(starts) for starts, _ in wu_manber.search(text, patterns, tables)
    )
    assert sum(probe_counts) < len(text) / 6
