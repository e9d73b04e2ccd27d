"""Tests for anchor-based substring deduplication against a brute-force sliding-window scan."""

import random

import pytest

from keytrail.llm import bundles, substrings
from keytrail.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    random_words,
    words,
)


def brute_force_substring_dedup(rows, width):
    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for ngram in get_ngrams(text):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            index
            for index, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word
            for index, word in enumerate(words(text))
            if index not in removed_indices
        ]
        yield doc_id, len(words(text)), len(removed_indices), " ".join(remaining_words)


def test_detects_only_repeats_meeting_min_length_at_every_offset(spark):
    rows = []
    for offset in range(27):
        for length in (49, 50):
            passage = random_words(f"{offset} {length}", length)
            source_id = len(rows)
            rows.append(
                (source_id, " ".join(random_words(source_id, offset) + passage))
            )
            rows.append((source_id + 1, "\n".join(["x", *passage, "y"])))
    result_df = remove_repeats(documents(spark, rows))
    assert as_multiset(
        result_df.filter("n_removed > 0").select("doc_id", "text", "repeats")
    ) == as_multiset(
        (doc_id, "x y", [(1, 50, doc_id - 1)]) for doc_id in range(3, len(rows), 4)
    )


def test_extends_matches_to_maximal_repeats(spark):
    long_passage = random_words(1, 300)
    short_passage = random_words(2, 60)
    rows = [
        (1, long_passage[100:160]),
        (2, long_passage),
        (3, short_passage),
        (4, ["a", *long_passage[20:], "b", *short_passage]),
    ]
    result_df = remove_repeats(
        documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows])
    )
    assert as_multiset(result_df.select("doc_id", "repeats")) == as_multiset(
        [(1, []), (2, [(100, 60, 1)]), (3, []), (4, [(1, 280, 1), (282, 60, 3)])]
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 900), (7, 3), (10, 2)])
def test_random_repetitive_texts_match_brute_force(
    spark, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(substrings, "_BUNDLE_BYTES", 1500)
    rng = random.Random(width)
    rows = [
        (
            rng.randrange(-40, 40),
            " ".join(random_words(seed, rng.randrange(60), vocabulary)),
        )
        for seed in range(100)
    ]
    assert as_multiset(
        remove_repeats(documents(spark, rows), width).drop("repeats")
    ) == as_multiset(brute_force_substring_dedup(rows, width))


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    common_passage = random_words(0, 70)
    long_text = " ".join(random_words(-1, 40_000))
    rows = [
        (
            100 + n,
            " ".join(
                [
                    *random_words(n, n % 40),
                    *common_passage[n % 15 :],
                    *random_words(n + 0.5, n % 7),
                ]
            ),
        )
        for n in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, long_text),
        (20, long_text),
        (21, long_text + " end"),
        (22, "la " * 200),
    ]
    assert as_multiset(
        remove_repeats(documents(spark, rows)).drop("repeats")
    ) == as_multiset(brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert as_multiset(remove_repeats(documents(spark, rows))) == as_multiset(
        (doc_id, 0, 0, "", []) for doc_id, _ in rows
    )


def test_frequent_passage_is_deduplicated_before_matching(spark, monkeypatch):
    original_match = substrings._match_extensions

    def match_at_most_one(messages):
        if (
            messages["bucket"][0].as_py() >= 0
            and len(bundles.unpack_messages(messages)[0][0]) > 1
        ):
            raise ValueError("A bucket got several occurrences of the passage.")
        return original_match(messages)

    monkeypatch.setattr(substrings, "_match_extensions", match_at_most_one)
    rows = [(n, " ".join(random_words(1, 50))) for n in range(300, 0, -1)]
    deduplicated_rows = remove_repeats(documents(spark, rows, partitions=1)).collect()
    source_ids = {
        row.doc_id: [repeat.source_id for repeat in row.repeats]
        for row in deduplicated_rows
    }
    assert source_ids == {n: [1] if n > 1 else [] for n, _ in rows}
