"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keytrail.llm import components, minhash
from keytrail.llm.components import connected_components
from keytrail.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from keytrail.session import TASK_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    as_multiset,
    documents,
    keeps_other_columns,
    random_words,
    words,
)


def shingles(text, width):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_near_duplicates(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    component_ids = reference_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (n, len(shingle_set), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingle_set in shingle_sets
    ]


def apply_random_edits(tokens, seed, n_edits):
    edited = list(tokens)
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        edited[index] = f"edit{seed}"
    return edited


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 16 * minhash._MIN_SHINGLES)
    long_tokens = random_words(1, 30_000)
    chain_tokens = random_words(2, 400)
    boundary_tokens = [f"w{n}" for n in range(101)]
    token_lists = [
        long_tokens,
        apply_random_edits(long_tokens, 0, 100),
        *(
            apply_random_edits(random_words(3, 100), seed, seed % 9)
            for seed in range(70)
        ),
        *(
            apply_random_edits(random_words(4, 100), seed, 3 + seed % 3)
            for seed in range(50)
        ),
        *(chain_tokens[start : start + 100] for start in range(0, 200, 10)),
        *([random_words(5, 30)] * 80),
        boundary_tokens,
        boundary_tokens[:81],
        boundary_tokens[21:],
    ]
    random.Random(0).shuffle(token_lists)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "NAÏVE",
                "naïve",
                *map(" ".join, token_lists),
            ]
        )
    ]
    rows += [
        (None, "one"),
        rows[40],
        (41, None),
        (42, None),
        (-1, "x y z"),
        (-1, rows[43][1]),
        (900, "X Y\nZ"),
    ]
    assert as_multiset(
        find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2))
    ) == as_multiset(brute_force_near_duplicates(rows, 2))


def test_large_group_without_shared_leader_avoids_all_pairs_search(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 20 * minhash._MIN_SHINGLES)
    search_calls = []
    original_search = minhash._search_tiles

    def spy_search_tiles(members_df, groups_df, partners, *args):
        search_calls.append(
            (partners, groups_df.groupBy().max("stray_chunks").first()[0])
        )
        return original_search(members_df, groups_df, partners, *args)

    monkeypatch.setattr(minhash, "_search_tiles", spy_search_tiles)
    monkeypatch.setattr(
        minhash, "_follow_firsts", lambda df, _: df.withColumn("leader", df.doc_id)
    )
    tokens = random_words(1, 200)
    rows = [
        (0, " ".join(tokens[:150])),
        *((n, " ".join(apply_random_edits(tokens, n, 1))) for n in range(1, 600)),
    ]
    result_df = find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2))
    assert as_multiset(result_df.select("component_id")) == as_multiset(
        [(0,), *[(1,)] * 599]
    )
    assert search_calls[0] == (minhash._ONE_CORE_PARTNER, 30) and search_calls[-1] == (
        minhash._ALL_PARTNERS,
        1,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    tokens = random_words(1, 300)
    rows = [
        (2, " ".join(tokens)),
        (2, " ".join(tokens)),
        (5, " ".join(apply_random_edits(tokens, 1, 3))),
        (7, None),
        (8, None),
    ]
    rows += [
        (6, " ".join(apply_random_edits(tokens, 2, 12))),
        (None, " ".join(tokens)),
        (None, " ".join(tokens)),
    ]
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert as_multiset(row.doc_id for row in deduplicated_rows) == as_multiset(
        [2, 6, 7, 8, None, None]
    )
    assert keeps_other_columns(deduplicated_rows)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [200, 500, 800])
def test_signatures_estimate_jaccard_similarity(shared):
    hasher, estimates = MinHash(shingle_words=1), []
    for trial in range(20):
        union = [f"{trial}-{n}" for n in range(1000)]
        text_pair = pa.array([" ".join(union[:shared]), " ".join(union)])
        signature_a, signature_b = hasher.matrix(
            hasher.sketch(text_pair).field("signature")
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(shared / 1000, abs=0.02)
    assert np.std(estimates) < 0.045


def test_connected_components_converge_quickly_on_path_and_star_graphs(
    spark, monkeypatch, setting
):
    setting(TASK_ROWS_SETTING, "50")
    salt_counts = []
    small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges_df, n_salts: salt_counts.append(n_salts)
        or small_star(edges_df, n_salts),
    )
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(5000, 1000 + n) for n in range(400)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    result_df = connected_components(
        spark.createDataFrame(
            [*edges, edges[0], (1, None), (999, 999)], "a long, b long"
        )
    )
    assert as_multiset(result_df) == as_multiset(
        (node, root)
        for node, root in reference_components(edges).items()
        if root < node
    )
    assert len(salt_counts) <= 9 and salt_counts[0] == 400 / 50
