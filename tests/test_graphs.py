"""Tests for Markov chain, graph and co-occurrence algorithms, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from keytrail.operators import chains
from keytrail.operators.chains import absorption_probabilities
from keytrail.operators.cooccurrence import find_frequent_pairs
from keytrail.operators.graphs import connected_components
from keytrail.reports import navigation, spelling, trails
from keytrail.session import TASK_ROWS_SETTING, materialize
from tests import samples
from tests.samples import hit, purchase, search
from tests.support import assert_same_rows, run_reference_sql, make_hits_df


def build_transition_matrix(paths):
    """Return the state-to-index mapping and the transition probability matrix for the given paths."""
    states = {
        state: index
        for index, state in enumerate(
            dict.fromkeys(state for path in paths for state in path)
        )
    }
    counts = np.zeros((len(states), len(states)))
    for path in paths:
        for state, next_state in pairwise(path):
            counts[states[state], states[next_state]] += 1
    return states, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def group_by_journey(rows):
    journeys = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["step"]):
        if row["ip"] is not None:
            journeys[row["ip"], row["journey_num"]].append(row)
    return journeys.values()


def test_removal_effects(spark, tmp_path):
    # One visitor cycles through many rare keywords before purchasing.
    cyclic_hits = [
        search(step, f"rare {step % 150}", "robot") for step in range(450)
    ] + [purchase(999, 5, "robot")]
    data_dir = samples.write_tables(
        tmp_path, samples.make_edge_case_hits() + cyclic_hits
    )
    searches = run_reference_sql("journey_searches", data_dir).to_pylist()
    paths = [
        [None, *(row["search_keyword"] for row in rows), rows[0]["converted"]]
        for rows in group_by_journey(searches)
    ]
    states, matrix = build_transition_matrix(paths)

    def conversion_probability(removed_state):
        transitions = matrix * [state != removed_state for state in states]
        return np.linalg.inv(np.eye(len(states)) - transitions)[
            states[None], states[True]
        ]

    counts = Counter(
        keyword
        for path in paths
        for keyword in path[1:-1]
        if keyword not in ("", "<error>")
    )
    revenue = sum(row["revenue"] for row in searches)
    top_keywords = sorted(counts, key=lambda keyword: (-counts[keyword], keyword))[:20]
    effects = {
        keyword: 1 - conversion_probability(keyword) / conversion_probability(...)
        for keyword in top_keywords
    }
    expected = [
        (keyword, counts[keyword], effect, effect * revenue)
        for keyword, effect in effects.items()
    ]
    assert_same_rows(navigation.markov_keyword_credit(spark, data_dir), expected)


def test_absorption_probabilities_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    paths = [
        [
            "start",
            *(
                f"{step}{rng.choice('abc')}"
                for step in sorted(rng.choices(range(4), k=3))
            ),
            rng.choice("xy"),
        ]
        for _ in range(9)
    ]
    paths = [
        [
            state
            for state, prev in zip(path, ["", *path], strict=False)
            if state[0] != prev[:1]
        ]
        for path in paths
    ]
    states, matrix = build_transition_matrix([*paths, ["start", "0a", "0a", "0a", "x"]])
    transitions = [
        (a, b, float(matrix[i, j]))
        for a, i in states.items()
        for b, j in states.items()
        if matrix[i, j]
    ]
    actual = absorption_probabilities(
        spark.createDataFrame(transitions, ["state", "next_state", "chance"]),
        ["start"],
        ["x", "y"],
    )
    expected = np.linalg.inv(np.eye(len(states)) - matrix)[
        states["start"], [states["x"], states["y"]]
    ]
    assert actual[0] == pytest.approx(expected, abs=1e-10)


def test_long_cycle_with_low_exit_probability_converges_in_few_iterations(
    spark, monkeypatch
):
    calls = []
    original_jump = chains._jump
    original_shorten = chains._shorten
    monkeypatch.setattr(
        chains, "_jump", lambda *args: calls.append(1) or original_jump(*args)
    )
    monkeypatch.setattr(
        chains, "_shorten", lambda *args: calls.append(1) or original_shorten(*args)
    )
    transitions = [(str(n), str((n + 1) % 500), 1.0) for n in range(1, 500)]
    transitions += [
        ("start", "1", 1.0),
        ("0", "1", 0.9996),
        ("0", "x", 0.0001),
        ("0", "y", 0.0003),
    ]
    actual = absorption_probabilities(
        spark.createDataFrame(transitions, ["state", "next_state", "chance"]),
        ["start"],
        ["x", "y"],
    )
    assert actual[0] == pytest.approx([0.25, 0.75]) and len(calls) <= 12


def test_absorption_converges_with_high_probability_self_loop(spark):
    p_exit = 2.0**-40
    transitions = [
        ("start", "echo", 1.0),
        ("echo", "echo", 1 - 4 * p_exit),
        ("echo", "x", p_exit),
        ("echo", "y", 3 * p_exit),
    ]
    actual = absorption_probabilities(
        spark.createDataFrame(transitions, ["state", "next_state", "chance"]),
        ["start"],
        ["x", "y"],
    )
    assert actual[0] == pytest.approx([0.25, 0.75])


def test_page_purchase_probability(spark, odd_dir):
    hits = [
        row
        for row in run_reference_sql("credit_variants", odd_dir).to_pylist()
        if row["variant"] == "landing"
    ]
    paths = [
        [
            *(row["pagename"] for row in rows if row["pagename"] is not None),
            rows[-1]["buys"],
        ]
        for rows in group_by_journey(hits)
    ]
    states, matrix = build_transition_matrix(paths)
    matrix[states[True], states[True]] = 1
    purchase_probabilities = np.linalg.matrix_power(matrix, 20)[:, states[True]]
    counts = Counter(page for path in paths for page in path[:-1])
    expected = [
        (page, count, purchase_probabilities[states[page]])
        for page, count in counts.items()
    ]
    assert_same_rows(navigation.page_purchase_chance(spark, odd_dir), expected)


def test_finds_all_subpaths_of_long_frequent_path(spark, parser):
    pages, hits = [f"p{i}" for i in range(11)], []
    for ip in "abcde":
        hits += [
            hit(0, ip, pagename="before"),
            search(1, "k", ip),
            purchase(99, 3, ip, pagename="thanks"),
        ]
        hits += [
            hit(second, ip, pagename=page)
            for second, page in enumerate([*pages, ip], 2)
        ] * 2
    expected = [
        (pages[start:end], 5, 5, 15)
        for start, end in combinations(range(12), 2)
        if end - start > 1
    ]
    assert_same_rows(
        trails.find_frequent_paths(make_hits_df(spark, hits), parser), expected
    )


def test_path_counting_does_not_materialize_one_row_per_step(
    spark, parser, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(trails, "materialize", materialize_spy)
    hits = [search(0, "k", ip, pagename="home") for ip in "abcde"]
    hits += [hit(1, ip, pagename="sale") for ip in "abcde"]
    hits += [
        hit(second, ip, pagename=f"{ip}{second}")
        for ip in "abcde"
        for second in range(2, 100)
    ]
    assert_same_rows(
        trails.find_frequent_paths(make_hits_df(spark, hits), parser),
        [(["home", "sale"], 5, 0, 0)],
    )
    assert sum(df.count() for df in materialized_dfs) < len(hits) / 10


def test_paths_spanning_blocks_and_slices_are_counted_once_per_journey(
    spark, tmp_path, setting, monkeypatch
):
    setting(TASK_ROWS_SETTING, "30")
    monkeypatch.setattr(trails, "_BLOCK_PAGES", 4)
    monkeypatch.setattr(trails, "MOST_BROADCAST_PATHS", 0)
    rng, hits = random.Random(0), []
    for i, ip in enumerate(["gateway"] * 8 + [*"abcdefgh"]):
        start, pages = 2000 * i, [*"uvwxyz", str(i)] * rng.randrange(4) + rng.choices(
            [None, "", "u"], k=3
        )
        hits += [search(start, "k", ip), purchase(start + 1999, i, ip)]
        hits += [
            hit(start + 40 * step, ip, pagename=page)
            for step, page in enumerate(pages, 1)
        ]
    data_dir = samples.write_tables(tmp_path, hits)
    expected = run_reference_sql("frequent_page_paths", data_dir)
    assert [*"uvwxyz"] in expected["pages"].to_pylist()
    assert_same_rows(trails.frequent_page_paths(spark, data_dir), expected)


def test_click_depth(spark, tmp_path):
    rng = random.Random(0)
    links = [(f"p{rng.randrange(70)}", f"p{rng.randrange(60)}") for _ in range(110)]
    links += [
        *pairwise(["p0", *(f"list {i}" for i in range(14))]),
        ("island", "island"),
        (None, ""),
    ]
    landings = ("p0", "p1", "p2")
    hits = [hit(ip=None, referrer=a, page_url=b) for a, b in links]
    hits += [search(0, "k", page_url=page) for page in (*landings, None)]

    shortest = {page: (0, page) for page in landings}
    for _ in links:
        for source, target in links:
            if source in shortest:
                candidate = (shortest[source][0] + 1, shortest[source][1])
                shortest[target] = min(shortest.get(target, candidate), candidate)
    expected = [
        (page, *shortest.get(page, (None, None)))
        for page in {*landings, *(target for _, target in links)}
    ]
    assert_same_rows(
        navigation.click_depth(spark, samples.write_tables(tmp_path, hits)), expected
    )


def test_spelling_groups(spark, tmp_path):
    rng = random.Random(0)
    keywords = ["".join(rng.choices("ab🎁", k=rng.randint(5, 8))) for _ in range(260)]
    keywords += ["x" * 3000, "x" * 2999 + "y", "", "<error>"]
    keywords += rng.choices(keywords, k=100)
    hits = [
        row
        for i, keyword in enumerate(keywords)
        for row in (search(0, keyword, str(i)), purchase(1, 2, str(i)))
    ]
    counts = Counter(keyword for keyword in keywords if keyword not in ("", "<error>"))

    def is_one_edit_apart(short, long):
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long, strict=True)) == 1
        return len(long) == len(short) + 1 and any(
            long[:i] + long[i + 1 :] == short for i in range(len(long))
        )

    groups = {keyword: {keyword} for keyword in counts}
    for short, long in combinations(sorted(counts, key=len), 2):
        if len(short) >= 6 and is_one_edit_apart(short, long):
            merged = groups[short] | groups[long]
            groups.update(dict.fromkeys(merged, merged))
    expected = []
    for keyword, group in groups.items():
        searches = sum(counts[member] for member in group)
        expected.append(
            (
                keyword,
                min(group, key=lambda member: (-counts[member], member)),
                len(group),
                searches,
                2 * searches,
            )
        )
    assert_same_rows(
        spelling.keyword_spelling_groups(spark, samples.write_tables(tmp_path, hits)),
        expected,
    )


def test_path_graph_and_star_graph_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1300), 2000)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_frequent_pairs(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample(range(250), size))
        for size in (0, 1, 2, 3, 5, 8, 20) * 12 + (70, 150, 150)
    ]
    baskets += baskets[5:15] + baskets[-3:-2]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    num_nonempty = sum(map(bool, baskets))
    expected = [
        (a, b, n, item_counts[a], item_counts[b], num_nonempty)
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        find_frequent_pairs(
            spark.createDataFrame([(basket,) for basket in baskets], "items array<int>")
        ),
        expected,
    )


def test_single_huge_basket_does_not_cause_pair_explosion(spark):
    baskets_df = spark.range(2).selectExpr(
        "if(id = 0, sequence(1, 200000), array(7, 9)) AS items"
    )
    assert_same_rows(find_frequent_pairs(baskets_df), [(7, 9, 2, 2, 2, 2)])
