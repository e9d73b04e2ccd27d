"""Tests that flows have minimum cost and resharding preserves all rows with limited data movement and rewrites."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from keytrail.llm.flow import min_cost_flow
from keytrail.llm.sharding import Shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    keeps_other_columns,
    get_executed_plan,
    random_words,
)

ROWS = [
    *((n, " ".join(random_words(n % 2500, 5 + n % 2500 % 30))) for n in range(3000)),
    *enumerate(EDGE_CASE_TEXTS, 5000),
    (None, "no id"),
    (5003, "one"),
]
MAX_BLOCK_SIZE = 2 * 35 * 5


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    return Shards.write(
        documents(spark, ROWS),
        str(tmp_path_factory.mktemp("shards") / "old"),
        3,
        file_bytes=20_000,
    )


def read_and_validate_shards(shards, expected):
    """Return rows grouped by shard, asserting that no row is lost or changed, sizes match and slots are contiguous."""
    rows = shards.read().collect()
    rows_by_shard = defaultdict(list)
    assert as_multiset((row.doc_id, row.text) for row in rows) == as_multiset(
        expected
    ) and keeps_other_columns(rows, but=["size"])
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        rows_by_shard[row.shard].append(row)
    for shard, shard_rows in rows_by_shard.items():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == shards.sizes()[shard]
    return rows_by_shard


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(60):
        sources = rng.integers(3, size=5)
        targets = rng.integers(4, size=6)
        costs = rng.integers(6, size=(3, 4))
        supplies = np.bincount(sources, minlength=3)
        capacities = np.bincount(targets, minlength=4)
        flow = min_cost_flow(supplies, capacities, costs)
        assert (
            flow.min() >= 0
            and (flow.sum(axis=1) == supplies).all()
            and (flow.sum(axis=0) <= capacities).all()
        )
        assert (flow * costs).sum() == costs[
            sources, list(permutations(targets, 5))
        ].sum(axis=1).min()


def test_adding_shard_moves_only_surplus_and_rewrites_only_split_files(
    spark, old, tmp_path
):
    capacities = old.equal_capacities(4)
    resharded = old.reshard(str(tmp_path / "new"), capacities)
    old_shard_by_text = {
        row.text: shard
        for shard, rows in read_and_validate_shards(old, ROWS).items()
        for row in rows
    }
    resharded_rows = [
        row
        for rows in read_and_validate_shards(
            Shards.open(spark, str(tmp_path / "new")), ROWS
        ).values()
        for row in rows
    ]

    assert resharded.sizes() == pytest.approx(capacities, abs=1.5 * MAX_BLOCK_SIZE)
    assert {
        row.shard for row in resharded_rows if row.shard != old_shard_by_text[row.text]
    } == {3}
    assert len({(row.text, row.shard) for row in resharded_rows}) == len(
        old_shard_by_text
    )
    assert (
        len({file.path for file in old.files} - {file.path for file in resharded.files})
        == 3
        < len(old.files) / 4
    )


def test_write_shuffles_once_and_reshard_does_not_shuffle(spark, monkeypatch, tmp_path):
    plans, original_publish = [], Shards._publish
    monkeypatch.setattr(
        Shards,
        "_publish",
        staticmethod(
            lambda *args: plans.append(get_executed_plan(args[0]))
            or original_publish(*args)
        ),
    )
    shards = Shards.write(
        spark.range(99).selectExpr("id AS doc_id", "string(id) AS text"),
        str(tmp_path / "old"),
        2,
    )
    shards.reshard(str(tmp_path / "new"), shards.equal_capacities(3))
    assert [plan.count("- Exchange") for plan in plans] == [1, 0]


def test_shrinks_resharded_corpus_to_unequal_capacities(old, tmp_path):
    total_size = sum(old.sizes())
    expanded = old.reshard(str(tmp_path / "wide"), old.equal_capacities(7))
    reduced = expanded.reshard(
        str(tmp_path / "narrow"), [total_size // 4, 0, total_size - total_size // 4]
    )
    assert set(read_and_validate_shards(reduced, ROWS)) == {0, 2}
    assert reduced.sizes()[0] == pytest.approx(total_size // 4, abs=MAX_BLOCK_SIZE)


def test_spare_capacity_moves_no_data_and_insufficient_capacity_raises(old, tmp_path):
    assert (
        old.reshard(str(tmp_path / "same"), [max(old.sizes())] * 4).files == old.files
    )
    with pytest.raises(ValueError, match="do not fit"):
        old.plan([10, 10])


def test_plan_prefers_lowest_cost_transfers(old):
    size_0, size_1, size_2 = old.sizes()
    costs = np.array([[0, 9, 9, 5, 1], [9, 0, 9, 1, 5], [9, 9, 0, 9, 9]])
    flow = old.plan([size_0 - 10, size_1 - 10, size_2, 10, 10], costs)
    assert (flow[0, 4], flow[1, 3]) == (10, 10)


def test_shards_stay_balanced_with_heavily_duplicated_text(spark, tmp_path):
    rows = [*ROWS, *((10_000 + n, "x" * 99) for n in range(3000))]
    shards = Shards.write(documents(spark, rows), str(tmp_path / "old"), 6)
    assert max(shards.sizes()) < 1.2 * min(shards.sizes())
    resharded = shards.reshard(str(tmp_path / "new"), shards.equal_capacities(8))
    read_and_validate_shards(resharded, rows)
    assert max(resharded.sizes()) < 1.02 * min(resharded.sizes())


@pytest.mark.parametrize("rows", [[], [(1, "long " * 400_000), (2, None)]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    shards = Shards.write(documents(spark, rows), str(tmp_path / "old"), 2)
    read_and_validate_shards(
        shards.reshard(str(tmp_path / "new"), shards.equal_capacities(4)), rows
    )
