"""Changes to stored tables are atomic and become visible only on commit."""

import json

import pytest

from keytrail.sinks.store import Store, Table
from tests.support import assert_same_rows

ITEMS = Table("items", "id bigint, label string", "id % 3")


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    assert writer.append(ITEMS, spark.range(2).selectExpr("id", "'old' AS label")) == [
        "0",
        "1",
    ]
    writer.notes["batch"] = 7
    assert Store(spark, str(tmp_path)).read(ITEMS).isEmpty()

    writer.commit()
    reader = Store(spark, str(tmp_path))
    assert reader.notes == {"batch": 7}
    assert_same_rows(reader.read(ITEMS, ["1", "2"]), [(1, "old")])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(ITEMS, spark.range(4).selectExpr("id", "'old' AS label"))
    snapshot_df = store.read(ITEMS)
    store.upsert(
        ITEMS, spark.createDataFrame([(3, "new"), (6, "new")], ITEMS.schema), ("id",)
    )

    assert_same_rows(
        store.read(ITEMS), [(0, "old"), (1, "old"), (2, "old"), (3, "new"), (6, "new")]
    )
    assert_same_rows(store.last_written(ITEMS).select("id"), [(0,), (3,), (6,)])
    assert snapshot_df.filter("label = 'old'").count() == 4


def test_commit_records_superseded_dirs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(ITEMS, spark.range(3).selectExpr("id", "'old' AS label"))
    store.commit()
    store.upsert(ITEMS, spark.createDataFrame([(1, "new")], ITEMS.schema), ("id",))
    store.commit()

    first, second = (
        json.loads(path.read_text())["superseded"]
        for path in sorted(tmp_path.glob("commits/*.json"))
    )
    assert first == []
    assert_same_rows(spark.read.parquet(*second), [(1, "old")])


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
