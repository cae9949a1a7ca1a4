from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from lootlake.session import materialize, new_scratch_path, temporary_scratch
from lootlake.storage import (
    ConcurrentWriteError,
    MissingTableError,
    Store,
    Table,
    hash_of,
)
from tests.support import collect_sorted_tuples

COLUMNS = "id int, day string, version int, note string"
FACTS = Table("facts", COLUMNS, key=["id"], partition="day", version="version")
NOTES = Table("notes", COLUMNS, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), COLUMNS).coalesce(1)


def upsert(store, table, updates_df):
    with store.transaction() as transaction:
        transaction.upsert(table, updates_df)


def test_upsert_updates_and_inserts_without_deleting(store, rows):
    upsert(store, NOTES, rows((1, "a", 9, "old"), (2, "a", 1, "kept")))
    for _ in range(2):
        upsert(store, NOTES, rows((1, "a", 1, None), (3, "a", 1, "new")))
    upsert(store, NOTES, rows())
    assert collect_sorted_tuples(store.read(NOTES), "id", "note") == [
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]


def test_upsert_moves_rows_between_partitions_and_ignores_stale_versions(store, rows):
    upsert(
        store,
        FACTS,
        rows((1, "a/b c%", 1, "old"), (2, "a/b c%", 5, "newest"), (3, "x", 1, "")),
    )
    unaffected_files = [
        path for path in store.read(FACTS).inputFiles() if "day=x" in path
    ]
    upsert(store, FACTS, rows((1, "y", 2, "moved"), (2, "y", 4, "stale")))
    assert collect_sorted_tuples(store.read(FACTS)) == [
        (1, "y", 2, "moved"),
        (2, "a/b c%", 5, "newest"),
        (3, "x", 1, ""),
    ]
    assert unaffected_files and set(unaffected_files) <= set(
        store.read(FACTS).inputFiles()
    )


def test_upsert_merges_only_affected_partitions_with_retained_rows(
    store, rows, monkeypatch
):
    days = ["whole", "whole", "part", "part", "newer", "apart"]
    upsert(store, FACTS, rows(*((n, day, 5, "old") for n, day in enumerate(days))))
    updates = [
        (0, "whole", 5),
        (1, "moved", 6),
        (2, "part", 6),
        (4, "newer", 4),
        (6, "whole", 1),
    ]
    with store.transaction() as transaction:
        merged_dirs, original_read = [], transaction._read
        monkeypatch.setattr(
            transaction,
            "_read",
            lambda table, dirs: merged_dirs.extend(dirs) or original_read(table, dirs),
        )
        transaction.upsert(FACTS, rows(*((*row, "new") for row in updates)))
    assert collect_sorted_tuples(store.read(FACTS), "id", "day", "note") == [
        (0, "whole", "new"),
        (1, "moved", "new"),
        (2, "part", "new"),
        (3, "part", "old"),
        (4, "newer", "old"),
        (5, "apart", "old"),
        (6, "whole", "new"),
    ]
    assert sorted(path.split("/")[1] for path in merged_dirs) == [
        "day=newer",
        "day=part",
    ]


@pytest.mark.parametrize("locator", [None, hash_of("id")])
@pytest.mark.parametrize("other", [None, 2])
def test_upsert_preserves_unmatched_rows(store, rows, locator, other):
    table = Table("sought", COLUMNS, ["id"], locator=locator)
    upsert(store, table, rows((1, "a", 1, "old"), (other, "a", 1, "kept")))
    upsert(store, table, rows((1, "a", 1, "new")))
    assert collect_sorted_tuples(store.read(table), "note", "id") == [
        ("kept", other),
        ("new", 1),
    ]


def test_insert_absent_preserves_existing_rows_and_returns_inserted_rows(store, rows):
    upsert(store, NOTES, rows((1, "a", 1, "first")))
    with store.transaction() as transaction:
        incoming_df = rows(
            (1, "a", 2, "second"), (2, "a", 1, "new"), (2, "a", 1, "new")
        )
        assert collect_sorted_tuples(
            transaction.insert_absent(NOTES, incoming_df), "id"
        ) == [(2,)]
        assert transaction.insert_absent(NOTES, incoming_df).isEmpty()
    assert collect_sorted_tuples(store.read(NOTES), "note") == [("first",), ("new",)]


def test_table_is_empty_after_deleting_last_row(store, rows):
    upsert(store, FACTS, rows((1, "a", 1, "")))
    with store.transaction() as transaction:
        transaction.delete(FACTS, rows((1, "other", 0, ""), (7, "a", 0, "")))
    assert store.snapshot().is_empty(FACTS)


def test_failed_transaction_rolls_back_all_tables(store, rows):
    upsert(store, FACTS, rows((1, "a", 1, "before")))
    with pytest.raises(PySparkException), store.transaction() as transaction:
        transaction.upsert(FACTS, rows((1, "a", 2, "after")))
        transaction.append(
            NOTES, rows((1, "a", 1, "")).withColumn("note", raise_error("stop"))
        )
    assert collect_sorted_tuples(store.read(FACTS), "note") == [("before",)]
    with pytest.raises(MissingTableError):
        store.read(NOTES)
    (uncommitted_path,) = store.snapshot().stale_paths()
    assert collect_sorted_tuples(
        store.spark.read.parquet(uncommitted_path), "note"
    ) == [("after",)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(store, rows):
    upsert(store, NOTES, rows((1, "a", 1, "before")))
    snapshot_df = store.read(NOTES)
    with store.transaction() as transaction:
        transaction.replace(NOTES, snapshot_df.withColumn("note", lit("after")))
    assert collect_sorted_tuples(snapshot_df, "note") + collect_sorted_tuples(
        store.read(NOTES), "note"
    ) == [("before",), ("after",)]


def test_concurrent_writes_conflict_only_on_same_table(spark, store, rows):
    concurrent_store = Store(spark, store.path)
    with store.transaction() as transaction:
        transaction.append(FACTS, rows((1, "a", 1, "")))
        upsert(concurrent_store, NOTES, rows((1, "a", 1, "")))
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.append(NOTES, rows((2, "a", 1, "")))
        upsert(concurrent_store, NOTES, rows((3, "a", 1, "")))
    assert collect_sorted_tuples(store.read(FACTS), "id") + collect_sorted_tuples(
        store.read(NOTES), "id"
    ) == [(1,), (1,), (3,)]


def test_small_files_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr("lootlake.storage.store.FOLDERS_PER_MERGE", 2)
    for row_id in range(8):
        upsert(store, FACTS, rows((row_id, "a", 1, "")))
    assert collect_sorted_tuples(store.read(FACTS), "id") == [
        (row_id,) for row_id in range(8)
    ]
    assert len(store.read(FACTS).inputFiles()) == 1


def test_days_and_buckets_are_pruned_by_partition_filters(store, rows):
    table = Table(
        "dealt", COLUMNS, ["id", "day"], "day", locator=hash_of("id"), buckets=4
    )
    upsert(
        store,
        table,
        rows(*((n, day, 1, "") for n in range(40) for day in ("a/b 'c%", "x"))),
    )
    pruned_df = store.snapshot().read_near(table, rows((7, "a/b 'c%", 0, "")))
    assert pruned_df.collect() == [(7, "a/b 'c%", 1, "")]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert all(
        name in scan.partitionFilters().toString() for name in ("day", "key_bucket")
    )
    assert scan.metrics().apply("numPartitions").value() == 1
    for keys_df in (rows(), rows((7, "unknown", 0, "")), rows((7, None, 0, ""))):
        assert store.snapshot().read_near(table, keys_df).isEmpty()


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_temporary_scratch_removes_only_files_created_in_its_context(spark):
    retained_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        temp_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 1
