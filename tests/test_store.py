"""Loads are atomic, and scratch data is written to storage shared by all executors."""

from __future__ import annotations

import datetime as dt
import time
from types import SimpleNamespace

import pytest

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import InputError, ShelfmartError
from shelfmart.schemas import Table
from shelfmart.scratch import materialize, scratch_scope, get_checkpoint_dir
from shelfmart.sources import files
from shelfmart.sources.store import Store, open_tables
from tests.rows import collect_sorted, values, write_file

NUMBERS = Table("numbers", "For tests", {"id": "int"})
LABELLED_NUMBERS = NUMBERS.extended(
    {"label": "string", "created_at": "timestamp_ntz"},
    name="labelled",
    defaults={"label": "none"},
)


def test_append_accumulates_rows_and_replace_overwrites_them(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert values(store.read(NUMBERS), "id") == []
    for start in (0, 2):
        with store.load() as load:
            load.append(NUMBERS, spark.range(start, start + 2))
    assert values(store.read(NUMBERS), "id") == [0, 1, 2, 3]
    with store.load() as load:
        load.replace(NUMBERS, load.read(NUMBERS).filter("id > 2"))
    assert values(store.read(NUMBERS), "id") == [3]


def test_missing_columns_are_filled_with_defaults_and_load_time(spark, tmp_path):
    load_time = dt.datetime(2026, 3, 8, 2, 30)
    with Store(spark, tmp_path).load(load_time) as load:
        assert collect_sorted(load.append(LABELLED_NUMBERS, spark.range(1))) == [
            (0, "none", load_time)
        ]


def test_failed_load_leaves_tables_and_metadata_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load() as load:
        load.append(NUMBERS, spark.range(1))
    with pytest.raises(RuntimeError), store.load() as load:
        load.replace(NUMBERS, spark.range(5))
        load.append(LABELLED_NUMBERS, spark.range(5))
        load.notes["half"] = "done"
        assert values(store.read(NUMBERS), "id") == [0]
        raise RuntimeError("stopped")
    snapshot = store.snapshot()
    assert (
        values(snapshot.read(NUMBERS), "id"),
        snapshot.has(LABELLED_NUMBERS),
        snapshot.notes,
    ) == ([0], False, {})
    assert [folder.split("/")[-2] for folder in store.unused_folders()] == [
        "labelled",
        "numbers",
    ]


def test_later_commit_fails_when_concurrent_loads_conflict(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ShelfmartError, match="another job"), store.load() as slow_load:
        slow_load.notes["by"] = "slow"
        with store.load() as quick_load:
            quick_load.notes["by"] = "quick"
    assert store.snapshot().notes == {"by": "quick"}


def test_concurrent_loads_of_different_tables_both_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load() as slow_load:
        slow_load.append(NUMBERS, spark.range(1))
        slow_load.notes["last_batches"] = {"slow": 0}
        for batch_id in range(4):
            with store.load() as quick_load:
                quick_load.replace(
                    LABELLED_NUMBERS, spark.range(batch_id, batch_id + 1)
                )
                quick_load.notes["last_batches"] = {"quick": batch_id}
    snapshot = store.snapshot()
    assert (snapshot.contents.number, snapshot.notes) == (
        5,
        {"last_batches": {"quick": 3, "slow": 0}},
    )
    assert [
        values(snapshot.read(table), "id") for table in (NUMBERS, LABELLED_NUMBERS)
    ] == [[0], [3]]


def test_compaction_includes_history_without_modifying_its_files(spark, tmp_path):
    history_path = tmp_path / "old" / "numbers.parquet"
    write_file(history_path, NUMBERS, [{"id": 7}])
    original_bytes = history_path.read_bytes()
    with Store(
        spark, tmp_path / "new", history=str(history_path.parent)
    ).load() as load:
        load.append(NUMBERS, spark.range(1))
    compacted = Store(spark, tmp_path / "new").compact(NUMBERS)
    assert values(compacted.read(NUMBERS), "id") == [0, 7]
    assert (len(compacted.folders(NUMBERS)), compacted.history(NUMBERS)) == (1, None)
    assert history_path.read_bytes() == original_bytes


def test_missing_required_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no table numbers"):
        open_tables(spark, str(tmp_path)).require(NUMBERS)


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    scratch_files = materialize(spark.range(3), "test").inputFiles()
    assert scratch_files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in scratch_files)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        (inner_df,) = run_actions_concurrently(
            spark, [lambda: materialize(spark.range(3), "inner")]
        )
        assert inner_df.count() == 3
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShelfmartError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_action_error_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_actions_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed
