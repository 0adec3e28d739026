"""Tests for stored tables: commits are atomic, upserts rewrite only affected partitions, and files are never deleted."""

from pathlib import Path

import pytest

from meterflow.sources.store import Store, Table, open_store
from tests.support.compare import sorted_tuples
from tests.support.tables import at

LOG = Table("log", ("id", "group_id"), "created_at")
OTHER = Table("other")


@pytest.fixture
def rows(frame):
    def make_log_df(*entries):
        usage_rows = [
            {"id": row_id, "created_at": at(days=day), "input_tokens": tokens}
            for row_id, day, tokens in entries
        ]
        return frame("usage_logs", *usage_rows).select(
            "id", "group_id", "created_at", "input_tokens"
        )

    return make_log_df


@pytest.fixture
def store(spark, store_dir, rows):
    seeded_store = Store(spark, store_dir)
    seeded_store.save(LOG, rows((1, 0, 10), (2, 1, 20), (3, 1.5, 30), (4, 2, 40)))
    return seeded_store


def _read_log_rows(store):
    return sorted_tuples(Store(store.spark, store.root).read(LOG), "id", "input_tokens")


def _data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(store, rows):
    files_before = _data_files(store)
    with store.change() as txn:
        txn.upsert(LOG, rows((2, 1, 21), (5, 9, 50)))
    assert _read_log_rows(store) == [(1, 10), (2, 21), (3, 30), (4, 40), (5, 50)]
    assert {file.parent.name[-10:] for file in _data_files(store) - files_before} == {
        "2025-01-07",
        "2025-01-15",
    }
    assert files_before <= _data_files(store)
    assert [partition_dir[-10:] for partition_dir in store.unused_folders()] == [
        "2025-01-07"
    ]


def test_replace_range_with_empty_input_deletes_only_rows_in_range(store, rows):
    with store.change() as txn:
        txn.replace_range(LOG, rows(), at(days=1.25), at(days=3))
    assert _read_log_rows(store) == [(1, 10), (2, 20)]
    assert store.partitions(LOG) == ["2025-01-06", "2025-01-07"]


def test_delete_keeps_rows_where_predicate_is_null_and_skips_other_partitions(store):
    files_before = _data_files(store)
    with store.change() as txn:
        txn.delete(LOG, "id = 2 OR group_id = 5", ["2025-01-07"])
    assert _read_log_rows(store) == [(1, 10), (3, 30), (4, 40)]
    assert {file.parent.name[-10:] for file in _data_files(store) - files_before} == {
        "2025-01-07"
    }


def test_read_range_prunes_partitions(store):
    range_df = store.read_range(LOG, at(days=1), at(days=1.5))
    assert sorted_tuples(range_df, "id") == [(2,)]
    assert len(range_df.inputFiles()) == 1


@pytest.mark.parametrize(("days", "kept"), [(1, [3, 4]), (0, []), (-1, [1, 2, 3, 4])])
def test_expire_keeps_row_at_cutoff(store, days, kept):
    with store.change() as txn:
        txn.expire(LOG, days, at(days=2.5))
    assert [row_id for row_id, _ in _read_log_rows(store)] == kept


def test_compaction_merges_files_only_in_closed_partitions(store, rows):
    with store.change() as txn:
        txn.append(LOG, rows((5, 0, 50), (6, 2, 60)))
    rows_before = _read_log_rows(store)
    store.compact(LOG, until=at(days=1))
    assert _read_log_rows(store) == rows_before
    assert [
        len(store.read(LOG, [partition]).inputFiles())
        for partition in store.partitions(LOG)
    ] == [1, 1, 2]


def test_failed_write_commits_nothing(store, rows):
    with pytest.raises(Exception, match="disk full"), store.change() as txn:
        txn.append(LOG, rows((5, 0, 50)))
        txn.replace(
            OTHER,
            rows((1, 0, 0)).selectExpr("string(raise_error('disk full')) AS text"),
        )
        txn.marks["watermark"] = 1
    reopened_store = Store(store.spark, store.root)
    assert (
        len(_read_log_rows(store)),
        reopened_store.has(OTHER),
        reopened_store.mark("watermark"),
    ) == (4, False, None)


def test_failed_verification_commits_nothing(store, rows):
    def verify(preview):
        raise RuntimeError(f"only {preview.read(LOG).count()} left")

    with pytest.raises(RuntimeError, match="only 1 left"), store.change(verify) as txn:
        txn.replace(LOG, rows((1, 0, 10)))
    assert len(_read_log_rows(store)) == 4


def test_stale_writer_is_rejected_after_concurrent_commit(store, rows):
    Store(store.spark, store.root).save(OTHER, rows())
    with pytest.raises(FileExistsError):
        store.save(LOG, rows())
    assert len(_read_log_rows(store)) == 4


def test_store_dir_must_differ_from_input_dir(spark, folder):
    input_dir = folder()
    with pytest.raises(ValueError, match="cannot share"):
        open_store(spark, input_dir, f"{input_dir}/")
