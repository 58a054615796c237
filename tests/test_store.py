"""Tests for table store commits, writer leases and scratch directories."""

import os
import shutil
import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbline.errors import KerblineError, TargetBusyError
from kerbline.runtime.files import HadoopPath
from kerbline.runtime.scratch import (
    ScratchSpace,
    materialize_result,
    released_afterwards,
    get_scratch_root,
)
from kerbline.sources.housekeeping import compact_small_parts, list_unreferenced_folders
from kerbline.sources.lease import writer_lease
from kerbline.sources.store import TableStore, open_target
from tests.support.rows import to_tuples


def test_written_parts_are_invisible_until_committed(spark, store):
    parts = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(KerblineError, match="no table a"):
        TableStore(spark, str(store.folder)).read("a")

    store.commit(append=parts, state={"position": 7})

    reader = TableStore(spark, str(store.folder))
    assert (reader.read("a").count(), reader.read("b").count()) == (2, 3)
    assert reader.state("position") == 7


def test_replacing_table_does_not_affect_existing_readers(spark, store):
    old_df = store.publish("numbers", spark.range(1))
    new_df = store.publish("numbers", spark.range(5, 6))
    assert (to_tuples(old_df), to_tuples(new_df)) == ([(0,)], [(5,)])


def test_reopened_store_reads_latest_commit(spark, store):
    for number in range(1, 20):
        store.commit(state={"number": number})
        assert TableStore(spark, str(store.folder)).state("number") == number


def test_stale_writer_cannot_commit(spark, store):
    TableStore(spark, str(store.folder)).commit(state={"winner": "other"})
    with pytest.raises(TargetBusyError):
        store.commit(state={"winner": "me"})
    store.refresh()
    assert store.state("winner") == "other"


def test_copied_target_reads_from_new_location(spark, tmp_path):
    TableStore(spark, str(tmp_path / "here")).publish("numbers", spark.range(3))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = TableStore(spark, str(tmp_path / "there")).read("numbers")
    assert copied_df.count() == 3
    assert all("/there/" in path for path in copied_df.inputFiles())


def test_open_target_rejects_plain_data_folder(spark, empty):
    with pytest.raises(KerblineError, match="folder of its own"):
        open_target(spark, empty)


def test_compaction_merges_only_small_parts(spark, store):
    id_ranges = [(0, 50_000), (-3, -1), (-1, 0)]
    large_part, *small_parts = (
        store.write("numbers", spark.range(*bounds)) for bounds in id_ranges
    )
    store.commit(append={"numbers": [large_part, *small_parts]})

    compact_small_parts(store, "numbers", below=20_000)

    retained_part, _ = store.parts("numbers")
    assert retained_part.path == large_part.path
    assert sorted(to_tuples(store.read("numbers"))) == [
        (number,) for number in range(-3, 50_000)
    ]


def test_replaced_and_uncommitted_folders_are_listed_as_unreferenced(spark, store):
    replaced, uncommitted = (store.write("numbers", spark.range(1)) for _ in range(2))
    store.commit(replace={"numbers": replaced})
    even, odd = store.write_split(
        "numbers", spark.range(4), F.col("id") % 2 == 1, ["id"], ["id"]
    )
    store.commit(replace={"numbers": even, "odd_numbers": odd})
    assert list_unreferenced_folders(store) == sorted([replaced.path, uncommitted.path])


def test_lease_is_renewed_while_held_and_released_on_error(spark, tmp_path):
    folder = HadoopPath(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), writer_lease(folder, seconds=2):
        time.sleep(3)
        with pytest.raises(TargetBusyError), writer_lease(folder, seconds=2):
            pass
        raise ZeroDivisionError
    with writer_lease(folder, seconds=2):
        pass


def test_expired_lease_does_not_block_new_writer(spark, tmp_path):
    expired_lease = tmp_path / "abandoned"
    expired_lease.touch()
    os.utime(expired_lease, (0, 0))
    with writer_lease(HadoopPath(spark, str(tmp_path))):
        pass
    assert expired_lease.exists()


def test_scratch_tables_are_saved_under_scratch_root_and_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        [url] = scratch.save(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(url.removeprefix("file://"))
        assert path.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


def test_releasing_materialized_results_preserves_default_targets(spark):
    with released_afterwards():
        [scratch_url] = materialize_result(spark.range(3, numPartitions=1)).inputFiles()
        published_df = open_target(spark).publish("numbers", spark.range(3))
    assert not Path(scratch_url.removeprefix("file://")).exists()
    assert published_df.count() == 3
    assert not any(
        get_scratch_root(spark) in path for path in published_df.inputFiles()
    )


@pytest.mark.parametrize(("failures", "commits"), [(2, True), (99, False)])
def test_writer_commits_only_while_lease_is_renewed(
    store, monkeypatch, failures, commits
):
    original_write = HadoopPath.write_text
    attempts = iter(range(99))

    def flaky_write(path, text):
        if not text and next(attempts) < failures:
            raise OSError("a failure made up for the test")
        original_write(path, text)

    with store.writing(lease_seconds=4), suppress(TargetBusyError):
        monkeypatch.setattr(HadoopPath, "write_text", flaky_write)
        time.sleep(4)
        store.commit(state={"committed": True})
    assert store.state("committed", False) == commits
