"""Tests for archive sync, using synthetic lines and a local folder that simulates an object store."""

import zlib

import pytest

from tests.builders import frame, to_sorted_rows, write_files
from tremorline import cli, schemas
from tremorline.plans import sync
from tremorline.sources.archive import read_archive
from tremorline.sources.folders import Folder

OLD_ROWS = [(1, "a"), (1, "a"), (1, ""), (2, "é junk"), (2, "b")]
NEW_ROWS = [(1, "a"), (1, ""), (1, ""), (2, "b"), (2, "é junk"), (3, "c")]


@pytest.fixture
def store(tmp_path):
    return tmp_path / "a store"


@pytest.fixture
def send(spark, store, monkeypatch):
    monkeypatch.delattr(Folder, "move_to")
    return lambda rows: sync.sync_archive(
        frame(spark, rows, schemas.ARCHIVE_LINE_SCHEMA).repartition(3), str(store)
    )


def objects(store):
    files = (path for path in store.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def test_syncs_only_new_and_changed_months(spark, store, send):
    assert send([]) == {}
    assert sync.report_sync(spark, str(store), {}).isEmpty()
    assert send(OLD_ROWS) == {1: "added", 2: "added"}
    initial_objects = objects(store)
    month_2_objects = objects(store / "2")
    assert send(NEW_ROWS) == {1: "replaced", 2: "unchanged", 3: "added"}
    assert sorted(to_sorted_rows(read_archive(spark, str(store)))) == sorted(NEW_ROWS)
    updated_objects = objects(store)
    assert (
        initial_objects.items() <= updated_objects.items()
        and objects(store / "2") == month_2_objects
    )
    assert set(send(NEW_ROWS).values()) == {"unchanged"}
    assert objects(store) == updated_objects


def test_interrupted_sync_is_invisible_to_readers_and_completes_on_retry(
    spark, store, send, monkeypatch
):
    def fail_during_manifest_write(month, manifest):
        month.write_note("_MANIFEST-000000002", '{"objects": ["attem')
        raise InterruptedError

    send(OLD_ROWS)
    snapshot_df = read_archive(spark, str(store))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(sync, "commit_manifest", fail_during_manifest_write)
        send(NEW_ROWS)
    assert sorted(to_sorted_rows(read_archive(spark, str(store)))) == sorted(OLD_ROWS)
    assert send(NEW_ROWS) == {1: "replaced", 2: "unchanged", 3: "added"}
    assert sorted(to_sorted_rows(read_archive(spark, str(store)))) == sorted(NEW_ROWS)
    assert sorted(to_sorted_rows(snapshot_df)) == sorted(OLD_ROWS)


def test_replaces_line_breaks_with_spaces(spark, store, send):
    report_df = sync.report_sync(spark, str(store), send([(1, "é\r\nb")]))
    assert to_sorted_rows(report_df) == [
        (1, "added", 1, 5, zlib.crc32("é  b".encode()))
    ]


def test_manually_copied_months_are_compared_by_content(spark, store, send):
    write_files(store, {"1/1.json": "a\n", "2/2.json": "b\né junk\n"})
    assert send(NEW_ROWS) == {1: "replaced", 2: "unchanged", 3: "added"}
    assert sorted(to_sorted_rows(read_archive(spark, str(store)))) == sorted(NEW_ROWS)


def test_relocation_reads_synced_archive(spark, archive, station_csv, store, tmp_path):
    cli.main(["sync-archive", f"--archive={archive}", f"--store={store}"], spark)
    path_args = [
        f"--archive={store}",
        f"--stations={station_csv}",
        f"--quarantine={tmp_path}/bad",
    ]
    cli.main(
        [
            "relocate",
            *path_args,
            f"--database={tmp_path}",
            "--table=grid",
            "--method=2",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/grid").count() == 3
