"""End-to-end job tests on synthetic files on disk, covering quarantine, reruns and restarts."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    START,
    STATIONS,
    document,
    frame,
    make_pickfile,
    quake,
    to_sorted_rows,
    write_files,
)
from tremorline import schemas
from tremorline.operators.archive import count_batches
from tremorline.plans import augment, ingest, upkeep
from tremorline.sources.archive import read_archive
from tremorline.sources.documents import read_documents
from tremorline.sources.quarantine import read_quarantine
from tremorline.sources.versioned import VersionedTable

ID = 1980010100000000


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_quarantine_reasons(spark, path) -> list[str]:
    return sorted(row.reason for row in read_quarantine(spark, str(path)).collect())


def test_ingest_writes_one_document_per_id_across_reruns(spark, pickfiles, tmp_path):
    for _ in range(2):
        ingest.ingest_pickfiles(spark, pickfiles, f"{tmp_path}/out", f"{tmp_path}/bad")
    written = [
        json.loads(row.json_text)
        for row in read_documents(spark, f"{tmp_path}/out").collect()
    ]
    pick_counts = sorted(
        (event["Event_id"], len(event["Observations"])) for event in written
    )
    assert pick_counts == [(1, 4), (2, 4), (10**8, 4)]
    assert to_sorted_rows(read_quarantine(spark, f"{tmp_path}/bad")) == [
        ("empty", "no_header", ""),
        ("pending", "bad_id", make_pickfile("pending")),
    ]


def test_archive_build_adds_only_missing_months(spark, tmp_path):
    texts = {
        "1.json": document(1),
        "2.json": document(10**8),
        "3.json": document("placeholder"),
        "4": "{",
    }
    paths = (
        write_files(tmp_path / "docs", texts),
        f"{tmp_path}/out",
        f"{tmp_path}/bad",
    )
    assert augment.build_monthly_archive(spark, *paths, 12, 13, copies=2) == [19810101]
    mtimes_before = get_file_mtimes(paths[1])
    assert augment.build_monthly_archive(spark, *paths, 11, 13, copies=2) == [19801201]
    assert augment.build_monthly_archive(spark, *paths, 11, 13, copies=2) == []
    assert mtimes_before.items() <= get_file_mtimes(paths[1]).items()
    counts = [
        row[:4] for row in to_sorted_rows(count_batches(read_archive(spark, paths[1])))
    ]
    assert {path.suffix for path in Path(paths[1]).glob("*/part-*")} == {".json"}
    months = (19801201, 19810101)
    assert counts == [(month + day, month, 1, 3) for month in months for day in (0, 1)]
    assert read_quarantine_reasons(spark, paths[2]) == [
        "bad_id",
        "id_out_of_range",
        "not_a_document",
    ]


def test_copies_differ_only_in_id_dropped_pick_and_jittered_times(spark, tmp_path):
    picks = [
        {
            "Station": "A",
            "Type": "Phase",
            "Arrival_time": 946684800.0,
            "Picker": {"v": [1, 2.0]},
        },
        {
            "Arrival_time": "946684801.25",
            "Station": "B",
            "Type": "Phase",
            "Residual": "_",
        },
        {"Station": "C", "Type": "Coda", "Arrival_time": 946684801.5},
        {"Station": "D", "Type": "Phase", "Arrival_time": "*****", "Channel": None},
    ]
    header = {
        "RefTime": "946684800.0",
        "Depth": "*****",
        "Latitude": 46.0,
        "Note": "a, b]",
    }
    sources = {
        n: {**header, "Observations": picks, "Event_id": n} for n in range(1, 13)
    }
    sources[0] = {"Event_id": 0}
    texts = {
        f"{n}.json": json.dumps(source, indent=n % 2 or None)
        for n, source in sources.items()
    }
    docs_path = write_files(tmp_path / "docs", texts)
    quarantine_path = f"{tmp_path}/bad"
    augment.augment_batch(
        spark, docs_path, f"{tmp_path}/batch", quarantine_path, 19800101
    )
    augment.build_monthly_archive(
        spark, docs_path, f"{tmp_path}/archive", quarantine_path, 0, 1, copies=1
    )

    lines = sorted(
        row.json_text for row in read_documents(spark, f"{tmp_path}/batch").collect()
    )
    assert lines == sorted(
        r.json_line for r in read_archive(spark, f"{tmp_path}/archive").collect()
    )
    assert len(lines) == len(sources)
    for copy in map(json.loads, lines):
        expected = sources[copy["Event_id"] - ID] | {"Event_id": copy["Event_id"]}
        if "Observations" in expected:
            retained_picks = {pick["Station"]: pick for pick in copy["Observations"]}
            expected["Observations"] = [
                pick for pick in picks if pick["Station"] in retained_picks
            ]
            assert len(retained_picks) == len(picks) - 1
            for source in picks[:2]:
                if jittered := retained_picks.get(source["Station"]):
                    jitter = float(jittered["Arrival_time"]) - float(
                        source["Arrival_time"]
                    )
                    assert (
                        isinstance(jittered["Arrival_time"], str)
                        and 0 < abs(jitter) < 2
                    )
                    jittered["Arrival_time"] = source["Arrival_time"]
        assert repr(copy) == repr(expected)


def test_batch_lineage_does_not_broadcast_catalog(spark, tmp_path, capsys):
    docs_path = write_files(
        tmp_path / "docs", {f"{n}.json": document(n) for n in range(5)}
    )
    lineage = augment.augment_batch(
        spark, docs_path, f"{tmp_path}/out", f"{tmp_path}/bad", 19800101
    )
    assert sorted(row.kept for row in lineage.collect()) == [False] * 5 + [True] * 15
    lineage.explain()
    assert "Broadcast" not in capsys.readouterr().out


def assert_idempotent_and_count(job, changes, path, *quarantine_args) -> int:
    """Apply the changes twice, assert the rerun leaves rows unchanged, and return the row count."""
    table = VersionedTable(changes.sparkSession, path)
    job(changes, path, *quarantine_args)
    first_run_rows = to_sorted_rows(table.read())
    job(changes, path, *quarantine_args)
    assert to_sorted_rows(table.read()) == first_run_rows
    return len(first_run_rows)


def test_catalog_merge_is_idempotent(spark, tmp_path):
    path = f"{tmp_path}/catalog"
    quarantine_path = f"{tmp_path}/bad"
    upkeep.store_catalog(
        frame(spark, [quake(1), quake(10**6)], schemas.QUAKE_SCHEMA), path
    )
    modified_at = START.replace(year=2002)
    files = frame(
        spark,
        [(str(n), make_pickfile(n), modified_at) for n in (1, 2, "x")],
        schemas.PICKFILE_SCHEMA,
    )
    assert (
        assert_idempotent_and_count(
            upkeep.merge_pickfiles, files, path, quarantine_path
        )
        == 3
    )
    assert read_quarantine_reasons(spark, quarantine_path) == ["bad_id"]


def test_location_merge_is_idempotent_and_does_not_rewrite_other_methods(
    spark, tmp_path
):
    existing = frame(
        spark, [(ID, 0.0, 0.0, method) for method in (0, 1, 1)], schemas.LOCATION_SCHEMA
    )
    upkeep.store_locations(existing, str(tmp_path))
    updates = frame(
        spark, [(ID, None, 1.0, 1), (ID + 1, 1.0, 1.0, 1)], schemas.LOCATION_SCHEMA
    )
    assert (
        assert_idempotent_and_count(upkeep.merge_locations, updates, str(tmp_path)) == 3
    )
    assert not list(tmp_path.glob("version=2/method=0"))


def test_station_merge_is_idempotent(spark, tmp_path):
    path = f"{tmp_path}/stations"
    quarantine_path = f"{tmp_path}/bad"
    upkeep.store_stations(frame(spark, STATIONS[:2], schemas.STATION_SCHEMA), path)
    texts = ["AAA,1,2", "NEW,1,2", "BBB,1,200", ",1,2"]
    lines = frame(
        spark,
        [("list", n, text) for n, text in enumerate(texts)],
        schemas.STATION_LINE_SCHEMA,
    )
    assert (
        assert_idempotent_and_count(
            upkeep.merge_station_lists, lines, path, quarantine_path
        )
        == 3
    )
    assert read_quarantine_reasons(spark, quarantine_path) == [
        "bad_position",
        "no_code",
    ]


def test_compaction_is_idempotent(spark, archive, tmp_path):
    lines = read_archive(spark, archive)
    path = f"{tmp_path}/compact"
    quarantine_path = f"{tmp_path}/bad"
    assert (
        assert_idempotent_and_count(
            upkeep.compact_archive, lines, path, quarantine_path
        )
        == 3
    )
    assert read_quarantine_reasons(spark, quarantine_path) == ["not_a_document"] * 3
