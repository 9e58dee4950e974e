"""Tests for folders, files, versioned tables and databases. All data is synthetic."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from tests.builders import STATIONS, frame, to_sorted_rows, write_files
from tremorline import runtime, schemas
from tremorline.sources import archive, folders, stations
from tremorline.sources.changelog import ChangeLog
from tremorline.sources.database import (
    URL_ENV_VAR,
    FolderDatabase,
    JdbcDatabase,
    embedded_database,
    open_database,
)
from tremorline.sources.folders import Folder
from tremorline.sources.text_files import read_text_files, write_text_files
from tremorline.sources.versioned import VersionedTable


def test_reads_whole_text_files_including_empty_files_and_special_names(
    spark, tmp_path
):
    texts = {
        "a": "one\r\ntwo\n",
        "desk 1/b+c%41.txt": "é波",
        "desk 1/deep/empty": "",
        "nothing": "",
    }
    folder = write_files(
        tmp_path / "raw files", texts | {"_SUCCESS": "", ".hidden": "x"}
    )
    assert dict(read_text_files(spark, folder).drop("modified_at").collect()) == texts


def test_file_paths_round_trip_without_path_traversal(spark, tmp_path):
    paths = [
        "../up",
        "/root",
        "a",
        "a/b",
        "_x/.y",
        "",
        "é:*[1]%2F +",
        "n" * 700,
        "packed.gz",
    ]
    rows = [(path, "text" * (n % 2)) for n, path in enumerate(paths)]
    files_df = frame(spark, rows, "file_path string, file_text string")
    write_text_files(files_df, "file_text", f"{tmp_path}/in/files")
    assert [entry.name for entry in (tmp_path / "in").iterdir()] == ["files"]
    restored_df = read_text_files(spark, f"{tmp_path}/in/files").drop("modified_at")
    assert to_sorted_rows(restored_df) == to_sorted_rows(files_df)


def test_many_files_are_sharded_across_folders_and_read_without_file_index(
    spark, tmp_path
):
    files_df = spark.range(1200).selectExpr(
        "string(id) AS file_path", "'text' AS file_text"
    )
    write_text_files(files_df, "file_text", f"{tmp_path}/files")
    assert len(list((tmp_path / "files").glob("[0-9]*"))) == 3
    restored_df = read_text_files(spark, f"{tmp_path}/files")
    assert restored_df.inputFiles() == [] and restored_df.distinct().count() == 1200


def test_round_trip_handles_line_breaks_and_empty_station_codes(spark, tmp_path):
    stations_df = frame(
        spark,
        [(code, 1.0, 2.0, None) for code in ("", None, 'a\n"b')],
        schemas.STATION_SCHEMA,
    )
    stations.write_station_list(stations_df, f"{tmp_path}/list")
    assert to_sorted_rows(
        stations.read_station_list(spark, f"{tmp_path}/list")
    ) == to_sorted_rows(stations_df)
    lines_df = frame(
        spark, [(19800101, '{"Event_id":\n7}')], schemas.ARCHIVE_LINE_SCHEMA
    )
    archive.write_archive(lines_df, f"{tmp_path}/archive")
    [line] = archive.read_archive(spark, f"{tmp_path}/archive").collect()
    assert json.loads(line.json_line) == {"Event_id": 7}


def test_object_store_commits_month_with_marker_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "OBJECT_STORES", ("file",))
    monkeypatch.delattr(Folder, "move_to")
    root = write_files(
        tmp_path, {"19800101/_BEGUN": "", "19800101/attempt-0/part-0": "cut off"}
    )
    assert archive.list_months(spark, root) == []
    lines_df = frame(
        spark, [(19800101, "a"), (19800101, "b")], schemas.ARCHIVE_LINE_SCHEMA
    )
    archive.write_month(lines_df, root, 19800101)
    assert to_sorted_rows(archive.read_archive(spark, root)) == to_sorted_rows(lines_df)
    with pytest.raises(FileExistsError):
        archive.write_month(lines_df, root, 19800101)


def test_archive_scan_reads_only_requested_months(spark, tmp_path):
    root = write_files(
        tmp_path, {"19800101/19800101.json": "a\nb\n", "19800201/19800201.json": "c"}
    )
    january_df = archive.read_archive(spark, root, [19800101, 19900101])
    assert to_sorted_rows(january_df) == [(19800101, "a"), (19800101, "b")]
    assert len(january_df.inputFiles()) == 1
    assert archive.read_archive(spark, root).count() == 3
    assert archive.read_archive(spark, root, [19900101]).count() == 0
    with pytest.raises(FileNotFoundError):
        archive.read_archive(spark, f"{root}/mistyped")


def test_station_list_parses_longitude_first_and_invalid_numbers_as_null(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"list.csv": 'AAA,-122.5,46,0.1\r\n" B,b",NaN, 4e1 \n,x,1,2,3\n'}
    )
    expected = [
        (" B,b", None, 40.0, None),
        ("AAA", -122.5, 46.0, 0.1),
        (None, None, 1.0, 2.0),
    ]
    assert (
        to_sorted_rows(stations.read_station_list(spark, f"{folder}/list.csv"))
        == expected
    )
    parsed_df = stations.parse_station_lines(stations.read_station_lines(spark, folder))
    assert to_sorted_rows(parsed_df.select(*schemas.STATION_COLUMNS)) == expected
    assert to_sorted_rows(parsed_df.filter("valid").select("file_path", "line_no")) == [
        ("list.csv", 1)
    ]


def test_failed_publish_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Folder(
        spark, f"{tmp_path}/out"
    ).publishing() as staging:
        staging.write_note("half", "written")
        staging.write_note("rest", str(1 / 0))
    assert list(tmp_path.iterdir()) == []


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    schema = "part int, value string"
    table.replace(frame(spark, [(1, "a"), (2, "b")], schema))
    snapshot_df = table.read()
    updates_df = frame(spark, [(2, "c"), (3, "d")], schema)

    with pytest.raises(Exception, match="stopped"):
        table.merge(
            updates_df,
            lambda existing_df, _: existing_df.filter(raise_error("stopped").isNull()),
        )
    assert table.version() == 1

    table.merge(
        updates_df, lambda existing_df, incoming_df: existing_df.union(incoming_df)
    )
    reader = VersionedTable(spark, str(tmp_path))
    assert to_sorted_rows(reader.read()) == [(1, "a"), (2, "b"), (2, "c"), (3, "d")]
    assert to_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert f"{tmp_path}/version=1/part=1/" in reader.current_folders()

    table.replace_partitions(updates_df)
    assert to_sorted_rows(table.read()) == [(1, "a"), (2, "c"), (3, "d")]
    assert table.superseded_folders() == [f"{tmp_path}/version=2"]


def test_change_log_keeps_latest_rows_after_compaction_and_expiry(spark, tmp_path):
    log = ChangeLog(spark, f"{tmp_path}/log", ["key"])
    for batch_id in range(10):
        batch_df = frame(
            spark,
            [(-1, batch_id), (batch_id * 10**6, batch_id)],
            "key bigint, value int",
        )
        log.append(
            batch_df,
            batch_id,
            frame(spark, [(0,)], "key bigint") if batch_id == 8 else None,
        )
    log.append(batch_df.withColumn("value", lit(99)), 9)
    expected = [(-1, 9), *((batch_id * 10**6, batch_id) for batch_id in range(1, 10))]
    assert to_sorted_rows(log.read()) == expected
    keys_df = frame(spark, [(-1,), (0,), (5,), (3 * 10**6,), (-1,)], "key bigint")
    assert to_sorted_rows(log.rows_matching(keys_df)) == [(-1, 9), (3 * 10**6, 3)]

    expired = [Path(folder).name for folder in log.superseded_folders()]
    shutil.copytree(
        tmp_path / "log", tmp_path / "rest", ignore=shutil.ignore_patterns(*expired)
    )
    assert (
        len(expired) == 8
        and to_sorted_rows(ChangeLog(spark, f"{tmp_path}/rest").read()) == expected
    )


@pytest.fixture(params=["folder", "jdbc"])
def database(request, spark, tmp_path):
    if request.param == "jdbc":
        return embedded_database(spark)
    return FolderDatabase(spark, str(tmp_path))


def test_database_supports_sql_queries_and_string_predicate_pushdown(spark):
    database = embedded_database(spark)
    database.create_table("sites", frame(spark, STATIONS, schemas.STATION_SCHEMA))
    assert to_sorted_rows(database.read_table("sites").filter("sta = 'BBB'")) == [
        STATIONS[1]
    ]
    assert database.read_query("SELECT count(*) AS n FROM sites").first()[0] == len(
        STATIONS
    )


def test_skewed_ids_are_indexed_and_read_in_balanced_partitions(spark):
    database = embedded_database(spark)
    first_id = 1980010100000000
    ids_df = spark.range(4000).selectExpr(
        f"{first_id} + if(id < 3000, id, id * 100000000) AS event_id"
    )
    database.create_table(
        "ids", ids_df.union(frame(spark, [(None,)], "event_id bigint"))
    )
    index_count_sql = "SELECT count(*) AS n FROM sys.sysconglomerates WHERE conglomeratename LIKE 'IDS_%'"
    assert database.read_query(index_count_sql).first()[0] == 1
    range_df = database.read_id_range("ids", first_id, first_id + 10**8)
    for df, total in ((database.read_table("ids"), 4001), (range_df, 3000)):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == total
            and len(partition_sizes) == database.connections > 1
        )
        assert max(partition_sizes) < 1.3 * total / len(partition_sizes)


def test_jdbc_applies_driver_and_options_without_leaking_password_to_spark_conf(spark):
    url = embedded_database(spark).url.replace("tables;create=true", "other")
    # Dummy password, used only in this test.
    settings = {"password": "made-up-password", "options": {"create": "true"}}
    with pytest.raises(Exception, match="no.such.Class"):
        JdbcDatabase(spark, url, jdbc_class="no.such.Class", **settings)
    derby_driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    database = JdbcDatabase(spark, url, jdbc_class=derby_driver, **settings)
    database.create_table("ids", spark.range(3).toDF("event_id"))
    assert database.read_table("ids").count() == 3
    assert "made-up-password" not in spark.conf.getAll.values()


def test_database_url_is_read_from_environment(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    with pytest.raises(ValueError):
        open_database(spark)
    monkeypatch.setenv(URL_ENV_VAR, str(tmp_path))
    open_database(spark).create_table("numbers", spark.range(3))
    assert (tmp_path / "numbers").is_dir()


def test_cluster_requires_shared_folder_and_rejects_embedded_database(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.create_work_folder(spark, "anything")
    with pytest.raises(RuntimeError, match="embedded"):
        embedded_database(spark)
