"""Working directories for queries that run file-based jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tremorline.runtime import create_work_folder, scratch_folder
from tremorline.sources.archive import write_archive
from tremorline.sources.database import FolderDatabase
from tremorline.sources.stations import write_station_list
from tremorline.sources.tables import load_table
from tremorline.sources.text_files import write_text_files


class Workspace:
    """A persistent folder for a job's results and a scratch folder for its unpacked input.

    The landing tables store raw file contents. Unpacking restores the directory layout that the
    jobs read in production, without changing any values.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, results_dir: str, scratch_dir: str
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.scratch = scratch_dir
        self.output = f"{results_dir}/output"
        self.quarantine = f"{results_dir}/quarantine"
        self.database = FolderDatabase(spark, f"{results_dir}/tables")

    def unpack_pickfiles(self) -> str:
        """Write one raw pick file per row of ``pickfiles`` and return the folder path."""
        return self._unpack_files("pickfiles", "file_text")

    def unpack_event_docs(self) -> str:
        """Write one JSON file per row of ``event_docs`` and return the folder path."""
        return self._unpack_files("event_docs", "json_text")

    def unpack_archive(self) -> str:
        """Write ``archive_lines`` as a monthly JSON Lines archive and return its path."""
        path = f"{self.scratch}/archive"
        write_archive(load_table(self.spark, self.data_dir, "archive_lines"), path)
        return path

    def unpack_stations(self) -> str:
        """Write ``stations`` as headerless CSV and return its path."""
        path = f"{self.scratch}/stations"
        write_station_list(load_table(self.spark, self.data_dir, "stations"), path)
        return path

    def _unpack_files(self, table: str, text_column: str) -> str:
        path = f"{self.scratch}/{table}"
        write_text_files(
            load_table(self.spark, self.data_dir, table), text_column, path
        )
        return path


@contextmanager
def workspace(spark: SparkSession, data_dir: str, purpose: str) -> Iterator[Workspace]:
    """Yield a new :class:`Workspace` and delete its scratch folder on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield Workspace(
            spark, data_dir, create_work_folder(spark, purpose), scratch_dir
        )
