"""Station lists: headerless CSV of code, longitude, latitude and depth, in that order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, lit, posexplode, split, trim

from tremorline.functions.columns import evaluate_once
from tremorline.functions.numbers import read_number
from tremorline.schemas import STATION_COLUMNS
from tremorline.sources.folders import Folder
from tremorline.sources.text_files import read_text_files

# Read all fields as strings so that a malformed number does not affect the rest of the row.
_CSV_SCHEMA = ", ".join(f"{name} string" for name in STATION_COLUMNS)
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unmatched quote in a hand-edited list must not consume the following lines. Quoted codes can
# contain line breaks, or be empty rather than null, only in folders with this marker file.
_EXACT_QUOTING_MARKER = "_EXACT_QUOTING"
_EXACT_CSV_OPTIONS = {"multiLine": "true", "lineSep": "\n", "nullValue": "\0"}


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a station CSV file, or a folder of them, into typed columns."""
    quoting_options = (
        _EXACT_CSV_OPTIONS
        if (Folder(spark, path) / _EXACT_QUOTING_MARKER).exists()
        else {}
    )
    reader = spark.read.schema(_CSV_SCHEMA).options(**_CSV_OPTIONS, **quoting_options)
    return reader.csv(path).select(*_cast_station_columns())


def write_station_list(stations_df: DataFrame, path: str) -> None:
    """Write stations to a new folder as CSV that round-trips through :func:`read_station_list`."""
    stations_df.select(*STATION_COLUMNS).write.options(**_CSV_OPTIONS).csv(path)
    Folder(stations_df.sparkSession, path).write_note(
        _EXACT_QUOTING_MARKER, "Quoted fields may span lines.\n"
    )


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of station lists as raw ``(file_path, line_no, csv_line)`` rows."""
    exploded_lines = posexplode(split("file_text", r"\r?\n")).alias("index", "csv_line")
    lines_df = read_text_files(spark, path).select("file_path", exploded_lines)
    return lines_df.select("file_path", (col("index") + 1).alias("line_no"), "csv_line")


def parse_station_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines, adding the station columns and a ``valid`` flag.

    Empty and space-only lines are dropped. A valid line has a code and in-range coordinates.
    """
    non_blank_df = lines_df.filter(trim("csv_line") != "")
    parsed_df = evaluate_once(
        non_blank_df, fields=from_csv("csv_line", _CSV_SCHEMA, _CSV_OPTIONS)
    )
    is_valid = (
        col("sta").isNotNull()
        & col("station_longitude").between(-180, 180)
        & col("station_latitude").between(-90, 90)
    )
    return (
        parsed_df.select(*lines_df.columns, "fields.*")
        .select(*lines_df.columns, *_cast_station_columns())
        .withColumn("valid", coalesce(is_valid, lit(False)))
    )


def _cast_station_columns() -> list[Column]:
    code_col, *numeric_cols = STATION_COLUMNS
    return [
        col(code_col),
        *(read_number(col(name)).alias(name) for name in numeric_cols),
    ]
