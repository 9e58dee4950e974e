"""Load the landing tables: Parquet copies of all data received by the observatory."""

from pyspark.sql import DataFrame, SparkSession

from tremorline import schemas
from tremorline.functions.numbers import finite
from tremorline.sources.folders import Folder

TABLE_SCHEMAS = {
    "pickfiles": schemas.PICKFILE_SCHEMA,
    "event_docs": schemas.EVENT_DOCUMENT_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINE_SCHEMA,
    "stations": schemas.STATION_SCHEMA,
    "station_lines": schemas.STATION_LINE_SCHEMA,
    "quakes": schemas.QUAKE_SCHEMA,
    "pick_feed": schemas.FEED_PICK_SCHEMA,
    "stored_locations": schemas.LOCATION_SCHEMA,
}

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, nulling NaN and infinities in top-level double columns.

    Set ``spread`` before expensive per-row processing. If the table is too small for its scan to
    use half of the cores, it is repartitioned across all of them. ``event_id`` is the partition key
    if present, which avoids another shuffle when grouping by event. Larger tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    df = df.withColumns({c: finite(c) for c, dtype in df.dtypes if dtype == "double"})
    num_cores = spark.sparkContext.defaultParallelism
    if spread and Folder(spark, path).size() < num_cores * _MIN_SPLIT_BYTES / 2:
        return df.repartition(num_cores, *(c for c in df.columns if c == "event_id"))
    return df


def load_catalog(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the ``quakes`` and ``stations`` tables, which most catalog jobs use together."""
    return load_table(spark, data_dir, "quakes", spread), load_table(
        spark, data_dir, "stations"
    )
