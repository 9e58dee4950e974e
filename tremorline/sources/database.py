"""Storage backends for named result tables: Parquet folders and JDBC databases."""

import json
import os
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.runtime import checkpointed, create_work_folder, is_local_mode
from tremorline.sources.folders import Folder

URL_ENV_VAR = "TREMORLINE_DB_URL"
USER_ENV_VAR = "TREMORLINE_DB_USER"
PASSWORD_ENV_VAR = "TREMORLINE_DB_PASSWORD"
DRIVER_CLASS_ENV_VAR = "TREMORLINE_DB_CLASS"
OPTIONS_ENV_VAR = "TREMORLINE_DB_OPTIONS"

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_ID_LIMITS = (-(2**63), 2**63 - 1)


class TableExistsError(Exception):
    """Raised when a job tries to create a table that already exists."""


class Database(ABC):
    """A store of named tables. Existing tables are never overwritten."""

    @abstractmethod
    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create_table(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a new table, or raise :class:`TableExistsError`."""

    @abstractmethod
    def read_table(self, name: str) -> DataFrame:
        """Read a full table. Filters and projections are pushed down to the source."""

    def require_free(self, name: str) -> None:
        """Fail fast with :class:`TableExistsError` if the table already exists."""
        if self.has_table(name):
            raise TableExistsError(f"table {name} already exists")

    def read_id_range(self, name: str, first_id: int, last_id: int) -> DataFrame:
        """Read the rows whose ``event_id`` is in the given inclusive range."""
        return self.read_table(name).filter(col("event_id").between(first_id, last_id))


class FolderDatabase(Database):
    """A database with one Parquet folder per table. Tables are created atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def has_table(self, name: str) -> bool:
        return (self.root / _validate_identifier(name)).exists()

    def create_table(self, name: str, df: DataFrame) -> None:
        self.require_free(name)
        with (self.root / name).publishing() as staging:
            df.write.parquet(staging.path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.root / _validate_identifier(name)).path)


class JdbcDatabase(Database):
    """A relational database whose JDBC driver is on Spark's classpath.

    ``connections`` limits the number of concurrent tasks per table. ``jdbc_class`` names the driver
    class when it cannot be inferred from the URL, and ``options`` holds additional Spark JDBC
    options or connection properties. Credentials, the driver class and the options (as a JSON
    object) can also be set through environment variables; explicit arguments take precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        connections: int = 8,
        jdbc_class: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        properties = {
            "user": user or os.environ.get(USER_ENV_VAR),
            "password": password or os.environ.get(PASSWORD_ENV_VAR),
            "driver": jdbc_class or os.environ.get(DRIVER_CLASS_ENV_VAR),
        }
        overrides = {
            key: value for key, value in properties.items() if value is not None
        }
        overrides |= json.loads(os.environ.get(OPTIONS_ENV_VAR) or "{}") | dict(
            options or {}
        )
        self._options = {"batchsize": "10000", "fetchsize": "10000"}
        self._options |= {
            k: v if isinstance(v, str) else json.dumps(v) for k, v in overrides.items()
        }
        self._catalog = f"database_{uuid.uuid4().hex}"
        self._load_catalog()

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def create_table(self, name: str, df: DataFrame) -> None:
        """Load a staging table, check its row count, index ``event_id`` if present, then rename it.

        Tasks commit independently, so without staging a failed job would leave a partial table,
        and a task retried after committing would introduce duplicate rows.
        """
        self.require_free(name)
        # Checkpoint first so that the connection limit does not also cap upstream parallelism.
        df = checkpointed(df)
        staging = f"staging_{uuid.uuid4().hex}"
        # Spark maps strings to large-object types by default, which some databases cannot compare.
        columns = (
            f"`{c}` {'varchar(1024)' if dtype == 'string' else dtype}"
            for c, dtype in df.dtypes
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(staging)} ({', '.join(columns)})"
        )
        try:
            df.coalesce(self.connections).writeTo(self._qualified(staging)).append()
            if self._read(staging).count() != df.count():
                raise OSError(
                    f"a repeated task doubled rows of {name}; run the job again"
                )
            if "event_id" in df.columns:
                with self._connection(staging) as (connection, table, event_id):
                    connection.createStatement().execute(
                        f"CREATE INDEX ids_{uuid.uuid4().hex[:24]} ON {table} ({event_id})"
                    )
            self.spark.sql(f"ALTER TABLE {self._qualified(staging)} RENAME TO `{name}`")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(staging)}")

    def read_table(self, name: str) -> DataFrame:
        """Read a full table, range-partitioned by ``event_id`` if it has that column."""
        table = self._read(name)
        return (
            self._read_in_ranges(name, *_ID_LIMITS)
            if "event_id" in table.columns
            else table
        )

    def read_id_range(self, name: str, first_id: int, last_id: int) -> DataFrame:
        df = self._read_in_ranges(name, first_id, last_id)
        return df.filter(col("event_id").between(first_id, last_id))

    def read_query(self, sql: str) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self._options
        )

    def _load_catalog(self) -> None:
        """Load the catalog, which caches its options, then clear credentials from the session."""
        prefix = f"spark.sql.catalog.{self._catalog}"
        options = {"url": self.url, **self._options}
        settings = {prefix: _JDBC_CATALOG} | {
            f"{prefix}.{key}": v for key, v in options.items()
        }
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            self.has_table("any_table")
        finally:
            for key in settings:
                self.spark.conf.unset(key)

    @contextmanager
    def _connection(self, name: str) -> Iterator[tuple]:
        """Yield a raw JDBC connection and the quoted table and ``event_id`` identifiers."""
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(self._options)
        manager = self.spark._jvm.java.sql.DriverManager
        with closing(manager.getConnection(self.url, properties)) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            yield connection, f"{quote}{self._stored_name(name)}{quote}", f"{quote}event_id{quote}"

    def _read_in_ranges(self, name: str, first_id: int, last_id: int) -> DataFrame:
        """Read the full table, partitioned to roughly balance the rows in the given ID range."""
        with self._connection(name) as (connection, table, event_id):
            stats_query = connection.prepareStatement(
                f"SELECT MIN({event_id}), MAX({event_id}), COUNT(*) FROM {table} "
                f"WHERE {event_id} BETWEEN ? AND ?"
            )

            def get_range_stats(low: int, high: int) -> tuple[int, ...]:
                stats_query.setLong(1, low)
                stats_query.setLong(2, high)
                result = stats_query.executeQuery()
                result.next()
                return tuple(result.getLong(column) for column in (1, 2, 3))

            bounds = compute_partition_bounds(
                get_range_stats, first_id, last_id, self.connections
            )
        predicates = [
            f"{event_id} >= {low} AND {event_id} < {high}"
            for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{event_id} < {bounds[0]} OR {event_id} IS NULL",
                f"{event_id} >= {bounds[-1]}",
            ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=self._options
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.table(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{self._catalog}.`{self._stored_name(name)}`"

    def _stored_name(self, name: str) -> str:
        # Derby uppercases table names on rename.
        return _validate_identifier(
            name.upper() if self.url.startswith("jdbc:derby:") else name
        )


def compute_partition_bounds(
    get_range_stats: Callable[[int, int], tuple[int, ...]],
    first_id: int,
    last_id: int,
    n_partitions: int,
) -> list[int]:
    """Return IDs that split a range into at most ``n_partitions`` of similar size, despite skew.

    ``get_range_stats`` returns the minimum ID, maximum ID and row count of a range. Only ranges
    containing a boundary are bisected, and only until they hold a small fraction of a partition.
    """
    pending = [get_range_stats(first_id, last_id)]
    partition_size = pending[0][2] / n_partitions
    rows_seen = 0
    bounds = []
    while pending and len(bounds) < n_partitions - 1:
        low, high, count = pending.pop()
        target_rows = partition_size * (len(bounds) + 1)
        if (
            rows_seen + count > target_rows
            and count > partition_size / 4
            and low < high
        ):
            middle = (low + high) // 2
            pending += [get_range_stats(middle + 1, high), get_range_stats(low, middle)]
            continue
        if rows_seen and rows_seen + count / 2 > target_rows:
            bounds.append(low)
        rows_seen += count
    return bounds


def open_database(
    spark: SparkSession, address: str | None = None, **jdbc_kwargs: object
) -> Database:
    """Open the database at a ``jdbc:`` URL or folder path, defaulting to ``TREMORLINE_DB_URL``.

    Additional keyword arguments are passed to :class:`JdbcDatabase`.
    """
    address = address or os.environ.get(URL_ENV_VAR)
    if not address:
        raise ValueError(f"name a database or set {URL_ENV_VAR}")
    if address.startswith("jdbc:"):
        return JdbcDatabase(spark, address, **jdbc_kwargs)
    return FolderDatabase(spark, address)


def open_jdbc_database(spark: SparkSession, url: str | None = None) -> JdbcDatabase:
    """Open the database at ``url`` or ``TREMORLINE_DB_URL``, falling back to an embedded one."""
    url = url or os.environ.get(URL_ENV_VAR)
    return JdbcDatabase(spark, url) if url else embedded_database(spark)


def embedded_database(spark: SparkSession) -> JdbcDatabase:
    """Create an embedded Derby database in the Spark process, for testing without a server.

    Requires local mode because other processes cannot access the database.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot share an embedded database: set {URL_ENV_VAR}"
        )
    db_dir = Folder(spark, create_work_folder(spark, "embedded-database")).absolute
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    return JdbcDatabase(spark, f"jdbc:derby:{db_dir}/tables;create=true", connections=4)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name
