"""JDBC access to relational databases: parallel reads, and transactions for the sinks."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lotfolio.runtime import unique_folder_path, is_local, written_out
from lotfolio.schemas import Schema, conform_to_schema, require_column_names
from lotfolio.sources.database_ranges import TableProfile, quoted, range_predicates
from lotfolio.sources.tables import Tables

JDBC_URL = "spark.lotfolio.jdbcUrl"

# SQL type names that differ from Spark's, by JDBC subprotocol. "key" is a string column in a primary key.
# Derby converts every TIMESTAMP through the JVM's time zone, which shifts times that fall in a daylight
# saving gap, so local timestamps are stored as text in Derby.
_STANDARD_TYPES = {
    "string": "TEXT",
    "key": "VARCHAR(400)",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_DIALECT_TYPES = {
    "derby": {"string": "CLOB", "key": "VARCHAR(4000)", "timestamp_ntz": "VARCHAR(32)"},
    "sqlserver": {
        "string": "NVARCHAR(MAX)",
        "key": "NVARCHAR(400)",
        "timestamp_ntz": "DATETIME2",
    },
}
_SPLIT_COLUMN = '"_split"'


@dataclass(frozen=True)
class Database:
    """A JDBC database that Spark accesses with at most ``connections`` concurrent connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def __repr__(self) -> str:
        """Identify the database without exposing its URL, which may contain a password."""
        return f"Database({hashlib.sha256(self.url.encode()).hexdigest()[:12]})"

    @property
    def dialect(self) -> str:
        """The subprotocol of the URL, such as ``derby`` or ``sqlserver``."""
        return self.url.split(":")[1]

    def sql_type(self, dtype: str) -> str:
        """Return this database's SQL type for a Spark type."""
        return {**_STANDARD_TYPES, **_DIALECT_TYPES.get(self.dialect, {})}.get(
            dtype, dtype.upper()
        )

    def read(
        self,
        table: str,
        schema: Schema,
        columns: Mapping[str, str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a whole table in range partitions of equal row count, one per connection.

        ``split_by`` is the source column to partition on and need not be among the selected columns. If it is
        omitted, the primary key is tried first, then the other columns. ``columns`` provides SQL expressions for
        columns that the table lacks or names differently. Local timestamps are transferred as text, because
        JDBC would shift them by the JVM's time zone.
        """
        columns = columns or {}
        with self.transaction() as statement:
            profile = TableProfile(statement, table, self.dialect)
            require_column_names(
                {*columns, *map(str.lower, profile.columns), *profile.columns},
                schema,
                table,
            )
            split_by, split_points = profile.even_cuts(self.connections, split_by)

        source_exprs = {name: columns.get(name, quoted(name)) for name in schema}
        for name, dtype in schema.items():
            if dtype == "timestamp_ntz":
                source_exprs[name] = (
                    f"CAST(CAST({source_exprs[name]} AS {self.sql_type(dtype)}) AS VARCHAR(32))"
                )
        projection = [
            f"{expr} AS {quoted(name)}" for name, expr in source_exprs.items()
        ]
        if split_points:
            projection.append(f"{quoted(split_by)} AS {_SPLIT_COLUMN}")
        df = self.query(
            f"SELECT {', '.join(projection)} FROM {table}",
            range_predicates(_SPLIT_COLUMN, split_points),
        )
        return conform_to_schema(df, schema, table)

    def query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Push a query down to the database, with one partition per entry in ``predicates`` if any are given."""
        options = {
            name: str(value)
            for name, value in {"fetchsize": 10_000, **self.options}.items()
        }
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) q",
            predicates=list(predicates) or None,
            properties=options,
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed by the database."""
        return self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` in parallel. Each task commits independently, so this is intended for staging tables."""
        df.write.options(**self.options, numPartitions=self.connections).jdbc(
            self.url, table, mode="append"
        )

    def sql_state(self, error: Py4JJavaError) -> str | None:
        """Return the five-character SQLSTATE of a database error, or ``None`` for any other error."""
        cause = error.java_exception
        is_sql_exception = is_instance_of(
            self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
        )
        return cause.getSQLState() if is_sql_exception else None

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.lotfolio.jdbcUrl``.

    If it is unset, a local session gets a new embedded Derby database, accessible only to this process.
    """
    url = spark.conf.get(JDBC_URL, None)
    if url:
        return Database(spark, url)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL} to a database that all executors can reach."
        )
    folder = urlparse(unique_folder_path(spark, "database")).path
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}.log")
    return Database(spark, f"jdbc:derby:{folder};create=true")


@dataclass(frozen=True)
class TableSource:
    """The source table and read options for an input, as passed to ``Database.read``."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None


class DatabaseTables(Tables):
    """Input tables read from a database if listed in ``sources``, and from ``fallback`` otherwise.

    Each database table is snapshotted to the shared folder when opened. It is therefore read only once, and
    every step of a job sees the same rows even if trades are booked in the meantime.
    """

    def __init__(
        self, database: Database, sources: Mapping[str, TableSource], fallback: Tables
    ):
        super().__init__(database.spark)
        self._database = database
        self._sources = sources
        self._others = fallback

    def __repr__(self) -> str:
        return (
            f"DatabaseTables({self._database!r}, {self._sources!r}, {self._others!r})"
        )

    def _open(self, name: str, schema: Schema) -> DataFrame:
        if source := self._sources.get(name):
            return written_out(
                self._database.read(
                    source.table, schema, source.columns, source.split_by
                )
            )
        return self._others.only(name, *schema)
