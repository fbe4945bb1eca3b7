"""Input tables, validated against their declared schemas when opened."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotfolio.files import exists, is_directory, qualify_path, size_in_bytes
from lotfolio.runtime import batch_bytes
from lotfolio.schemas import INPUT_SCHEMAS, Schema, conform_to_schema, to_ddl
from lotfolio.sources.parquet_checks import (
    read_validated_stream,
    require_columns_in_every_file,
)

log = logging.getLogger(__name__)

# Metal, futures symbol and troy ounces per quoted unit; copper is quoted by the pound.
STANDARD_INSTRUMENTS = [
    ("gold", "GC=F", 1.0),
    ("silver", "SI=F", 1.0),
    ("copper", "HG=F", 14.5833),
]
_DEFAULT_ROWS = {
    "instruments": STANDARD_INSTRUMENTS,
    "excluded_assets": [],
    "metal_prices": [],
}


class Tables(ABC):
    """Access to input tables by name, e.g. ``tables["buys"]``.

    Opening a table that is unreadable or missing a declared column raises an error.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.only(name, *INPUT_SCHEMAS[name])

    def only(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table without requiring its other declared columns."""
        if (name, *columns) not in self._opened:
            schema = {column: INPUT_SCHEMAS[name][column] for column in columns}
            self._opened[name, *columns] = conform_to_schema(
                self._open(name, schema), schema, name
            )
        return self._opened[name, *columns]

    @property
    def ledgers(self) -> tuple[DataFrame, DataFrame]:
        """The buy and sell ledgers."""
        return self["buys"], self["sells"]

    @property
    def pooled_ledgers(self) -> tuple[DataFrame, DataFrame]:
        """The buy and sell ledgers, pruned to the columns needed to value a single portfolio."""
        common_cols = "asset", "trade_ts", "quantity"
        return self.only(
            "buys", "trade_id", *common_cols, "unit_price", "fee"
        ), self.only("sells", *common_cols)

    def replacing(self, **replacements: DataFrame) -> "Tables":
        """Return an overlay that replaces the named tables with the given DataFrames."""
        return _OverlayTables(replacements, self)

    @abstractmethod
    def _open(self, name: str, schema: Schema) -> DataFrame:
        """Read the raw source table, with at least the columns in ``schema``."""


class _OverlayTables(Tables):
    def __init__(self, replacements: Mapping[str, DataFrame], fallback: Tables):
        super().__init__(fallback.spark)
        self._replacements = replacements
        self._others = fallback

    def _open(self, name: str, schema: Schema) -> DataFrame:
        return (
            self._replacements[name]
            if name in self._replacements
            else self._others.only(name, *schema)
        )


class CatalogTables(Tables):
    """Input tables read from the session catalog if listed in ``catalog_names``, otherwise from ``fallback``.

    Ledgers that are bucketed by account and asset are netted per account without a shuffle.
    """

    def __init__(self, catalog_names: Mapping[str, str], fallback: Tables):
        super().__init__(fallback.spark)
        if unknown := catalog_names.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"Unknown input tables: {', '.join(sorted(unknown))}")
        self._names = dict(catalog_names)
        self._others = fallback

    def __repr__(self) -> str:
        return f"CatalogTables({self._names!r}, {self._others!r})"

    def _open(self, name: str, schema: Schema) -> DataFrame:
        return (
            self.spark.read.table(self._names[name])
            if name in self._names
            else self._others.only(name, *schema)
        )


class ParquetTables(Tables):
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory of files.

    With ``use_defaults``, three tables are optional: ``excluded_assets`` and ``metal_prices`` default
    to empty, and ``instruments`` defaults to ``STANDARD_INSTRUMENTS``.
    """

    def __init__(self, spark: SparkSession, folder: str, use_defaults: bool = False):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.use_defaults = use_defaults

    def __repr__(self) -> str:
        return f"ParquetTables({self.folder!r}, use_defaults={self.use_defaults})"

    def _open(self, name: str, schema: Schema) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if self.use_defaults and name in _DEFAULT_ROWS and not exists(self.spark, path):
            log.warning(
                "There is no %s; using %d default rows", path, len(_DEFAULT_ROWS[name])
            )
            return self.spark.createDataFrame(
                _DEFAULT_ROWS[name], to_ddl(INPUT_SCHEMAS[name])
            )
        df = self.spark.read.parquet(path)
        require_columns_in_every_file(df, path, schema, name)
        return df

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and newly arriving files in size-limited micro-batches.

        A file with a missing column fails the stream before its batch is written.
        """
        path = f"{self.folder}/{name}.parquet"
        schema = INPUT_SCHEMAS[name]
        if size_in_bytes(self.spark, path):
            self._open(name, schema)
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", batch_bytes(self.spark)
        )
        if is_directory(self.spark, path):
            return read_validated_stream(
                reader, qualify_path(self.spark, path), schema, name
            )
        # The file source requires a directory or a glob, so match a single file (validated above) with a glob.
        return reader.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{{{name}}}.parquet"
        )
