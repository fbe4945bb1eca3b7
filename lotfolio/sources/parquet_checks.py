"""Validate that every file of a Parquet table has the required columns, including nested fields.

Spark infers a table's schema from one file and silently reads null for columns missing from the others. To
detect this, the executors read each file's footer with Arrow. On file systems that only Spark can open, the
table is instead read with a sentinel default for each column and scanned for those sentinels.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from lotfolio.files import arrow_can_open as _arrow_can_open
from lotfolio.files import literal_pattern
from lotfolio.schemas import Schema, to_ddl, require_columns, require_column_names
from lotfolio.sources.listing import count_files, listed_files


def require_columns_in_every_file(
    rows: DataFrame, path: str, schema: Schema, table_name: str
) -> None:
    """Raise ``SchemaError`` if a file of ``rows``, read from ``path``, lacks a column or nested field of ``schema``."""
    require_columns(rows, schema, table_name)
    required = _required_field_paths(schema)
    require_column_names(_present_field_paths(rows, schema), required, table_name)
    if count_files(rows) == 1:
        return

    def check_footers(batches):
        for batch in batches:
            footers = ((uri, _footer_columns(uri)) for uri in batch["uri"].to_pylist())
            failures = [
                (uri, present)
                for uri, present in footers
                if not set(required).issubset(present or ())
            ]
            if failures:
                uris, columns = zip(*failures)
                yield pa.record_batch(
                    {"uri": uris, "columns": pa.array(columns, pa.list_(pa.string()))}
                )

    failures_df = listed_files(rows).mapInArrow(
        check_footers, "uri string, columns array<string>"
    )
    if failure := failures_df.orderBy(isnull("columns"), "uri").first():
        if failure.columns is not None:
            require_column_names(
                failure.columns, required, f"{table_name} file {failure.uri}"
            )
        for (uri,) in _find_suspect_files(rows, path, schema).toLocalIterator():
            file_df = rows.sparkSession.read.parquet(literal_pattern(unquote(uri)))
            require_column_names(
                _present_field_paths(file_df, schema),
                required,
                f"{table_name} file {uri}",
            )


def read_validated_stream(
    reader: DataStreamReader, folder: str, schema: Schema, table_name: str
) -> DataFrame:
    """Stream the Parquet files in ``folder``, failing a micro-batch if any of its files is missing a column.

    Validation runs in a separate branch that receives only each file's first row and emits no rows,
    so the data itself stays in the JVM.
    """
    fields = StructType.fromDDL(to_ddl(schema)).fields
    required = _required_field_paths(schema)
    use_footers = _arrow_can_open(folder)
    rows = reader.schema(
        StructType(fields if use_footers else list(map(_with_sentinel_default, fields)))
    ).parquet(folder)
    rows = rows.select(*schema, "_metadata.file_path", "_metadata.row_index")
    checks = (
        []
        if use_footers
        else [
            when(_is_sentinel(field), field.name)
            for field in fields
            if _sentinel_sql(field)
        ]
    )

    def validate_files(batches):
        for batch in batches:
            for uri, missing in zip(*batch.to_pydict().values()):
                columns = (
                    _footer_columns(uri)
                    if use_footers
                    else set(required).difference(missing)
                )
                if columns is None:
                    raise OSError(
                        f"The footer of {table_name} file {uri} cannot be read."
                    )
                require_column_names(columns, required, f"{table_name} file {uri}")
        return iter(())

    files_df = rows.where("row_index = 0").select(
        "file_path", array(*checks).cast("array<string>").alias("missing")
    )
    return files_df.mapInArrow(validate_files, to_ddl(schema)).union(
        rows.select(*schema)
    )


def _field_paths(fields: Iterable[pa.Field], prefix: str = "") -> Iterator[str]:
    """Yield each field's name and the dotted paths of its nested fields, including those in collection elements."""
    for field in fields:
        yield prefix + field.name
        data_type = field.type
        while hasattr(data_type, "value_type"):
            data_type = data_type.value_type
        if pa.types.is_struct(data_type):
            yield from _field_paths(data_type, f"{prefix}{field.name}.")


def _is_nested(schema: Schema) -> bool:
    return any("struct<" in data_type for data_type in schema.values())


def _required_field_paths(schema: Schema) -> Sequence[str]:
    return list(
        _field_paths(to_arrow_schema(StructType.fromDDL(to_ddl(schema))))
        if _is_nested(schema)
        else schema
    )


def _present_field_paths(rows: DataFrame, schema: Schema) -> Sequence[str]:
    if not _is_nested(schema):
        return rows.columns
    return list(
        _field_paths(
            to_arrow_schema(
                StructType([field for field in rows.schema if field.name in schema])
            )
        )
    )


def _footer_columns(uri: str) -> list[str] | None:
    """Return the field paths in a file's footer, or ``None`` if Arrow cannot read it."""
    try:
        file_system, path = FileSystem.from_uri(uri)
        return list(_field_paths(pq.read_schema(path, filesystem=file_system)))
    except (OSError, pa.ArrowException):
        return None


def _find_suspect_files(rows: DataFrame, path: str, schema: Schema) -> DataFrame:
    """Find files with a sentinel value or an all-null nested field, using only Spark.

    Footer statistics rule out sentinels in a valid file, so only nested and ``timestamp_ntz`` columns,
    for which Spark does not use statistics, are scanned.
    """
    uri = col("_metadata.file_path").alias("uri")
    fields = list(filter(_sentinel_sql, (rows.schema[n] for n in schema)))
    ntz_fields = [
        field for field in fields if isinstance(field.dataType, TimestampNTZType)
    ]
    suspect_dfs = [rows.select(uri).limit(0)]
    for group in filter(
        None, (ntz_fields, [field for field in fields if field not in ntz_fields])
    ):
        sentinel_df = rows.sparkSession.read.schema(
            StructType(list(map(_with_sentinel_default, group)))
        ).parquet(path)
        suspect_dfs.append(
            sentinel_df.where(reduce(or_, map(_is_sentinel, group))).select(uri)
        )
    if nested_paths := [
        name for name in _required_field_paths(schema) if name not in schema
    ]:
        is_absent = reduce(
            or_, (count_if(exists(name, isnotnull)) == 0 for name in nested_paths)
        )
        suspect_dfs.append(
            rows.groupBy(uri)
            .agg(is_absent.alias("is_absent"))
            .where("is_absent")
            .select("uri")
        )
    return reduce(DataFrame.union, suspect_dfs).distinct()


def _with_sentinel_default(field: StructField) -> StructField:
    defaults = (
        dict.fromkeys(["CURRENT_DEFAULT", "EXISTS_DEFAULT"], sql)
        if (sql := _sentinel_sql(field))
        else None
    )
    return StructField(field.name, field.dataType, True, defaults)


def _is_sentinel(field: StructField) -> Column:
    return col(field.name) == expr(_sentinel_sql(field))


def _sentinel_sql(field: StructField) -> str | None:
    """Return SQL for a sentinel value unlikely to occur in real data, or ``None`` if the type is unsupported."""
    match data_type := field.dataType:
        case StringType():
            literal = "\U0010ffff missing"
        case DateType() | TimestampType() | TimestampNTZType():
            literal = "9999-11-23"
        case DecimalType():
            literal = f"-{'8' * (data_type.precision - data_type.scale)}.0"
        case ByteType() | ShortType():
            literal = "-127"
        case NumericType():
            literal = "-2147483392"
        case _:
            return None
    return f"CAST('{literal}' AS {data_type.simpleString()})"
