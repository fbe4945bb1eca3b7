"""A parallel reader for CSV files of any size and width that preserves record order within each file.

Spark's CSV reader applies one schema to all files, and reads each file in a single task if quoted fields may contain
newlines. This reader scans files as plain text lines, then reassembles the few multiline records.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lotfolio.operators.ordered import OrderedGroups, highest, lowest, total
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.runtime import release, written_out
from lotfolio.sources.listing import (
    listed_files,
    normalize_location,
    packing_small_files,
    file_position_columns,
)

_QUOTED_TEXT = '"(?:[^"]++|"")*+'


class CsvFiles(NamedTuple):
    """``files`` has every file's ``location``; ``records`` has each non-empty ``record`` and its ``position``."""

    files: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with a ``separator`` such as ``,`` or ``;``, optional quoting, and quotes escaped by doubling."""

    separator: str

    @property
    def field(self) -> str:
        """The regex for one field: either a fully quoted value or any text up to the next separator."""
        return rf'(?>{_QUOTED_TEXT}"(?![^{self.separator}\n])|[^{self.separator}\n]*+)'

    def records_in(self, text: Column) -> Column:
        """Split text with LF line endings into its non-empty records."""
        return regexp_extract_all(
            text, lit(rf"(?=[^\n]){self.field}(?:{self.separator}{self.field})*+"), 0
        )

    def fields_of(self, record: str) -> Column:
        """Split a record into its unquoted field values."""
        terminated = concat(record, lit(self.separator))
        pattern = f"({self.field}){self.separator}"
        return transform(regexp_extract_all(terminated, lit(pattern), 1), unquoted)

    def read(self, spark: SparkSession, folder: str) -> CsvFiles:
        """Read the UTF-8 ``.csv`` files in a folder. Lines may end in LF or CRLF, and a byte-order mark is ignored."""
        scan = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv")
        with packing_small_files(spark):
            lines = written_out(
                scan.select(*file_position_columns(), col("value").alias("line"))
            )
        records = lines.withColumn("part", lit(0))
        multiline_files = broadcast_if_small(
            lines.filter(self._ends_in_quotes(col("line")))
            .select("location")
            .distinct()
        )
        if not multiline_files.isEmpty():
            reassembled = self._joined(
                lookup_join(lines, multiline_files, "location", "left_semi")
            )
            records = lookup_join(
                records, multiline_files, "location", "left_anti"
            ).unionByName(reassembled)
        position = struct("block", "row", "part").alias("position")
        record = _strip_trailing_cr(col("line"))
        records = written_out(
            records.select("location", position, record.alias("record")).filter(
                "record != ''"
            )
        )
        release(lines)
        return CsvFiles(listed_files(scan).select(normalize_location("uri")), records)

    def _ends_in_quotes(self, line: Column) -> Column:
        unclosed = rf"{_QUOTED_TEXT}\z"
        pattern = f"^(?:(?!{unclosed}){self.field}{self.separator})*+{unclosed}"
        return line.contains('"') & _strip_trailing_cr(line).rlike(pattern)

    def _joined(self, lines: DataFrame) -> DataFrame:
        """Merge the lines spanned by a quoted field into one record. An unterminated quote merges no lines.

        Each line either sets the quote state regardless of its initial state, preserves it, or toggles it. The state
        therefore follows from the last line that set it and the number of toggles since. Both are running
        aggregates, computed in slices.
        """
        line = col("line")
        position = struct("block", "row")
        toggles = col("flips")
        from_outside = self._ends_in_quotes(line)
        from_inside = self._ends_in_quotes(concat(lit('"'), line))
        file_groups = OrderedGroups.fit(lines, ["location"], ["block", "row"])
        lines = file_groups.through(
            lines, flips=total((from_outside & ~from_inside).cast("int"))
        )
        known_state = struct(
            position.alias("position"),
            (from_outside.cast("int") + toggles).alias("state"),
        )
        lines = file_groups.through(
            lines, known=highest(when(from_outside == from_inside, known_state))
        )
        lines = lines.withColumn(
            "end", when((coalesce("known.state", lit(0)) + toggles) % 2 == 0, position)
        )
        lines = file_groups.after(lines, next_end=lowest("end"))

        text = array_join(
            sort_array(collect_list(struct("block", "row", "line")))["line"], "\n"
        )
        spans = lines.groupBy(
            "location", coalesce("end", "next_end", position).alias("last")
        ).agg(text.alias("text"))
        records = posexplode(self.records_in(_strip_trailing_cr(col("text")))).alias(
            "part", "line"
        )
        return spans.select("location", "last.*", records)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its inner quotes. Unquoted fields are returned unchanged."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def header_record() -> Column:
    """Return an aggregate expression for the ``position`` and ``record`` of a file's header."""
    return F.min(struct("position", "record"))


def _strip_trailing_cr(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")
