"""A parallel reader for JSON objects of any size that preserves member order within each file.

Spark's JSON reader parses an object as one record in a single task. This reader splits each file on commas, even
if it is all one line, then reassembles the fragments that were split inside a key or value. Each member is wrapped
in its own brackets and parsed independently as a *part*. A file is valid if all of its parts are valid.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_json,
    inline,
    isnull,
    json_array_length,
    lit,
    map_entries,
    max_by,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from lotfolio.functions.text import strip_to_null
from lotfolio.operators.ordered import OrderedGroups, total
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.runtime import release, written_out
from lotfolio.sources.listing import (
    listed_files,
    normalize_location,
    packing_small_files,
    file_position_columns,
)

_ESCAPE = r"(?s)\\."
_STRING = '"[^"]*+"?'
_OPENING, _CLOSING = r"[\[{]", r"[\]}]"
_EMPTY_BRACKETS = rf"^\s*+{_OPENING}\s*+{_CLOSING}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EMPTY = "empty file"
_INVALID = "not valid JSON"
_NO_OBJECT = "not a JSON object"


class JsonFiles(NamedTuple):
    """``files`` has every file's ``location``, and a rejection ``reason`` if it is not a single valid object.

    ``members`` has the ``location``, ``position``, ``key`` and ``value`` of each member in the valid files.
    """

    files: DataFrame
    members: DataFrame


def parse_members(text: str) -> Column:
    """Parse a JSON object into ``key``/``value`` entries, keeping duplicate keys. Return null for any other text."""
    return map_entries(from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))


def rejection_reason(text: str, members: str) -> Column:
    """Return why ``text`` is not exactly one JSON object, or null if it is. ``members`` is from ``parse_members``."""
    return (
        when(strip_to_null(text).isNull(), _EMPTY)
        .when(~_is_single_value(text), _INVALID)
        .when(
            isnull(members),
            when(col(text).rlike(r"^\s*+\{"), _INVALID).otherwise(_NO_OBJECT),
        )
    )


def read_objects(spark: SparkSession, folder: str) -> JsonFiles:
    """Read the UTF-8 ``.json`` files in a folder. Only a single member has to fit in a task's memory."""
    scan = spark.read.text(folder, lineSep=",", pathGlobFilter="*.json")
    fragments = scan.select(
        *file_position_columns(), "_metadata.file_size", col("value").alias("piece")
    )
    with packing_small_files(spark):
        fragments = written_out(_add_delimiter_counts(fragments))
    with_state = written_out(_add_parser_state(fragments))
    stats = broadcast_if_small(_summarize_file_structure(with_state))
    parts = written_out(
        _parse_parts(
            lookup_join(with_state, stats.filter("is_balanced"), "location", "inner")
        )
    )
    release(fragments, with_state)

    most_severe_error = max_by("reason", col("reason") == _INVALID).alias("flaw")
    errors = parts.dropna(subset="reason").groupBy("location").agg(most_severe_error)
    reason = (
        when(isnull("is_balanced"), _EMPTY)
        .when(~col("is_balanced"), _INVALID)
        .otherwise(col("flaw"))
    )
    files = (
        listed_files(scan)
        .select(normalize_location("uri"))
        .join(stats, "location", "left")
        .join(errors, "location", "left")
    )
    files = broadcast_if_small(files.select("location", reason.alias("reason")))
    accepted = lookup_join(
        parts, files.filter("reason IS NULL"), "location", "left_semi"
    )
    return JsonFiles(
        files,
        accepted.select("location", col("part").alias("position"), inline("members")),
    )


def _add_delimiter_counts(fragments: DataFrame) -> DataFrame:
    """Add each fragment's quote count, and its change in nesting depth if it starts outside or inside a string."""
    without_escapes = regexp_replace("piece", _ESCAPE, "")

    def get_depth_delta(text: Column) -> Column:
        without_strings = regexp_replace(text, _STRING, "")
        delta = _count(without_strings, _OPENING) - _count(without_strings, _CLOSING)
        return when(col("piece").rlike(f"{_OPENING}|{_CLOSING}"), delta).otherwise(0)

    deltas = {
        "rise_from_outside": get_depth_delta(without_escapes),
        "rise_from_string": get_depth_delta(concat(lit('"'), without_escapes)),
    }
    return fragments.withColumns({"quotes": _count(without_escapes, '"'), **deltas})


def _add_parser_state(fragments: DataFrame) -> DataFrame:
    """Add each fragment's initial state (``in_string``, ``depth``), depth change (``rise``) and ``part`` number.

    The preceding quote count identifies brackets inside strings, and the remaining brackets determine which commas
    end a member. Quote count, depth and part number are running totals, so large files are processed in slices.
    """
    file_groups = OrderedGroups.fit(fragments, ["location"], ["block", "row"])
    fragments = file_groups.before(fragments, quotes_before=total("quotes"))
    fragments = fragments.withColumn(
        "in_string", (col("quotes_before") % 2).eqNullSafe(1)
    )
    fragments = fragments.withColumn(
        "rise", expr("if(in_string, rise_from_string, rise_from_outside)")
    )
    fragments = file_groups.before(fragments, depth=total("rise"))
    return file_groups.through(
        fragments,
        part=total(expr("int(depth IS NULL OR depth <= 1 AND NOT in_string)")),
    )


def _summarize_file_structure(fragments: DataFrame) -> DataFrame:
    """Return each file's number of ``parts``, an ``is_array`` flag, and the structural check ``is_balanced``.

    The scan drops a byte-order mark and a trailing comma. Both are invalid and are detected from the file size.
    """
    is_closed = (F.sum("quotes") % 2 == 0) & (F.sum("rise") == 0)
    is_single_value = count_if((col("depth") < 1) & ~col("in_string")) == 0
    matches_file_size = F.sum(octet_length("piece") + 1) == F.max("file_size") + 1
    return fragments.groupBy("location").agg(
        F.max("part").alias("parts"),
        bool_or(isnull("depth") & col("piece").rlike(r"^\s*+\[")).alias("is_array"),
        (is_closed & is_single_value & matches_file_size).alias("is_balanced"),
    )


def _parse_parts(fragments: DataFrame) -> DataFrame:
    """Parse each ``part`` into its ``members`` (at most one) and its rejection ``reason``, if any."""
    body = array_join(
        sort_array(collect_list(struct("block", "row", "piece")))["piece"], ","
    )
    opening = expr("CASE WHEN part = 1 THEN '' WHEN is_array THEN '[' ELSE '{' END")
    closing = expr("CASE WHEN part = parts THEN '' WHEN is_array THEN ']' ELSE '}' END")
    parts = fragments.groupBy("location", "part", "parts", "is_array").agg(
        concat(opening, body, closing).alias("text")
    )
    has_stray_comma = (col("parts") > 1) & col("text").rlike(_EMPTY_BRACKETS)
    reason = when(has_stray_comma, _INVALID).otherwise(
        rejection_reason("text", "members")
    )
    return parts.withColumn("members", parse_members("text")).select(
        "location", "part", "members", reason.alias("reason")
    )


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _is_single_value(text: str) -> Column:
    """Check for exactly one JSON value by wrapping the text in arrays, since ``from_json`` ignores trailing content."""
    length, padded_length = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return length.eqNullSafe(1) & padded_length.eqNullSafe(2)
