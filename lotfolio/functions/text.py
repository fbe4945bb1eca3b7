"""Column expressions for cleaning, parsing and formatting strings."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    format_number,
    lit,
    lower,
    nullif,
    pandas_udf,
    when,
)

from lotfolio.schemas import TRADE_DECIMAL

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` ignores."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Apply ``strip`` and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for comparison: strip whitespace, apply Unicode NFC and convert to lowercase."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return lower(normalize_nfc(strip(name)))


def parse_decimal(text: Column) -> Column:
    """Parse a trimmed number in plain or scientific notation, returning null for invalid input.

    Values are rounded to six decimal places, with ties away from zero. The magnitude is checked as a
    double first, because a decimal cast would try to expand every digit of ``1e-999999999`` and would
    reject ``0e50`` as an overflow.
    """
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-7, lit("0")).when(magnitude < 1e13, text)
    return when(text.rlike(_NUMBER_PATTERN), bounded_text.try_cast(TRADE_DECIMAL))


def parse_timestamp(text: Column) -> Column:
    """Parse a trimmed ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or null if invalid."""
    return when(text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def money_text(amount: Column | str) -> Column:
    """Format an amount like ``-1,234.50``, regardless of locale."""
    return format_number(amount, 2)
