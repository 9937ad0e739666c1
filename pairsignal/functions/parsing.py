"""Parsers for the feed's string fields. Each takes a column name and returns null for invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def _as_double(column: str) -> str:
    # A plain cast would also accept "NaN", "1d", hexadecimal and control-character padding. These are all
    # longer than one character, so single-character values (the most common case) skip the regex.
    byte_length = f"octet_length({column})"
    is_safe_to_cast = f"{byte_length} = 1 OR ({byte_length} > 1 AND NOT {column} RLIKE '[^0-9eE.+ -]')"
    return f"try_cast(if({is_safe_to_cast}, {column}, NULL) AS DOUBLE)"


def parse_double(column: str) -> Column:
    """Parse a finite ASCII decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return F.expr(
        f"nullif(nullif({_as_double(column)}, double('inf')), double('-inf'))"
    )


def parse_int(column: str) -> Column:
    """Parse a decimal number and truncate it to a 32-bit integer, or null on overflow."""
    return _parse_integer(column, "INT")


def parse_long(column: str) -> Column:
    """Parse a decimal number and truncate it to a 64-bit integer, or null on overflow. Large values stay exact."""
    return _parse_integer(column, "BIGINT")


def _parse_integer(column: str, sql_type: str) -> Column:
    value = _as_double(column)
    # Truncate long fractions as strings, since rounding could carry into the integer part. Casting a
    # decimal directly to INT has the same risk because it goes through a double.
    truncated = rf"regexp_replace({column}, r'(\.0*+[0-9]{{19}})[0-9]+', '$1')"
    return F.expr(f"""
        CASE WHEN octet_length({column}) > {_DOUBLE_DIGITS} AND abs({value}) >= 1 AND abs({value}) < 1e19
             THEN try_cast(try_cast(try_cast({truncated} AS DECIMAL(38, 19)) AS BIGINT) AS {sql_type})
             ELSE try_cast({value} AS {sql_type}) END""")


def parse_day(column: str) -> Column:
    """Parse exactly eight ASCII digits as a valid ``yyyyMMdd`` date in year 1 or later."""
    date_int = f"try_cast({column} AS INT)"
    # An eight-character value of at least 10000000 can't contain a sign or padding.
    is_digits = rf"{date_int} >= 10000000 OR {column} RLIKE r'\A(?!0000)[0-9]{{8}}'"
    timestamp = f"try_make_timestamp_ntz({date_int} DIV 10000, {date_int} DIV 100 % 100, {date_int} % 100, 0, 0, 0)"
    return F.expr(
        f"CASE WHEN octet_length({column}) = 8 AND ({is_digits}) THEN date({timestamp}) END"
    )


def parse_file_timestamp(column: str) -> Column:
    """Parse a file name's ``yyyyMMddHHmmss`` prefix as a valid UTC timestamp."""
    spans = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    parts = ", ".join(
        f"try_cast(substr({column}, {start}, {width}) AS INT)" for start, width in spans
    )
    return F.expr(rf"""
        CASE WHEN {column} RLIKE r'\A[0-9]{{12}}[0-5][0-9]' AND {column} >= '0001'
             THEN try_make_timestamp({parts}, 'UTC') END""")
