"""Parsing of order moment text and numeric text into typed columns.

Exports write moments as local time like ``1/31/2021 7:05:09 PM``: month
first, no zero padding, a 12-hour clock.  Anything else (ISO text, empty
text, impossible dates such as 2/30/2021, a missing AM/PM) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of an exported moment: one or two digits for month, day, hour and
# minute, two for seconds, and an AM/PM marker.
MOMENT_FORMAT = "M/d/yyyy h:m:ss a"

# Column-name fragments that select columns for moment parsing and for
# numeric parsing (case-sensitive substrings, as the staging rules state).
MOMENT_NAME_PARTS = ("moment", "date", "created")
NUMERIC_NAME_PARTS = ("lat", "lng", "amount", "fee", "cost", "time")

# Shape of an exported moment; the parser's case-insensitive AM/PM is
# narrowed to the upper-case markers the exports use.
MOMENT_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{2} (AM|PM)$"

# An optionally signed decimal number with an optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_moment(col: Column | str, fmt: str = MOMENT_FORMAT) -> Column:
    """Parse text into ``timestamp_ntz``; unparseable text becomes null.

    ``from_csv`` with ``timestampNTZFormat`` parses strictly and never
    consults the session time zone, unlike ``try_to_timestamp`` which would
    shift wall-clock times that fall into a daylight-saving gap.  The
    separator and quote are set to control characters the values never hold.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if fmt == MOMENT_FORMAT:
        text = F.when(text.rlike(MOMENT_SHAPE), text)
    parsed = F.from_csv(
        text,
        "t timestamp_ntz",
        {"timestampNTZFormat": fmt, "sep": "\u0001", "quote": "\u0000",
         "mode": "PERMISSIVE"},
    )
    return parsed["t"]


def parse_number(col: Column | str) -> Column:
    """Strict text-to-double: only plain decimal numbers survive.

    ``try_cast`` alone would accept ``1d``, ``1f`` and ``NaN``; the pattern
    guard rejects them, and ``1,5`` or free text become null too.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_moment_column(name: str) -> bool:
    return any(part in name for part in MOMENT_NAME_PARTS)


def is_numeric_column(name: str) -> bool:
    """Numeric by name, unless the moment rule claims the column first."""
    return not is_moment_column(name) and any(p in name for p in NUMERIC_NAME_PARTS)


def moment_sql(column: str) -> str:
    """DuckDB expression with the semantics of ``parse_moment`` (for oracles)."""
    return (f"CASE WHEN regexp_full_match(CAST({column} AS VARCHAR), "
            f"'{MOMENT_SHAPE[1:-1]}') THEN try_strptime(CAST({column} AS VARCHAR), "
            f"'%m/%d/%Y %I:%M:%S %p') END")
