"""Quote-aware CSV field handling as Spark column expressions.

Staged files arrive as text lines.  These expressions split a line at commas
outside double quotes, remove the enclosing quotes of a field and parse field
text into typed values, all inside the JVM so they stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a run of quoted segments and unquoted characters, or an unclosed
# quote that runs to the end of the line.  A field starts at the line start or
# right after a separating comma.  Possessive quantifiers keep matching linear.
FIELD_PATTERN = r'(?<=^|,)((?:"[^"]*+"|[^,"]++)*+(?:"[^"]*+\z)?)'

# A field fully enclosed in double quotes; group 1 is the inner text.
ENCLOSED_PATTERN = r'(?s)^"(.*)"\z'

# Integer text: an optional sign and ASCII digits.
INTEGER_PATTERN = r'^[+-]?[0-9]+\z'

# Decimal number text: an optional sign, digits with an optional fraction.
NUMBER_PATTERN = r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z'

# Accepted timestamp text: date, a space or 'T', time with an optional fraction
# of up to six digits, then an optional offset or ' UTC' that is dropped.
TIMESTAMP_PATTERN = (r'^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}'
                     r'(?:\.[0-9]{1,6})?)(?:[+-][0-9]{2}:[0-9]{2}| UTC)?\z')

BYTE_ORDER_MARK = "﻿"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def drop_leading_bom(line: Column) -> Column:
    """The line without a leading byte order mark."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a non-empty line, split at commas outside quotes.

    An unclosed quote runs to the end of the line; when that tail ends in a
    comma the pattern also matches an empty field after it, which is dropped.
    """
    fields = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    spill = ((quotes % 2) == 1) & line.endswith(",")
    return F.when(spill, F.slice(fields, 1, F.size(fields) - 1)).otherwise(fields)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes; a doubled quote inside becomes one."""
    inner = F.regexp_replace(F.regexp_extract(field, ENCLOSED_PATTERN, 1), '""', '"')
    return F.when(field.rlike(ENCLOSED_PATTERN), inner).otherwise(field)


def unquoted_fields(line: Column) -> Column:
    """Fields of a line, each unquoted."""
    return F.transform(split_fields(line), unquote)


def empty_as_null(text: Column) -> Column:
    """An empty field is null; any other text stays as written."""
    return F.when(text != "", text)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer value of sign-and-digits text, else null (also on overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_number(text: Column) -> Column:
    """Double value of decimal number text, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp of accepted timestamp text; impossible values give null."""
    wall = F.regexp_replace(text, TIMESTAMP_PATTERN, "$1 $2")
    return F.when(text.rlike(TIMESTAMP_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type_name: str) -> Column:
    """Parse field text into the named Spark type (``bigint``, ``int``, ``double``,
    ``timestamp_ntz``); strings are returned as written."""
    if data_type_name in ("bigint", "int"):
        return parse_integer(text, data_type_name)
    if data_type_name == "double":
        return parse_number(text)
    if data_type_name == "timestamp_ntz":
        return parse_timestamp(text)
    return text
