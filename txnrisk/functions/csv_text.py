"""Strict parsing of CSV lines and values.

Spark's built-in CSV reader tolerates malformed quoting, trims numbers and converts invalid values to null.
Deliveries with these defects must be rejected, so they are split and cast with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted formats for each data type. The cast validates the rest, such as numeric range and day of month.
VALUE_PATTERNS = {
    "uuid": r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|t|yes|y|1|false|f|no|n|0)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed. Unquoted empty fields become null."""
    terminated = F.concat(line, F.lit(","))
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        full_match(terminated, f"(?:(?:{_FIELD_PATTERN}),)++"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")),
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is not valid for that type."""
    if data_type == "string":
        return text
    return F.when(
        full_match(text, VALUE_PATTERNS[data_type]),
        F.lower(text) if data_type == "uuid" else text.try_cast(data_type),
    )
