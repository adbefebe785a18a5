"""Strict parsing of individual CSV lines.

Spark's CSV reader applies one header to an entire directory and silently repairs malformed quoting.
Use these helpers when each file has its own header and malformed lines must be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Only quoted fields can span lines. A malformed record falls back to matching a single line.
_MULTILINE_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\n]*+)'
_RECORD_PATTERN = rf"({_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+\r?|[^\n]*+)(?:\n|\z)"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )


def split_records(content: Column) -> Column:
    """Split file content into records, allowing line breaks inside quoted fields."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN))


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse column names from a header line, splitting on every comma if quoting is malformed."""
    header = F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")
    return F.coalesce(F.transform(split_fields(header), unquote), F.split(header, ","))
