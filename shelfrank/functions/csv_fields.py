"""Strict CSV parsing and casting, shared by conversion, quarantine and streaming to keep them consistent.

Spark's casts tolerate padding and decimal points, and its CSV reader accepts non-ASCII digits. An id parsed
that way would silently refer to a different user or book, so numbers here must consist only of an optional
sign and ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from shelfrank.schemas import Schema

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Matches a comma and the following field: either quoted, with inner quotes doubled, or up to the next comma.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, removing enclosing quotes but preserving whitespace."""
    fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def cast_fields(fields: Column, schema: Schema) -> dict[str, Column]:
    """Cast each field to its schema type. Missing, empty or malformed fields become null."""
    return {
        name: _cast_field(get(fields, i), sql_type)
        for i, (name, sql_type) in enumerate(schema.items())
    }


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _cast_field(field: Column, sql_type: str) -> Column:
    if sql_type == "STRING":
        return when(field != "", field)
    return when(field.rlike(INTEGER_PATTERN), field.try_cast(sql_type))
