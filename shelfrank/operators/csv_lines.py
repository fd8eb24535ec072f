"""Parse and validate CSV lines stored in a ``raw_line`` column. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    inline,
    size,
    struct,
    when,
)

from shelfrank.functions.csv_fields import is_blank, split_fields, cast_fields
from shelfrank.schemas import CSV_SCHEMAS, Schema


def parse_lines(
    lines: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the typed CSV fields. Missing fields are null and extra fields are ignored."""
    typed_fields = cast_fields(col("_fields"), schema)
    return _with_fields(lines).select(
        *keep, *(value.alias(name) for name, value in typed_fields.items())
    )


def parse_valid_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse lines into typed rows, dropping those that ``flag_invalid_lines`` would flag."""
    complete_df = _with_fields(lines).filter(size("_fields") == len(schema))
    typed_fields = (
        value.alias(name) for name, value in cast_fields(col("_fields"), schema).items()
    )
    return complete_df.select(inline(array(struct(*typed_fields)))).dropna()


def flag_invalid_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against its ``dataset`` schema and add ``reason``: the first error, or null if valid."""
    reason = when(
        ~col("dataset").isin(*CSV_SCHEMAS) | col("dataset").isNull(), "unknown_dataset"
    )
    for dataset, schema in CSV_SCHEMAS.items():
        reason = reason.when(col("dataset") == dataset, _first_validation_error(schema))
    return _with_fields(lines).select(*lines.columns, reason.alias("reason"))


def _with_fields(lines: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so filtering on a field does not split the line again.
    return lines.withColumn("_fields", explode(array(split_fields(col("raw_line")))))


def _first_validation_error(schema: Schema) -> Column:
    line, fields = col("raw_line"), col("_fields")
    has_cast_error = reduce(
        or_, (value.isNull() for value in cast_fields(fields, schema).values())
    )
    return (
        when(is_blank(line), "blank")
        .when(line == ",".join(schema), "header")
        .when(size(fields) != len(schema), "field_count")
        .when(array_contains(fields, ""), "empty_field")
        .when(has_cast_error, "bad_number")
    )
