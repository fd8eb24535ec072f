"""Reader for raw CSV input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.csv_fields import is_blank
from shelfrank.operators.csv_lines import parse_lines
from shelfrank.schemas import Schema


def read_csv(
    spark: SparkSession, path: str, schema: Schema, header: bool = False
) -> DataFrame:
    """Parse each non-blank line into a typed row. A malformed field becomes null without affecting other columns.

    Header lines are treated as data unless ``header`` is set. If it is, they are skipped anywhere in the file,
    because inputs are often several files concatenated together.
    """
    lines_df = (
        spark.read.text(path)
        .select(col("value").alias("raw_line"))
        .filter(~is_blank(col("raw_line")))
    )
    if header:
        lines_df = lines_df.filter(col("raw_line") != ",".join(schema))
    return parse_lines(lines_df, schema)
