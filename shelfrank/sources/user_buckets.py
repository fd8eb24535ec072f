"""Interactions bucketed by user, so all of a user's rows are in a single ``bucket_no=<n>`` partition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.functions.draws import bucket
from shelfrank.operators.skew import SALT_COLUMN, HotKeys, row_hash
from shelfrank.schemas import INTERACTIONS_SCHEMA, PAIR_COLUMNS, to_ddl
from shelfrank.sources.files import exists, staged
from shelfrank.sources.records import read_json_record, write_json_record
from shelfrank.sources.tables import read_table

N_BUCKETS = 800


def user_bucket(n_buckets: int) -> Column:
    return bucket(col("user_id").cast("bigint"), n_buckets).alias("bucket_no")


def read_bucket_count(spark: SparkSession, root: str) -> int:
    """Return the number of buckets the table was written with."""
    return read_json_record(spark, f"{root}/layout.json")["n_buckets"]


def write_user_buckets(df: DataFrame, root: str, n_buckets: int = N_BUCKETS) -> None:
    """Write interactions bucketed and sorted by user. Hot keys are salted to spread their writes across tasks."""
    spark = df.sparkSession
    df = df.select(*INTERACTIONS_SCHEMA, user_bucket(n_buckets))
    salted_df = HotKeys.find(df, ["user_id"]).salt(df, row_hash(df))
    rebalanced_df = salted_df.hint("rebalance", "bucket_no", SALT_COLUMN).drop(
        SALT_COLUMN
    )
    with staged(spark, root) as staging_dir:
        sorted_df = rebalanced_df.sortWithinPartitions("bucket_no", *PAIR_COLUMNS)
        sorted_df.write.parquet(f"{staging_dir}/rows", partitionBy="bucket_no")
        write_json_record(spark, {"n_buckets": n_buckets}, f"{staging_dir}/layout.json")


def read_user_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Read all interactions, including the ``bucket_no`` partition column."""
    return read_table(spark, f"{root}/rows", INTERACTIONS_SCHEMA | {"bucket_no": "INT"})


def read_user(spark: SparkSession, root: str, user_id: int | None) -> DataFrame:
    """Read one user's interactions without scanning or listing any other bucket."""
    user_id_lit = lit(user_id).cast("bigint")
    n_buckets = read_bucket_count(spark, root)
    bucket_dir = f"{root}/rows/bucket_no={spark.range(1).select(bucket(user_id_lit, n_buckets)).first()[0]}"
    if not exists(spark, bucket_dir):
        return spark.createDataFrame([], to_ddl(INTERACTIONS_SCHEMA))
    return read_table(spark, bucket_dir, INTERACTIONS_SCHEMA).filter(
        col("user_id").eqNullSafe(user_id_lit)
    )
