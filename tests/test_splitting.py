"""Tests for random split assignment, the split job, and sampling."""

from collections import Counter
from math import ceil, sqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, count, lit

from shelfrank.operators.preparation import (
    in_subsample,
    project_interactions,
    sample_at_least_one,
)
from shelfrank.operators.splitting import (
    assign_splits,
    assign_random_splits,
    move_even_rows_to_train,
)
from shelfrank.plans.split import split
from shelfrank.queries import preparation, splitting
from shelfrank.queries.preparation_sql import PREPARE_TRAINING
from shelfrank.schemas import INTERACTIONS_SCHEMA, SPLIT_NAMES
from shelfrank.sources.tables import DataFolder
from tests.compare import assert_same_table, run_sql
from tests.tables import make_df, write_table

small_numbers = st.none() | st.integers(-1, 4)
interactions = st.lists(
    st.tuples(small_numbers, st.none() | st.integers(0, 30), *[small_numbers] * 3),
    max_size=80,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=interactions, seed=st.integers(0, 100), n_partitions=st.integers(2, 5))
def test_split_preserves_rows_halves_holdout_and_ignores_partitioning(
    spark, rows, seed, n_partitions
):
    def run_split(df):
        return move_even_rows_to_train(
            assign_random_splits(df, "drawn", (1, 1, 1), seed), "drawn"
        ).collect()

    result = run_split(make_df(spark, rows, INTERACTIONS_SCHEMA))
    assert Counter(row[:5] for row in result) == Counter(rows)
    initial_counts = Counter(
        (row.user_id, row.drawn) for row in result if row.drawn != "train"
    )
    final_counts = Counter(
        (row.user_id, row.split_name) for row in result if row.split_name != "train"
    )
    assert final_counts == {
        key: ceil(n_rows / 2) for key, n_rows in initial_counts.items()
    }
    repartitioned_df = make_df(spark, rows[::-1], INTERACTIONS_SCHEMA).repartition(
        n_partitions
    )
    assert Counter(run_split(repartitioned_df)) == Counter(result)


def test_even_numbered_rows_move_to_train(spark):
    df = make_df(
        spark,
        [(1, book, 0, 0, 0) for book in (50, 20, 10, 40, 30)] + [(2, 20, 0, 0, 0)],
        INTERACTIONS_SCHEMA,
    )
    train_df = move_even_rows_to_train(
        df.withColumn("origin", lit("test")), "origin"
    ).filter("split_name = 'train'")
    assert sorted(row[:2] for row in train_df.collect()) == [(1, 20), (1, 40)]


def test_split_job_respects_weights_and_writes_all_rows(spark, medium_dir):
    rows = splitting.split_job(spark, medium_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        DataFolder(spark, medium_dir).read("interactions").collect()
    )
    fractions = {
        name: n_rows / len(rows)
        for name, n_rows in Counter(row.drawn for row in rows).items()
    }
    assert fractions == pytest.approx(
        {"train": 0.6, "validation": 0.2, "test": 0.2}, abs=0.015
    )
    for name in SPLIT_NAMES:
        stored_rows = spark.sql(f"SELECT * FROM {name}").collect()
        assert Counter(stored_rows) == Counter(
            row[:5] for row in rows if row.split_name == name
        )


def test_split_job_keeps_odd_numbered_holdout_rows_on_edge_case_data(
    spark, odd_dir, as_if_large
):
    rows = splitting.split_job(spark, odd_dir).orderBy("book_id").collect()
    assert Counter(row[:5] for row in rows) == Counter(
        DataFolder(spark, odd_dir).read("interactions").collect()
    )
    assert all(row.split_name in ("train", row.drawn) for row in rows)
    for user, name in {
        (row.user_id, row.drawn) for row in rows if row.drawn != "train"
    }:
        holdout = [row for row in rows if (row.user_id, row.drawn) == (user, name)]
        assert [row.book_id for row in holdout if row.split_name == name] == [
            row.book_id for row in holdout[::2]
        ]


def test_sampling_covers_each_triple_and_user_once_on_edge_case_data(spark, odd_dir):
    assert_same_table(
        preparation.subsample_training(spark, odd_dir).drop("kept"),
        run_sql(odd_dir, PREPARE_TRAINING),
    )
    users_sql = "SELECT user_id, count(*) AS n_rows FROM test_interactions WHERE user_id IS NOT NULL GROUP BY 1"
    assert_same_table(
        preparation.sample_test_users(spark, odd_dir).drop("sampled"),
        run_sql(odd_dir, users_sql),
    )


def test_split_assignment_respects_weights_under_skew_and_is_independent_of_other_keys_and_plan(
    spark, limits
):
    rows = [
        (user, book, 0, rating, 0)
        for user in range(100)
        for book in range(100)
        for rating in (1, 2)
    ]
    df = make_df(
        spark,
        rows + [(None, None, 0, i // 3, 0) for i in range(10_000)],
        INTERACTIONS_SCHEMA,
    )
    assigned = assign_splits(df).collect()
    assert Counter(row.drawn for row in assigned) == pytest.approx(
        {"train": 18_000, "validation": 6000, "test": 6000}, abs=400
    )
    limits(hot_key_rows=1000)
    other_users_df = spark.range(1000, 200_000).selectExpr("id", "id", "0", "0", "0")
    reassigned_df = assign_splits(df.repartition(7).union(other_users_df)).filter(
        "coalesce(user_id, 0) < 1000"
    )
    assert Counter(reassigned_df.collect()) == Counter(assigned)


def test_split_job_result_is_materialized(spark, small_dir):
    assert splitting.split_job(spark, small_dir).inputFiles() == []


def test_split_job_reads_int_ids_writes_empty_splits_and_never_overwrites(
    spark, tmp_path
):
    source = write_table(
        tmp_path / "in.parquet",
        [(1, 2, 1, 5, 0)],
        dict.fromkeys(INTERACTIONS_SCHEMA, "INT"),
    )
    split(spark, source, str(tmp_path / "out"), weights=(1, 0, 0))
    assert [spark.table(name).collect() for name in SPLIT_NAMES] == [
        [(1, 2, 1, 5, 0)],
        [],
        [],
    ]
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        split(spark, source, str(tmp_path / "out"))
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("portable", [False, True])
def test_subsample_is_independent_of_split(spark, medium_dir, portable):
    triples_df = assign_random_splits(
        preparation.subsample_training(spark, medium_dir), portable=portable
    )
    split_stats_df = triples_df.groupBy("split_name").agg(
        count("*"), avg(col("kept").cast("int"))
    )
    for _, n_triples, fraction in split_stats_df.collect():
        assert fraction == pytest.approx(0.6, abs=2 / sqrt(n_triples))


def test_samples_about_one_percent_of_test_users(spark, medium_dir):
    users = preparation.sample_test_users(spark, medium_dir).collect()
    rows = (
        DataFolder(spark, medium_dir)
        .read("test_interactions")
        .dropna(subset="user_id")
        .collect()
    )
    assert {user.user_id: user.n_rows for user in users} == Counter(
        row.user_id for row in rows
    )
    assert sum(user.sampled for user in users) == pytest.approx(
        len(users) / 100, abs=2.5 * sqrt(len(users) / 100)
    )


def test_sample_at_least_one_respects_fraction_and_is_never_empty(spark):
    assert sample_at_least_one(spark.range(100_000), 0.01).count() == pytest.approx(
        1000, abs=100
    )
    assert sample_at_least_one(spark.range(5), 0.0).count() == 1


def test_project_interactions_renames_and_casts_columns(spark):
    df = spark.range(1).selectExpr("'12' AS reader", "3 AS book_id", "4L AS stars")
    projected_df = project_interactions(
        df, ["user_id", "book_id", "rating"], user_id="reader", rating="stars"
    )
    assert projected_df.dtypes == [
        ("user_id", "bigint"),
        ("book_id", "bigint"),
        ("rating", "int"),
    ]
    assert projected_df.collect() == [(12, 3, 4)]


def test_rejects_invalid_weights_and_fractions(spark):
    for weights in [(1, 1), (0, 0, 0), (2, -1, 0)]:
        with pytest.raises(ValueError):
            assign_random_splits(
                make_df(spark, [], INTERACTIONS_SCHEMA), weights=weights
            )
    with pytest.raises(ValueError):
        in_subsample(1.5)
