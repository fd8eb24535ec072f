"""Tests for approximate profiling against exact counts, and for storage bucketed by user."""

from collections import Counter

import numpy as np
import pytest

from shelfrank.queries import profiling
from shelfrank.sources.tables import DataFolder
from shelfrank.sources.user_buckets import (
    read_user,
    read_user_buckets,
    write_user_buckets,
)
from tests.compare import assert_same_table, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data(spark, request):
    return DataFolder(spark, request.getfixturevalue(request.param))


def test_matrix_size_estimates_are_within_two_percent(spark, data):
    rated_rows = (
        data.splits()
        .stacked()
        .dropna(subset=["user_id", "book_id"])
        .filter("rating <> 0")
        .collect()
    )
    estimates = profiling.approx_matrix_size(spark, data.root).collect()
    assert [row.split_name for row in estimates] == [
        "train",
        "validation",
        "test",
        "all",
    ]
    for split_name, n_rows, *approx_counts in estimates:
        pairs = [
            (row.user_id, row.book_id)
            for row in rated_rows
            if split_name in ("all", row.split_name)
        ]
        exact_counts = [
            len({user for user, _ in pairs}),
            len({book for _, book in pairs}),
            len(set(pairs)),
        ]
        assert n_rows == len(pairs)
        assert approx_counts == pytest.approx(exact_counts, rel=0.02)


def test_activity_quantiles_are_within_rank_error_bound(spark, data):
    rows = data.read("interactions").collect()
    estimates = profiling.approx_activity_quantiles(spark, data.root).collect()
    assert len(estimates) == 10
    for side, percentile, n_ids, activity in estimates:
        exact_counts = sorted(
            Counter(
                row[f"{side}_id"] for row in rows if row[f"{side}_id"] is not None
            ).values()
        )
        assert n_ids == len(exact_counts)
        if not exact_counts:
            assert activity is None
        elif percentile == 100:
            assert activity == exact_counts[-1]
        else:
            ranks = 1 + np.flatnonzero(np.equal(exact_counts, activity))
            assert np.abs(ranks - n_ids * percentile / 100).min() <= 1 + n_ids / 1000


def test_each_user_is_stored_in_one_bucket(spark, odd_dir):
    user_stats_df = profiling.store_by_user(spark, odd_dir)
    counts_sql = """
    SELECT user_id, count(*) AS n_rows, count(DISTINCT book_id) AS n_books FROM interactions GROUP BY 1
    """
    assert_same_table(user_stats_df.drop("bucket_no"), run_sql(odd_dir, counts_sql))
    users_per_bucket = Counter(row.bucket_no for row in user_stats_df.collect())
    assert (
        set(users_per_bucket) <= set(range(800)) and max(users_per_bucket.values()) <= 3
    )


def test_read_user_scans_at_most_one_bucket(spark, odd_dir, as_if_large, tmp_path):
    interactions_df = DataFolder(spark, odd_dir).read("interactions")
    root = str(tmp_path / "by_user")
    rows = interactions_df.collect()
    write_user_buckets(interactions_df, root, n_buckets=200)
    assert Counter(
        read_user_buckets(spark, root).drop("bucket_no").collect()
    ) == Counter(rows)
    for user_id in (7, -2, 2**63 - 1, None, 31_337, 31_338):
        user_df = read_user(spark, root, user_id)
        assert Counter(user_df.collect()) == Counter(
            row for row in rows if row.user_id == user_id
        )
        assert len({path.rpartition("/")[0] for path in user_df.inputFiles()}) <= 1
