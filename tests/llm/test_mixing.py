"""Tests for source mixing: per-source targets, proportional interleaving and the total budget."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, desc, explode

from shelfrank.llm.mixing import MixConfig, mix_sources, take_mix
from shelfrank.llm.queries import RECIPE
from shelfrank.llm.running_totals import add_exclusive_running_totals
from tests.llm import brute_force
from tests.llm.corpora import row_multiset, make_documents_df, edge_case_documents


def compute_capped_targets(sizes: Counter) -> dict:
    """Iteratively cap each source's target at twice its size and redistribute the remaining budget by weight."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped := {
                name: 2 * sizes[name]
                for name in shares
                if shares[name] > 2 * sizes[name]
            }
        ):
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, "w " * rng.randint(1, 30), rng.choice("aaaabbcd"))
        for doc_id in range(1500)
    ]


def test_sources_approximate_targets_within_budget(documents, rows):
    mixed = mix_sources(documents, RECIPE).collect()
    assert Counter((row.doc_id, row.size) for row in mixed) == Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text in rows
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_capped_targets(sizes)
    max_doc_size = max((row.size for row in mixed), default=0)
    for row in mixed:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_size
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() <= max_doc_size


def test_every_prefix_follows_weights_regardless_of_partitioning(
    spark, as_if_large, configure
):
    documents = make_documents_df(spark, make_skewed_rows())
    config = MixConfig({"a": 1, "b": 2, "c": 1}, 0.8, max_epochs=3)
    expected = row_multiset(mix_sources(documents.coalesce(1), config))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed = mix_sources(documents, config)
    assert row_multiset(mixed) == expected
    running_totals = Counter()
    for position, source, size in sorted(
        mixed.select(explode("positions"), "source", "size").collect()
    ):
        assert position == running_totals.total()
        running_totals[source] += size
        assert all(
            abs(running_totals[name] - running_totals.total() * weight / 4) <= 30
            for name, weight in config.weights.items()
        )
    assert running_totals.keys() == {"a", "b", "c"}


def test_take_mix_repeats_rows_unchanged(spark):
    documents = make_documents_df(
        spark, edge_case_documents() + make_skewed_rows()[100:300] * 2
    )
    sampled = take_mix(documents, RECIPE)
    expected = mix_sources(documents, RECIPE).select(
        "doc_id", "source", explode("positions")
    )
    assert sampled.dtypes == documents.dtypes and row_multiset(sampled) <= row_multiset(
        documents
    ) + row_multiset(documents)
    assert row_multiset(sampled, "doc_id", "source") == row_multiset(
        expected, "doc_id", "source"
    )


def test_running_totals_span_partitions_and_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 900, 1, 5).select((col("id") % 3 + 1).alias("value"))
    result = add_exclusive_running_totals(df, [desc("value")], {"before": col("value")})
    sorted_values = [3] * 300 + [2] * 300 + [1] * 300
    assert row_multiset(result) == Counter(
        zip(sorted_values, accumulate(sorted_values, initial=0))
    )


@pytest.mark.parametrize("arguments", [((),), ((1, -1),), ((1,), -1), ((1,), 1, 0)])
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)
