"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from shelfrank.queries import cleaning, evaluation, preparation, profiling, splitting


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query) -> str:
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_prepare_training_pushes_down_rating_filter_and_prunes_columns(plan_of):
    plan = plan_of(preparation.prepare_training)
    assert "Not(EqualTo(rating,0))" in plan
    assert "ReadSchema: struct<user_id:bigint,book_id:bigint,rating:int>" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (splitting.portable_hash_split, 0),
        (preparation.apply_saved_labels, 0),
        (preparation.prepare_training, 1),
        (profiling.held_out_users, 1),
        (splitting.return_even_rows_to_train, 1),
        (cleaning.resolve_public_ids, 2),
    ],
)
def test_relational_queries_have_expected_shuffle_count_and_no_python_udfs(
    plan_of, query, n_shuffles
):
    operators = extract_operators(plan_of(query))
    assert operators.count("Exchange") == n_shuffles
    assert not [name for name in operators if re.search("Python|Arrow|Pandas", name)]


def test_cold_start_report_does_not_read_factor_vectors(plan_of):
    assert "features" not in plan_of(evaluation.cold_start_report)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.saved_model_loss,
    ],
)
def test_plans_avoid_user_book_cross_join(plan_of, as_if_large, query):
    operators = extract_operators(plan_of(query))
    assert operators and not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators
    )


def test_book_exposure_explodes_ids_without_zipping_scores(plan_of):
    plan = plan_of(evaluation.book_exposure)
    assert "posexplode(ids" in plan and "arrays_zip" not in plan
