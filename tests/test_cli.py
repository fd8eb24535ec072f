"""End-to-end CLI tests in which commands read the output files of earlier commands."""

import inspect

import pytest

from shelfrank.cli import build_parser, main
from shelfrank.model import ALSParams
from shelfrank.sources.models import load_hyperparameters
from shelfrank.sources.tables import DataFolder
from shelfrank.streaming.monitoring import read_daily_error


def test_split_train_evaluate_publish_and_monitor(spark, small_dir, tmp_path, capsys):
    data = DataFolder(spark, small_dir)
    splits_path, model_path, recs_path, daily_error_path = (
        str(tmp_path / name) for name in ("splits", "model", "lists", "days")
    )
    split_paths = [
        f"{splits_path}/split_name={name}" for name in ("train", "validation", "test")
    ]

    main(["split", data.path("interactions"), splits_path, "--weights", "8", "1", "1"])
    main(
        ["train", *split_paths, model_path, "--setting", "0.5,1,4", "--iterations", "2"]
    )
    main(["evaluate", split_paths[2], model_path, model_path, "--k", "20"])
    main(
        [
            "publish",
            split_paths[0],
            data.path("user_id_map"),
            data.path("book_id_map"),
            model_path,
            recs_path,
            "--k",
            "3",
        ]
    )
    main(
        [
            "stream-monitor",
            data.path("shelf_updates"),
            model_path,
            daily_error_path,
            "--files-per-batch",
            "1",
        ]
    )

    assert load_hyperparameters(spark, model_path) == ALSParams(0.5, 1, 4)
    assert "precision_at_20" in capsys.readouterr().out
    assert {row.list_pos for row in spark.read.parquet(recs_path).collect()} == {
        1,
        2,
        3,
    }
    assert not read_daily_error(spark, daily_error_path).isEmpty()


def test_index_and_retrieve(spark, small_dir, tmp_path, capsys):
    indexes_path = str(tmp_path / "indexes")
    recs_path = str(tmp_path / "lists")
    main(["index", small_dir, indexes_path, "--n-trees", "2"])
    main(["retrieve", small_dir, f"{indexes_path}/book", recs_path, "--k", "4"])

    assert "largest_leaf" in capsys.readouterr().out
    lengths = [len(row.labels) for row in spark.read.parquet(recs_path).collect()]
    assert lengths == [4] * DataFolder(spark, small_dir).factors().user.count()

    selected_users_df = (
        DataFolder(spark, small_dir).model().known("user").orderBy("user_id").limit(3)
    )
    selected_users_df.select("user_id").write.parquet(
        users_path := str(tmp_path / "users")
    )
    main(
        [
            "retrieve",
            small_dir,
            f"{indexes_path}/book",
            recs_path,
            "--users-path",
            users_path,
            "--n-trees",
            "1",
            "--search-k",
            "7",
        ]
    )
    lengths_by_user = {
        row.user_label: len(row.labels)
        for row in spark.read.parquet(recs_path).collect()
    }
    assert lengths_by_user == {row.user_label: 7 for row in selected_users_df.collect()}


def test_query_runs_by_name_and_is_documented_in_help(
    spark, small_dir, tmp_path, capsys
):
    main(["query", "saved_model_audit", small_dir, "--target", str(tmp_path)])
    assert "n_without_vector" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 2
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "cold_start_report\n    How many held-out rows" in capsys.readouterr().out


def test_rejects_table_with_missing_columns(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns"):
        main(
            [
                "split",
                DataFolder(spark, small_dir).path("csv_lines"),
                str(tmp_path / "splits"),
            ]
        )


def test_malformed_setting_option_is_usage_error():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "a", "b", "--setting", "0.1,1"])
