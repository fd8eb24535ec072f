"""Tests that streaming jobs match their batch results, regardless of micro-batch boundaries or interruptions."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.queries import streams_sql
from shelfrank.sources.tables import DataFolder
from shelfrank.sources.user_buckets import read_bucket_count, user_bucket
from shelfrank.streaming import ingest, monitoring, shelves
from shelfrank.streaming.sinks import UpsertTable
from tests.compare import assert_same_table, run_sql
from tests.tables import HOT_USER_ID, make_df

# Each case is (job, streaming source table, static inputs, output reader, equivalent batch SQL).
# A static input of None stands for the model path.
STREAM_CASES = {
    "convert": (
        ingest.convert_and_split,
        "csv_lines",
        [],
        ingest.read_converted,
        streams_sql.STREAM_CONVERT_INTERACTIONS,
    ),
    "triples": (
        ingest.collect_triples,
        "interactions",
        ["validation_interactions", "test_interactions"],
        ingest.read_triples,
        streams_sql.STREAM_TRAINING_TRIPLES,
    ),
    "shelves": (
        shelves.track_shelves,
        "shelf_updates",
        [],
        shelves.read_shelves,
        streams_sql.STREAM_LATEST_SHELVES,
    ),
    "recommendations": (
        shelves.refresh_recommendations,
        "shelf_updates",
        ["interactions", None],
        shelves.read_recommendations,
        streams_sql.STREAM_REFRESH_RECOMMENDATIONS,
    ),
    "scores": (
        monitoring.score_updates,
        "shelf_updates",
        [None],
        monitoring.read_scores,
        streams_sql.STREAM_SCORE_UPDATES,
    ),
    "days": (
        monitoring.track_daily_error,
        "shelf_updates",
        [None],
        monitoring.read_daily_error,
        streams_sql.STREAM_DAILY_RMSE,
    ),
}


def test_single_user_batch_prunes_other_buckets(spark, odd_dir, tmp_path, limits):
    limits(bucket_rows=100)
    data = DataFolder(spark, odd_dir)
    source = tmp_path / "arrivals"
    target = tmp_path / "table"
    updates_df = data.read("shelf_updates")
    is_hot_user = updates_df["user_id"].eqNullSafe(HOT_USER_ID)

    def append_and_run(df):
        df.write.parquet(str(source), mode="append")
        paths = str(source), data.path("interactions"), odd_dir, str(target)
        shelves.refresh_recommendations(spark, *paths).awaitTermination()

    append_and_run(updates_df.filter(~is_hot_user))
    (bucket,) = (
        updates_df.filter(is_hot_user)
        .select(user_bucket(read_bucket_count(spark, f"{target}/interactions")))
        .first()
    )
    other_files = [
        file
        for file in target.glob("*/*/bucket_no=*/*.parquet")
        if file.parent.name != f"bucket_no={bucket}"
    ]
    assert {file.parents[2].name for file in other_files} == {"interactions", "pairs"}
    for file in other_files:
        file.write_text("Corrupted for the test, so that reading this file fails.")
    append_and_run(updates_df.filter(is_hot_user))

    expected = run_sql(odd_dir, streams_sql.STREAM_REFRESH_RECOMMENDATIONS)
    assert_same_table(shelves.read_recommendations(spark, str(target)), expected)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_without_input_files_produces_empty_table(
    spark, odd_dir, tmp_path, name
):
    job, _, static_tables, read_output, _ = STREAM_CASES[name]
    (tmp_path / "arrivals").mkdir()
    static_paths = [
        DataFolder(spark, odd_dir).path(table) if table else odd_dir
        for table in static_tables
    ]
    job(
        spark, str(tmp_path / "arrivals"), *static_paths, str(tmp_path / "table")
    ).awaitTermination()
    assert read_output(spark, str(tmp_path / "table")).isEmpty()


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    updates = pq.read_table(DataFolder(spark, odd_dir).path("shelf_updates"))
    source = tmp_path / "arrivals"
    target = str(tmp_path / "table")
    source.mkdir()
    query = monitoring.score_updates(
        spark, str(source), odd_dir, target, every="100 milliseconds"
    )
    try:
        for i, batch in enumerate([updates[:300], updates[200:]]):
            pq.write_table(batch, source / ".incoming")
            (source / ".incoming").rename(source / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        monitoring.read_scores(spark, target),
        run_sql(odd_dir, streams_sql.STREAM_SCORE_UPDATES),
    )


def test_upsert_table_compacts_and_ignores_replayed_batches(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), {"key": "INT", "value": "INT"}, ["key"], compact_every=3
    )
    expected = {}
    for batch_id in range(8):
        changes = {batch_id: None, 0: batch_id, batch_id // 2: -batch_id}
        table.write(make_df(spark, list(changes.items()), table.schema), batch_id)
        table.write(make_df(spark, [(0, 999)], table.schema), batch_id)
        expected |= changes
        assert sorted(table.read(spark).collect()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read(spark).inputFiles()} == {
        "batch=6",
        "batch=7",
    }
