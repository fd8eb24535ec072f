"""Tests for CSV conversion, quarantine and validation, verified through their output files."""

from collections import Counter

import pytest

from shelfrank.plans import ingest
from shelfrank.schemas import CSV_SCHEMAS, INTERACTIONS_SCHEMA
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.tables import DataFolder, read_interactions
from tests.tables import write_table

# Synthetic CSV lines, mostly malformed, mapped to their expected parsed rows.
EXPECTED_ROWS_BY_LINE = {
    "user_id,book_id,is_read,rating,is_reviewed": (None, None, None, None, None),
    "1,5000000000,1,4,0": (1, 5_000_000_000, 1, 4, 0),
    '"2","+7","007","-1",0,extra': (2, 7, 7, -1, 0),
    "3,x,1.0, 4,٤": (3, None, None, None, None),
    "4,30": (4, 30, None, None, None),
    "5,9223372036854775808,2147483648,,1": (5, None, None, None, 1),
    "6;1;1;1;1": (None, None, None, None, None),
}


def write_text(path, lines, line_end="\n"):
    path.write_text(line_end.join(lines), encoding="utf-8", newline="")
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unparseable_fields_become_null_and_blank_lines_are_dropped(
    spark, tmp_path, line_end
):
    source_path = write_text(
        tmp_path / "in.csv", [*EXPECTED_ROWS_BY_LINE, "", "  ", "4,30"], line_end
    )
    converted_df = ingest.convert_interactions(
        spark, source_path, str(tmp_path / "out")
    )
    assert spark.read.parquet(str(tmp_path / "out")).dtypes == [
        (name, sql_type.lower()) for name, sql_type in INTERACTIONS_SCHEMA.items()
    ]
    assert Counter(converted_df.collect()) == Counter(
        [*EXPECTED_ROWS_BY_LINE.values(), EXPECTED_ROWS_BY_LINE["4,30"]]
    )
    assert read_csv(
        spark, source_path, INTERACTIONS_SCHEMA, header=True
    ).count() == len(EXPECTED_ROWS_BY_LINE)
    with pytest.raises(FileExistsError):
        ingest.convert_interactions(spark, source_path, str(tmp_path / "out"))


def test_public_ids_are_preserved_verbatim(spark, tmp_path):
    users_path = write_text(
        tmp_path / "users.csv",
        ["user_id_csv,user_id", "1, Äb ", '2,"a,""b"""', "3,", '4,"open'],
    )
    books_path = write_text(tmp_path / "books.csv", ["9,007,more"])
    id_maps = ingest.convert_id_maps(
        spark, users_path, books_path, str(tmp_path / "maps")
    )
    assert Counter(id_maps.user.collect()) == Counter(
        [(None, "user_id"), (1, " Äb "), (2, 'a,"b"'), (3, None), (4, '"open')]
    )
    assert id_maps.book.collect() == [(9, "007")]
    with pytest.raises(FileExistsError):
        ingest.convert_id_maps(spark, users_path, books_path, str(tmp_path / "maps"))


def test_valid_and_quarantined_lines_reconcile_with_input(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    output_path = str(tmp_path / "loaded")
    quarantined_df = ingest.quarantine_lines(spark, data.path("csv_lines"), output_path)
    valid_dfs = {
        dataset: spark.read.parquet(f"{output_path}/{dataset}")
        for dataset in CSV_SCHEMAS
    }
    assert (
        quarantined_df.count() + sum(df.count() for df in valid_dfs.values())
        == data.read("csv_lines").count()
    )
    assert all(
        df.columns == list(CSV_SCHEMAS[name]) and df.dropna().count() == df.count()
        for name, df in valid_dfs.items()
    )
    assert (7, 7, 0, -1, 2) in valid_dfs["interactions"].collect()


def test_accepted_and_rejected_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    output_path = str(tmp_path / "validated")
    rejected_df = ingest.validate(
        spark, *map(data.path, CSV_SCHEMAS), output_path
    ).drop("reason")
    accepted_df = read_interactions(spark, f"{output_path}/status=accepted")
    assert accepted_df.count() > 0
    assert Counter(accepted_df.union(rejected_df).collect()) == Counter(
        data.read("interactions").collect()
    )
