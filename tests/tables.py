"""Builders for small edge-case test tables. All IDs and malformed CSV lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import (
    FACTORS_SCHEMA,
    INTERACTIONS_SCHEMA,
    TABLE_SCHEMAS,
    TRIPLE_COLUMNS,
    Schema,
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}
TRIPLES_SCHEMA: Schema = {name: INTERACTIONS_SCHEMA[name] for name in TRIPLE_COLUMNS}
HOT_USER_ID = 7
INACTIVE_ID = (
    777  # Present in the model as both a user and a book, but has no interactions
)
USER_IDS = [*range(-2, 36), 100, 2**40, 2**63 - 1]
BOOK_IDS = [*range(-3, 70), 1000, 2**35, -(2**63)]


def make_arrow_table(rows: list[tuple], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def make_df(spark: SparkSession, rows: list[tuple], schema: Schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_vector_df(spark: SparkSession, ids, vectors) -> DataFrame:
    return make_df(spark, list(zip(ids, vectors)), FACTORS_SCHEMA)


def write_table(path: Path, rows: list[tuple], schema: Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files under ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(3):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::3],
                schema,
            )
    return str(folder)


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(5)

    def pick(values: list):
        return values[rng.integers(len(values))]

    def make_interaction() -> tuple:
        user_id = pick([HOT_USER_ID] * 20 + USER_IDS + [None, None])
        rating = pick([0, 0, 0, 1, 2, 3, 4, 5, 5, -1, 10, None])
        book_id = pick([*BOOK_IDS, 3, 3, 3, None, None])
        return (
            user_id,
            book_id,
            pick([0, 1, 1, 2, None]),
            rating,
            pick([0, 0, 1, -1, None]),
        )

    def make_interactions(n_rows: int) -> list[tuple]:
        rows = [make_interaction() for _ in range(n_rows)]
        return rows + rows[:10] + [(None,) * 5] * 30 + [(HOT_USER_ID, 3, 1, 5, 0)] * 50

    def make_update(update_id: int) -> tuple:
        changed_at = pick(
            [
                None,
                *(
                    datetime(2024, 3, 4, 23) + timedelta(hours=9 * step)
                    for step in range(8)
                ),
            ]
        )
        return update_id, changed_at, *make_interaction(), pick([0, 0, 0, 1])

    updates = [make_update(update_id) for update_id in rng.permutation(400).tolist()]
    tables = {
        "interactions": [
            *make_interactions(900),
            (555, 1, 1, -1, 0),
            (556, None, 1, 4, 0),
            (1, 557, 1, -2, 0),
        ],
        "validation_interactions": [
            *make_interactions(200),
            (555, 2, 0, 0, 0),
            (556, None, None, None, None),
        ],
        "test_interactions": [*make_interactions(200), (558, 1, 1, 5, 1)],
        "shelf_updates": updates + updates[5:60],
        "csv_lines": [
            (line_number, *line) for line_number, line in enumerate(_make_csv_lines())
        ],
    }
    for side, active_ids in (("user", USER_IDS), ("book", BOOK_IDS)):
        ids = [*active_ids[:20], INACTIVE_ID, *active_ids[20:]]
        labels = (rng.permutation(len(ids)) * 3 + pick([0, 2**33])).tolist()
        tables[f"{side}_id_map"] = _id_map(side, ids)
        # The first three labels have no ID mapping, and three near the end have no factor vector.
        tables[f"saved_{side}_labels"] = list(zip(ids, labels))[3:]
        tables[f"saved_{side}_factors"] = list(
            zip(labels[:-5] + labels[-2:], _make_vectors(rng, len(ids)))
        )
    return tables


def _id_map(side: str, ids: list[int]) -> list[tuple]:
    rows = [(csv_id, f"{side}-{csv_id}") for csv_id in ids[4:-1]]
    header = (None, f"{side}_id")
    duplicate_row = rows[0]
    conflicting_rows = [
        (7, "Zebra"),
        (7, " padded "),
        (8, "～"),
        (8, "\U0001f4da"),
        (9, None),
        (10, ""),
    ]
    shared_public_id_rows = [(csv_id, "everyone") for csv_id in ids[14:40]]
    edge_case_rows = [
        (ids[0], None),
        (ids[1], "～"),
        (ids[1], "\U0001f4da"),
        (900, "x" * 2000),
        (901, "é"),
        (902, "é"),
    ]
    return [
        *rows,
        header,
        duplicate_row,
        *conflicting_rows,
        *shared_public_id_rows,
        *edge_case_rows,
    ]


def _make_vectors(rng: np.random.Generator, n_vectors: int) -> np.ndarray:
    """Generate vectors in multiples of 1/8 so scores are exact and often tie. Includes zero and duplicate vectors."""
    vectors = (rng.integers(-2, 3, (n_vectors, 100)) / 8).astype("float32")
    vectors[4], vectors[5], vectors[10:14] = 0.0, -0.0, vectors[15]
    return vectors


def _make_csv_lines() -> list[tuple]:
    """Return synthetic CSV lines, both valid and deliberately malformed."""
    headers = [
        "user_id,book_id,is_read,rating,is_reviewed",
        "USER_ID,book_id,is_read,rating,is_reviewed",
    ]
    valid = [
        "1,2,1,5,0",
        "1,2,1,5,0",
        '"3","4","0","0","0"',
        "+7,007,-0,-1,2",
        "0" * 50 + "8,9,1,1,1",
    ]
    empty = ["", "   ", "\t", ",,,,", '5,"",1,1,1', '""']
    wrong_field_count = [
        "1,2",
        "1,2,3,4,5,",
        "1,2,3,4,5,six,7",
        "1;2;3;4;5",
        '"1",2,1,1,1,"' + "é" * 18_000 + '"',
    ]
    invalid_integers = [
        "1, 2,1,4 ,0",
        "1,2,1,4.0,0",
        "1,2,1e1,n/a,0x1",
        "1,٢,1,４,0",
        "+,-,1,1,1",
        "1L,2,1,1,1",
    ]
    out_of_range = [
        f"{2**63 - 1},{-(2**63)},{2**31 - 1},{2**31},0",
        f"{2**63},1,1,1,1",
        "1,2,1,1," + "9" * 18_000,
    ]
    interaction_lines = [
        *headers,
        *valid,
        *empty,
        *wrong_field_count,
        *invalid_integers,
        *out_of_range,
        "#1,2,3,4,5",
    ]
    id_map_lines = [
        "1,abc",
        "1,abc",
        "2, ÄB c ",
        '"3","007"',
        "4,",
        '4,""',
        "5",
        "x,y",
        "6,a,b",
        ",z",
        "",
        '7,"a\\"',
        "8,null",
    ]
    return [
        *(("interactions", "a.csv", line) for line in interaction_lines),
        *(
            ("user_id_map", "u.csv", line)
            for line in ["user_id_csv,user_id", *id_map_lines]
        ),
        *(
            ("book_id_map", "b.csv", line)
            for line in ["book_id_csv,book_id", "user_id_csv,user_id", *id_map_lines]
        ),
        ("Interactions", "c.csv", "1,2,1,5,0"),
        ("authors", "d.csv", ""),
    ]
