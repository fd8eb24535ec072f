"""Input table schemas, defined as mappings from column name to SQL type."""

Schema = dict[str, str]

SIDES = ("user", "book")
SPLIT_NAMES = ("train", "validation", "test")

PAIR_COLUMNS = ["user_id", "book_id"]
TRIPLE_COLUMNS = [*PAIR_COLUMNS, "rating"]
LABEL_COLUMNS = ["user_label", "book_label"]

INTERACTIONS_SCHEMA: Schema = {
    "user_id": "BIGINT",
    "book_id": "BIGINT",
    "is_read": "INT",
    "rating": "INT",
    "is_reviewed": "INT",
}
SHELF_UPDATES_SCHEMA: Schema = {
    "update_id": "BIGINT",
    "changed_at": "TIMESTAMP_NTZ",
    **INTERACTIONS_SCHEMA,
    "is_removed": "INT",
}
CSV_LINES_SCHEMA: Schema = {
    "line_id": "BIGINT",
    "dataset": "STRING",
    "file_name": "STRING",
    "raw_line": "STRING",
}
FACTORS_SCHEMA: Schema = {"id": "BIGINT", "features": "ARRAY<FLOAT>"}

# Tables ingested from CSV files.
CSV_SCHEMAS: dict[str, Schema] = {
    "interactions": INTERACTIONS_SCHEMA,
    "user_id_map": {"user_id_csv": "BIGINT", "user_id": "STRING"},
    "book_id_map": {"book_id_csv": "BIGINT", "book_id": "STRING"},
}

TABLE_SCHEMAS: dict[str, Schema] = {
    **CSV_SCHEMAS,
    "validation_interactions": INTERACTIONS_SCHEMA,
    "test_interactions": INTERACTIONS_SCHEMA,
    "saved_user_labels": {"user_id": "BIGINT", "user_label": "BIGINT"},
    "saved_book_labels": {"book_id": "BIGINT", "book_label": "BIGINT"},
    "saved_user_factors": FACTORS_SCHEMA,
    "saved_book_factors": FACTORS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "shelf_updates": SHELF_UPDATES_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def other_side(side: str) -> str:
    return "book" if side == "user" else "user"
