"""Shared CTEs and expressions for the SQL queries. They intentionally use naive, brute-force logic."""

SPLIT_ROWS = """
split_rows AS (
    SELECT 'train' AS split_name, * FROM interactions
    UNION ALL SELECT 'validation', * FROM validation_interactions
    UNION ALL SELECT 'test', * FROM test_interactions
)"""

PUBLIC_IDS = """
public_users AS (SELECT user_id_csv AS user_id, min(user_id) AS public_user_id FROM user_id_map GROUP BY 1),
public_books AS (SELECT book_id_csv AS book_id, min(book_id) AS public_book_id FROM book_id_map GROUP BY 1)"""

MODEL = """
user_vectors AS (SELECT id AS user_label, features::DOUBLE[] AS x FROM saved_user_factors),
book_vectors AS (SELECT id AS book_label, features::DOUBLE[] AS y FROM saved_book_factors),
known_users AS (SELECT * FROM saved_user_labels JOIN user_vectors USING (user_label)),
known_books AS (SELECT * FROM saved_book_labels JOIN book_vectors USING (book_label))"""

RENUMBERED_SCORES = """
user_places AS (SELECT *, row_number() OVER (ORDER BY user_label) - 1 AS user_place FROM saved_user_labels),
book_places AS (SELECT *, row_number() OVER (ORDER BY book_label) - 1 AS book_place FROM saved_book_labels),
scores AS (
    SELECT user_id, book_id, rating, user_place, book_place, list_dot_product(x, y) AS prediction
    FROM test_interactions JOIN user_places USING (user_id) JOIN book_places USING (book_id)
    JOIN user_vectors USING (user_label) JOIN book_vectors USING (book_label)
)"""

POPULARITY = """
popularity AS (
    SELECT book_id, count(DISTINCT user_id) AS n_raters
    FROM interactions WHERE rating > 0 AND user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY book_id
)"""

CSV_FIELDS = """
csv_fields AS (SELECT *, string_split(replace(raw_line, '"', ''), ',') AS fields FROM csv_lines)"""


def parse_integer_field(position: int, sql_type: str) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


INTERACTION_FIELDS = f"""
    {parse_integer_field(1, "BIGINT")} AS user_id,
    {parse_integer_field(2, "BIGINT")} AS book_id,
    {parse_integer_field(3, "INT")} AS is_read,
    {parse_integer_field(4, "INT")} AS rating,
    {parse_integer_field(5, "INT")} AS is_reviewed"""

PORTABLE_HASH_FRACTION = "('0x' || left(md5(concat_ws(':', 'split:20', user_id, book_id)), 8))::BIGINT / 4294967296"
PORTABLE_SPLIT = f"""
    CASE WHEN {PORTABLE_HASH_FRACTION} < 0.6 THEN 'train'
         WHEN {PORTABLE_HASH_FRACTION} < 0.8 THEN 'validation'
         ELSE 'test'
    END"""


def ranked_books_cte(
    users_table: str, books_table: str, k: int, condition: str = "true"
) -> str:
    """Build the ``ranked`` CTE: the top ``k`` books per user among the pairs that satisfy ``condition``."""
    return f"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_label ORDER BY score DESC, book_label)::INT AS list_pos
    FROM (SELECT * EXCLUDE (x, y), list_dot_product(x, y) AS score FROM {users_table}, {books_table}) AS pair
    WHERE {condition}
    QUALIFY list_pos <= {k}
)"""


def pair_not_in(table: str) -> str:
    """Build an anti-join predicate: ``table`` has no row matching the user and book of ``pair``."""
    return f"NOT EXISTS (FROM {table} AS s WHERE s.user_id = pair.user_id AND s.book_id = pair.book_id)"


MERGED_SHELVES = """
latest AS (
    SELECT * FROM shelf_updates WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
),
merged AS (
    SELECT user_id, book_id, is_read, rating, is_reviewed, update_id FROM latest WHERE is_removed <> 1
    UNION ALL SELECT *, NULL FROM interactions ANTI JOIN latest USING (user_id, book_id)
)"""
