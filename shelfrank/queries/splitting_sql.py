"""SQL equivalents of the queries in ``queries.splitting``."""

from shelfrank.queries.shared_sql import PORTABLE_SPLIT, SPLIT_ROWS

INTERACTION_ORDER = "ORDER BY book_id NULLS FIRST, is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST"

PORTABLE_HASH_SPLIT = f"SELECT *, {PORTABLE_SPLIT} AS split_name FROM interactions"

RETURN_EVEN_ROWS_TO_TRAIN = f"""
WITH {SPLIT_ROWS},
numbered AS (
    SELECT * EXCLUDE (split_name), split_name AS origin,
        CASE WHEN split_name <> 'train'
             THEN row_number() OVER (PARTITION BY split_name, user_id {INTERACTION_ORDER})
        END AS row_pos
    FROM split_rows
)
SELECT *, CASE WHEN row_pos % 2 = 0 THEN 'train' ELSE origin END AS split_name FROM numbered
"""

NUMBER_USER_INTERACTIONS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id {INTERACTION_ORDER}) AS row_pos FROM interactions
"""

ODD_NUMBERED_TEST_ROWS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id {INTERACTION_ORDER}) AS row_pos FROM test_interactions
QUALIFY row_pos % 2 = 1
"""

STORED_SPLITS = f"WITH {SPLIT_ROWS} SELECT * FROM split_rows"
