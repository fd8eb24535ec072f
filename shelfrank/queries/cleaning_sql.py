"""Reference SQL for ``queries.cleaning``."""

from shelfrank.queries.shared_sql import (
    CSV_FIELDS,
    INTERACTION_FIELDS,
    MERGED_SHELVES,
    PUBLIC_IDS,
)

QUARANTINE_CSV_LINES = f"""
WITH {CSV_FIELDS},
layouts(dataset, header, n_fields) AS (
    VALUES ('interactions', 'user_id,book_id,is_read,rating,is_reviewed', 5),
           ('user_id_map', 'user_id_csv,user_id', 2),
           ('book_id_map', 'book_id_csv,book_id', 2)
)
SELECT line_id, dataset, file_name, raw_line,
    CASE WHEN header IS NULL THEN 'unknown_dataset'
         WHEN trim(raw_line, ' ') = '' THEN 'blank'
         WHEN raw_line = header THEN 'header'
         WHEN len(fields) <> n_fields THEN 'field_count'
         WHEN list_contains(fields, '') THEN 'empty_field'
         WHEN user_id IS NULL THEN 'bad_number'
         WHEN n_fields = 5 AND list_count([book_id, is_read, rating, is_reviewed]) < 4 THEN 'bad_number'
    END AS reason
FROM (SELECT *, {INTERACTION_FIELDS} FROM csv_fields) LEFT JOIN layouts USING (dataset)
WHERE reason IS NOT NULL
"""

VALIDATE_INTERACTIONS = """
SELECT * FROM (
    SELECT *,
        CASE WHEN user_id IS NULL OR book_id IS NULL THEN 'null_id'
             WHEN (rating BETWEEN 0 AND 5) IS NOT TRUE THEN 'bad_rating'
             WHEN (is_read IN (0, 1) AND is_reviewed IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
             WHEN (user_id IN (SELECT user_id_csv FROM user_id_map)) IS NOT TRUE THEN 'unmapped_user'
             WHEN (book_id IN (SELECT book_id_csv FROM book_id_map)) IS NOT TRUE THEN 'unmapped_book'
        END AS reason
    FROM interactions
) WHERE reason IS NOT NULL
"""

COLLAPSE_REPEATED_PAIRS = """
SELECT user_id, book_id, max(is_read) AS is_read, max(rating) AS rating, max(is_reviewed) AS is_reviewed,
    count(*) AS n_rows, count(DISTINCT nullif(rating, 0)) AS n_ratings
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id
"""

RESOLVE_PUBLIC_IDS = f"""
WITH {PUBLIC_IDS}
SELECT * FROM interactions LEFT JOIN public_users USING (user_id) LEFT JOIN public_books USING (book_id)
"""

ID_MAP_AUDIT = """
WITH entries(side, csv_id, public_id) AS (
    SELECT 'user', user_id_csv, user_id FROM user_id_map WHERE user_id_csv IS NOT NULL
    UNION SELECT 'book', book_id_csv, book_id FROM book_id_map WHERE book_id_csv IS NOT NULL
),
used(side, csv_id, n_rows) AS (
    SELECT 'user', user_id, count(*) FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL SELECT 'book', book_id, count(*) FROM interactions WHERE book_id IS NOT NULL GROUP BY book_id
),
problems AS (
    SELECT side, csv_id, 'missing' AS problem FROM used ANTI JOIN entries USING (side, csv_id)
    UNION SELECT side, csv_id, 'no_public_id' FROM entries GROUP BY 1, 2 HAVING count(public_id) = 0
    UNION SELECT side, csv_id, 'conflict' FROM entries GROUP BY 1, 2 HAVING count(public_id) > 1
    UNION SELECT side, a.csv_id, 'shared'
    FROM entries AS a JOIN entries AS b USING (side, public_id) WHERE a.csv_id <> b.csv_id
)
SELECT side, csv_id, problem, coalesce(n_rows, 0) AS n_rows FROM problems LEFT JOIN used USING (side, csv_id)
"""

MERGE_SHELF_UPDATES = f"WITH {MERGED_SHELVES} SELECT * FROM merged"
