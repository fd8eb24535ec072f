"""Batch SQL equivalents of the final output tables of ``queries.streams``."""

from shelfrank.queries.preparation_sql import PREPARE_TRAINING
from shelfrank.queries.shared_sql import (
    CSV_FIELDS,
    INTERACTION_FIELDS,
    MERGED_SHELVES,
    MODEL,
    PORTABLE_SPLIT,
    pair_not_in,
    ranked_books_cte,
)

SCORED_UPDATES = """
scored AS (
    SELECT update_id, changed_at, user_id, book_id, rating,
        CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN list_dot_product(x, y) END AS prediction
    FROM (SELECT DISTINCT * FROM shelf_updates WHERE is_removed <> 1)
    LEFT JOIN known_users USING (user_id) LEFT JOIN known_books USING (book_id)
)"""

STREAM_CONVERT_INTERACTIONS = f"""
WITH {CSV_FIELDS}
SELECT *, {PORTABLE_SPLIT} AS split_name
FROM (SELECT line_id, {INTERACTION_FIELDS} FROM csv_fields WHERE dataset = 'interactions')
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
"""

STREAM_TRAINING_TRIPLES = PREPARE_TRAINING

STREAM_LATEST_SHELVES = (
    f"WITH {MERGED_SHELVES} SELECT * FROM merged WHERE update_id IS NOT NULL"
)

STREAM_REFRESH_RECOMMENDATIONS = f"""
WITH {MODEL}, {MERGED_SHELVES}, {ranked_books_cte("known_users", "known_books", 10, pair_not_in("merged"))}
SELECT user_id, list_pos, book_id, score FROM ranked WHERE user_id IN (SELECT user_id FROM latest)
"""

STREAM_SCORE_UPDATES = f"""
WITH {MODEL}, {SCORED_UPDATES} SELECT * EXCLUDE (changed_at), prediction IS NULL AS is_cold FROM scored
"""

STREAM_DAILY_RMSE = f"""
WITH {MODEL}, {SCORED_UPDATES}
SELECT changed_at::DATE AS change_date, count(*) AS n_updates, count(*) FILTER (prediction IS NULL) AS n_cold,
    count(rating - prediction) AS n_scored, sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM scored WHERE changed_at IS NOT NULL GROUP BY 1
"""
