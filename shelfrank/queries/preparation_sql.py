"""Reference SQL for ``queries.preparation``."""

FILTER_RATED_INTERACTIONS = (
    "SELECT user_id, book_id, rating FROM interactions WHERE rating <> 0"
)

DISTINCT_RATINGS = "SELECT DISTINCT user_id, book_id, rating FROM interactions"

EVALUATED_USERS = """
SELECT user_id FROM validation_interactions WHERE user_id IS NOT NULL
UNION SELECT user_id FROM test_interactions WHERE user_id IS NOT NULL
"""

FILTER_TO_EVALUATED_USERS = (
    f"SELECT * FROM interactions WHERE user_id IN ({EVALUATED_USERS})"
)

PREPARE_TRAINING = f"""
SELECT DISTINCT user_id, book_id, rating FROM ({FILTER_TO_EVALUATED_USERS}) WHERE rating <> 0
"""

FIT_ID_LABELS = f"""
WITH triples AS ({PREPARE_TRAINING}),
ids(side, entity_id) AS (SELECT 'user', user_id FROM triples UNION ALL SELECT 'book', book_id FROM triples)
SELECT side, entity_id, count(*) AS n_triples,
    row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, entity_id::VARCHAR) - 1 AS id_label
FROM ids WHERE entity_id IS NOT NULL GROUP BY side, entity_id
"""

APPLY_SAVED_LABELS = """
SELECT * FROM interactions JOIN saved_user_labels USING (user_id) JOIN saved_book_labels USING (book_id)
"""

EXTEND_SAVED_LABELS = """
WITH triples AS (
    SELECT DISTINCT user_id, book_id, rating FROM interactions
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating <> 0
),
ids(side, entity_id) AS (SELECT 'user', user_id FROM triples UNION ALL SELECT 'book', book_id FROM triples),
saved(side, entity_id, id_label) AS (
    SELECT 'user', * FROM saved_user_labels UNION ALL SELECT 'book', * FROM saved_book_labels
),
added AS (
    SELECT side, entity_id,
        row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, entity_id::VARCHAR) AS place
    FROM ids ANTI JOIN saved USING (side, entity_id) GROUP BY side, entity_id
),
largest AS (SELECT side, max(id_label) AS last_label FROM saved GROUP BY side)
SELECT *, false AS is_new FROM saved
UNION ALL SELECT side, entity_id, coalesce(last_label, -1) + place, true
FROM added LEFT JOIN largest USING (side)
"""

GROUND_TRUTH_LISTS = """
SELECT user_label, list(book_label ORDER BY book_label) AS truth, count(DISTINCT book_label) AS n_books
FROM test_interactions JOIN saved_user_labels USING (user_id) JOIN saved_book_labels USING (book_id)
GROUP BY user_label
"""
