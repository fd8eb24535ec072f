"""Reference SQL for the exact (non-approximate) queries in ``queries.profiling``."""

from shelfrank.queries.shared_sql import SPLIT_ROWS

SPLIT_SUMMARY = f"""
WITH {SPLIT_ROWS},
pairs AS (SELECT user_id, book_id, count(DISTINCT split_name) AS n_splits FROM split_rows GROUP BY 1, 2),
reported(split_name) AS (VALUES ('train'), ('validation'), ('test'), ('all'))
SELECT reported.split_name,
    count(split_rows.split_name) AS n_rows,
    count(*) FILTER (is_read = 1) AS n_reads,
    count(*) FILTER (rating <> 0) AS n_ratings,
    count(*) FILTER (is_reviewed = 1) AS n_reviews,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT book_id) AS n_books,
    count(DISTINCT (user_id, book_id)) FILTER (n_splits > 0) AS n_pairs,
    count(DISTINCT (user_id, book_id)) FILTER (n_splits > 1) AS n_shared_pairs
FROM reported
LEFT JOIN split_rows ON reported.split_name IN (split_rows.split_name, 'all')
LEFT JOIN pairs USING (user_id, book_id)
GROUP BY reported.split_name
"""

RATINGS_BY_SPLIT = f"""
WITH {SPLIT_ROWS} SELECT split_name, rating, count(*) AS n_rows FROM split_rows GROUP BY 1, 2
"""

HELD_OUT_USERS = f"""
WITH {SPLIT_ROWS}
SELECT user_id,
    count(*) FILTER (split_name = 'validation') AS n_validation,
    count(*) FILTER (split_name = 'test') AS n_test,
    count(*) FILTER (split_name = 'train') AS n_train,
    count(*) FILTER (split_name = 'train' AND rating <> 0) AS n_train_rated
FROM split_rows WHERE user_id IN (SELECT user_id FROM split_rows WHERE split_name <> 'train')
GROUP BY user_id
"""
