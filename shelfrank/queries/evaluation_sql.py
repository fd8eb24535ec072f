"""Reference SQL for ``queries.evaluation``."""

from shelfrank.queries.shared_sql import (
    MODEL,
    POPULARITY,
    SPLIT_ROWS,
    pair_not_in,
    ranked_books_cte,
)


def ground_truth_sql(table: str) -> str:
    return f"""
truth AS (
    SELECT DISTINCT user_id, user_label, book_label
    FROM {table} JOIN known_users USING (user_id) JOIN saved_book_labels USING (book_id)
)"""


def model_audit_sql(side: str) -> str:
    return f"""
SELECT '{side}' AS side, count({side}_label) AS n_labels, count(id) AS n_vectors, max(len(v))::INT AS n_dims,
    count(*) FILTER (id IS NULL) AS n_without_vector,
    count(*) FILTER ({side}_label IS NULL) AS n_without_label,
    count(*) FILTER (norm = 0) AS n_zero,
    count(DISTINCT v) AS n_distinct, avg(norm) AS mean_norm, max(norm) AS max_norm
FROM (SELECT id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm FROM saved_{side}_factors)
FULL JOIN saved_{side}_labels ON {side}_label = id
"""


TOP_500_CTE = ranked_books_cte("user_vectors", "book_vectors", 500)

# Requires the ``truth`` and ``ranked`` CTEs.
USER_METRICS_CTE = """
found AS (
    SELECT truth.user_id, list_pos,
        row_number() OVER (PARTITION BY truth.user_id ORDER BY list_pos NULLS LAST) / list_pos
            AS precision_here
    FROM truth LEFT JOIN ranked USING (user_label, book_label)
),
user_metrics AS (
    SELECT user_id, count(*) AS n_truth, count(list_pos) AS n_hits, min(list_pos) AS first_hit,
        n_hits / 500 AS precision_at_500, coalesce(sum(precision_here), 0) / n_truth AS average_precision
    FROM found GROUP BY user_id
)"""
TEST_USER_METRICS_CTE = f"{MODEL}, {TOP_500_CTE}, {ground_truth_sql('test_interactions')}, {USER_METRICS_CTE}"
MEAN_METRICS_SQL = "count(*) AS n_users, avg(precision_at_500) AS precision_at_500, avg(average_precision) AS mean_ap"

SCORED_ROWS_CTE = f"""
{SPLIT_ROWS},
scored AS (
    SELECT split_name, rating, list_dot_product(x, y) AS score
    FROM split_rows JOIN known_users USING (user_id) JOIN known_books USING (book_id)
    WHERE rating IS NOT NULL AND split_name <> 'train'
)"""
RMSE = "sqrt(avg((rating - score) ^ 2)) AS rmse"

EVALUATE_JOB = f"""
WITH {TEST_USER_METRICS_CTE}, {SCORED_ROWS_CTE},
errors AS (SELECT count(*) AS n_scored, {RMSE} FROM scored WHERE split_name = 'test')
SELECT * FROM errors, (SELECT {MEAN_METRICS_SQL} FROM user_metrics)
"""

RMSE_BY_RATING = f"""
WITH {MODEL}, {SCORED_ROWS_CTE}
SELECT split_name, rating, count(*) AS n_scored, avg(score) AS mean_score, {RMSE}
FROM scored GROUP BY split_name, rating
"""

USER_RANKING_METRICS = f"WITH {TEST_USER_METRICS_CTE} SELECT * FROM user_metrics"

HIT_POSITIONS = f"""
WITH {MODEL}, {TOP_500_CTE}, {ground_truth_sql("test_interactions")}
SELECT user_label, count(*) AS n_truth,
    coalesce(list(list_pos ORDER BY list_pos) FILTER (list_pos IS NOT NULL), []) AS hits
FROM truth LEFT JOIN ranked USING (user_label, book_label) GROUP BY user_label
"""

RANKING_METRICS_BY_CUTOFF = f"""
WITH {MODEL}, {TOP_500_CTE}, {ground_truth_sql("validation_interactions")}, {USER_METRICS_CTE},
cutoffs(cutoff) AS (VALUES (1), (10), (50), (100), (500)),
cut AS (
    SELECT cutoff, user_id, count(*) AS n_truth, count(*) FILTER (list_pos <= cutoff) AS n_hits,
        coalesce(sum(precision_here) FILTER (list_pos <= cutoff), 0) AS precisions
    FROM found, cutoffs GROUP BY cutoff, user_id
)
SELECT cutoff, count(user_id) AS n_users, avg(n_hits / cutoff) AS mean_precision,
    avg(n_hits / n_truth) AS mean_recall, avg(precisions / n_truth) AS mean_ap
FROM cutoffs LEFT JOIN cut USING (cutoff) GROUP BY cutoff
"""

RANKING_METRICS_UNSHELVED = f"""
WITH {MODEL}, {ranked_books_cte("known_users", "known_books", 500, pair_not_in("interactions"))},
truth AS (
    SELECT DISTINCT user_id, user_label, book_label
    FROM test_interactions AS pair JOIN known_users USING (user_id) JOIN known_books USING (book_id)
    WHERE rating > 0 AND {pair_not_in("interactions")}
),
{USER_METRICS_CTE}
SELECT {MEAN_METRICS_SQL} FROM user_metrics
"""

RANKING_METRICS_BY_ACTIVITY = f"""
WITH {TEST_USER_METRICS_CTE},
history AS (SELECT user_id, count(DISTINCT book_id) AS n FROM interactions WHERE rating <> 0 GROUP BY user_id)
SELECT CASE WHEN n >= 1000 THEN 1000 WHEN n >= 100 THEN 100 WHEN n >= 10 THEN 10 WHEN n >= 1 THEN 1 ELSE 0
       END AS min_history, {MEAN_METRICS_SQL}
FROM user_metrics LEFT JOIN history USING (user_id) GROUP BY 1
"""

POPULARITY_BASELINE_METRICS = f"""
WITH {MODEL}, {POPULARITY}, {ground_truth_sql("test_interactions")},
popular AS (
    SELECT book_label, row_number() OVER (ORDER BY n_raters DESC, book_id) AS list_pos
    FROM popularity JOIN saved_book_labels USING (book_id) QUALIFY list_pos <= 500
),
ranked AS (SELECT user_label, book_label, list_pos FROM user_vectors, popular),
{USER_METRICS_CTE}
SELECT {MEAN_METRICS_SQL} FROM user_metrics
"""

BOOK_EXPOSURE = f"""
WITH {MODEL}, {POPULARITY}, {TOP_500_CTE}
SELECT book_label, count(list_pos) AS n_lists, min(list_pos) AS best_pos,
    coalesce(max(n_raters), 0) AS n_raters
FROM book_vectors
LEFT JOIN saved_book_labels USING (book_label)
LEFT JOIN popularity USING (book_id)
LEFT JOIN ranked USING (book_label)
GROUP BY book_label
"""

COLD_START_REPORT = f"""
WITH {MODEL}, {SPLIT_ROWS}
SELECT split_name,
    CASE WHEN user_id IS NULL OR book_id IS NULL THEN 'null_id'
         WHEN user_label IS NULL THEN 'no_user_label'
         WHEN book_label IS NULL THEN 'no_book_label'
         WHEN x IS NULL OR y IS NULL THEN 'no_vector'
         WHEN rating IS NULL THEN 'null_rating'
         ELSE 'scored'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS row_share
FROM split_rows
LEFT JOIN saved_user_labels USING (user_id) LEFT JOIN user_vectors USING (user_label)
LEFT JOIN saved_book_labels USING (book_id) LEFT JOIN book_vectors USING (book_label)
WHERE split_name <> 'train' GROUP BY split_name, outcome
"""

SAVED_MODEL_AUDIT = f"{model_audit_sql('user')} UNION ALL {model_audit_sql('book')}"

VECTOR_LENGTHS = """
SELECT 'user' AS side, max(len(features))::INT AS n_dims FROM saved_user_factors
UNION ALL SELECT 'book', max(len(features))::INT FROM saved_book_factors
"""

SAVED_MODEL_LOSS = f"""
WITH {MODEL},
triples AS (
    SELECT rating::DOUBLE AS r, list_dot_product(x, y) AS score,
        list_dot_product(x, x) + list_dot_product(y, y) AS sizes
    FROM (SELECT DISTINCT user_id, book_id, rating FROM interactions WHERE rating <> 0)
    JOIN known_users USING (user_id) JOIN known_books USING (book_id)
),
parts AS (
    SELECT count(*) AS n_triples,
        (SELECT coalesce(sum(list_dot_product(x, y) ^ 2), 0) FROM user_vectors, book_vectors) AS background,
        coalesce(sum((1 + abs(r)) * ((r > 0)::INT - score) ^ 2 - score ^ 2), 0) AS observed,
        0.1 * coalesce(sum(sizes) FILTER (r > 0), 0) AS penalty
    FROM triples
)
SELECT *, background + observed + penalty AS loss FROM parts
"""
