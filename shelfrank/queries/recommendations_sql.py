"""Reference SQL for ``queries.recommendations``."""

from shelfrank.queries.shared_sql import (
    MODEL,
    POPULARITY,
    PUBLIC_IDS,
    RENUMBERED_SCORES,
    pair_not_in,
    ranked_books_cte,
)

TEST_USER_COSINES = """
directed AS (SELECT *, sqrt(list_dot_product(x, x)) AS norm FROM user_vectors WHERE norm > 0),
cosines AS (
    SELECT user_id, a.user_label, b.user_label AS neighbour,
        list_dot_product(a.x, b.x) / (a.norm * b.norm) AS cosine
    FROM directed AS a JOIN saved_user_labels USING (user_label), directed AS b
    WHERE user_id IN (SELECT user_id FROM test_interactions)
)"""

PREDICT_TEST_ROWS = f"""
WITH {MODEL}
SELECT user_id, book_id, rating, user_label, book_label, list_dot_product(x, y) AS prediction
FROM test_interactions JOIN known_users USING (user_id) JOIN known_books USING (book_id)
"""

RECOMMEND_ALL_USERS = f"""
WITH {MODEL}, {ranked_books_cte("user_vectors", "book_vectors", 500)}
SELECT user_label, list(book_label ORDER BY list_pos) AS book_labels, list(score ORDER BY list_pos) AS scores
FROM ranked GROUP BY user_label
"""

RECOMMEND_VALIDATION_USERS = f"""
WITH {MODEL}, {ranked_books_cte("known_users", "known_books", 500)}
SELECT user_id, list(book_id ORDER BY list_pos) AS book_ids
FROM ranked WHERE user_id IN (SELECT user_id FROM validation_interactions) GROUP BY user_id
"""

RECOMMEND_UNSHELVED_BOOKS = f"""
WITH {MODEL}, {ranked_books_cte("known_users", "known_books", 10, pair_not_in("interactions"))}
SELECT user_id, list_pos, book_id, score FROM ranked
"""

TOP_USERS_PER_BOOK = f"""
WITH {MODEL},
scores AS (SELECT book_label, user_label, list_dot_product(x, y) AS score FROM book_vectors, user_vectors)
SELECT book_label,
    row_number() OVER (PARTITION BY book_label ORDER BY score DESC, user_label)::INT AS list_pos,
    user_label, score
FROM scores QUALIFY list_pos <= 10
"""

EXACT_SIMILAR_USERS = f"""
WITH {MODEL}, {TEST_USER_COSINES}
SELECT user_label,
    list(neighbour ORDER BY cosine DESC, neighbour)[:500] AS neighbour_labels,
    list(cosine ORDER BY cosine DESC, neighbour)[:500] AS cosines
FROM cosines GROUP BY user_label
"""

RECOMMEND_FROM_SIMILAR_USERS = f"""
WITH {MODEL}, {TEST_USER_COSINES},
nearest AS (
    SELECT cosines.user_id, voters.user_id AS voter
    FROM cosines JOIN saved_user_labels AS voters ON voters.user_label = neighbour
    WHERE neighbour <> cosines.user_label
    QUALIFY row_number() OVER (PARTITION BY cosines.user_id ORDER BY cosine DESC, neighbour) <= 50
),
votes AS (
    SELECT nearest.user_id, book_id, count(DISTINCT voter) AS n_votes
    FROM nearest JOIN interactions ON interactions.user_id = voter
    WHERE rating > 0 AND book_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_votes DESC, book_id)::INT AS list_pos,
    book_id, n_votes
FROM votes QUALIFY list_pos <= 10
"""

PUBLISH_RECOMMENDATIONS = f"""
WITH {MODEL}, {PUBLIC_IDS}, {POPULARITY}, {ranked_books_cte("known_users", "known_books", 10)},
popular AS (
    SELECT row_number() OVER (ORDER BY n_raters DESC, book_id)::INT AS list_pos, book_id
    FROM popularity QUALIFY list_pos <= 10
),
lists AS (
    SELECT user_id, list_pos, book_id, score, 'model' AS origin FROM ranked
    UNION ALL SELECT user_id, list_pos, book_id, NULL, 'popular'
    FROM public_users ANTI JOIN known_users USING (user_id), popular
)
SELECT user_id, list_pos, book_id, public_user_id, public_book_id, score, origin
FROM lists JOIN public_users USING (user_id) LEFT JOIN public_books USING (book_id)
"""

EXPORT_LATENT_FACTORS = f"""
WITH {PUBLIC_IDS}
SELECT 'user' AS side, id AS id_label, user_id AS entity_id, public_user_id AS public_id, features
FROM saved_user_factors LEFT JOIN saved_user_labels ON user_label = id LEFT JOIN public_users USING (user_id)
UNION ALL SELECT 'book', id, book_id, public_book_id, features
FROM saved_book_factors LEFT JOIN saved_book_labels ON book_label = id LEFT JOIN public_books USING (book_id)
"""

STORED_MODEL = """
SELECT 'user' AS side, id AS id_label, user_id AS entity_id, features
FROM saved_user_factors JOIN saved_user_labels ON user_label = id
UNION ALL SELECT 'book', id, book_id, features
FROM saved_book_factors JOIN saved_book_labels ON book_label = id
"""

EXPORT_SPARK_MODEL_JOB = f"WITH {MODEL}, {RENUMBERED_SCORES}" + " UNION ALL ".join(f"""
SELECT '{side}' AS side, {side}_place AS id_label, {side}_id::VARCHAR AS id_text, features,
       coalesce(n_scored, 0) AS n_scored, max_prediction
FROM {side}_places LEFT JOIN saved_{side}_factors ON id = {side}_label
LEFT JOIN (
    SELECT {side}_id, count(*) AS n_scored, max(prediction) AS max_prediction FROM scores GROUP BY 1
) USING ({side}_id)""" for side in ("user", "book"))
