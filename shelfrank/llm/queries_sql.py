"""DuckDB reference SQL that defines the expected results of some queries. Intentionally brute force."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _word_windows_sql(
    name: str, table: str, text: str, word_pattern: str, width: str
) -> str:
    """Build two CTEs: ``<name>_words`` with each row's words, and ``<name>`` with each ``width``-word ``phrase``."""
    return f"""
{name}_words AS (SELECT *, regexp_extract_all(coalesce({text}, ''), '{word_pattern}') AS words FROM {table}),
{name} AS (
    SELECT * EXCLUDE (text, words), unnest(
        [{{'place': i, 'width': {width}, 'phrase': array_to_string(words[i : i + {width} - 1], ' ')}}
         FOR i IN range(1, len(words) - {width} + 2)],
        recursive := true
    )
    FROM {name}_words WHERE len(words) > 0
)"""


NOT_BLANK = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATES = f"""
WITH RECURSIVE {_word_windows_sql("runs", "documents", _ascii_lower_sql("text"), NOT_BLANK, "least(5, len(words))")},
shingles AS (SELECT DISTINCT doc_id, phrase FROM runs),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BENCHMARK_OVERLAP = f"""
WITH {_word_windows_sql("items", "benchmark", _ascii_lower_sql("text"), ALPHANUMERIC, "least(10, len(words))")},
{_word_windows_sql("runs", "documents, (SELECT DISTINCT width AS n FROM items)", _ascii_lower_sql("text"), ALPHANUMERIC, "n")},
hits AS (SELECT doc_id, item_id, unnest(range(runs.place, runs.place + n)) AS word FROM runs JOIN items USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids FROM hits GROUP BY 1
)
SELECT doc_id, len(regexp_extract_all(coalesce({_ascii_lower_sql("text")}, ''), '{ALPHANUMERIC}')) AS n_words,
       coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM documents LEFT JOIN totals USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_word_windows_sql("runs", "documents", "text", NOT_BLANK, "13")},
repeats AS (FROM runs QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_removed FROM repeats),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM runs_words)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""
