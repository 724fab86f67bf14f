"""DuckDB reference queries for the text jobs at the default settings."""

from reelatlas.plans.records_sql import UPSERT_FILMS

TOKENS_EXPR = r"regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}_]{2,}')"


def build_text_ctes(source_table: str = "films", languages: str = "'en'") -> str:
    """Build the words, counts, totals, vocabulary, weights and vectors CTEs for ``source_table``."""
    return f"""
words AS (
    SELECT film_id, term, place, term IN (SELECT word FROM stop_words WHERE lang IN ({languages})) AS stopped
    FROM (SELECT film_id, unnest({TOKENS_EXPR}) AS term, generate_subscripts({TOKENS_EXPR}, 1) AS place FROM {source_table})),
counts AS (SELECT film_id, term, count(*) AS term_count FROM words WHERE NOT stopped GROUP BY film_id, term),
totals AS (SELECT term, sum(term_count)::BIGINT AS total, count(*) AS doc_freq FROM counts GROUP BY term),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, total, doc_freq,
           ln((1 + (SELECT count(*) FROM {source_table})) / (1 + doc_freq)) + 1 AS idf
    FROM (SELECT * FROM totals ORDER BY total DESC, term LIMIT 500)),
weights AS (
    SELECT film_id, term, term_idx,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY film_id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
vectors AS (
    SELECT film_id, list(coalesce(weight, 0) ORDER BY term_idx) AS features, count(weight)::INT AS n_terms
    FROM (SELECT film_id, unnest(range((SELECT count(*) FROM vocabulary))) AS term_idx FROM {source_table})
    LEFT JOIN weights USING (film_id, term_idx)
    GROUP BY film_id)"""


TEXT_CTES = build_text_ctes()

OVERVIEW_TOKENS = f"""
WITH {TEXT_CTES}
SELECT film_id,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (NOT stopped), '') AS tokens,
       count(*) FILTER (NOT stopped)::INT AS n_tokens,
       count(*) FILTER (stopped)::INT AS n_stopped
FROM films LEFT JOIN words USING (film_id) GROUP BY film_id"""

VOCABULARY_IDF = f"WITH {TEXT_CTES} SELECT * FROM vocabulary"

TERM_COUNTS = f"WITH {TEXT_CTES} SELECT film_id, term, term_idx, term_count FROM counts JOIN vocabulary USING (term)"

TFIDF_VECTORS = f"WITH {TEXT_CTES} SELECT * FROM weights"

TFIDF_FRENCH_STOP_WORDS = (
    "WITH " + build_text_ctes(languages="'en', 'fr'") + " SELECT * FROM weights"
)

DENSE_VECTORS = f"WITH {TEXT_CTES} SELECT * FROM vectors"

FILM_KEYWORDS = f"""
WITH {TEXT_CTES}
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY round(weight, 9) DESC, term)::INT AS term_rank,
       term, weight
FROM weights QUALIFY term_rank <= 5"""

VOCABULARY_COVERAGE = f"""
WITH {TEXT_CTES}
SELECT film_id,
       count(*) FILTER (NOT stopped)::INT AS n_tokens,
       count(term_idx)::INT AS n_known,
       n_known / nullif(n_tokens, 0) AS coverage,
       CASE WHEN coalesce(any_value(length(overview)), 0) = 0 THEN 'empty' WHEN n_tokens = 0 THEN 'no_tokens'
            WHEN n_known = 0 THEN 'out_of_vocabulary' ELSE 'ok' END AS status
FROM films LEFT JOIN words USING (film_id) LEFT JOIN vocabulary USING (term) GROUP BY film_id"""

VOCABULARY_DRIFT = f"""
WITH updated AS ({UPSERT_FILMS}),
old_terms AS (
    WITH {TEXT_CTES} SELECT term, totals.total, idf FROM totals LEFT JOIN vocabulary USING (term)),
new_terms AS (
    WITH {build_text_ctes("updated")} SELECT term, totals.total, idf FROM totals LEFT JOIN vocabulary USING (term))
SELECT term,
       CASE WHEN o.idf IS NULL THEN 'entered' WHEN n.idf IS NULL THEN 'left' ELSE 'kept' END AS change,
       coalesce(o.total, 0) AS old_total, coalesce(n.total, 0) AS new_total, o.idf AS old_idf, n.idf AS new_idf
FROM old_terms o FULL JOIN new_terms n USING (term)
WHERE o.idf IS NOT NULL OR n.idf IS NOT NULL"""
