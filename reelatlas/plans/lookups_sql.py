"""Brute-force DuckDB SQL reference queries for the exact lookup jobs, for default settings and small tables."""

from reelatlas.plans.catalog_sql import CATALOG_CTES, PARSED_DATE
from reelatlas.plans.charts_sql import CHART_CTES
from reelatlas.plans.text_sql import TEXT_CTES, TOKENS_EXPR, build_text_ctes

_REQUESTED_CTE = """
requested AS (
    SELECT title, count(DISTINCT lookup_id) AS n_requests FROM title_lookups WHERE title IS NOT NULL GROUP BY title)"""

# Defines the chart CTEs plus `requested`, `anchors`, `options`, `matches` and `answers`.
LOOKUP_CTES = f"""{CHART_CTES}, {_REQUESTED_CTE},
anchors AS (
    SELECT * FROM chart SEMI JOIN requested USING (title)
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_idx) = 1),
options AS (
    SELECT a.title AS query_title, a.film_id AS anchor_id, c.film_id AS match_id, c.title AS match_title,
           round(sqrt((a.x - c.x) ** 2 + (a.y - c.y) ** 2), 9) AS distance, c.cluster, a.cluster AS anchor_cluster,
           row_number() OVER (PARTITION BY a.film_id ORDER BY distance, c.row_idx)::INT AS match_rank
    FROM anchors a JOIN chart c ON c.category = 'recent' AND c.title IS DISTINCT FROM a.title),
matches AS (SELECT * EXCLUDE (anchor_cluster, match_rank) FROM options WHERE match_rank = 1),
answers AS (
    SELECT lookup_id, title, requested_at,
           CASE WHEN match_id IS NOT NULL THEN 'found'
                WHEN title IN (SELECT title FROM anchors) THEN 'no_candidate' ELSE 'not_found' END AS status,
           match_id, match_title, distance, cluster
    FROM (SELECT DISTINCT * FROM title_lookups) LEFT JOIN matches ON title = query_title)"""

CLOSEST_RECENT_FILM = f"WITH {LOOKUP_CTES} SELECT * FROM matches"

TEN_CLOSEST_RECENT = f"""
WITH {LOOKUP_CTES}
SELECT query_title, match_rank, match_id, match_title, distance, cluster FROM options WHERE match_rank <= 10"""

CLOSEST_RECENT_FOR_ALL_FILMS = f"""
WITH {CHART_CTES}
SELECT a.film_id, c.film_id AS match_id, c.title AS match_title,
       round(sqrt((a.x - c.x) ** 2 + (a.y - c.y) ** 2), 9) AS distance, c.cluster
FROM chart a
LEFT JOIN chart c ON c.category = 'recent' AND c.film_id <> a.film_id AND coalesce(c.title <> a.title, true)
QUALIFY row_number() OVER (PARTITION BY a.film_id ORDER BY distance, c.row_idx) = 1"""

MATCH_GENRE_AGREEMENT = f"""
WITH {CHART_CTES},
genres AS (SELECT film_id, category, genre_ids[1] AS genre FROM chart JOIN films USING (film_id))
SELECT a.genre,
       count(*) AS n_films,
       avg((m.genre IS NOT DISTINCT FROM a.genre)::INT) AS agreement,
       (SELECT avg((c.genre IS NOT DISTINCT FROM a.genre)::INT) FROM genres c WHERE c.category = 'recent') AS by_chance
FROM ({CLOSEST_RECENT_FOR_ALL_FILMS}) JOIN genres a USING (film_id) JOIN genres m ON m.film_id = match_id
WHERE a.genre IS NOT NULL
GROUP BY a.genre"""

CLOSEST_RECENT_IN_CLUSTER = f"""
WITH {LOOKUP_CTES}
SELECT query_title, anchor_id, match_id, match_title, distance, cluster, match_rank > 1 AS differs
FROM options WHERE cluster = anchor_cluster
QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY match_rank) = 1"""

ANSWER_LOOKUPS = f"""
WITH {LOOKUP_CTES}
SELECT lookup_id, title, status, match_id, distance, cluster,
       CASE status
           WHEN 'found' THEN printf(
               'Le film le plus proche de ''%s'' est ''%s'' dans le cluster %d à une distance de %.3f',
               title, coalesce(match_title, 'None'), cluster, round_even(distance, 3))
           WHEN 'not_found' THEN printf('Le film ''%s'' n''a pas été trouvé dans le dataset.', coalesce(title, 'None'))
       END AS message
FROM answers"""

RESOLVE_TITLES = f"""
WITH {LOOKUP_CTES}
SELECT r.title AS query_title, n_requests,
       CASE WHEN a.film_id IS NOT NULL THEN 'found'
            WHEN r.title IN (SELECT title FROM catalog) THEN 'not_on_map'
            WHEN r.title IN (SELECT title FROM films) THEN 'not_in_feeds' ELSE 'unknown' END AS status,
       (SELECT count(*) FROM chart WHERE chart.title = r.title) AS n_films,
       a.film_id AS anchor_id, x, y, cluster
FROM requested r LEFT JOIN anchors a USING (title)"""

MISSING_TITLE_SUGGESTIONS = f"""
WITH {CATALOG_CTES}, {_REQUESTED_CTE},
folded AS (
    SELECT title, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS text
    FROM (SELECT title FROM catalog UNION SELECT title FROM requested) WHERE text <> ''),
typed AS (SELECT * FROM requested JOIN folded USING (title) ANTI JOIN catalog USING (title)),
known AS (SELECT * FROM catalog JOIN folded USING (title)),
-- levenshtein counts bytes, so each pair's own letters are first mapped to single bytes.
near AS MATERIALIZED (
    SELECT t.title AS query_title, film_id, k.title AS suggested_title, n_requests, row_idx, t.text AS a, k.text AS b,
           array_to_string(list_distinct(regexp_extract_all(t.text || k.text, '(?s).')), '') AS letters
    FROM typed t JOIN known k ON abs(length(t.text) - length(k.text)) <= 2 AND levenshtein(t.text, k.text) <= 8),
measured AS (
    SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS edits
    FROM near)
SELECT query_title, film_id, suggested_title, edits, n_requests
FROM measured WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY query_title ORDER BY edits, row_idx) = 1"""

RECOMMENDATION_EXPOSURE = f"""
WITH {LOOKUP_CTES},
shown AS (
    SELECT c.film_id, c.title, c.cluster, count(query_title) AS n_titles,
           coalesce(sum(n_requests), 0)::BIGINT AS n_requests
    FROM chart c LEFT JOIN matches ON match_id = c.film_id LEFT JOIN requested ON requested.title = query_title
    WHERE category = 'recent' GROUP BY ALL)
SELECT *, coalesce(n_requests / nullif(sum(n_requests) OVER (), 0), 0) AS request_share FROM shown"""

EXPLAIN_MATCHES = f"""
WITH {LOOKUP_CTES}, {TEXT_CTES},
shared AS (
    SELECT query_title, a.term, a.weight * m.weight AS product,
           row_number() OVER (PARTITION BY query_title ORDER BY round(product, 9) DESC, a.term) AS place
    FROM matches JOIN weights a ON a.film_id = anchor_id JOIN weights m ON m.film_id = match_id AND m.term = a.term)
SELECT query_title, anchor_id, match_id, count(term)::INT AS n_shared, coalesce(sum(product), 0) AS cosine,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (place <= 3), '') AS top_terms
FROM matches LEFT JOIN shared USING (query_title) GROUP BY query_title, anchor_id, match_id"""

CLOSEST_RECENT_BY_TEXT = f"""
WITH {CATALOG_CTES}, {build_text_ctes("catalog")}, {_REQUESTED_CTE},
described AS (SELECT * FROM catalog JOIN vectors USING (film_id)),
anchors AS (
    SELECT * FROM described SEMI JOIN requested USING (title)
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_idx) = 1)
SELECT a.title AS query_title, a.film_id AS anchor_id, c.film_id AS match_id, c.title AS match_title,
       round(list_distance(a.features, c.features), 9) AS distance
FROM anchors a JOIN described c ON c.category = 'recent' AND c.title IS DISTINCT FROM a.title
WHERE a.n_terms > 0 AND c.n_terms > 0
QUALIFY row_number() OVER (PARTITION BY a.film_id ORDER BY distance, c.row_idx) = 1"""

CLOSEST_RECENT_TO_DESCRIPTION = f"""
WITH {CATALOG_CTES}, {TEXT_CTES},
searches AS (SELECT DISTINCT request_id, description AS overview FROM description_searches),
scores AS (
    SELECT request_id, term, count(*) * idf AS score
    FROM (SELECT request_id, unnest({TOKENS_EXPR}) AS term FROM searches) JOIN vocabulary USING (term)
    GROUP BY request_id, term, idf),
requests AS (
    SELECT request_id, list(coalesce(score, 0) / norm ORDER BY term_idx) AS wanted
    FROM (SELECT request_id, sqrt(sum(score ** 2)) AS norm FROM scores GROUP BY request_id) CROSS JOIN vocabulary
    LEFT JOIN scores USING (request_id, term)
    GROUP BY request_id),
options AS (
    SELECT request_id, film_id, title, row_idx, round(list_distance(wanted, features), 9) AS distance
    FROM requests, (SELECT * FROM catalog JOIN vectors USING (film_id) WHERE category = 'recent' AND n_terms > 0))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, row_idx)::INT AS match_rank,
       film_id AS match_id, title AS match_title, distance
FROM options QUALIFY match_rank <= 10"""

BACKTEST_LOOKUPS = f"""
WITH {LOOKUP_CTES},
states AS (
    SELECT film_id, title, {PARSED_DATE} AS released, vote_average, vote_count, fetched_at, record_id, landed_at
    FROM (FROM films UNION ALL BY NAME FROM feed_records)),
known AS (
    SELECT requested_at, film_id, title,
           CASE WHEN vote_count >= 1000 THEN 'popular' WHEN year(released) = 2025 THEN 'recent' END AS category,
           CASE WHEN category = 'recent' THEN -epoch(released)
                WHEN NOT isnan(vote_average) THEN -vote_average END AS key
    FROM (SELECT DISTINCT requested_at FROM answers) JOIN states ON coalesce(landed_at <= requested_at, true)
    QUALIFY row_number() OVER (
        PARTITION BY requested_at, film_id ORDER BY fetched_at DESC NULLS LAST, record_id DESC) = 1),
shown AS (SELECT * FROM known JOIN labelled USING (film_id) WHERE category IS NOT NULL),
meant AS (
    SELECT lookup_id, s.* FROM answers JOIN shown s USING (requested_at, title)
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY category, key NULLS LAST, film_id) = 1),
best AS (
    SELECT lookup_id, c.film_id, c.title, round(sqrt((a.x - c.x) ** 2 + (a.y - c.y) ** 2), 9) AS distance, c.cluster
    FROM meant a JOIN shown c USING (requested_at) WHERE c.category = 'recent' AND c.title IS DISTINCT FROM a.title
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY distance, c.key, c.film_id) = 1)
SELECT lookup_id, r.title, r.requested_at,
       CASE WHEN a.film_id IS NULL THEN 'not_found'
            WHEN b.film_id IS NULL THEN 'no_candidate' ELSE 'found' END AS status,
       a.film_id AS anchor_id, b.film_id AS match_id, b.title AS match_title, b.distance, b.cluster,
       b.film_id IS DISTINCT FROM r.match_id AS differs
FROM answers r LEFT JOIN meant a USING (lookup_id) LEFT JOIN best b USING (lookup_id)"""
