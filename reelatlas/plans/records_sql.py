"""DuckDB SQL reference queries for the jobs that process the feed record log."""

from reelatlas.plans.catalog_sql import CLEANED_FEATURES

# Defines the CTEs `logged` and `latest`.
RECORD_CTES = """
logged AS (SELECT DISTINCT * FROM feed_records WHERE film_id IS NOT NULL),
latest AS (
    SELECT * FROM logged
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

MERGE_FEED_RECORDS = f"""
WITH {RECORD_CTES}
SELECT film_id, record_id, {CLEANED_FEATURES}, feed AS category, count(*) OVER (PARTITION BY film_id) AS n_records
FROM logged WHERE feed IN ('popular', 'recent')
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY feed, fetched_at, record_id) = 1"""

FEED_OVERLAP = f"""
WITH {RECORD_CTES}
SELECT film_id,
       first(title ORDER BY fetched_at, record_id) FILTER (feed = 'popular') AS title,
       count(*) FILTER (feed = 'popular') AS n_popular,
       count(*) FILTER (feed = 'recent') AS n_recent,
       min(fetched_at) FILTER (feed = 'popular') AS first_popular_at,
       min(fetched_at) FILTER (feed = 'recent') AS first_recent_at
FROM logged GROUP BY film_id HAVING n_popular > 0 AND n_recent > 0"""

UPSERT_FILMS = f"""
WITH {RECORD_CTES}
SELECT r.film_id, r.title, r.overview, r.release_date, r.vote_average, r.vote_count, r.fetched_at AS updated_at,
       CASE WHEN f.film_id IS NULL THEN 'inserted'
            WHEN r.title IS DISTINCT FROM f.title OR r.overview IS DISTINCT FROM f.overview
                 OR r.release_date IS DISTINCT FROM f.release_date OR r.vote_average IS DISTINCT FROM f.vote_average
                 OR r.vote_count IS DISTINCT FROM f.vote_count THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest r LEFT JOIN films f ON r.film_id = f.film_id
UNION ALL
SELECT film_id, title, overview, release_date, vote_average, vote_count, NULL, 'unchanged'
FROM films ANTI JOIN latest USING (film_id)"""

FILM_TEXT_HISTORY = f"""
WITH {RECORD_CTES},
texts AS (SELECT film_id, record_id, fetched_at, title, coalesce(overview, '') AS overview FROM logged),
marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER w OR overview IS DISTINCT FROM lag(overview) OVER w AS starts
    FROM texts WINDOW w AS (PARTITION BY film_id ORDER BY fetched_at, record_id)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY film_id ORDER BY fetched_at, record_id)::INT AS version FROM marked)
SELECT film_id, version, title, overview,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY film_id ORDER BY version) AS valid_to,
       count(*) AS n_records
FROM numbered GROUP BY film_id, version, title, overview"""
