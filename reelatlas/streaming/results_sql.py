"""DuckDB reference queries for each streaming job's output after processing all input with the default settings."""

from reelatlas.plans.catalog_sql import (
    RATING_DESC_ORDER,
    CATALOG_CTES,
    CLEANED_FEATURES,
)
from reelatlas.plans.ingest_sql import PAGE_CTES
from reelatlas.plans.lookups_sql import LOOKUP_CTES
from reelatlas.plans.records_sql import RECORD_CTES
from reelatlas.plans.text_sql import TEXT_CTES, TOKENS_EXPR, build_text_ctes

STREAM_CATALOG_FROM_PAGES = f"""
WITH {PAGE_CTES}
SELECT film_id, {CLEANED_FEATURES}, feed AS category, response_id FROM first_records"""

STREAM_POPULAR_FEED = f"""
WITH {RECORD_CTES}
SELECT film_id, row_number() OVER (ORDER BY {RATING_DESC_ORDER})::INT AS feed_rank,
       title, vote_average, vote_count, fetched_at
FROM latest WHERE vote_count >= 1000 QUALIFY feed_rank <= 100"""

STREAM_VOCABULARY = (
    f"WITH {RECORD_CTES}, {build_text_ctes('latest')} SELECT * FROM vocabulary"
)

STREAM_FILM_VECTORS = f"""
WITH {RECORD_CTES}, {TEXT_CTES},
scores AS (
    SELECT film_id, term, term_idx, count(*) * idf AS score
    FROM (SELECT film_id, unnest({TOKENS_EXPR}) AS term FROM latest) JOIN vocabulary USING (term)
    GROUP BY film_id, term, term_idx, idf)
SELECT film_id, term, term_idx, score / sqrt(sum(score ** 2) OVER (PARTITION BY film_id)) AS weight FROM scores"""

STREAM_ANSWER_LOOKUPS = f"WITH {LOOKUP_CTES} SELECT * FROM answers"

STREAM_DAILY_LOOKUPS = f"""
WITH {CATALOG_CTES},
requests AS (
    SELECT *, requested_at::DATE AS request_day, count(title) OVER (PARTITION BY request_day, title) AS of_its_title,
           EXISTS (SELECT 1 FROM catalog WHERE catalog.title = asked.title) AS known
    FROM (SELECT DISTINCT * FROM title_lookups) asked)
SELECT request_day,
       count(*) AS n_requests,
       count(*) FILTER (NOT known) AS n_missing,
       count(*) FILTER (landed_at > requested_at + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT title) AS n_titles,
       first(title ORDER BY of_its_title DESC, title) AS top_title,
       max(of_its_title) AS top_requests
FROM requests GROUP BY request_day"""
