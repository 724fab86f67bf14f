"""DuckDB SQL reference queries for the individual steps with default settings."""

from reelatlas.plans.catalog_sql import CATALOG_CTES, PARSED_DATE
from reelatlas.plans.charts_sql import CHART_CTES
from reelatlas.plans.ingest_sql import PAGE_CTES
from reelatlas.plans.lookups_sql import LOOKUP_CTES
from reelatlas.plans.text_sql import TEXT_CTES

SCAN_PAGES = f"""
WITH {PAGE_CTES}
SELECT response_id, crawl_id, feed,
       (document ->> 'page')::INT AS page,
       (document ->> 'total_pages')::INT AS total_pages,
       (document ->> 'total_results')::BIGINT AS total_results,
       json_array_length(document, '$.results')::INT AS n_records
FROM judged WHERE verdict = 'ok'"""

RECORDS_TO_TABLE = f"""
WITH {PAGE_CTES}
SELECT response_id, pos, film_id, title, overview, release_date, vote_average, vote_count,
       (record ->> 'popularity')::DOUBLE AS popularity,
       (record -> 'genre_ids')::INT[] AS genre_ids,
       record ->> 'original_language' AS original_language
FROM records JOIN elements USING (response_id, pos)"""

PARSE_RELEASE_DATE = f"SELECT film_id, release_date AS as_written, {PARSED_DATE} AS release_date FROM films"

FILTER_MIN_VOTES = "SELECT film_id, title, vote_average, vote_count FROM films WHERE vote_count >= 1000"

FILTER_RELEASE_YEAR = f"""
WITH {CATALOG_CTES}
SELECT film_id, title, release_date FROM cleaned WHERE year(release_date) = 2025"""

TAG_CATEGORY = f"WITH {CATALOG_CTES} SELECT film_id, title, category FROM catalog"

TOKENIZE = f"WITH {TEXT_CTES} SELECT film_id, (place - 1)::INT AS pos, term AS token FROM words"

SPLIT_COORDINATES = f"WITH {CHART_CTES} SELECT * FROM points"

KMEANS_ASSIGN = f"WITH {CHART_CTES} SELECT film_id, x, y, cluster, to_centre AS distance FROM labelled"

ATTACH_MODEL_COLUMNS = f"""
WITH {CHART_CTES}
SELECT film_id, title, x, y, cluster FROM films LEFT JOIN labelled USING (film_id)"""

TITLE_EXISTS = f"""
WITH {LOOKUP_CTES}
SELECT title AS query_title, title IN (SELECT title FROM anchors) AS found FROM requested"""

RESOLVE_ANCHOR = f"WITH {LOOKUP_CTES} SELECT title AS query_title, film_id AS anchor_id, x, y FROM anchors"

FILTER_CANDIDATES = f"WITH {CHART_CTES} SELECT film_id, title, x, y, cluster FROM chart WHERE category = 'recent'"

EXCLUDE_SAME_TITLE = f"""
WITH {LOOKUP_CTES}
SELECT title AS query_title,
       (SELECT count(*) FROM chart c WHERE c.category = 'recent' AND c.title = a.title) AS n_excluded,
       (SELECT count(*) FROM options WHERE anchor_id = a.film_id) AS n_candidates
FROM anchors a"""

CLOSEST_ITEM = f"WITH {LOOKUP_CTES} SELECT query_title, match_title AS title, distance, cluster FROM matches"
