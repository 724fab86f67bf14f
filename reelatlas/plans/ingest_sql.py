"""DuckDB SQL reference queries for the jobs that ingest saved responses."""

from reelatlas.plans.catalog_sql import CLEANED_FEATURES

# Defines the CTEs `judged`, `elements`, `records` and `first_records`.
PAGE_CTES = """
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM feed_responses),
judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN document IS NULL THEN 'not_json'
                   WHEN json_type(document, '$.results') = 'ARRAY' THEN 'ok'
                   ELSE 'no_results' END AS verdict
    FROM parsed),
elements AS (
    SELECT response_id, market_id, crawl_id, feed, page, fetched_at,
           unnest(results) AS record, (generate_subscripts(results, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(document, '$.results[*]') AS results FROM judged WHERE verdict = 'ok')),
records AS (
    SELECT * EXCLUDE (record),
           (record ->> 'id')::BIGINT AS film_id,
           record ->> 'title' AS title,
           record ->> 'overview' AS overview,
           record ->> 'release_date' AS release_date,
           (record ->> 'vote_average')::DOUBLE AS vote_average,
           (record ->> 'vote_count')::BIGINT AS vote_count
    FROM elements),
first_records AS (
    SELECT * FROM records WHERE feed IN ('popular', 'recent') AND film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY feed, crawl_id, page, response_id, pos) = 1)"""

VALIDATE_RESPONSES = f"""
WITH {PAGE_CTES},
counts AS (
    SELECT response_id, count(*) AS n, count(*) FILTER (film_id IS NULL) AS without_id
    FROM records GROUP BY response_id)
SELECT response_id, crawl_id, feed, page, verdict,
       CASE WHEN verdict = 'ok' THEN coalesce(n, 0) END::INT AS n_records,
       CASE WHEN verdict = 'ok' THEN coalesce(without_id, 0) END::INT AS n_without_id
FROM judged LEFT JOIN counts USING (response_id)"""

FLATTEN_PAGES = f"""
WITH {PAGE_CTES}
SELECT response_id, pos, crawl_id, feed, page, film_id, title, overview, release_date, vote_average, vote_count
FROM records"""

RECORD_FIELD_CENSUS = f"""
WITH {PAGE_CTES},
fields AS (SELECT feed, fetched_at, field.key AS field_name, field.type AS kind FROM elements, json_each(record) field),
totals AS (SELECT feed, count(*) AS n_records FROM elements GROUP BY feed)
SELECT feed, field_name,
       count(*) AS n_present,
       count(*) FILTER (kind = 'NULL') AS n_null,
       any_value(n_records) - count(*) AS n_absent,
       min(fetched_at) AS first_seen,
       field_name IN ('id', 'title', 'overview', 'release_date', 'vote_average') AS required
FROM fields JOIN totals USING (feed)
GROUP BY feed, field_name"""

PAGES_TO_REFETCH = f"""
WITH {PAGE_CTES},
wanted AS (
    SELECT crawl_id, feed, unnest(generate_series(1, last_page))::INT AS page
    FROM (SELECT crawl_id, max(pages_wanted) AS last_page, unnest(['popular', 'recent']) AS feed
          FROM feed_responses GROUP BY crawl_id))
SELECT crawl_id, feed, page,
       count(response_id) AS attempts,
       last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM wanted LEFT JOIN judged USING (crawl_id, feed, page)
GROUP BY crawl_id, feed, page HAVING count(*) FILTER (verdict = 'ok') = 0"""

CRAWL_HEALTH = f"""
WITH {PAGE_CTES}
SELECT crawl_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS n_requests,
       count(*) FILTER (verdict <> 'ok') AS n_failed,
       count(*) - count(DISTINCT (feed, page)) AS n_repeated,
       2 * max(pages_wanted)::BIGINT AS n_pages_wanted,
       count(DISTINCT (feed, page)) FILTER (verdict = 'ok' AND page <= last_page) AS n_pages_done
FROM (SELECT *, max(pages_wanted) OVER (PARTITION BY crawl_id) AS last_page
      FROM judged WHERE feed IN ('popular', 'recent'))
GROUP BY crawl_id"""

CATALOG_FROM_PAGES = f"""
WITH {PAGE_CTES}
SELECT row_number() OVER (ORDER BY feed, crawl_id, page, response_id, pos) - 1 AS row_idx,
       film_id, {CLEANED_FEATURES}, feed AS category
FROM first_records"""

CATALOG_PER_CRAWL = f"""
WITH {PAGE_CTES},
read_pages AS (
    SELECT min(response_id) AS response_id
    FROM judged WHERE verdict = 'ok' AND feed IN ('popular', 'recent') AND page BETWEEN 1 AND 5
    GROUP BY crawl_id, feed, page
    QUALIFY count(*) OVER (PARTITION BY crawl_id) = 10),
members AS (
    SELECT * FROM records JOIN read_pages USING (response_id) WHERE film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, film_id ORDER BY feed, page, pos) = 1)
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY feed, page, pos) - 1 AS row_idx,
       film_id, {CLEANED_FEATURES}, feed AS category
FROM members"""

FEED_RANK_CHANGES = f"""
WITH {PAGE_CTES},
listed AS (SELECT * FROM records WHERE film_id IS NOT NULL),
ranks AS (
    SELECT market_id, feed, crawl_id, film_id,
           row_number() OVER (PARTITION BY market_id, feed, crawl_id ORDER BY page, response_id, pos)::INT AS place
    FROM (SELECT * FROM listed
          QUALIFY row_number() OVER (
              PARTITION BY market_id, feed, crawl_id, film_id ORDER BY page, response_id, pos) = 1)),
steps AS (
    SELECT market_id, feed, crawl_id,
           lag(crawl_id) OVER (PARTITION BY market_id, feed ORDER BY min(fetched_at), crawl_id) AS prev_crawl_id
    FROM listed GROUP BY market_id, feed, crawl_id
    QUALIFY prev_crawl_id IS NOT NULL),
later AS (SELECT steps.*, film_id, place AS feed_rank FROM steps JOIN ranks USING (market_id, feed, crawl_id)),
earlier AS (
    SELECT s.*, film_id, place AS prev_rank
    FROM steps s JOIN ranks r ON (s.market_id, s.feed, s.prev_crawl_id) = (r.market_id, r.feed, r.crawl_id))
SELECT market_id, feed, crawl_id, film_id, prev_crawl_id, prev_rank, feed_rank,
       CASE WHEN prev_rank IS NULL THEN 'entered' WHEN feed_rank IS NULL THEN 'left'
            WHEN feed_rank < prev_rank THEN 'up' WHEN feed_rank > prev_rank THEN 'down' ELSE 'same' END AS change
FROM later FULL JOIN earlier USING (market_id, feed, crawl_id, prev_crawl_id, film_id)"""
