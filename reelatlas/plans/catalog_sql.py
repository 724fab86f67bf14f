"""DuckDB reference queries for the feed and catalogue jobs with default settings."""

PARSED_DATE = """
CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND release_date NOT LIKE '0000%'
     THEN try_strptime(release_date, '%Y-%m-%d')::DATE END"""

CLEANED_FEATURES = f"title, coalesce(overview, '') AS overview, {PARSED_DATE} AS release_date, vote_average"

RATING_DESC_ORDER = (
    "CASE WHEN NOT isnan(vote_average) THEN vote_average END DESC NULLS LAST, film_id"
)

# Defines the cleaned, categorised and catalog CTEs.
CATALOG_CTES = f"""
cleaned AS (SELECT film_id, {CLEANED_FEATURES}, vote_count, popularity FROM films),
categorised AS (
    SELECT *, CASE WHEN vote_count >= 1000 THEN 'popular' WHEN year(release_date) = 2025 THEN 'recent' END AS category
    FROM cleaned),
catalog AS (
    SELECT row_number() OVER (
               ORDER BY category,
                        CASE WHEN category = 'popular' AND NOT isnan(vote_average) THEN -vote_average END NULLS LAST,
                        CASE WHEN category = 'recent' THEN release_date END DESC,
                        film_id) - 1 AS row_idx,
           film_id, title, overview, release_date, vote_average, category
    FROM categorised WHERE category IS NOT NULL)"""

_PAGE_AND_POS = "(place // 20 + 1)::INT AS page, (place % 20)::INT AS pos"

CLEAN_FILMS = f"SELECT film_id, {CLEANED_FEATURES} FROM films"

POPULAR_FEED = f"""
WITH {CATALOG_CTES}
SELECT film_id, {_PAGE_AND_POS}, title, overview, release_date, vote_average, vote_count
FROM (SELECT *, row_number() OVER (ORDER BY {RATING_DESC_ORDER}) - 1 AS place FROM cleaned WHERE vote_count >= 1000)
WHERE place < 100"""

RECENT_FEED = f"""
WITH {CATALOG_CTES}
SELECT film_id, {_PAGE_AND_POS}, title, overview, release_date, vote_average
FROM (SELECT *, row_number() OVER (ORDER BY release_date DESC, film_id) - 1 AS place
      FROM cleaned WHERE year(release_date) = 2025)
WHERE place < 100"""

FEED_BY_POPULARITY = f"""
WITH {CATALOG_CTES}
SELECT film_id, {_PAGE_AND_POS}, title, overview, release_date, vote_average, popularity
FROM (SELECT *, row_number() OVER (
                    ORDER BY CASE WHEN NOT isnan(popularity) THEN popularity END DESC NULLS LAST, film_id) - 1 AS place
      FROM cleaned)
WHERE place < 100"""

RECENT_FEED_BY_YEAR = f"""
WITH {CATALOG_CTES}
SELECT film_id, year(release_date)::INT AS release_year, {_PAGE_AND_POS}, title, release_date, vote_average
FROM (SELECT *, row_number() OVER (PARTITION BY year(release_date) ORDER BY release_date DESC, film_id) - 1 AS place
      FROM cleaned WHERE release_date IS NOT NULL)
WHERE place < 100"""

BOTH_FEEDS = f"""
SELECT * EXCLUDE (vote_count), 'popular' AS category FROM ({POPULAR_FEED})
UNION ALL
SELECT *, 'recent' FROM ({RECENT_FEED})"""

CATALOG_FROM_FILMS = f"""
SELECT row_number() OVER (ORDER BY category, page, pos) - 1 AS row_idx,
       film_id, title, overview, release_date, vote_average, category
FROM (SELECT * FROM ({BOTH_FEEDS}) QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category) = 1)"""

CATALOG_WITH_POPULARITY_FEED = f"""
WITH both_feeds AS (
    SELECT * EXCLUDE (vote_count), 'popular' AS category FROM ({POPULAR_FEED})
    UNION ALL
    SELECT * EXCLUDE (popularity), 'recent' FROM ({FEED_BY_POPULARITY}))
SELECT row_number() OVER (ORDER BY category, page, pos) - 1 AS row_idx,
       film_id, title, overview, release_date, vote_average, category
FROM (SELECT * FROM both_feeds QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category) = 1)"""

FULL_CATALOG = f"WITH {CATALOG_CTES} SELECT * FROM catalog"

FILM_QUALITY_REPORT = f"""
WITH {CATALOG_CTES}
SELECT coalesce(c.category, 'none') AS category,
       count(*) AS n_films,
       count(*) FILTER (f.title IS NULL OR f.title = '') AS n_no_title,
       count(*) FILTER (f.overview IS NULL OR f.overview = '') AS n_no_overview,
       count(*) FILTER (f.release_date IS NULL OR f.release_date = '') AS n_no_date,
       count(*) FILTER (f.release_date <> '' AND c.release_date IS NULL) AS n_bad_date,
       count(*) FILTER (f.vote_average IS NULL OR isnan(f.vote_average)) AS n_no_rating,
       count(*) FILTER (f.vote_count IS NULL) AS n_no_votes
FROM films f JOIN categorised c USING (film_id)
GROUP BY 1"""

AMBIGUOUS_TITLES = f"""
WITH {CATALOG_CTES}
SELECT title,
       count(*) AS n_films,
       count(*) FILTER (category = 'recent') AS n_recent,
       first(film_id ORDER BY row_idx) AS first_id,
       first(category ORDER BY row_idx) AS first_category,
       first(release_date ORDER BY row_idx) AS first_release_date
FROM catalog WHERE title IS NOT NULL
GROUP BY title HAVING count(*) > 1"""
