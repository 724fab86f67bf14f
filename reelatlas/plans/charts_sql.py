"""DuckDB reference queries for the chart jobs with default settings."""

from reelatlas.plans.catalog_sql import RATING_DESC_ORDER, CATALOG_CTES
from reelatlas.plans.text_sql import TEXT_CTES

POINTS_CTE = """
points AS (
    SELECT film_id, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y
    FROM map_points WHERE isfinite(embedding[1]) AND isfinite(embedding[2]))"""

# Defines the catalogue CTEs plus points, labelled and chart.
CHART_CTES = f"""{CATALOG_CTES}, {POINTS_CTE},
labelled AS (
    SELECT p.*, centre_id AS cluster, round(sqrt((p.x - c.x) ** 2 + (p.y - c.y) ** 2), 9) AS to_centre
    FROM points p, map_centres c
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY to_centre, centre_id) = 1),
chart AS (SELECT * FROM catalog JOIN labelled USING (film_id))"""

_CATEGORY_COUNTS = """count(*) FILTER (category = 'popular') AS n_popular,
       count(*) FILTER (category = 'recent') AS n_recent"""

SCATTER_EXPORT = f"""
WITH {CHART_CTES}
SELECT film_id, title, release_date, vote_average, category, x, y, cluster FROM chart"""

CLUSTER_SILHOUETTE = f"""
WITH {CHART_CTES},
to_clusters AS (
    SELECT p.film_id, p.cluster = q.cluster AS is_own, avg((p.x - q.x) ** 2 + (p.y - q.y) ** 2) AS mean_square
    FROM chart p JOIN chart q ON p.film_id <> q.film_id GROUP BY p.film_id, p.cluster, q.cluster),
sides AS (
    SELECT film_id, min(mean_square) FILTER (is_own) AS a, min(mean_square) FILTER (NOT is_own) AS b
    FROM to_clusters GROUP BY film_id),
scores AS (
    SELECT cluster, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM chart LEFT JOIN sides USING (film_id))
SELECT cluster, count(*) AS n_films, avg(score) AS mean_silhouette, min(score) AS min_silhouette
FROM scores GROUP BY cluster"""

CLUSTER_PROFILES = f"""
WITH {CHART_CTES}
SELECT centre_id AS cluster,
       {_CATEGORY_COUNTS},
       avg(vote_average) FILTER (isfinite(vote_average)) AS mean_rating,
       min(release_date) AS first_release,
       max(release_date) AS last_release,
       first(film_id ORDER BY to_centre, film_id) AS central_id,
       first(title ORDER BY to_centre, film_id) AS central_title,
       max(to_centre) AS radius
FROM map_centres LEFT JOIN chart ON chart.cluster = centre_id GROUP BY centre_id"""

CLUSTER_TOP_TERMS = f"""
WITH {CHART_CTES}, {TEXT_CTES},
sizes AS (SELECT cluster, count(*) AS size FROM chart GROUP BY cluster),
scored AS (
    SELECT cluster, term, count(*) AS n_films, sum(weight) / size AS mean_weight,
           round(mean_weight - sum(sum(weight)) OVER (PARTITION BY term) / (SELECT count(*) FROM chart), 9) AS excess
    FROM chart JOIN weights USING (film_id) JOIN sizes USING (cluster) GROUP BY cluster, size, term)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY excess DESC, term)::INT AS term_rank,
       term, n_films, mean_weight, excess
FROM scored QUALIFY term_rank <= 10"""

CLUSTER_GENRE_PURITY = f"""
WITH {CHART_CTES},
genres AS (
    SELECT cluster, genre_ids[1] AS genre, count(*) AS size
    FROM chart JOIN films USING (film_id) WHERE genre IS NOT NULL GROUP BY cluster, genre)
SELECT cluster,
       sum(size) OVER in_cluster::BIGINT AS n_labelled,
       count(*) OVER in_cluster::INT AS n_genres,
       genre AS top_genre,
       size / sum(size) OVER in_cluster AS purity,
       size / sum(size) OVER (PARTITION BY genre) AS genre_share
FROM genres WINDOW in_cluster AS (PARTITION BY cluster)
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY size DESC, genre) = 1"""

MAP_DENSITY_GRID = f"""
WITH {CHART_CTES},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY cell_x, cell_y, cluster) AS of_its_cluster
    FROM (SELECT *, floor(4 * x)::BIGINT AS cell_x, floor(4 * y)::BIGINT AS cell_y
          FROM chart WHERE abs(x) <= 1e15 AND abs(y) <= 1e15))
SELECT cell_x, cell_y,
       {_CATEGORY_COUNTS},
       first(cluster ORDER BY of_its_cluster DESC, cluster) AS cluster,
       first(film_id ORDER BY {RATING_DESC_ORDER}) AS top_id,
       first(title ORDER BY {RATING_DESC_ORDER}) AS top_title
FROM cells GROUP BY cell_x, cell_y"""
