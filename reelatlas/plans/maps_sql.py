"""The results of the exact map jobs at the default settings, in brute-force DuckDB SQL for small tables."""

from reelatlas.plans.charts_sql import POINTS_CTE
from reelatlas.plans.graph_sql import build_knn_sql
from reelatlas.plans.text_sql import TEXT_CTES

_MAPPED_CTES = f"""{TEXT_CTES}, {POINTS_CTE},
mapped AS (SELECT * FROM vectors JOIN points USING (film_id) WHERE n_terms > 0)"""

MAP_NEIGHBOURS = f"""
WITH {POINTS_CTE}, positions AS (SELECT film_id, [x, y] AS features FROM points)
{build_knn_sql("positions", "positions")}"""

PLACE_UNMAPPED_FILMS = f"""
WITH {_MAPPED_CTES},
unmapped AS (SELECT * FROM vectors ANTI JOIN points USING (film_id) WHERE n_terms > 0)
SELECT src AS film_id, avg(x) AS x, avg(y) AS y,
       arg_min(dst, neighbour_rank) AS nearest_id, min(distance) AS nearest_distance
FROM ({build_knn_sql("unmapped", "mapped")}) JOIN points ON points.film_id = dst
GROUP BY src"""

# Exact; the job agrees with it while every film is an anchor, and estimates it on larger tables.
MAP_TRUSTWORTHINESS = f"""
WITH {_MAPPED_CTES},
pairs AS (
    SELECT a.film_id AS src, b.film_id AS dst, round(list_distance(a.features, b.features), 9) AS by_text,
           round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), 9) AS on_map
    FROM mapped a JOIN mapped b ON a.film_id <> b.film_id),
text_ranks AS (
    SELECT row_number() OVER (PARTITION BY src ORDER BY by_text, dst) AS text_rank
    FROM pairs QUALIFY row_number() OVER (PARTITION BY src ORDER BY on_map, dst) <= 14)
SELECT n AS n_films,
       CASE WHEN n >= 29 THEN 1 - 2 * penalty / (n * 14 * (2 * n - 43)) END AS trustworthiness,
       CASE WHEN n >= 29 THEN shared / (n * 14) END AS neighbour_overlap
FROM (SELECT (SELECT count(*) FROM mapped) AS n, sum(greatest(text_rank - 14, 0)) AS penalty,
             count(*) FILTER (text_rank <= 14) AS shared
      FROM text_ranks)"""
