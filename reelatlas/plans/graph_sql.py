"""Brute-force DuckDB reference queries for the exact graph jobs with default settings. Intended for small tables."""

from reelatlas.plans.text_sql import TEXT_CTES


def build_knn_sql(query_table: str, candidate_table: str) -> str:
    """Build a k-nearest-neighbours query over two tables with ``film_id`` and ``features`` columns."""
    return f"""
    SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY src = dst, distance, dst)::INT AS neighbour_rank,
           distance
    FROM (SELECT a.film_id AS src, b.film_id AS dst, round(list_distance(a.features, b.features), 9) AS distance
          FROM {query_table} a, {candidate_table} b)
    QUALIFY neighbour_rank <= 14 AND src <> dst"""


# The kernel bandwidth (sigma) is found by binary search in log space.
_GRAPH_CTES = f"""{TEXT_CTES},
nonempty AS (SELECT * FROM vectors WHERE n_terms > 0),
neighbours AS ({build_knn_sql("vectors", "vectors")}),
nonempty_neighbours AS ({build_knn_sql("nonempty", "nonempty")}),
gaps AS (
    SELECT *, greatest(distance - rho, 0) AS gap
    FROM (SELECT *, coalesce(min(distance) FILTER (distance > 0) OVER (PARTITION BY src), 0) AS rho FROM neighbours)),
bisection(src, all_gaps, least_sigma, step, log_sigma) AS (
    SELECT src, list(gap), 0.001 * sum(distance) / 15, 32::DOUBLE, -20::DOUBLE FROM gaps GROUP BY src
    UNION ALL
    SELECT src, all_gaps, least_sigma, step / 2,
           log_sigma + if(list_sum([exp(-gap / exp(log_sigma)) FOR gap IN all_gaps]) > log2(15), -step, step)
    FROM bisection WHERE step > 1e-13),
memberships AS (
    SELECT src, dst, distance, rho, if(decayed < 1e-6, 0, decayed) AS weight
    FROM (SELECT *, if(len(all_gaps) < 4, 1, exp(-gap / greatest(exp(log_sigma), least_sigma))) AS decayed
          FROM gaps JOIN bisection USING (src) WHERE step <= 1e-13))"""

KNN_GRAPH = f"WITH RECURSIVE {_GRAPH_CTES} SELECT * FROM neighbours"

KNN_GRAPH_NONEMPTY = f"WITH RECURSIVE {_GRAPH_CTES} SELECT * FROM nonempty_neighbours"

KNN_GRAPH_DENSE = f"""
WITH complete AS (
    SELECT vec_id AS film_id, embedding::DOUBLE[] AS features
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
{build_knn_sql("complete", "complete")}"""

FUZZY_WEIGHTS = f"WITH RECURSIVE {_GRAPH_CTES} SELECT * FROM memberships"

FUZZY_GRAPH = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT src, dst, a + b - a * b AS weight, a > 0 AND b > 0 AS mutual
FROM (SELECT src, dst, coalesce(forth.weight, 0) AS a, coalesce(back.weight, 0) AS b
      FROM memberships forth FULL JOIN (SELECT dst AS src, src AS dst, weight FROM memberships) back USING (src, dst))
WHERE a + b > 0"""

NEIGHBOUR_HUBS = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT film_id, n_terms = 0 AS zero_vector,
       (SELECT count(*) FROM neighbours WHERE dst = v.film_id) AS in_degree,
       (SELECT count(*) FROM neighbours a JOIN neighbours b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src = v.film_id)::INT AS n_mutual,
       (SELECT count(*) FROM neighbours JOIN vectors other ON other.film_id = dst
        WHERE src = v.film_id AND other.n_terms = 0)::INT AS n_zero_neighbours
FROM vectors v"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS MATERIALIZED (SELECT src, dst FROM nonempty_neighbours INTERSECT SELECT dst, src FROM nonempty_neighbours),
reached(film_id, origin) AS (
    SELECT film_id, film_id FROM films
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = film_id WHERE origin < dst)
SELECT film_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY film_id"""
