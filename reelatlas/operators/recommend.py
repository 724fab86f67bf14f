"""Batch recommendations: find the nearest recent film for each title in a table.

Input films have ``film_id``, ``title``, ``category`` and ``feed_key`` (see ``catalog.CATALOG_ORDER``), and either a
position ``x``, ``y`` or a text ``vector``. They are read more than once and should be materialized.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelatlas.functions.expressions import typed_literal
from reelatlas.functions.geometry import round_for_comparison
from reelatlas.functions.vectors import array_sum, digest
from reelatlas.operators import catalog
from reelatlas.operators.grouping import first_per_key, lookup_join
from reelatlas.operators.tfidf import TextModel
from reelatlas.search import Search, nearest
from reelatlas.settings import RECENT
from reelatlas.sources.scratch import materialize

# Film columns included in match output, and their aliases for the anchor and the matched film.
_OUTPUT_COLUMNS = ("title", "x", "y", "cluster", "genre")
_ANCHOR_ALIASES = {name: f"anchor_{name}" for name in _OUTPUT_COLUMNS} | {
    "title": "query_title"
}
_MATCH_ALIASES = {name: f"match_{name}" for name in _OUTPUT_COLUMNS} | {
    "cluster": "cluster"
}


def count_requests(lookups: DataFrame) -> DataFrame:
    """Count requests per ``title`` as ``n_requests``, deduplicating redelivered requests."""
    with_title = lookups.filter(col("title").isNotNull())
    return with_title.groupBy("title").agg(
        count_distinct("lookup_id").alias("n_requests")
    )


def find_anchors(films: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Materialize each title's anchor: the first film with that exact title. ``requests`` optionally filters the titles."""
    anchors = first_per_key(
        films.filter(col("title").isNotNull()), ["title"], catalog.CATALOG_ORDER
    )
    if requests is not None:
        anchors = anchors.join(
            requests.select("title").distinct(), "title", "left_semi"
        )
    return materialize(anchors)


def find_candidates(films: DataFrame) -> DataFrame:
    """Return the films eligible for recommendation."""
    return films.filter(col("category") == RECENT)


def closest_recent(
    anchors: DataFrame,
    films: DataFrame,
    k: int = 1,
    search: Search = nearest,
    vector: Column | None = None,
) -> DataFrame:
    """Return each anchor's ``k`` nearest recent films, excluding itself and films with the same title.

    Distances use map coordinates unless ``vector`` is given; catalogue order breaks ties. The result has
    ``query_title``, ``anchor_id``, ``match_rank``, ``match_id``, ``match_title`` and ``distance``. It also has both
    films' positions, clusters and genres if those columns are present; ``cluster`` refers to the matched film.
    """
    vector = array("x", "y") if vector is None else vector
    # Each untitled film gets its own group, so null titles do not exclude one another.
    group = when(col("title").isNull(), xxhash64("film_id", lit(0))).otherwise(
        xxhash64("title")
    )
    search_cols = [
        col("film_id").alias("id"),
        vector.alias("vector"),
        group.alias("group"),
    ]

    def build_payload(aliases: dict[str, str]) -> Column:
        return struct(
            *(
                col(name).alias(alias)
                for name, alias in aliases.items()
                if name in films.columns
            )
        ).alias("payload")

    queries = anchors.select(*search_cols, build_payload(_ANCHOR_ALIASES))
    candidates = find_candidates(films).select(
        *search_cols, col("feed_key").alias("tie"), build_payload(_MATCH_ALIASES)
    )
    return search(queries, candidates, k).select(
        col("src").alias("anchor_id"),
        "src_payload.*",
        col("neighbour_rank").alias("match_rank"),
        col("dst").alias("match_id"),
        "dst_payload.*",
        "distance",
    )


def find_nearest_by_vector(
    requests: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates by ``vector`` for each ``request_id``. Duplicate vectors are searched once."""
    keyed = requests.select("request_id", "vector", digest().alias("digest"))
    distinct_requests = materialize(first_per_key(keyed, ["digest"], ["request_id"]))
    # Requests and films use different groups, so a film is not excluded when its id collides with a request id.
    queries = distinct_requests.selectExpr(
        "request_id AS id", "vector", "0 AS group", "digest AS payload"
    )
    films = candidates.selectExpr(
        "film_id AS id", "vector", "1 AS group", "title AS payload", "feed_key AS tie"
    )
    matches = nearest(queries, films, k).select(
        "src_payload", "neighbour_rank", "dst", "dst_payload", "distance"
    )
    matches = matches.toDF(
        "digest", "match_rank", "match_id", "match_title", "distance"
    )
    return lookup_join(keyed.drop("vector"), matches, ["digest"]).drop("digest")


def closest_in_own_cluster(anchors: DataFrame, films: DataFrame) -> DataFrame:
    """Run ``closest_recent`` within each anchor's cluster.

    A third coordinate separates the clusters by more than the map's diagonal. Within-cluster distances are unchanged
    and cross-cluster distances are always larger, so a single search covers all clusters.
    """
    extents = [F.max(axis) - F.min(axis) for axis in "xy"]
    clusters, width, height = films.agg(
        sort_array(collect_set("cluster")), *extents
    ).first()
    cluster_idx = array_position(
        typed_literal(clusters, "array<bigint>"), col("cluster")
    )
    vector_3d = array(
        "x", "y", cluster_idx * (2 * math.hypot(width or 0, height or 0) + 1)
    )
    return closest_recent(anchors, films, vector=vector_3d).filter(
        col("cluster") == col("anchor_cluster")
    )


def build_title_answers(anchors: DataFrame, films: DataFrame) -> DataFrame:
    """Return one row per anchor ``title`` with its match; ``status`` is ``found`` or ``no_candidate``."""
    matches = closest_recent(anchors, films).select(
        "anchor_id", "match_id", "match_title", "distance", "cluster"
    )
    answers = anchors.select("title", col("film_id").alias("anchor_id")).join(
        matches, "anchor_id", "left"
    )
    return answers.withColumn(
        "status", when(col("match_id").isNull(), "no_candidate").otherwise("found")
    )


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join ``requests`` to ``answers`` on ``title``. Unmatched requests get the ``status`` ``not_found``."""
    return lookup_join(requests, answers, ["title"], "left").fillna(
        {"status": "not_found"}
    )


def resolve_titles(
    request_counts: DataFrame, on_map: DataFrame, in_feeds: DataFrame, films: DataFrame
) -> DataFrame:
    """Resolve each requested title to its anchor, or report whether it is in the feeds, only in the film table or unknown."""
    anchor = struct(col("film_id").alias("anchor_id"), "x", "y", "cluster")
    title_sources = [
        request_counts,
        on_map.select(
            "title",
            anchor.alias("anchor"),
            struct(*catalog.CATALOG_ORDER).alias("order"),
        ),
        in_feeds.select("title", lit(True).alias("in_feeds")),
        films.select("title", lit(True).alias("in_films")),
    ]
    titles = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), title_sources)
        .groupBy(col("title").alias("query_title"))
        .agg(
            F.max("n_requests").alias("n_requests"),
            when(count("order") > 0, "found")
            .when(bool_or("in_feeds"), "not_on_map")
            .when(bool_or("in_films"), "not_in_feeds")
            .otherwise("unknown")
            .alias("status"),
            count("order").alias("n_films"),
            min_by("anchor", "order").alias("anchor"),
        )
    )
    return titles.dropna(subset="n_requests").select(
        "query_title", "n_requests", "status", "n_films", "anchor.*"
    )


def compute_exposure(
    films: DataFrame, matches: DataFrame, request_counts: DataFrame
) -> DataFrame:
    """Count the titles and requests matched to each recent film, and compute its share of all answered requests."""
    answered = matches.join(
        request_counts.withColumnRenamed("title", "query_title"), "query_title"
    )
    counts = answered.groupBy(col("match_id").alias("film_id")).agg(
        count("*").alias("n_titles"), F.sum("n_requests").alias("n_requests")
    )
    counts = materialize(counts)
    total_requests = counts.agg(F.sum("n_requests")).first()[0] or 1
    exposure = (
        find_candidates(films)
        .select("film_id", "title", "cluster")
        .join(counts, "film_id", "left")
    )
    return exposure.fillna(0, ["n_titles", "n_requests"]).withColumn(
        "request_share", col("n_requests") / total_requests
    )


def compute_distance_quantiles(matches: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum match distance per anchor cluster."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return matches.groupBy(col("anchor_cluster").alias("cluster")).agg(
        count("*").alias("n_films"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("distance").alias("max_distance"),
    )


def compute_genre_agreement(films: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the share of same-genre matches per anchor ``genre``, and the share expected by chance."""
    genre_counts = find_candidates(films).groupBy("genre").agg(count("*").alias("size"))
    n_candidates = find_candidates(films).count()
    is_same_genre = col("match_genre").eqNullSafe(col("anchor_genre"))
    agreement = matches.groupBy(col("anchor_genre").alias("genre")).agg(
        count("*").alias("n_films"),
        (count_if(is_same_genre) / count("*")).alias("agreement"),
    )
    joined = (
        agreement.dropna(subset="genre")
        .join(genre_counts, "genre", "left")
        .fillna(0, ["size"])
    )
    return joined.select(
        *agreement.columns, try_divide("size", lit(n_candidates)).alias("by_chance")
    )


def explain(
    matches: DataFrame, vectors: DataFrame, model: TextModel, limit: int
) -> DataFrame:
    """Return each match's count of shared overview terms, cosine similarity and top ``limit`` contributing terms."""
    weights = vectors.select(
        "film_id", map_from_arrays("vector.indices", "vector.weights")
    )
    pairs = lookup_join(
        materialize(matches), weights.toDF("match_id", "theirs"), ["match_id"]
    )
    pairs = pairs.join(weights.toDF("anchor_id", "own"), "anchor_id")

    def compute_contribution(term: Column) -> Column:
        product = col("own")[term] * col("theirs")[term]
        return struct(
            -round_for_comparison(product),
            term.alias("term_idx"),
            product.alias("product"),
        )

    shared_terms = sort_array(
        transform(
            array_intersect(map_keys("own"), map_keys("theirs")), compute_contribution
        )
    )
    top_terms = transform(
        F.slice("shared.term_idx", 1, limit), lambda index: model.term_at(index)
    )
    return pairs.withColumn("shared", shared_terms).select(
        "query_title",
        "anchor_id",
        "match_id",
        size("shared").alias("n_shared"),
        array_sum(col("shared.product")).alias("cosine"),
        array_join(top_terms, " ").alias("top_terms"),
    )
