"""Build a separate text model, map layout, clustering and set of matches for many small catalogues in parallel.

Every step is keyed by ``crawl_id``. A crawl's size is bounded by its page count, so its rows always fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from reelatlas.functions.expressions import bind_once
from reelatlas.functions.geometry import DECIMALS, round_for_comparison
from reelatlas.functions.text import tokenize
from reelatlas.functions.vectors import array_sum
from reelatlas.kernels.forces import Sweep
from reelatlas.kernels.small_maps import (
    assign_crawl_clusters,
    compute_crawl_layout,
    find_crawl_neighbours,
)
from reelatlas.operators.graph import fuzzy_union, fuzzy_weights
from reelatlas.operators.grouping import top_n_per_key
from reelatlas.operators.layout import SMALL_MAP_EPOCHS, similarity_curve
from reelatlas.operators.numbering import add_row_number
from reelatlas.operators.starts import MAP_SIDE
from reelatlas.session import get_parallelism
from reelatlas.settings import RECENT, Settings
from reelatlas.sources.scratch import materialize


def term_counts(catalog_films: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count term occurrences per crawl and film, keeping the crawl's ``n_films``."""
    terms = catalog_films.select(
        "crawl_id", "n_films", "row_idx", explode(tokenize("overview")).alias("term")
    )
    return (
        terms.filter(~col("term").isin(*stop_words))
        .groupBy(terms.columns)
        .agg(count("*").alias("term_count"))
    )


def build_vocabularies(counts: DataFrame, max_terms: int) -> DataFrame:
    """Return each crawl's most frequent terms, indexed in code-point order, with their smoothed IDF."""
    totals = counts.groupBy("crawl_id", "n_films", "term").agg(
        F.sum("term_count").alias("total"), count("*").alias("doc_freq")
    )
    top_terms = top_n_per_key(totals, ["crawl_id"], [desc("total"), "term"], max_terms)
    term_idx = row_number().over(Window.partitionBy("crawl_id").orderBy("term")) - 1
    idf = log((1 + col("n_films")) / (1 + col("doc_freq"))) + 1
    return top_terms.select(
        "crawl_id",
        "term",
        term_idx.alias("term_idx"),
        "total",
        "doc_freq",
        idf.alias("idf"),
    )


def build_distinct_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each crawl's distinct non-zero TF-IDF vectors with their source ``rows`` and a catalogue-ordered ``id``."""
    score = struct("term_idx", (col("term_count") * col("idf")).alias("value"))
    scored = counts.join(vocabulary, ["crawl_id", "term"]).groupBy(
        "crawl_id", "row_idx"
    )
    scored = scored.agg(sort_array(collect_list(score)).alias("scores"))
    with_norms = scored.withColumn(
        "length",
        sqrt(array_sum(transform("scores.value", lambda value: value * value))),
    )
    weights = zip_with(
        "scores.value",
        array_repeat("length", size("scores")),
        lambda value, norm: value / norm,
    )
    vector = struct(
        col("scores.term_idx").alias("indices"), weights.alias("weights")
    ).alias("vector")
    distinct_vectors = with_norms.groupBy("crawl_id", vector).agg(
        sort_array(collect_list("row_idx")).alias("rows")
    )
    return add_row_number(
        materialize(distinct_vectors), ["crawl_id", col("rows")[0]], "id"
    )


def build_crawl_maps(
    catalog_films: DataFrame, distinct_vectors: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each film's position, cluster and centroid. Zero-vector films share one point just outside their map."""
    k = settings.other_neighbours
    n_clusters = settings.clusters
    max_iterations = settings.max_iterations
    seed = settings.seed
    epochs = settings.epochs or SMALL_MAP_EPOCHS
    vectors = distinct_vectors.select("crawl_id", "id", "vector")
    sweep = Sweep(range(epochs), epochs, 0, *similarity_curve(settings.min_dist), seed)

    edge_schema = "src bigint, dst bigint, distance double"
    neighbours = _group_by_crawl(vectors).applyInArrow(
        lambda group: find_crawl_neighbours(group, k), edge_schema
    )
    edges = fuzzy_union(fuzzy_weights(neighbours, settings.neighbours)).withColumn(
        "block", lit(0)
    )
    edges = materialize(
        edges.join(distinct_vectors.select(col("id").alias("src"), "crawl_id"), "src")
    )
    layout = (
        _group_by_crawl(vectors)
        .cogroup(_group_by_crawl(edges))
        .applyInArrow(
            lambda group, group_edges: compute_crawl_layout(
                group, group_edges, sweep, MAP_SIDE
            ),
            "id bigint, x double, y double",
        )
    )

    points = (
        materialize(layout)
        .join(distinct_vectors, "id")
        .select("crawl_id", explode("rows").alias("row_idx"), "x", "y")
    )
    filled_coords = {
        axis: coalesce(axis, F.min(axis).over(Window.partitionBy("crawl_id")) - 1)
        for axis in "xy"
    }
    films = catalog_films.select("crawl_id", "row_idx", "film_id", "title", "category")
    positioned = films.join(points, ["crawl_id", "row_idx"], "left").withColumns(
        filled_coords
    )
    schema = (
        positioned.schema.toNullable()
        .add("cluster", "integer")
        .add("centre_x", "double")
        .add("centre_y", "double")
    )
    return _group_by_crawl(positioned).applyInArrow(
        lambda group: assign_crawl_clusters(group, n_clusters, max_iterations, seed),
        schema,
    )


def answers(films: DataFrame) -> DataFrame:
    """Resolve each film's title to an anchor film and find the nearest recent film on the same crawl's map.

    The anchor is the first film with that title in catalogue order. Films with the same title cannot be the match.
    """
    film = struct("row_idx", "film_id", "title", "cluster", "x", "y")
    has_title = col("title").isNotNull()
    candidates = collect_list(when(col("category") == RECENT, film)).over(
        Window.partitionBy("crawl_id")
    )
    anchor = when(has_title, F.min(film).over(Window.partitionBy("crawl_id", "title")))
    # Compute the anchors first to avoid sorting rows that each hold a copy of the candidates array.
    with_candidates = films.withColumn("anchor", anchor).withColumn(
        "candidates", candidates
    )

    def distance_to_anchor(candidate: Column) -> Column:
        dx = candidate.x - col("anchor.x")
        dy = candidate.y - col("anchor.y")
        return when(
            ~candidate["title"].eqNullSafe(col("title")), sqrt(dx * dx + dy * dy)
        )

    def find_nearest(distances: Column) -> Column:
        def break_ties(min_distance: Column) -> Column:
            # Rounding is slow, so only round distances close enough to the minimum to tie with it.
            nearest = F.filter(
                "candidates",
                lambda _, i: distances[i] <= min_distance + 2 * 10.0**-DECIMALS,
            )
            return array_min(transform(nearest, to_match_struct))

        return bind_once(array_min(distances), break_ties)

    def to_match_struct(candidate: Column) -> Column:
        return struct(
            round_for_comparison(distance_to_anchor(candidate)).alias("distance"),
            candidate.alias("film"),
        )

    return with_candidates.withColumn(
        "match", bind_once(transform("candidates", distance_to_anchor), find_nearest)
    ).select(
        *("crawl_id", "film_id", "row_idx", "title", "category", "x", "y", "cluster"),
        col("anchor.film_id").alias("anchor_id"),
        col("match.film.film_id").alias("match_id"),
        col("match.film.title").alias("match_title"),
        col("match.film.cluster").alias("match_cluster"),
        "match.distance",
    )


def _group_by_crawl(rows: DataFrame) -> GroupedData:
    return rows.repartition(get_parallelism(rows.sparkSession), "crawl_id").groupBy(
        "crawl_id"
    )
