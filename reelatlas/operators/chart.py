"""Reports on the chart: catalogue films with ``x``, ``y``, ``cluster`` and the centroid distance ``to_centre``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from reelatlas.functions.cleaning import is_finite
from reelatlas.functions.expressions import typed_literal
from reelatlas.functions.geometry import (
    Centroid,
    round_for_comparison,
    squared_distance_to,
)
from reelatlas.functions.ordering import desc_number_key, deterministic_uniform
from reelatlas.functions.vectors import sparse_vector_entries
from reelatlas.operators.grouping import top_n_per_key
from reelatlas.operators.tfidf import TextModel
from reelatlas.settings import POPULAR, RECENT
from reelatlas.sources.tables import (
    MAX_CENTRES,
    centres_to_dataframe,
    collect_bounded,
    create_small_dataframe,
)

# Columns needed for plotting: position, colour (cluster), symbol (category) and hover text.
CHART_COLUMNS = (
    "film_id",
    "title",
    "release_date",
    "vote_average",
    "category",
    "x",
    "y",
    "cluster",
)
# Points with a larger absolute coordinate are excluded from the density grid.
MAX_GRID_COORDINATE = 1e15


def compute_silhouette_scores(chart: DataFrame) -> DataFrame:
    """Compute each cluster's mean and minimum silhouette score using squared Euclidean distance.

    A film's mean squared distance to a cluster is its squared distance to that cluster's mean plus the cluster's
    variance, which avoids pairwise comparisons.
    """
    moments = chart.groupBy("cluster").agg(
        count("*").alias("size"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        (var_pop("x") + var_pop("y")).alias("variance"),
    )
    rows = [row.asDict() for row in collect_bounded(moments, MAX_CENTRES, "clusters")]
    clusters = typed_literal(rows, f"array<{moments.schema.simpleString()}>")

    def mean_squared_distance(cluster: Column) -> Column:
        return squared_distance_to(cluster.x, cluster.y) + cluster.variance

    assigned_cluster = get(
        F.filter(clusters, lambda cluster: cluster.cluster == col("cluster")), 0
    )
    other_clusters = F.filter(
        clusters, lambda cluster: cluster.cluster != col("cluster")
    )
    distances = chart.withColumn("own", assigned_cluster).select(
        "cluster",
        try_divide(
            mean_squared_distance(col("own")) * col("own.size"), col("own.size") - 1
        ).alias("a"),
        array_min(transform(other_clusters, mean_squared_distance)).alias("b"),
    )
    score = coalesce(try_divide(col("b") - col("a"), greatest("a", "b")), lit(0.0))
    return distances.groupBy("cluster").agg(
        count("*").alias("n_films"),
        avg(score).alias("mean_silhouette"),
        F.min(score).alias("min_silhouette"),
    )


def build_cluster_profiles(chart: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    """Summarise each cluster's counts per feed, mean rating, release date range, most central film and radius."""
    film_struct = struct(
        col("film_id").alias("central_id"), col("title").alias("central_title")
    )
    cluster_stats = chart.groupBy("cluster").agg(
        *_category_count_columns(),
        avg(when(is_finite(col("vote_average")), col("vote_average"))).alias(
            "mean_rating"
        ),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        min_by(film_struct, struct("to_centre", "film_id")).alias("central"),
        F.max("to_centre").alias("radius"),
    )
    all_clusters = centres_to_dataframe(chart.sparkSession, centres).join(
        cluster_stats, "cluster", "left"
    )
    return all_clusters.fillna(0, ["n_popular", "n_recent"]).select(
        *cluster_stats.columns[:-2], "central.*", "radius"
    )


def get_top_cluster_terms(chart: DataFrame, model: TextModel, limit: int) -> DataFrame:
    """Return each cluster's top terms, ranked by mean weight in the cluster minus mean weight across the chart."""
    cluster_sizes = collect_bounded(
        chart.groupBy("cluster").count(), MAX_CENTRES, "clusters"
    )
    term_totals = (
        model.vectorize(chart, "cluster")
        .select("cluster", inline(sparse_vector_entries()))
        .groupBy("cluster", "term_idx")
        .agg(count("*").alias("n_films"), F.sum("weight").alias("weight"))
        .join(
            broadcast(
                create_small_dataframe(
                    chart.sparkSession, cluster_sizes, "cluster bigint, size bigint"
                )
            ),
            "cluster",
        )
    )
    mean_weight = col("weight") / col("size")
    global_mean = F.sum("weight").over(Window.partitionBy("term_idx")) / sum(
        size for _, size in cluster_sizes
    )
    scored = term_totals.withColumns(
        {
            "mean_weight": mean_weight,
            "excess": round_for_comparison(mean_weight - global_mean),
        }
    )
    ranked = top_n_per_key(
        scored, ["cluster"], [desc("excess"), "term_idx"], limit, "term_rank"
    )
    term = model.term_at(col("term_idx"))
    return ranked.select(
        "cluster", "term_rank", term.alias("term"), "n_films", "mean_weight", "excess"
    )


def compute_genre_purity(chart: DataFrame) -> DataFrame:
    """Find each cluster's most frequent primary genre, its purity, and the cluster's share of that genre."""
    labelled = chart.select("cluster", get("genre_ids", 0).alias("genre")).dropna(
        subset="genre"
    )
    counts = labelled.groupBy("cluster", "genre").agg(count("*").alias("size"))
    genre_shares = counts.withColumn(
        "share", col("size") / F.sum("size").over(Window.partitionBy("genre"))
    )
    frequency_order = struct(-col("size"), "genre")
    return genre_shares.groupBy("cluster").agg(
        F.sum("size").alias("n_labelled"),
        count("*").cast("int").alias("n_genres"),
        min_by("genre", frequency_order).alias("top_genre"),
        (F.max("size") / F.sum("size")).alias("purity"),
        min_by("share", frequency_order).alias("genre_share"),
    )


def build_density_grid(chart: DataFrame, cell_size: float) -> DataFrame:
    """Bin films into square cells and return each cell's category counts, most frequent cluster and top-rated film."""
    in_bounds = chart.filter(greatest(F.abs("x"), F.abs("y")) <= MAX_GRID_COORDINATE)
    cell_keys = [floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy"]
    film = struct(
        desc_number_key("vote_average"),
        col("film_id").alias("top_id"),
        col("title").alias("top_title"),
    )
    by_cluster = in_bounds.groupBy(*cell_keys, "cluster").agg(
        *_category_count_columns(), F.min(film).alias("best")
    )
    cells = by_cluster.groupBy("cell_x", "cell_y").agg(
        F.sum("n_popular").alias("n_popular"),
        F.sum("n_recent").alias("n_recent"),
        min_by(
            "cluster", struct(-(col("n_popular") + col("n_recent")), "cluster")
        ).alias("cluster"),
        F.min("best").alias("best"),
    )
    return cells.select(*cells.columns[:-1], "best.top_id", "best.top_title")


def stratified_sample(chart: DataFrame, per_group: int, seed: int) -> DataFrame:
    """Sample up to ``per_group`` films per cluster and category, with the sampling weight in ``stands_for``."""
    group_keys = ["cluster", "category"]
    sampled = top_n_per_key(
        chart.select(*CHART_COLUMNS),
        group_keys,
        [deterministic_uniform(seed, "film_id"), "film_id"],
        per_group,
    )
    group_size = count("*")
    weights = chart.groupBy(*group_keys).agg(
        (group_size / least(group_size, lit(per_group))).alias("stands_for")
    )
    return sampled.join(weights, group_keys).select(*CHART_COLUMNS, "stands_for")


def _category_count_columns() -> list[Column]:
    return [
        count_if(col("category") == category).alias(f"n_{category}")
        for category in (POPULAR, RECENT)
    ]
