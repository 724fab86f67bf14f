"""The films' nearest-neighbour graph and its fuzzy weights (McInnes, Healy and Melville, UMAP, arXiv:1802.03426)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelatlas.functions.vectors import array_sum, has_terms
from reelatlas.kernels.bandwidth import decay_rates
from reelatlas.kernels.links import PAIRS, listed_twice
from reelatlas.operators.grouping import batch_rows_by_key, semi_join
from reelatlas.session import get_parallelism
from reelatlas.sources.scratch import materialize

# Minimum bandwidth as a fraction of a film's mean neighbour distance. Weights below MIN_WEIGHT are set to 0.
MIN_BANDWIDTH_RATIO = 1e-3
MIN_WEIGHT = 1e-6

_EDGES_PER_GROUP = 1_000_000


def to_search_schema(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select film vectors with the column names that the neighbour search expects."""
    return vectors.select(col("film_id").alias("id"), "vector", *extra_columns)


def fuzzy_weights(neighbours: DataFrame, n_neighbours: int) -> DataFrame:
    """Convert each film's neighbour distances into locally scaled edge weights.

    The weight is ``exp(-gap / sigma)``, where ``gap`` is the distance beyond ``rho``, the film's smallest positive
    neighbour distance. The bandwidth sigma is chosen so that a film's weights sum to ``log2(n_neighbours)``.
    """
    src_window = Window.partitionBy("src")
    rho = coalesce(
        F.min(when(col("distance") > 0, col("distance"))).over(src_window), lit(0.0)
    )
    gap = greatest(col("distance") - col("rho"), lit(0.0))
    neighbour_lists = (
        neighbours.withColumn("rho", rho)
        .groupBy("src", "rho")
        .agg(
            sort_array(collect_list(struct("distance", "dst", gap.alias("gap")))).alias(
                "list"
            )
        )
    )
    decay_rate_udf = arrow_udf(
        lambda gaps: decay_rates(gaps, math.log2(n_neighbours)), "double"
    )
    max_rate = try_divide(
        lit(n_neighbours), MIN_BANDWIDTH_RATIO * array_sum(col("list.distance"))
    )
    with_rates = neighbour_lists.withColumn(
        "rate", least(decay_rate_udf("list.gap"), max_rate)
    ).select("src", "rho", "rate", inline("list"))

    raw_weight = exp(-col("gap") * col("rate"))
    weight = (
        when(col("gap") == 0, 1.0)
        .when(raw_weight < MIN_WEIGHT, 0.0)
        .otherwise(raw_weight)
    )
    return with_rates.select("src", "dst", "distance", "rho", weight.alias("weight"))


def fuzzy_union(weights: DataFrame) -> DataFrame:
    """Symmetrise the graph by combining directed weights ``a`` and ``b`` into ``a + b - ab`` in both directions."""
    pairs = _group_by_undirected_edge(weights.filter(col("weight") > 0)).agg(
        F.max("weight").alias("strong"),
        F.min("weight").alias("weak"),
        (count("*") == 2).alias("mutual"),
    )
    weight = col("strong") + when(
        col("mutual"), col("weak") * (1 - col("strong"))
    ).otherwise(0.0)
    return pairs.select(_explode_both_directions(), weight.alias("weight"), "mutual")


def find_mutual_edges(
    neighbours: DataFrame,
    n_edges: int | None = None,
    group_edges: int = _EDGES_PER_GROUP,
) -> DataFrame:
    """Return each pair of mutual neighbours once, with ``src < dst``.

    Pairs are hash-partitioned into groups of at most roughly ``group_edges`` and shuffled in batches. Sizing the
    groups triggers a count of ``neighbours``; pass an upper bound as ``n_edges`` if it is not materialized.
    """
    n_edges = neighbours.count() if n_edges is None else n_edges
    n_groups = max(
        get_parallelism(neighbours.sparkSession), math.ceil(n_edges / group_edges)
    )
    pairs = neighbours.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    batches = batch_rows_by_key(
        pairs.withColumn("group", pmod(xxhash64("src", "dst"), lit(n_groups))),
        "group",
        PAIRS,
    )
    return batches.groupBy("group").applyInArrow(listed_twice, "src bigint, dst bigint")


def neighbour_hubs(neighbours: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each film's in-degree and its counts of mutual and zero-vector neighbours."""
    films = vectors.select("film_id", (~has_terms()).alias("zero_vector"))
    in_degrees = materialize(
        neighbours.groupBy(col("dst").alias("film_id")).agg(
            count("*").alias("in_degree")
        )
    )
    # Zero vectors are all equidistant, so only the few selected by tie-breaking appear as neighbours.
    zero_vector_ids = in_degrees.join(
        films.filter("zero_vector"), "film_id", "left_semi"
    ).select(col("film_id").alias("dst"))
    src_ids_by_metric = {
        "n_mutual": find_mutual_edges(neighbours)
        .select(_explode_both_directions())
        .select("src"),
        "n_zero_neighbours": semi_join(
            neighbours.select("src", "dst"), materialize(zero_vector_ids)
        ).select("src"),
    }
    films = films.join(in_degrees, "film_id", "left")
    for name, src_ids in src_ids_by_metric.items():
        films = films.join(
            src_ids.toDF("film_id").groupBy("film_id").agg(count("*").alias(name)),
            "film_id",
            "left",
        )
    return films.fillna(0).withColumns(
        {name: col(name).cast("int") for name in ("n_mutual", "n_zero_neighbours")}
    )


def _group_by_undirected_edge(edges: DataFrame) -> GroupedData:
    return edges.groupBy(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )


def _explode_both_directions() -> Column:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return inline(array(struct("src", "dst"), reversed_edge))
