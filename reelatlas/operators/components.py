"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reelatlas.kernels.islands import local_roots
from reelatlas.operators.grouping import find_hot_keys, lookup_join
from reelatlas.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_result,
)

EDGES_PER_STEP = 1_000_000


def connected_components(
    films: DataFrame, edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Label each film with its component's id (the lowest ``film_id`` in it) and size."""
    labels = label_components(edges, edges_per_step).withColumnRenamed("id", "film_id")
    sizes = labels.groupBy("component_id").agg(count("*").alias("component_size"))
    labelled_films = films.select("film_id").join(
        lookup_join(labels, sizes, ["component_id"]), "film_id", "left"
    )
    return labelled_films.select(
        "film_id",
        coalesce("component_id", "film_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def label_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Map each node ``id`` in ``src`` or ``dst`` to its ``component_id``, the lowest id reachable from it.

    Each task finds the components of its local edges, and each node is assigned the candidate root with the lowest
    priority. The contracted nodes form a smaller graph, and this repeats until no edges remain. Priorities start as
    the ids and are rehashed in each later iteration, so even a long chain shrinks by a constant factor each time.
    """
    return materialize_result(lambda: _compute_component_labels(edges, edges_per_step))


def _compute_component_labels(input_edges: DataFrame, edges_per_step: int) -> DataFrame:
    contractions = []
    edges = materialize(input_edges.select("src", "dst"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_step))
        contractions.append(
            materialize(
                _find_local_roots(
                    edges, n_partitions, len(contractions), edges_per_step
                )
            )
        )
        if n_partitions == 1:
            break
        edges, previous_edges = (
            materialize(_contract_edges(edges, contractions[-1])),
            edges,
        )
        delete_materialized(previous_edges)
    if len(contractions) == 1:
        return contractions[0].toDF("id", "component_id")

    # Compose the root mappings starting from the smallest graph, so the full table is joined only once.
    labels = materialize(reduce(_update_roots, reversed(contractions)))
    component_ids = labels.groupBy("root").agg(F.min("id").alias("component_id"))
    return lookup_join(labels, component_ids, ["root"]).drop("root")


def _find_local_roots(
    edges: DataFrame, n_partitions: int, seed: int, edges_per_step: int
) -> DataFrame:
    priorities = {
        f"{endpoint}_priority": xxhash64(lit(seed), endpoint) if seed else col(endpoint)
        for endpoint in ("src", "dst")
    }
    kernel = partial(local_roots, max_edges=edges_per_step)
    candidates = (
        edges.coalesce(n_partitions)
        .withColumns(priorities)
        .mapInArrow(kernel, "id bigint, root bigint, priority bigint")
    )
    if n_partitions == 1:
        return candidates.select("id", "root")
    return candidates.groupBy("id").agg(min_by("root", "priority").alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges.select(explode(array("src", "dst")).alias("id")), ["id"]
    )
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, roots.toDF(endpoint, f"{endpoint}_root"), [endpoint], hot=hot_keys
        )
    contracted = edges.select(
        least("src_root", "dst_root").alias("src"),
        greatest("src_root", "dst_root").alias("dst"),
    )
    return contracted.filter(col("src") != col("dst")).distinct()


def _update_roots(later: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(roots, later.toDF("root", "later_root"), ["root"], "left")
    return joined.select("id", coalesce("later_root", "root").alias("root"))
