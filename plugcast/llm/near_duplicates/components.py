"""Connected components for a distributed edge list and for a small in-memory adjacency matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from plugcast.runtime import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id (`high`) to the minimum id in its component (`low`), omitting the minimum ids themselves.

    Input edges must satisfy `low` < `high`. Large-star and small-star steps alternate until every component is a
    star (Kiveris et al., 2014), which takes a logarithmic number of iterations and never increases the row count.
    Minimum neighbours are materialized and joined back, so no task has to hold a full adjacency list.
    """
    edges = stored(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the minimum row index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = np.count_nonzero(adjacency, axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (id, downwards)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.sum("downwards").alias("downwards")
    )
    return degrees.where("downwards > 0 AND degree > 1").count() == 0


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return stored(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbors(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbors(edges), "high")
    return joined.selectExpr(
        "least AS low", "if(low = least, high, low) AS high"
    ).distinct()
