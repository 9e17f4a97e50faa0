"""Connected components by alternating large-star and small-star (Kiveris et al., 2014), in logarithmically many rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import stored
from tillhouse.operators.joins import spread_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list to its component's minimum id as ``parent``, omitting the minimum node itself."""
    pairs = input_edges.toDF("one", "other").where("one <> other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    while not _is_star_forest(edges := stored(edges.distinct(), "links")):
        edges = _apply_small_star(stored(_apply_large_star(edges), "links"))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    is_inner = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = spread_join(edges, min_parents, "parent", "left", right_is_unique=True)
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = spread_join(edges, _get_min_parents(edges), "node", right_is_unique=True)
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
