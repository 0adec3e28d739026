"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meterflow.functions.sql import explode_structs, named, named_struct
from meterflow.operators.primitives.joins import attach
from meterflow.sources.scratch import checkpoint_dataframe


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the `parent` of the given endpoint: its smallest neighbour, or null if it has no smaller neighbour."""
    parents = edges.groupBy(col("high").alias("child")).agg(
        F.min("low").alias("parent")
    )
    return attach(
        edges, parents.withColumnRenamed("child", endpoint_col), [endpoint_col]
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent (large-star), then its smaller ones (small-star)."""
    large_star = _with_parent(edges, "low").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )
    return (
        _with_parent(large_star, "high")
        .selectExpr("if(low = parent, high, low) AS high", "parent AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        explode_structs(
            named_struct(node="high", is_high="true"),
            named_struct(node="low", is_high="false"),
        )
    )
    inner_nodes = (
        endpoints.groupBy("node")
        .agg(*named(is_inner="count(*) > 1 AND max(is_high)"))
        .where("is_inner")
    )
    return inner_nodes.count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. Component roots are omitted.

    `input_edges` has two columns of integer node ids. The iteration count is logarithmic in the longest path, and a
    high-degree node costs only a partial aggregation and a skewed join that Spark can split.
    """
    pairs = input_edges.toDF("one", "other").where("one != other")
    edges = checkpoint_dataframe(
        pairs.select(
            *named(high="greatest(one, other)", low="least(one, other)")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_contract_stars(edges))
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, given the result of `connected_components`."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
