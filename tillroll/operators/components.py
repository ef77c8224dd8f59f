"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. As a component
contracts, its minimum node becomes the neighbour of all others, so that node is treated as a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from tillroll.operators.joins import KeyLookup
from tillroll.workspace import materialise_as_parquet


def _compute_neighbourhoods(edges: DataFrame) -> KeyLookup:
    """Build a lookup from each node (``low``) to the minimum of itself and its neighbours (``least``).

    The ``settled`` metric signals convergence to stars: every node with a smaller neighbour has degree 1.
    """
    endpoints = edges.selectExpr("stack(2, low, low, high, low) AS (low, least)")
    nodes = endpoints.groupBy("low").agg(
        F.min("least").alias("least"), count("*").alias("degree")
    )
    has_converged = count_if((col("least") < col("low")) & (col("degree") > 1)) == 0
    return KeyLookup(nodes, ["low"], weight="degree", settled=has_converged)


def _large_star(edges: DataFrame, neighbourhoods: KeyLookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return neighbourhoods.join_to(edges).select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    nodes = edges.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = KeyLookup(nodes, ["high"], weight="degree").join_to(edges)
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def find_component_roots(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` of a materialised edge list to its ``root``, the component's minimum node."""
    edges = input_edges.filter(col(src_column) != col(dst_column)).select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    while not (neighbourhoods := _compute_neighbourhoods(edges)).measured["settled"]:
        edges = materialise_as_parquet(
            _small_star(_large_star(edges, neighbourhoods)), "edges"
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))
