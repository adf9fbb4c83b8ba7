"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). It converges in few iterations even for long chains, and the
edge count never grows. Adjacency lists are never collected: a node's minimum neighbour is computed
by partial aggregation, and a high-degree node's edges are joined to it without being moved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.skew_join import join_per_key
from driftline.storage.scratch import materialize


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its connected component."""
    edges = materialize(
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges), same_highs=edges))
    return edges.toDF("node", "root")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_per_key(edges, min_neighbour_df, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star_step(edges: DataFrame, same_highs: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbour_df = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_per_key(edges, min_neighbour_df, ["high"], sample_from=same_highs)
    return joined_df.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_high = 1 AND n > 1").isEmpty()
