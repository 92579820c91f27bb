"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens paths geometrically, never increases the edge count, and needs only each node's minimum
neighbor, so no adjacency list or component is ever collected in a single task.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from tallymart.operators.joins import lookup_join
from tallymart.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s minimum node id.

    Nodes that have only self-loops are omitted.
    """
    endpoint_columns = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges_df = materialize(edges_df.filter("high > low").distinct())
    has_changed = True
    while has_changed:
        edges_df, has_changed = _contract(edges_df)
    members_df = edges_df.selectExpr("high AS node", "low AS component")
    roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
    return members_df.union(roots_df)


def _contract(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Run one large-star/small-star round; return the materialized edges and whether any changed."""
    observation = Observation()
    observed_df = _small_star(_large_star(edges_df), edges_df).observe(
        observation, F.max("moved").alias("moved")
    )
    contracted_df = materialize(observed_df.drop("moved"))
    return contracted_df, any(observation.get.values())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbor, if it is smaller."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges_df, min_neighbors_df, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired_df = lookup_join(
        edges_df, min_neighbors_df, "high", keys_from=materialized_df
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low > lowest AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
