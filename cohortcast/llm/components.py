"""Connected components by iterative local contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.frames import join_lookup, store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the edges (``left``, ``right``), with its component's representative as ``root``.

    Each iteration maps every node to the node with the lowest seeded hash among itself and its neighbours, then
    drops the resulting self-loops. The graph shrinks by a constant factor, so even a chain converges in a
    logarithmic number of iterations. Each iteration is materialized, and no task collects a node's adjacency list.
    """
    mappings = []
    # Many tasks emit a few edges each. The deduplication shuffle also compacts them into reasonably sized files.
    edges_df = store(edges_df.select("left", "right").distinct(), "links")
    while not edges_df.isEmpty():
        endpoints_df = edges_df.selectExpr(
            "explode(array(left, right)) AS node", "left", "right"
        )
        candidates_df = endpoints_df.selectExpr(
            "node", "explode(array(left, right)) AS root"
        )
        # Use each seed for two iterations: a hub first takes the lowest adjacent hash, then absorbs all its neighbours.
        min_hash_root = F.min_by(
            "root", F.xxhash64(F.lit(len(mappings) // 2), "root")
        ).alias("root")
        mappings.append(
            store(candidates_df.groupBy("node").agg(min_hash_root), "merges")
        )
        for endpoint in ("left", "right"):
            edges_df = (
                join_lookup(edges_df, mappings[-1].toDF(endpoint, "root"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        contracted_df = edges_df.filter("left != right").select(
            F.least("left", "right"), F.greatest("left", "right")
        )
        edges_df = store(contracted_df.toDF("left", "right").distinct(), "links")

    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        joined_df = join_lookup(mapping_df, roots_df.toDF("root", "final"), ["root"])
        roots_df = store(
            joined_df.select("node", F.coalesce("final", "root").alias("root")), "roots"
        )
    return roots_df
