"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.operators.joins import skew_safe_join
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, temporary_folder


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given one (``node``, ``parent``) row per node.

    A node is a root if its parent is null or unknown. Both results are null for nodes whose path
    enters a cycle. Pointer jumping doubles the distance covered by unresolved nodes on every
    iteration, so an iteration that resolves nothing means only cycles remain.
    """
    known_parents = edges.select(F.col("node").alias("parent"), F.lit(1).alias("depth"))
    is_root = F.col("depth").isNull()
    initial = skew_safe_join(edges, known_parents, ["parent"]).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        is_root.alias("settled"),
    )
    with temporary_folder(edges.sparkSession) as folder:
        resolved_dfs: list[DataFrame] = []
        current, resolved_count = _save_and_count(initial, "settled", folder)
        while resolved_count:
            all_nodes = union_all([*resolved_dfs, current])
            resolved_dfs.append(current.filter("settled"))
            advanced = _jump_pointers(current.filter("not settled"), all_nodes)
            current, resolved_count = _save_and_count(advanced, "settled", folder)
        return materialize(
            union_all([*resolved_dfs, current]).select(
                "node",
                F.when(F.col("settled"), F.col("ancestor")).alias("root"),
                F.when(F.col("settled"), F.col("depth").cast("int")).alias("depth"),
            )
        )


def _jump_pointers(unresolved_nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    next_hops = all_nodes.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_settled"
    )
    return skew_safe_join(unresolved_nodes, next_hops, ["ancestor"], "inner").select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("depth") + F.col("next_depth")).alias("depth"),
        F.col("next_settled").alias("settled"),
    )


def link_by_shared_token(memberships: DataFrame) -> DataFrame:
    """Build (``node``, ``other``) edges connecting the (``node``, ``token``) rows sharing a token.

    Each node is linked only to the smallest node with that token, which avoids generating all pairs.
    """
    min_nodes = memberships.groupBy("token").agg(F.min("node").alias("other"))
    return skew_safe_join(memberships, min_nodes, ["token"], "inner").select(
        "node", "other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in (``node``, ``other``) edges to ``component``, its smallest reachable node.

    The smallest node of each component is omitted. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    with aggregations in place of adjacency lists. The number of edges never grows.
    """
    oriented_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    with temporary_folder(edges.sparkSession) as folder:
        current, changed = materialize(oriented_edges.distinct(), folder), True
        while changed:
            current, changed = _save_and_count(
                _small_star(_large_star(current)), "moved", folder
            )
        return materialize(current.select("high", "low").toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return skew_safe_join(edges, min_neighbors, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_min_neighbor = F.col("low") == F.col("least")
    return (
        skew_safe_join(edges, min_neighbors, ["high"], "inner")
        .select(
            F.when(is_min_neighbor, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min_neighbor).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _save_and_count(
    df: DataFrame, flag_column: str, folder: Folder
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(flag_column).alias(flag_column)), folder
    )
    return materialized, observation.get[flag_column]
