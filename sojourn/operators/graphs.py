"""Connected components and PageRank, implemented as iterative joins over edge tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sojourn.operators.joins import lookup_join
from sojourn.operators.unions import union_all
from sojourn.sources.scratch import Stored, materialize, materialize_with_count

# A node with more outgoing edges than this is joined across several salt buckets (lanes).
EDGES_PER_LANE = 100_000
# Number of iterations between checkpoints of the scores to shared storage.
CHECKPOINT_INTERVAL = 5


def find_connected_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Group members by the connected component of their node.

    ``members`` has a unique ``member`` and its ``node``; ``links`` has the nodes ``a`` and ``b``.
    Returns each ``member`` with ``group_id``, the smallest member of its group, and
    ``group_size``.
    """
    labelled = materialize(
        lookup_join(
            members, compute_component_labels(links, _select_neighbour_labels), ["node"]
        ).select("member", coalesce("label", "node").alias("label"))
    )
    groups = labelled.groupBy("label").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, ["label"]).drop("label")


def compute_component_labels(
    links: DataFrame, select_labels: Callable[[Stored, int], DataFrame]
) -> DataFrame:
    """Assign each linked ``node`` a component ``label``, which is one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass, ``select_labels``
    maps every node to the lowest-hash node among at least itself and its neighbours.
    The graph shrinks by a constant factor even along a path, and no pass adds an edge.
    """
    mappings = []
    while True:
        links, edge_count = materialize_with_count(_deduplicate_edges(links))
        if not edge_count:
            break
        mappings.append(select_labels(Stored(links, edge_count), len(mappings)))
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled = lookup_join(
                links, mappings[-1].toDF(endpoint, "label"), [endpoint]
            )
            links = relabelled.select(col("label").alias(endpoint), other_endpoint)

    # Compose the mappings in reverse, from the last and smallest pass to the original nodes.
    labels = mappings.pop() if mappings else links.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = lookup_join(mapping, labels.toDF("label", "final"), ["label"]).select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def hash_node(node: str, seed: int) -> Column:
    """Hash a node for one pass of :func:`compute_component_labels`."""
    return xxhash64(lit(f"pass {seed}"), node)


def select_min_hash_labels(candidates: DataFrame, seed: int) -> DataFrame:
    """Select the candidate ``label`` with the lowest hash for each ``node``."""
    return candidates.groupBy("node").agg(
        min_by("label", hash_node("label", seed)).alias("label")
    )


def _select_neighbour_labels(links: Stored, seed: int) -> DataFrame:
    min_hash_node = when(
        hash_node("a", seed) < hash_node("b", seed), col("a")
    ).otherwise(col("b"))
    endpoints = explode(array("a", "b")).alias("node")
    return select_min_hash_labels(
        links.rows.select(endpoints, min_hash_node.alias("label")), seed
    )


def page_rank(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``, and is read
    more than once. A dangling node (no outgoing edges) distributes its score across all nodes.

    One virtual node, the pool, holds the total score of the dangling nodes, so an iteration is
    one join and one sum with no global aggregation. Iterations between checkpoints reuse one
    shuffle of the edges, which are never sorted. The edges of a high-degree node are salted into
    several buckets (``lane``), and its score is replicated to each.
    """
    nodes = materialize(_compute_out_weights(edges))
    node_count, dangling_count = nodes.agg(
        F.count("*"), count_if(col("outflow").isNull())
    ).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    source_key = ["pool", "node", "lane"]
    target_key = ["to_pool", "to_node", "to_lanes"]
    # With one salt bucket per node, the summed scores are already partitioned for the next join.
    num_salts = col("to_lanes")
    salt = (
        num_salts
        if node_count < EDGES_PER_LANE
        else explode(sequence(lit(1), num_salts))
    )
    uniform_score = when(col("to_pool"), dangling_count / node_count).otherwise(
        1 / node_count
    )
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )

    transitions = materialize(_build_transitions(edges, nodes, node_count))
    all_targets = transitions.filter("pool").select(target_key).distinct()
    scores = all_targets.withColumn("score", uniform_score)
    for iteration in range(1, iterations + 1):
        salted_scores = scores.select("to_pool", "to_node", salt, "score").toDF(
            *source_key, "score"
        )
        contributions = transitions.join(salted_scores.hint("shuffle_hash"), source_key)
        scores = contributions.groupBy(target_key).agg(new_score.alias("score"))
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)
    return scores.filter(~col("to_pool")).select(col("to_node").alias("node"), "score")


def _compute_out_weights(edges: DataFrame) -> DataFrame:
    """Compute each node's total outgoing weight and the number of salt buckets its edges need."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    num_salts = (F.count("weight") / EDGES_PER_LANE).cast("int") + 1
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), num_salts.alias("lanes")
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Build the transition probability (``share``) and salt for each source and target.

    The pool distributes its score evenly across all nodes. Every contribution to a dangling node
    also goes to the pool, which keeps the pool's score equal to the dangling nodes' total.
    """
    is_pool = col("pool")
    to_pool = col("to_pool")
    is_dangling = col("dead_end")
    num_pool_salts = count // EDGES_PER_LANE + 1
    edge_transitions = edges.join(nodes, col("source") == col("node")).withColumns(
        {"pool": lit(False), "share": col("weight") / col("outflow")}
    )
    pool_transitions = nodes.select(col("node").alias("target")).withColumns(
        {
            "pool": lit(True),
            "node": lit(0),
            "lanes": lit(num_pool_salts),
            "share": lit(1 / count),
        }
    )
    targets = nodes.select(
        col("node").alias("target"),
        col("lanes").alias("to_lanes"),
        col("outflow").isNull().alias("dead_end"),
    )
    # The pool always has a self-loop, even with zero weight, so that the join never drops it.
    to_pool_flags = when(is_dangling | is_pool, lit([False, True])).otherwise(
        lit([False])
    )
    return (
        union_all([edge_transitions, pool_transitions])
        .join(targets, "target")
        .withColumn("to_pool", explode(to_pool_flags))
        .select(
            "pool",
            "node",
            (pmod(F.hash("target"), "lanes") + 1).alias("lane"),
            "to_pool",
            when(to_pool, 0).otherwise(col("target")).alias("to_node"),
            when(to_pool, num_pool_salts).otherwise(col("to_lanes")).alias("to_lanes"),
            when(to_pool & ~is_dangling, 0.0).otherwise(col("share")).alias("share"),
        )
    )
