"""Graph algorithms on edge tables.

Adjacency lists are never collected. Each step is an aggregation with a map-side combine, followed
by a join against one row per node, which is salted for high-degree nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.operators.skew import Salting, fits_broadcast
from shoptrail.session import shuffle_width
from shoptrail.storage import materialize, temporary_results

EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps alternate (Kiveris et al., 2014), so even a long chain converges in few iterations.
    """
    with temporary_results(edges.sparkSession) as output_scope:
        edges = materialize(edges)
        edges = materialize(
            _compress_paths_locally(
                edges.repartition(edges.count() // links_per_task + 1)
            )
        )
        while not _is_star_forest(edges):
            low_salting, high_salting = Salting.of(edges, "low"), Salting.of(
                edges, "high"
            )
            edges = materialize(
                _small_star(_large_star(edges, low_salting), high_salting)
            )
        return materialize(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root")),
            output_scope,
        )


def _compress_paths_locally(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the smallest node reachable within its partition.

    This leaves at most one edge per node and partition. Fewer partitions mean fewer iterations afterwards.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["high"], batch["low"]]) for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"high": nodes, "low": nodes[parent]}).filter(
            nodes != nodes[parent]
        )

    return edges.mapInArrow(compress_partition, "high long, low long")


def _with_min_neighbour(edges: DataFrame, salting: Salting) -> DataFrame:
    """Add ``lowest``: the minimum smaller neighbour of the endpoint that ``salting`` is keyed on, or null."""
    min_neighbours = edges.groupBy(F.col("high").alias(*salting.keys)).agg(
        F.min("low").alias("lowest")
    )
    return salting.join(edges, min_neighbours, "left")


def _large_star(edges: DataFrame, low_salting: Salting) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood, itself included."""
    return (
        _with_min_neighbour(edges, low_salting)
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, high_salting: Salting) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    rewired = _with_min_neighbour(edges, high_salting).select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((F.col("degree") > 1) & (F.col("points_down") == 1)).isEmpty()


def find_nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``node``, ``hops`` and ``seed`` for every node within ``max_hops`` of a seed.

    Two nodes are one hop apart if they share a group in ``memberships`` (``node``, ``group``).
    Labels propagate through the groups, which avoids a self-join of their members. Ties between
    equally near seeds are broken by the smallest seed.
    """
    memberships = materialize(memberships)
    node_salting = Salting.of(memberships, "node")
    group_salting = Salting.of(memberships, "group")
    initial_label = F.struct(
        F.lit(0).cast("long").alias("hops"), F.col("node").alias("seed")
    )
    min_label = F.min("way").alias("way")
    next_hop_label = F.col("way").withField("hops", F.col("way.hops") + 1).alias("way")
    node_labels = seed_labels = seeds.select("node", initial_label.alias("way"))
    for _ in range(max_hops):
        group_labels = (
            node_salting.join(memberships, node_labels).groupBy("group").agg(min_label)
        )
        candidate_labels = group_salting.join(memberships, group_labels).select(
            "node", next_hop_label
        )
        node_labels = (
            candidate_labels.unionByName(seed_labels).groupBy("node").agg(min_label)
        )
    return node_labels.select("node", "way.hops", "way.seed")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score`` after a fixed number of iterations.

    ``edges`` has one row per ``source`` and ``target`` with its ``weight``. Scores start out uniform
    and always sum to 1: teleport and dangling-node mass is distributed evenly over all nodes. A score
    is therefore a common base score plus the node's ``inflow``, and only inflows need to be stored.
    """
    with temporary_results(nodes.sparkSession) as output_scope:
        return materialize(
            _iterate_scores(nodes, edges, iterations, damping), output_scope
        )


def _iterate_scores(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    nodes = materialize(nodes)
    edges = materialize(edges.withColumnRenamed("source", "node"))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    base_score = 1 / node_count
    inflows = nodes.select("node", F.lit(0.0).alias("inflow"))
    source_salting = Salting.of(edges, "node")
    transitions = source_salting.join(
        edges, edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    ).select(
        "node", "target", (F.col("weight") / F.col("outgoing") * damping).alias("share")
    )
    # Zero-weight self-loops give every node an inflow row, even if it has no incoming edges.
    transitions = transitions.union(nodes.select("node", "node", F.lit(0.0)))

    # Partition and cache the edges once, so that each iteration only shuffles or broadcasts scores.
    num_partitions = shuffle_width(nodes.sparkSession)
    if fits_broadcast(inflows, node_count):
        transitions = transitions.repartition(num_partitions, "target")
        join_keys = ["node"]
        distribute = F.broadcast
    else:
        join_keys = source_salting.columns
        distribute = source_salting.replicate
        transitions = source_salting.scatter(transitions).repartition(
            num_partitions, *join_keys
        )
    try:
        transitions.persist()
        for _ in range(iterations):
            observation = Observation()
            inflows = materialize(
                transitions.join(
                    distribute(_compute_scores(inflows, base_score)), join_keys
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
                .observe(observation, F.sum("inflow").alias("total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
    finally:
        transitions.unpersist()
    return _compute_scores(inflows, base_score)


def _compute_scores(inflows: DataFrame, base_score: float) -> DataFrame:
    return inflows.select("node", (F.col("inflow") + base_score).alias("score"))
