"""Sum the weights of all paths in a graph by solving a sparse linear system with joins and aggregations.

Fixed-point iteration converges only as fast as path weights decay, which is very slow on a cycle that retains almost
all of its weight. GMRES (Saad and Schultz, 1986) instead minimizes the residual over all iterations so far. Its vectors
are stored as columns of a DataFrame with one row per node, and only their inner products are collected to the driver.

Every iteration checkpoints that DataFrame, so each one covers several hops: substituting the equation into itself a
few times gives a system with the same solution that needs far fewer iterations.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custodymart.operators.joins import lookup_join
from custodymart.operators.ordered import DEFAULT_HOT_GROUP_ROWS, HOT_GROUP_ROWS_CONF
from custodymart.operators.relational import union_by_name
from custodymart.session import checkpointed, settings

# Number of edges traversed per iteration.
HOPS = 4
# Iterations between restarts, which is also the number of basis entries per node. Doubled when convergence stalls.
CYCLE_STEPS = 50
# Residual, relative to the value, that can be attributed to floating-point rounding alone.
ROUNDING_TOLERANCE = 1e-14

# Target number of nodes or edges per task in an iteration, once every core is in use.
ROWS_PER_TASK = 200_000
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# The edges are pre-sorted and unskewed, so disable AQE and broadcast joins to run each iteration as a single job.
ITERATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def compute_path_weights(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Add ``value`` to ``nodes``, solving ``value[node] = 1 + sum(weight * value[neighbour])`` over ``edges``.

    The value is the total weight of all paths that start at the node. PageRank and the expected length of a
    random walk both have this form. Weights must be non-negative, and the sum over paths must converge. Iteration
    stops when no node's residual exceeds ``tolerance``, which bounds the relative error of every value.
    """
    spark = nodes.sparkSession
    estimate, edges = _salt_hub_edges(
        nodes.select("node"), checkpointed(edges.select("node", "neighbour", "weight"))
    )
    num_partitions = _choose_num_partitions(spark, max(estimate.count(), edges.count()))
    with settings(
        spark, {**ITERATION_CONF, SHUFFLE_PARTITIONS_CONF: str(num_partitions)}
    ):
        # Shuffle the edges once for all iterations, directly from a checkpoint so lost partitions can be recomputed.
        edges = (
            edges.repartition(num_partitions, "neighbour", "slice")
            .sortWithinPartitions("neighbour", "slice")
            .persist()
        )
        try:
            return nodes.join(_solve(estimate, edges, tolerance), "node")
        finally:
            edges.unpersist()


def _choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for the graph, since the session setting is sized for the far larger source table.

    A shuffle creates one block per pair of map and reduce tasks, and the solver runs hundreds of shuffles.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )
    return max(min_partitions, math.ceil(rows / ROWS_PER_TASK))


def _solve(estimate: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Run restarted GMRES from ``estimate`` until convergence, and return each ``node`` with its ``value``."""
    steps, prev_norm = CYCLE_STEPS, math.inf
    while True:
        ones = estimate.select("node", "slices", F.lit(1.0).alias("entry"))
        state = checkpointed(
            _with_matvec_product(estimate, edges, F.col("value"), ones)
        )
        residual = F.col("product") - F.col("value")
        max_residual, norm, num_nodes = state.agg(
            F.max(F.abs(residual) - ROUNDING_TOLERANCE * F.col("value")),
            F.sqrt(F.sum(residual * residual)),
            F.count("*"),
        ).first()
        if not num_nodes or max_residual <= tolerance:
            return state.select("node", F.col("product").alias("value"))
        if not norm < prev_norm / 2:
            if steps >= num_nodes:
                raise ArithmeticError("The paths of this graph do not fade out")
            steps *= 2
        initial_state = state.withColumn("basis", F.array(residual / norm)).drop(
            "product"
        )
        estimate = _run_krylov_cycle(initial_state, edges, norm, steps, tolerance)
        prev_norm = norm


def _salt_hub_edges(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an initial estimate and the salted edges, both backed by checkpoints.

    Edges into a hub are salted into ``slices`` buckets, and the hub's value is later replicated to each bucket.
    """
    threshold = int(
        nodes.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS))
    )
    slice_counts = edges.groupBy("neighbour").agg(
        F.ceil(F.count("*") / threshold).alias("slices")
    )
    nodes = checkpointed(
        nodes.join(slice_counts.toDF("node", "slices"), "node", "left")
    )
    salted = lookup_join(edges, slice_counts, ["neighbour"]).withColumn(
        "slice", F.pmod(F.xxhash64("node"), "slices") + 1
    )
    # Denormalize each node's slice count onto its edges, so sums can be propagated without another join.
    enriched = lookup_join(salted.drop("slices"), nodes, ["node"], "inner")
    return nodes.withColumn("value", F.lit(1.0)), checkpointed(enriched)


def _with_matvec_product(
    state: DataFrame, edges: DataFrame, vector: Column, *offsets: DataFrame
) -> DataFrame:
    """Add ``product``: ``vector`` multiplied ``HOPS`` times by the weight matrix, adding ``offsets`` after each hop."""
    entries = state.select("node", "slices", vector.alias("entry"))
    slice_id = F.explode(F.sequence(F.lit(1), "slices"))
    weighted = F.col("weight") * F.col("sent")
    for _ in range(HOPS):
        replicated = entries.select("node", slice_id, "entry").toDF(
            "neighbour", "slice", "sent"
        )
        messages = edges.join(replicated, ["neighbour", "slice"]).select(
            "node", "slices", weighted.alias("entry")
        )
        entries = (
            union_by_name([messages, *offsets])
            .groupBy("node", "slices")
            .agg(F.sum("entry").alias("entry"))
        )
    products = entries.select("node", F.col("entry").alias("product"))
    return state.join(products, "node", "left").withColumn(
        "product", F.coalesce("product", F.lit(0.0))
    )


def _run_krylov_cycle(
    state: DataFrame, edges: DataFrame, norm: float, steps: int, tolerance: float
) -> DataFrame:
    """Run one GMRES cycle: build the orthonormal Krylov ``basis``, then correct ``value`` within its span."""
    gram = np.eye(steps)
    hessenberg = np.zeros((steps + 1, steps))
    for size in range(1, steps + 1):
        observation = Observation()
        state = _with_matvec_product(state, edges, F.element_at("basis", -1))
        metrics = _inner_products("product", size), _inner_products(
            f"basis[{size - 1}]", size
        )
        state = checkpointed(
            state.observe(observation, *metrics, F.expr("sum(product * product)"))
        )
        product_dots, gram_row, squared_norm = observation.get.values()

        # Project with the observed Gram matrix so that rounding error does not accumulate in the basis.
        gram[size - 1, :size] = gram[:size, size - 1] = gram_row
        projection = np.linalg.solve(gram[:size, :size], product_dots)
        orth_norm = math.sqrt(max(squared_norm - projection @ product_dots, 0))
        is_breakdown = orth_norm <= 1e-6 * math.sqrt(squared_norm)
        hessenberg[: size + 1, size - 1] = *projection, 0 if is_breakdown else orth_norm

        system = np.eye(size + 1, size) - hessenberg[: size + 1, :size]
        rhs = norm * np.eye(size + 1)[0]
        correction = np.linalg.lstsq(system, rhs)[0]
        if (
            is_breakdown
            or size == steps
            or np.linalg.norm(rhs - system @ correction) <= tolerance
        ):
            break
        state = state.withColumn(
            "basis",
            F.array_append(
                "basis",
                (F.col("product") - _linear_combination(projection)) / orth_norm,
            ),
        )
        state = state.drop("product")
    return state.select(
        "node",
        "slices",
        (F.col("value") + _linear_combination(correction)).alias("value"),
    )


def _inner_products(vector: str, size: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(basis[{i}] * {vector})' for i in range(size))})"
    ).alias(vector)


def _linear_combination(coefficients: np.ndarray) -> Column:
    """Return the sum of the basis vectors weighted by ``coefficients``."""
    coeff_array = F.expr(
        f"array({', '.join(f'{coeff!r}D' for coeff in coefficients.tolist())})"
    )
    terms = F.zip_with("basis", coeff_array, lambda entry, coeff: entry * coeff)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
