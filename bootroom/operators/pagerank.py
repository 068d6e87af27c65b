"""Weighted PageRank, with scores and edges both kept in distributed tables.

The scores are proportional to the solution of ``mass = 1 + damping * received(mass)``, in which
dangling nodes propagate no mass. This formulation needs no global sum per step, so several steps
run as one Spark plan. The plan keeps every step's masses, and the next plan starts from their
minimum-residual linear combination (reduced-rank extrapolation), which saves most of the steps.

All joins are sort-merge joins. Without hints, Spark would broadcast whichever table it estimates to be
small, collecting all edges or scores to the driver again in every plan.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bootroom.operators.skew import join_lookup
from bootroom.sources.scratch import drop_materialized, materialize

EDGES_PER_SHARD = 1_000_000
_STEPS_PER_PLAN = 8
_MAX_PLANS = 200


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and ``score`` for each ``node`` of edges ``(source, target, weight)``.

    Scores sum to 1, each with a relative error of about ``tolerance``. If a node has more than
    ``edges_per_shard`` outgoing edges, they are sharded across several tasks.
    """
    edges = materialize(edges, "edges")
    nodes = _build_nodes(edges, edges_per_shard)
    transitions = materialize(_build_transitions(edges, nodes, damping), "routes")
    masses = transitions.filter("is_self").selectExpr("node", "shards", "1D AS mass_0")
    max_shards = transitions.agg(F.max("shards")).first()[0]
    if max_shards is None:
        return nodes.selectExpr("node", "weight_in", "weight_out", "0D AS score")
    final_mass_col = f"mass_{_STEPS_PER_PLAN}"
    stale_tables = []
    for _ in range(_MAX_PLANS):
        for step in range(_STEPS_PER_PLAN):
            masses = _propagate_mass(masses, transitions, step, sharded=max_shards > 1)
        masses = materialize(masses, "masses")
        drop_materialized(*stale_tables)
        stale_tables = [masses]
        total_mass, max_relative_change, gram_matrix = _convergence_stats(masses)
        if max_relative_change <= tolerance:
            scores = masses.select(
                "node", (col(final_mass_col) / total_mass).alias("score")
            )
            return nodes.drop("shards").join(scores.hint("merge"), "node")
        extrapolated_mass = " + ".join(
            f"{weight!r}D * mass_{step + 1}"
            for step, weight in enumerate(_extrapolation_weights(gram_matrix))
        )
        masses = masses.selectExpr("node", "shards", f"{extrapolated_mass} AS mass_0")
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_PLANS * _STEPS_PER_PLAN} steps"
    )


def _build_nodes(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)", "weight"
    )
    return endpoints.groupBy("node").agg(
        expr("sum(if(is_source, 0, weight)) AS weight_in"),
        expr("sum(if(is_source, weight, 0)) AS weight_out"),
        expr(f"count_if(is_source) DIV {int(edges_per_shard)} + 1 AS shards"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability, plus a zero-weight self-loop to carry each node's history."""
    out_edges = edges.withColumnRenamed("source", "node").hint("merge")
    transitions = join_lookup(
        out_edges, nodes, ["node"], spread_by="target"
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), shards) AS shard",
        "target",
        f"{damping!r}D * weight / weight_out AS share",
        "false AS is_self",
        "shards",
    )
    return transitions.union(
        nodes.selectExpr("node", "0L", "node", "0D", "true", "shards")
    )


def _propagate_mass(
    masses: DataFrame, transitions: DataFrame, step: int, sharded: bool
) -> DataFrame:
    """Add ``mass_<step + 1>``. Without sharding, the join reuses the previous step's partitioning."""
    if sharded:
        masses = masses.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    contributions = masses.drop("shards").join(
        transitions.hint("merge"), ["node", "shard"] if sharded else ["node"]
    )
    history_cols = ["shards", *(f"mass_{prev_step}" for prev_step in range(step + 1))]
    return contributions.groupBy(expr("target AS node")).agg(
        *(
            expr(f"max({name}) FILTER (WHERE is_self) AS {name}")
            for name in history_cols
        ),
        expr(f"1 + sum(share * mass_{step}) AS mass_{step + 1}"),
    )


def _convergence_stats(masses: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the total mass, the last step's maximum relative change, and the Gram matrix of the step deltas."""
    deltas = [f"(mass_{step + 1} - mass_{step})" for step in range(_STEPS_PER_PLAN)]
    total_mass, max_relative_change, inner_products = masses.selectExpr(
        f"sum(mass_{_STEPS_PER_PLAN})",
        f"max(abs({deltas[-1]}) / greatest(mass_{_STEPS_PER_PLAN}, 1))",
        f"array({', '.join(f'sum({left} * {right})' for left in deltas for right in deltas)})",
    ).first()
    return (
        total_mass,
        max_relative_change,
        np.reshape(inner_products, (_STEPS_PER_PLAN, _STEPS_PER_PLAN)),
    )


def _extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the weighted sum of the step deltas."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), scale
    )
    return (weights / weights.sum()).tolist()
