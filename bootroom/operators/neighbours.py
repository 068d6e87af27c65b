"""Approximate nearest neighbours of every point, using an inverted file (IVF) index of k-means cells.

Each point is assigned to its nearest cell, which is searched first. The distance to its k-th neighbour
in that cell sets the search radius: other cells are probed only if their boundary is close enough.

The centroids are fitted on all n distinct points, using sqrt(n) cells.
Only one row per cell is ever collected or broadcast.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit

from bootroom.operators.ranking import top_per_group
from bootroom.sources.scratch import materialize

TILE_POINTS = 16_384
_DISTANCES_PER_BATCH = 1 << 19
_NEIGHBOURS_SCHEMA = "id STRING, neighbour STRING, squared DOUBLE"


def nearest_neighbours(
    points: DataFrame,
    k: int,
    probe_factor: float = 1.5,
    tile_points: int = TILE_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Find ``k`` neighbours per point ``(id, vector)``, returning ``id``, ``rank_no``, ``neighbour`` and ``distance``.

    Ids must be unique strings and vectors must hold small integers. Distances are exact Euclidean, and ties
    resolve to the smallest id. No task compares more than about ``tile_points`` queries with as many targets.

    In d dimensions, a neighbour at distance r is typically r / sqrt(d) away along any one direction. A cell
    is probed if its boundary is within ``probe_factor`` times that. A factor of sqrt(d) or more is exact.
    The local intrinsic dimension may be lower than the vector length, so it is estimated from each
    point's neighbour distances, following Levina and Bickel (2004).
    """
    points = materialize(
        points.selectExpr("id", "cast(vector AS ARRAY<SMALLINT>) AS vector"), "points"
    )
    centroids, assigned = _assign_cells(points, seed)
    # Only the first k + 1 points with the same vector can be neighbours, so drop further duplicates from the targets.
    targets = materialize(
        top_per_group(assigned, ["vector"], ["id"], k + 1).drop("rank_no"), "targets"
    )
    same_cell_neighbours = top_per_group(
        _search_cells(assigned, targets, k, tile_points),
        ["id"],
        ["squared", "neighbour"],
        k,
    )
    candidates = materialize(same_cell_neighbours.drop("rank_no"), "home-neighbours")
    if len(centroids) > 1:
        radii = candidates.groupBy("id").agg(
            expr(f"if(count(*) < {k}, NULL, sqrt(max(squared))) AS radius"),
            expr(
                f"(ln(max(squared)) - avg(ln(squared))) * {k / max(2 * k - 2, 1)} AS per_dimension"
            ),
        )
        radius_fraction = f"least({probe_factor} * sqrt(greatest(per_dimension, 1 / size(vector))), 1)"
        probe_radius = f"nvl(radius * {radius_fraction}, double('inf')) AS reach"
        queries = assigned.join(radii, "id", "left").selectExpr(
            *assigned.columns, probe_radius
        )
        candidates = candidates.union(
            _search_cells(
                _assign_probe_cells(queries, centroids), targets, k, tile_points
            )
        )
    top_k = top_per_group(candidates, ["id"], ["squared", "neighbour"], k)
    return top_k.selectExpr("id", "rank_no", "neighbour", "sqrt(squared) AS distance")


def _assign_cells(points: DataFrame, seed: int) -> tuple[np.ndarray, DataFrame]:
    """Fit k-means on all distinct points and return the centroids and the points with their assigned ``cell``."""
    distinct = materialize(points.select("vector").distinct(), "distinct-points")
    num_cells = math.isqrt(distinct.count())
    if num_cells < 2:
        return np.zeros((1, 1)), points.withColumn("cell", lit(0))
    features = array_to_vector("vector").alias("features")
    # A task holds one block's distances to all centroids in memory, so blocks must be small when k is large.
    kmeans = KMeans(
        k=num_cells,
        initMode="random",
        maxIter=5,
        maxBlockSizeInMB=0.05,
        seed=seed,
        predictionCol="cell",
    )
    model = kmeans.fit(distinct.select(features))
    assigned = model.transform(points.select("*", features)).drop("features")
    return np.array(model.clusterCenters()), materialize(assigned, "filed-points")


def _make_exact_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that finds each query's ``k`` nearest targets, excluding the query itself."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
        )

    def pop_k_smallest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's k smallest entries as (indices, values), inf-padded; ties resolve to the lowest index."""
        row_idx = np.arange(len(distances))
        indices = []
        values = []
        for _ in range(k):
            indices.append(distances.argmin(axis=1))
            values.append(distances[row_idx, indices[-1]])
            distances[row_idx, indices[-1]] = np.inf
        return np.column_stack(indices), np.column_stack(values)

    def search(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("id")
        nearest_idx = np.zeros((len(queries), k), int)
        squared_distances = np.full((len(queries), k), np.inf)
        if len(queries) and len(targets):
            query_matrix = to_matrix(queries)
            target_matrix = to_matrix(targets)
            query_sq_norms = np.square(query_matrix).sum(axis=1)
            target_sq_norms = np.square(target_matrix).sum(axis=1)
            self_idx = (
                pc.index_in(queries["id"], targets["id"]).fill_null(-1).to_numpy()
            )
            for row_idx in np.array_split(
                np.arange(len(query_matrix)),
                len(query_matrix) * len(target_matrix) // _DISTANCES_PER_BATCH + 1,
            ):
                distances = (
                    query_sq_norms[row_idx, None]
                    + target_sq_norms
                    - 2 * query_matrix[row_idx] @ target_matrix.T
                )
                is_target = self_idx[row_idx] >= 0
                distances[is_target, self_idx[row_idx][is_target]] = np.inf
                nearest_idx[row_idx], squared_distances[row_idx] = pop_k_smallest(
                    distances
                )
        hits = np.nonzero(np.isfinite(squared_distances))
        columns = [
            queries["id"].take(hits[0]),
            targets["id"].take(nearest_idx[hits]),
            squared_distances[hits],
        ]
        return pa.table(columns, names=["id", "neighbour", "squared"])

    return search


def _assign_probe_cells(queries: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per query and additional ``cell`` whose boundary is within its probe radius, ``reach``."""
    sq_norms = np.square(centroids).sum(axis=1)

    def find_cells_in_radius(
        values: np.ndarray, assigned_cells: np.ndarray, radii: np.ndarray
    ) -> list[np.ndarray]:
        row_idx = np.arange(len(assigned_cells))
        distances = sq_norms - 2 * (values @ centroids.T)
        centroid_distances = np.sqrt(
            np.maximum(
                sq_norms[assigned_cells, None]
                + sq_norms
                - 2 * centroids[assigned_cells] @ centroids.T,
                1e-9,
            )
        )
        # Each cell lies beyond the hyperplane midway between its centroid and the query's assigned centroid.
        in_radius = (distances - distances[row_idx, assigned_cells, None]) / (
            2 * centroid_distances
        ) <= radii[:, None]
        in_radius[row_idx, assigned_cells] = False
        return list(map(np.flatnonzero, in_radius))

    @arrow_udf("array<int>")
    def find_probe_cells(
        vectors: pa.Array, assigned_cells: pa.Array, radii: pa.Array
    ) -> pa.Array:
        columns = (
            vectors.flatten().to_numpy().reshape(len(vectors), -1),
            assigned_cells.to_numpy(),
            radii.to_numpy(),
        )
        column_batches = (
            np.array_split(
                column, len(assigned_cells) * len(centroids) // _DISTANCES_PER_BATCH + 1
            )
            for column in columns
        )
        return pa.array(
            [
                cells
                for batch in zip(*column_batches)
                for cells in find_cells_in_radius(*batch)
            ],
            pa.list_(pa.int32()),
        )

    probes = materialize(
        queries.withColumn("cells", find_probe_cells("vector", "cell", "reach")),
        "routes",
    )
    return probes.selectExpr("id", "vector", "explode(cells) AS cell")


def _search_cells(
    queries: DataFrame, targets: DataFrame, k: int, tile_points: int
) -> DataFrame:
    """Search each cell in tiles, comparing every block of its queries with every shard of its targets."""
    tile_counts = (
        queries.selectExpr("cell", "true AS is_visit")
        .union(targets.selectExpr("cell", "false"))
        .groupBy("cell")
        .agg(
            expr(f"count_if(is_visit) DIV {tile_points} + 1 AS blocks"),
            expr(f"count_if(NOT is_visit) DIV {tile_points} + 1 AS shards"),
        )
    )

    def group_by_tile(df: DataFrame, block_expr: str, shard_expr: str) -> GroupedData:
        with_tile_counts = df.join(broadcast(tile_counts), "cell")
        tiled = with_tile_counts.selectExpr(
            "id", "vector", "cell", f"{block_expr} AS block", f"{shard_expr} AS shard"
        )
        return tiled.groupBy("cell", "block", "shard")

    query_tiles = group_by_tile(
        queries, "pmod(xxhash64(id), blocks)", "explode(sequence(0, shards - 1))"
    )
    target_tiles = group_by_tile(
        targets, "explode(sequence(0, blocks - 1))", "pmod(xxhash64(id), shards)"
    )
    return query_tiles.cogroup(target_tiles).applyInArrow(
        _make_exact_search(k), _NEIGHBOURS_SCHEMA
    )
