"""Player skill analysis: correlations, PCA, clustering and similarity search."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, lit

from bootroom.columns import SKILLS, SUMMARIES
from bootroom.functions.sqltext import array_of, literal, eval_once
from bootroom.operators.linear import LinearModel
from bootroom.operators.moments import compute_moments, pair_sums
from bootroom.operators.neighbours import nearest_neighbours
from bootroom.operators.snapshots import current_players, get_snapshots
from bootroom.sources.scratch import materialize, new_scratch_path, write_table
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned


def get_complete_players(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``id`` and the given columns for each player whose latest record has no nulls in them."""
    is_complete = eval_once(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    players_df = current_players(raw_df, *columns).selectExpr(
        "id", *columns, f"{is_complete} AS is_complete"
    )
    return players_df.filter("is_complete").drop("is_complete")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of integer columns, over the rows where both are non-null.

    The result is null if either column is constant in those rows; exact sums detect this without rounding error.
    """
    sorted_columns = sorted(columns)
    pairs_df = df.sparkSession.range(
        0, len(sorted_columns) - 1, numPartitions=1
    ).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {len(sorted_columns) - 1})) AS b"
    )
    scaled_var_a, scaled_var_b, scaled_cov = (
        f"double(pair_count * sum_{left}{right} - sum_{left} * sum_{right})"
        for left, right in ("aa", "bb", "ab")
    )
    return pairs_df.join(pair_sums(df, sorted_columns), ["a", "b"], "left").selectExpr(
        *(
            f"get({array_of(map(literal, sorted_columns))}, int({side})) AS column_{side}"
            for side in "ab"
        ),
        "bigint(nvl(pair_count, 0)) AS pair_count",
        f"try_divide({scaled_cov}, sqrt({scaled_var_a} * {scaled_var_b})) AS correlation",
    )


def compute_principal_components(
    players_df: DataFrame,
    columns: Sequence[str],
    scores_path: str,
    num_components: int = 5,
) -> DataFrame:
    """Run PCA on centred, unscaled data, write player scores to a new table, and return the top components' loadings.

    Each component's largest loading is made positive, with ties broken by ascending column name. Both outputs
    are empty if there are no more players than components, or if the total variance is zero.
    """
    sorted_columns = sorted(columns)
    moments = compute_moments(players_df, sorted_columns)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    eigenvalues = eigenvalues[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[
            np.abs(eigenvectors).round(12).argmax(axis=0), range(num_components)
        ]
    )
    total_variance = np.trace(moments.covariance)
    is_pca_defined = bool(moments.count > num_components and total_variance > 0)

    scored_df = players_df.filter(lit(is_pca_defined)).withColumn(
        "scores",
        LinearModel(
            sorted_columns, moments.mean, eigenvectors, np.zeros(num_components)
        ).scores(),
    )
    write_table(
        scored_df.selectExpr(
            "id", *(f"scores[{i}] AS component_{i + 1}" for i in range(num_components))
        ),
        scores_path,
    )
    loadings = {
        "component_no": np.arange(1, num_components + 1, dtype=np.int32).repeat(
            len(sorted_columns)
        ),
        "skill": sorted_columns * num_components,
        "loading": eigenvectors.T.ravel(),
        "variance_share": (eigenvalues.clip(0) / (total_variance or 1)).repeat(
            len(sorted_columns)
        ),
    }
    return players_df.sparkSession.createDataFrame(pa.table(loadings)).filter(
        lit(is_pca_defined)
    )


def cluster_styles(
    players_df: DataFrame, columns: Sequence[str], num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each player's k-means ``cluster_no`` and ``distance`` to the cluster centroid."""
    features_df = materialize(players_df, "style-points").withColumn(
        "features", array_to_vector(array(*columns))
    )
    if features_df.isEmpty():
        return features_df.selectExpr("id", "0 AS cluster_no", "0D AS distance")
    # The default block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        solver="row",
        maxIter=20,
        tol=0.1,
        seed=seed,
        predictionCol="cluster_no",
    )
    clustered_df = kmeans.fit(features_df).transform(features_df)
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        *(avg(name).alias(f"mean_{name}") for name in columns)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in columns)
    return clustered_df.join(broadcast(centroids_df), "cluster_no").selectExpr(
        "id", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def find_similar_players(
    players_df: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Find each player's ``k`` approximate nearest neighbours by Euclidean distance over the given columns."""
    vectors_df = players_df.selectExpr("id", f"{array_of(columns)} AS vector")
    return nearest_neighbours(vectors_df, k).withColumnRenamed(
        "neighbour", "similar_id"
    )


def compute_skill_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all skills and the overall rating, using pairwise deletion for nulls left by cleaning."""
    columns = (*SKILLS, "overall_rating")
    return compute_correlations(
        get_snapshots(read_player_rows_repartitioned(spark, data_dir), *columns),
        columns,
    )


def compute_skill_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the 34 skills to five principal components, write the player scores, and return the loadings."""
    players_df = materialize(
        get_complete_players(read_player_rows(spark, data_dir), SKILLS), "skills"
    )
    return compute_principal_components(
        players_df, SKILLS, new_scratch_path(spark, "component-scores")
    )


def cluster_playing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into eight playing styles by their six summary ratings."""
    return cluster_styles(
        get_complete_players(read_player_rows(spark, data_dir), SUMMARIES), SUMMARIES
    )


def find_approx_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five approximate nearest neighbours by skills, as possible replacements."""
    return find_similar_players(
        get_complete_players(read_player_rows(spark, data_dir), SKILLS), SKILLS
    )
