"""Detect multivariate anomalies: records whose values are individually valid but jointly unlikely.

Normal players are modelled as one multivariate Gaussian over age, height, weight and ratings. It
captures their covariance, so a sprint speed of 12 is anomalous alongside an acceleration of 90,
even though 12 is a common rating.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bootroom.columns import MEASURES, SKILLS, SNAPSHOT_KEY, SUMMARIES
from bootroom.functions.sqltext import array_of, literal
from bootroom.operators.cleaning import select_cleaned
from bootroom.operators.gaussian import Gaussian
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows_repartitioned

FEATURES = (
    "age",
    *MEASURES,
    "overall_rating",
    "potential",
    "best_overall",
    *SKILLS,
    *SUMMARIES,
)


def compute_anomaly_scores(
    cleaned_df: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = 5.0,
    num_refits: int = 2,
) -> DataFrame:
    """Compute each record's ``anomaly_score`` and, for anomalies, identify the value most likely to be wrong.

    The score measures, in standard deviations, how unusual the record's non-null features are. The model
    is fitted on all records, including those with missing values, so an all-null column is simply
    ignored. Each refit refines the model, excluding the records flagged so far. A record whose
    features are all null gets a null score and a null ``is_implausible``.
    """
    features_df = materialize(
        cleaned_df.select("row_id", *SNAPSHOT_KEY, *features), "plausibility-inputs"
    )
    model = Gaussian.rough(features_df, features)
    for _ in range(num_refits):
        model = model.refit(features_df, threshold)
    scored_df = features_df.withColumn("fit", model.fit_of_rows())
    is_anomaly = f"fit.score > {threshold}"
    return scored_df.selectExpr(
        "row_id",
        *SNAPSHOT_KEY,
        "fit.score AS anomaly_score",
        f"{is_anomaly} AS is_implausible",
        f"if({is_anomaly}, get({array_of(map(literal, features))}, fit.suspect), NULL) AS suspect_column",
        f"if({is_anomaly}, double(get({array_of(features)}, fit.suspect)), NULL) AS suspect_value",
        f"if({is_anomaly}, fit.expected, NULL) AS expected_value",
    )


def flag_anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every input record by how far its valid values jointly deviate from a typical player's."""
    raw_df = read_player_rows_repartitioned(spark, data_dir)
    return compute_anomaly_scores(
        select_cleaned(raw_df, "row_id", *SNAPSHOT_KEY, *FEATURES)
    )
