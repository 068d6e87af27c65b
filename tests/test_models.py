"""Tests for model accuracy on holdout players, data leakage and edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, regexp_extract, when

from bootroom import select_cleaned
from bootroom.columns import SKILLS, SNAPSHOT_KEY, SUMMARIES
from bootroom.plans.models import plausibility, predictions, skills
from bootroom.sources.tables import read_player_rows
from tests.support import make_df, players, collect_sorted_rows
from tests.test_operators import assert_valid_neighbours


@pytest.fixture
def raw(spark, data_dir):
    return read_player_rows(spark, data_dir)


def to_sorted_pandas(df, *sort_columns):
    return df.toPandas().sort_values(list(sort_columns), ignore_index=True)


def overwrite_holdout_values(raw_df, column, replacement):
    is_holdout = regexp_extract("id", "[0-9]+", 0).try_cast("int") % 5 == 0
    return raw_df.withColumn(
        column, when(is_holdout, replacement).otherwise(col(column))
    )


def test_value_model_beats_baseline_without_leakage(raw):
    result_pdf = to_sorted_pandas(predictions.estimate_values(raw), *SNAPSHOT_KEY)
    priced_pdf = result_pdf[result_pdf.value > 0]
    holdout_pdf = priced_pdf[priced_pdf.is_test]
    baseline = priced_pdf[~priced_pdf.is_test].value.median()
    assert np.isfinite(np.log(result_pdf.predicted_value)).all()
    assert (
        np.log(holdout_pdf.predicted_value / holdout_pdf.value).abs().median()
        < 0.3 * np.log(baseline / holdout_pdf.value).abs().median()
    )
    perturbed_pdf = to_sorted_pandas(
        predictions.estimate_values(overwrite_holdout_values(raw, "value", "€1K")),
        *SNAPSHOT_KEY,
    )
    np.testing.assert_allclose(
        perturbed_pdf.predicted_value, result_pdf.predicted_value, rtol=1e-12
    )


def test_position_line_classifier_is_accurate_without_leakage(raw):
    result_pdf = to_sorted_pandas(predictions.classify_lines(raw), *SNAPSHOT_KEY)
    holdout_pdf = result_pdf[result_pdf.is_test].dropna(subset="position_line")
    assert set(result_pdf.predicted_line) == {"goal", "defence", "midfield", "attack"}
    assert (holdout_pdf.predicted_line == holdout_pdf.position_line).mean() > 0.9
    perturbed_pdf = to_sorted_pandas(
        predictions.classify_lines(
            overwrite_holdout_values(raw, "best_position", "GK")
        ),
        *SNAPSHOT_KEY,
    )
    assert perturbed_pdf.predicted_line.equals(result_pdf.predicted_line)


def test_rating_forecast_beats_baseline_without_leakage(raw):
    result_pdf = to_sorted_pandas(predictions.forecast_ratings(raw), "id", "edition")
    holdout_pdf = result_pdf[result_pdf.is_test].dropna(subset="next_rating")
    assert result_pdf.predicted_rating.between(0, 100).all()
    baseline_mae = (holdout_pdf.overall_rating - holdout_pdf.next_rating).abs().mean()
    assert (
        holdout_pdf.predicted_rating - holdout_pdf.next_rating
    ).abs().mean() < 0.8 * baseline_mae
    perturbed_pdf = to_sorted_pandas(
        predictions.forecast_ratings(
            overwrite_holdout_values(raw, "overall_rating", "1")
        ),
        "id",
        "edition",
    )
    np.testing.assert_allclose(
        perturbed_pdf[~perturbed_pdf.is_test].predicted_rating,
        result_pdf[~result_pdf.is_test].predicted_rating,
    )


def test_models_fit_on_single_training_row(spark):
    raw_df = players(
        spark,
        [
            {"value": "€2M", "best_position": "lwb"},
            {"age": "65", "vision": "0"},
            {"id": "010\n"},
        ],
    )
    assert collect_sorted_rows(
        predictions.estimate_values(raw_df), "is_test", "predicted_value"
    ) == [(is_test, pytest.approx(2, rel=1e-3)) for is_test in (False, False, True)]
    assert collect_sorted_rows(
        predictions.classify_lines(raw_df), "position_line", "predicted_line"
    ) == [(line, "defence") for line in (None, None, "defence")]


def test_infinite_label_yields_finite_predictions(spark):
    raw_df = players(
        spark,
        [
            {"value": "€" + "9" * 50, "pac": "51"},
            {"value": "€1M", "pac": "50"},
            {"pac": "100"},
        ],
    )
    assert all(
        0 < prediction < np.inf
        for (prediction,) in collect_sorted_rows(
            predictions.estimate_values(raw_df), "predicted_value"
        )
    )


def test_predictions_are_null_without_training_rows(spark):
    holdout_df = players(
        spark,
        [{"id": "5", "value": "€2M", "best_position": "GK", "overall_rating": "70"}],
    )
    for model in (
        predictions.estimate_values,
        predictions.classify_lines,
        predictions.forecast_ratings,
    ):
        assert [row[-1] for row in collect_sorted_rows(model(holdout_df))] == [None]


def test_next_rating_is_latest_non_null_rating_of_consecutive_edition(spark):
    rating_history = [
        ("190001", "50"),
        ("200002", "61"),
        ("200001", "60"),
        ("200003", None),
        ("220001", "100"),
    ]
    raw_df = players(
        spark,
        [
            {"id": "1", "update_version": version, "overall_rating": rating}
            for version, rating in rating_history
        ],
    )
    forecasts_df = predictions.forecast_ratings(raw_df)
    assert collect_sorted_rows(
        forecasts_df, "edition", "overall_rating", "next_rating", "predicted_rating"
    ) == [
        (19, 50, 61, 60),
        (20, 61, None, 71),
        (22, 100, None, 100),
    ]


def test_pca_matches_numpy_svd(spark, raw, tmp_path):
    complete_df = skills.get_complete_players(raw, SKILLS)
    result_pdf = to_sorted_pandas(
        skills.compute_principal_components(
            complete_df, SKILLS, str(tmp_path / "scores")
        ),
        "component_no",
        "skill",
    )
    centred = (
        to_sorted_pandas(complete_df, "id")[sorted(SKILLS)]
        .pipe(lambda pdf: pdf - pdf.mean())
        .to_numpy()
    )
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:5]])
    np.testing.assert_allclose(result_pdf.loading, axes.ravel(), atol=1e-9)
    np.testing.assert_allclose(
        result_pdf.variance_share,
        np.repeat(singular_values[:5] ** 2 / (singular_values**2).sum(), len(SKILLS)),
    )
    scores_pdf = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "scores")), "id"
    ).drop(columns="id")
    np.testing.assert_allclose(scores_pdf, centred @ axes.T, atol=1e-7)


@pytest.mark.parametrize(
    "ratings", [range(5), [33] * 7], ids=["too few players", "no variance"]
)
def test_pca_returns_no_components_for_degenerate_input(spark, tmp_path, ratings):
    complete_df = skills.get_complete_players(
        players(spark, [dict.fromkeys(SKILLS, str(rating)) for rating in ratings]),
        SKILLS,
    )
    assert (
        skills.compute_principal_components(
            complete_df, SKILLS, str(tmp_path / "scores")
        ).count()
        == 0
    )


def test_playing_styles_have_low_within_cluster_variance(spark, raw, data_dir):
    result_pdf = to_sorted_pandas(skills.cluster_playing_styles(spark, data_dir), "id")
    features_pdf = to_sorted_pandas(skills.get_complete_players(raw, SUMMARIES), "id")[
        list(SUMMARIES)
    ]
    centroids_pdf = features_pdf.groupby(result_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        features_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.index) == list(range(8))
    np.testing.assert_allclose(
        result_pdf.distance, distances[result_pdf.index, result_pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_no).mean() > 0.97
    assert (result_pdf.distance**2).sum() < 0.25 * (
        (features_pdf - features_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    players_df = make_df(spark, "id STRING, pac INT", [("a", 1), ("b", 1), ("c", 90)])
    (_, cluster_a, _), (_, cluster_b, _), (_, cluster_c, distance) = (
        collect_sorted_rows(skills.cluster_styles(players_df, ["pac"]))
    )
    assert cluster_a == cluster_b != cluster_c and distance == 0


def test_similar_players_are_valid_neighbours(spark, raw, data_dir):
    complete_pdf = skills.get_complete_players(raw, SKILLS).toPandas()
    neighbour_rows = collect_sorted_rows(
        skills.find_approx_similar_players(spark, data_dir)
    )
    assert_valid_neighbours(
        neighbour_rows, list(complete_pdf.id), complete_pdf[list(SKILLS)].to_numpy()
    )


@pytest.mark.parametrize(
    "wiped",
    [
        {},
        {"composure": "true"},
        {"vision": "row_id % 2 = 0", "curve": "row_id % 2 = 1"},
    ],
    ids=str,
)
def test_injected_anomalies_are_flagged_and_attributed_to_correct_column(raw, wiped):
    raw = raw.withColumns(
        {
            column: expr(f"if({condition}, NULL, {column})")
            for column, condition in wiped.items()
        }
    )
    cleaned_df = select_cleaned(raw, "row_id", *SNAPSHOT_KEY, *plausibility.FEATURES)
    # Inject anomalies: give some fast players a valid but implausibly low sprint speed.
    anomaly_condition = "row_id % 40 = 0 AND sprint_speed > 60"
    original_speeds = dict(
        collect_sorted_rows(
            cleaned_df.where(anomaly_condition), "row_id", "sprint_speed"
        )
    )
    corrupted_df = cleaned_df.withColumn(
        "sprint_speed", expr(f"if({anomaly_condition}, 10, sprint_speed)")
    )
    result_pdf = (
        plausibility.compute_anomaly_scores(corrupted_df).toPandas().set_index("row_id")
    )
    anomalies_pdf = result_pdf.loc[list(original_speeds)]
    assert len(result_pdf) == raw.count()
    assert (
        anomalies_pdf.is_implausible.mean() > 0.95
        and result_pdf.drop(anomalies_pdf.index).is_implausible.mean() < 0.08
    )
    assert (anomalies_pdf.suspect_column == "sprint_speed").mean() > 0.8
    assert (
        anomalies_pdf.expected_value - list(original_speeds.values())
    ).abs().median() < 3


def test_anomaly_scoring_handles_small_input_and_returns_null_for_empty_record(spark):
    raw_df = players(spark, [{"pac": "70", "sho": "60"}, {"pac": "72"}, {}])
    scored_df = plausibility.compute_anomaly_scores(
        select_cleaned(raw_df, "row_id", *SNAPSHOT_KEY, *plausibility.FEATURES)
    )
    flags_df = scored_df.selectExpr("row_id", "anomaly_score IS NULL", "is_implausible")
    assert collect_sorted_rows(flags_df) == [
        (1, False, False),
        (2, False, False),
        (3, True, None),
    ]
