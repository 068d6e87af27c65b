"""Predict market value, position line and next year's rating.

Every model scores all rows but is fitted only on the training split. One player in five is held
out with all their rows, so the ``is_test`` rows measure accuracy on unseen players.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from bootroom.columns import MEASURES, RATINGS, SKILLS, SNAPSHOT_KEY, STAR_SCORES
from bootroom.functions.profile import POSITIONS, POSITIONS_BY_LINE
from bootroom.functions.sqltext import array_of, literal
from bootroom.operators.linear import LinearModel, fit_discriminant, fit_regression
from bootroom.operators.ranking import keep_latest
from bootroom.operators.snapshots import keyed_rows, get_snapshots
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows, read_player_rows_repartitioned

_IS_TEST = "int(regexp_extract(id, '[0-9]+', 0)) % 5 = 0 AS is_test"
_POSITION = "upper(best_position) AS position_code"
_LINE_OF_POSITION = array_of(
    literal(line) for line, codes in POSITIONS_BY_LINE.items() for _ in codes
)


def _clip_expr(expression: str, low: float, high: float) -> str:
    return f"CASE WHEN {expression} < {low} THEN {low} WHEN {expression} > {high} THEN {high} ELSE {expression} END"


# Model age as a linear spline with four-year segments, since players improve, peak and decline.
_AGE_SPLINE_FEATURES = [
    _clip_expr("age", start, start + 4) for start in range(16, 40, 4)
]


def _get_model_scores(model: LinearModel | None) -> Column:
    return model.scores() if model else lit(None).cast("array<double>")


def estimate_values(raw: DataFrame) -> DataFrame:
    """Estimate each snapshot's ``predicted_value`` in millions using least-squares regression on log value."""
    input_columns = ("age", "best_position", *STAR_SCORES, *RATINGS)
    players_df = materialize(
        get_snapshots(raw, "value", *input_columns).selectExpr(
            "*", _IS_TEST, _POSITION
        ),
        "value-inputs",
    )
    features = [
        *_AGE_SPLINE_FEATURES,
        *(f"position_code = '{code}'" for code in POSITIONS),
        *STAR_SCORES,
        *RATINGS,
    ]
    model = fit_regression(
        players_df.filter("NOT is_test AND value > 0"),
        features,
        _clip_expr("ln(value)", -20, 20),
    )
    return players_df.withColumn("scores", _get_model_scores(model)).selectExpr(
        *SNAPSHOT_KEY,
        "is_test",
        "value",
        f"exp({_clip_expr('scores[0]', -20, 20)}) AS predicted_value",
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Predict each snapshot's most likely position from skills, height and weight, and map it to ``predicted_line``."""
    actual_line_expr = f"get({_LINE_OF_POSITION}, find_in_set(position_code, '{','.join(POSITIONS)}') - 1) AS position_line"
    input_df = get_snapshots(raw, "best_position", *SKILLS, *MEASURES).selectExpr(
        "*", _IS_TEST, _POSITION
    )
    players_df = materialize(input_df, "line-inputs")
    train_df = players_df.filter("NOT is_test AND position_code IS NOT NULL")
    model = fit_discriminant(train_df, [*SKILLS, *MEASURES], "position_code", POSITIONS)
    argmax_expr = "int(array_position(scores, array_max(scores))) - 1"
    return players_df.withColumn("scores", _get_model_scores(model)).selectExpr(
        *SNAPSHOT_KEY,
        "is_test",
        actual_line_expr,
        f"get({_LINE_OF_POSITION}, {argmax_expr}) AS predicted_line",
    )


def forecast_ratings(raw: DataFrame) -> DataFrame:
    """For each player and yearly edition, forecast the ``predicted_rating`` at the end of the next edition.

    The rating change is regressed on age, current rating and the gap to potential. Changes are clipped
    for training, because a mistyped rating would otherwise outweigh hundreds of correct ones.
    """
    rated_df = keyed_rows(raw, "overall_rating", "potential", "age").filter(
        "overall_rating IS NOT NULL"
    )
    with_edition_df = rated_df.selectExpr(
        "*", "int(substring(update_version, 1, 2)) AS edition"
    )
    next_edition_window = Window.partitionBy("id").orderBy("edition").rangeBetween(1, 1)
    seasons_df = keep_latest(
        with_edition_df, ["id", "edition"], ["update_version", "row_id"]
    ).select(
        "*",
        F.max("overall_rating").over(next_edition_window).alias("next_rating"),
        expr(_IS_TEST),
    )
    seasons_df = materialize(seasons_df, "seasons")
    features = [
        *_AGE_SPLINE_FEATURES,
        _clip_expr("potential - overall_rating", 0, 30),
        "overall_rating",
    ]
    train_df = seasons_df.filter("NOT is_test AND next_rating IS NOT NULL")
    model = fit_regression(
        train_df, features, _clip_expr("next_rating - overall_rating", -10, 10)
    )
    forecast_expr = (
        f"{_clip_expr('overall_rating + scores[0]', 0, 100)} AS predicted_rating"
    )
    return seasons_df.withColumn("scores", _get_model_scores(model)).selectExpr(
        "id", "edition", "overall_rating", "next_rating", "is_test", forecast_expr
    )


def predict_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a market value for every player, including those whose value is missing, invalid or zero."""
    return estimate_values(read_player_rows_repartitioned(spark, data_dir))


def predict_position_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every player's position line from their skills, to impute missing and invalid positions."""
    return classify_lines(read_player_rows_repartitioned(spark, data_dir))


def forecast_next_edition_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's overall rating at the end of the next yearly edition."""
    return forecast_ratings(read_player_rows(spark, data_dir))
