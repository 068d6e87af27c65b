"""Fill the nulls left by cleaning using fallback parsing, forward fill or median imputation."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, last, lit, when

from bootroom.columns import MEASURES, SNAPSHOT_KEY, SUMMARIES
from bootroom.functions.notations import BoostedRating, FeetAndInches, IsoDate, Pounds
from bootroom.functions.profile import PLAYER_PROFILE, RATING, Profile
from bootroom.functions.sqltext import count_true
from bootroom.operators.cells import unpivot_cells
from bootroom.operators.medians import bounded_medians, count_values
from bootroom.operators.snapshots import career_window, get_snapshots
from bootroom.sources.scratch import materialize
from bootroom.sources.tables import read_player_rows

FALLBACK_RULES: Profile = {
    "height": FeetAndInches(PLAYER_PROFILE["height"]),
    "weight": Pounds(PLAYER_PROFILE["weight"]),
    "overall_rating": BoostedRating(RATING),
    "joined": IsoDate(),
}
SLOWLY_CHANGING_COLUMNS = (
    *MEASURES,
    "preferred_foot",
    "best_position",
    "overall_rating",
    "value",
)

_NO_POSITION = "none"
_ANY_POSITION = "any"


def _fill_nulls(
    df: DataFrame, keys: Sequence[str], fill_exprs: Mapping[str, str], count_column: str
) -> DataFrame:
    """Replace each column's nulls with its fill expression, and count the filled cells in each row."""
    filled_count_expr = count_true(
        f"{name} IS NULL AND {expr} IS NOT NULL" for name, expr in fill_exprs.items()
    )
    value_exprs = (
        f"coalesce({name}, {expr}) AS {name}" for name, expr in fill_exprs.items()
    )
    return df.selectExpr(*keys, *value_exprs, f"{filled_count_expr} AS {count_column}")


def clean_with_fallback_rules(
    raw_df: DataFrame, fallback_rules: Profile = FALLBACK_RULES
) -> DataFrame:
    """Clean the columns in ``fallback_rules``, applying the fallback wherever the built-in rule returns null."""
    cleaned_with_raw_df = raw_df.selectExpr(
        "row_id",
        *(f"{PLAYER_PROFILE[name].value(name)} AS {name}" for name in fallback_rules),
        *(f"{name} AS raw_{name}" for name in fallback_rules),
    )
    fill_exprs = {
        name: rule.value(f"raw_{name}") for name, rule in fallback_rules.items()
    }
    return _fill_nulls(cleaned_with_raw_df, ["row_id"], fill_exprs, "recovered_count")


def forward_fill(
    raw_df: DataFrame, columns: Sequence[str] = SLOWLY_CHANGING_COLUMNS
) -> DataFrame:
    """Return snapshots with nulls filled from the player's last non-null value, with no lookback limit."""
    history_window = career_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_known = {
        f"last_{name}": last(name, ignorenulls=True).over(history_window)
        for name in columns
    }
    history_df = get_snapshots(raw_df, *columns).withColumns(last_known)
    return _fill_nulls(
        history_df, SNAPSHOT_KEY, dict(zip(columns, last_known)), "filled_count"
    )


def fill_with_position_medians(raw_df: DataFrame) -> DataFrame:
    """Return snapshots with null measures and summary ratings imputed from the position's lower median.

    Falls back to the median over all players if the position is unknown or has no values. The rules limit
    these columns to a few thousand distinct values, so the medians are computed from small histograms.
    """
    columns = (*MEASURES, *SUMMARIES)
    position_expr = f"nvl(upper(best_position), '{_NO_POSITION}') AS position"
    players_df = materialize(
        get_snapshots(raw_df, "best_position", *columns).selectExpr("*", position_expr),
        "players",
    )
    group_keys = ["position", "column_no"]
    histogram_df = (
        count_values(
            unpivot_cells(players_df, columns, keep=["position"], value="cell"),
            group_keys,
            "cell",
        )
        .withColumn(
            "position",
            F.expr(
                f"explode(array_remove(array(position, '{_ANY_POSITION}'), '{_NO_POSITION}'))"
            ),
        )
        .groupBy(*group_keys, "number")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # Collects at most 224 rows: 8 columns x (27 positions + 1 group for all players).
    medians = {
        (row.column_no, row.position): row.lower_median
        for row in bounded_medians(histogram_df, group_keys).collect()
    }
    dtypes = dict(players_df.dtypes)

    def build_median_expr(column_no: int, name: str) -> Column:
        position_medians = {
            position: median
            for (index, position), median in medians.items()
            if index == column_no
        }
        median_map = from_json(lit(json.dumps(position_medians)), "MAP<STRING, DOUBLE>")
        median = coalesce(
            median_map[col("position")], lit(position_medians.get(_ANY_POSITION))
        )
        return when(col(name).isNull(), median.cast(dtypes[name]))

    median_exprs = {
        f"typical_{name}": build_median_expr(index, name)
        for index, name in enumerate(columns)
    }
    return _fill_nulls(
        players_df.withColumns(median_exprs),
        SNAPSHOT_KEY,
        dict(zip(columns, median_exprs)),
        "imputed_count",
    )


def recover_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover imperial measurements, boosted ratings and ISO dates that the strict rules reject."""
    return clean_with_fallback_rules(read_player_rows(spark, data_dir))


def fill_gaps_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in six slowly changing columns with the same player's last known values."""
    return forward_fill(read_player_rows(spark, data_dir))


def impute_position_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null measures and summary ratings with the median of players in the same position."""
    return fill_with_position_medians(read_player_rows(spark, data_dir))
