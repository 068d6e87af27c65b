"""Derive missing skills, summary ratings and totals from the sum constraints within each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bootroom.columns import SKILLS, TOTAL_COMPONENTS, SUMMARIES, TOTALS
from bootroom.functions.profile import RATING
from bootroom.functions.sqltext import array_of, literal
from bootroom.operators.cleaning import select_cleaned
from bootroom.sources.tables import read_player_rows_repartitioned

EQUATION_COLUMNS = (*TOTALS, *SKILLS, *SUMMARIES)

_MAX_TOTAL = 2**31 - 1

# Only group totals appear in two equations, so the longest dependency chain is: group totals from their
# skills, the remaining one from total_stats, then a skill from that. A rating enables no further deductions.
_DEDUCTION_PASSES = (TOTALS, TOTALS, (*SKILLS, *SUMMARIES))


def _deduced_value_expr(name: str) -> str:
    """Build the SQL for a cell's deduced value, which is null if its equations conflict or it is out of range."""
    candidates = [
        f"_rest_{total}"
        for total, components in TOTAL_COMPONENTS.items()
        if name in components
    ]
    candidates += [f"-_rest_{name}"] * (name in TOTAL_COMPONENTS)
    value_expr = f"coalesce({', '.join(candidates)})"
    is_consistent = (
        f"({' = '.join(candidates)}) IS NOT FALSE" if len(candidates) > 1 else "true"
    )
    upper_bound = _MAX_TOTAL if name in TOTALS else RATING.high
    return f"if({is_consistent} AND {value_expr} >= 0 AND {value_expr} <= {upper_bound}, int({value_expr}), NULL)"


def _step(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Run one deduction pass, filling nulls in ``columns`` by solving each equation with exactly one null term."""
    residual_exprs = {
        f"_rest_{total}": expr(
            f"""if({" + ".join(f"int({name} IS NULL)" for name in (total, *components))} = 1,
                   {" - ".join(f"nvl({name}, 0L)" for name in (total, *components))}, NULL)"""
        )
        for total, components in TOTAL_COMPONENTS.items()
    }
    fill_exprs = {
        name: expr(f"nvl({name}, {_deduced_value_expr(name)})") for name in columns
    }
    return df.withColumns(residual_exprs).withColumns(fill_exprs).drop(*residual_exprs)


def deduce_cells(cleaned_df: DataFrame) -> DataFrame:
    """Fill all deducible nulls in the cleaned table and list them in ``deduced_cells``.

    Each total should equal the sum of its components. A cell stays null if two equations give conflicting
    values or the value is out of range. Non-null cells are never modified, and no shuffle is needed.
    """
    df = cleaned_df.withColumn(
        "_were_null", expr(array_of(f"{name} IS NULL" for name in EQUATION_COLUMNS))
    )
    for columns in _DEDUCTION_PASSES:
        df = _step(df, columns)
    deduced_cells_expr = array_of(
        f"""if(_were_null[{index}] AND {name} IS NOT NULL,
               named_struct('column_name', {literal(name)}, 'deduced_value', {name}), NULL)"""
        for index, name in enumerate(EQUATION_COLUMNS)
    )
    return df.withColumn(
        "deduced_cells", expr(f"array_compact({deduced_cells_expr})")
    ).drop("_were_null")


def deduce_cells_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill, summary rating and total that is null after cleaning but derivable from its row's sums."""
    cleaned_df = select_cleaned(
        read_player_rows_repartitioned(spark, data_dir), "row_id", *EQUATION_COLUMNS
    )
    deduced_df = deduce_cells(cleaned_df).selectExpr(
        "row_id", "inline_outer(deduced_cells)"
    )
    return deduced_df.filter("column_name IS NOT NULL")
