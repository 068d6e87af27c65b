"""Realign records whose fields are shifted by one column.

An extra field shifts the rest of a record one column to the right, and a missing field shifts it to
the left. Both produce cells that fail their own column's rule but pass an adjacent column's. The
repair is row-local, so it needs no shuffle, and only suspect rows go beyond the initial check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bootroom.columns import SOURCE_COLUMNS, TOTAL_COMPONENTS, SUMMARIES
from bootroom.functions.profile import PLAYER_PROFILE, RATING, TOTAL, WORK_RATE
from bootroom.functions.sqltext import array_of, count_true, literal, quoted
from bootroom.operators.cells import is_kept
from bootroom.operators.cleaning import clean_table
from bootroom.sources.tables import read_player_rows_repartitioned


def realign_shifted_fields(
    raw_df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, min_gain: int = 2
) -> DataFrame:
    """Realign shifted fields in the raw table; ``columns`` gives their order in the export.

    A record is repaired only if at least ``min_gain`` more of its cells become valid. Near the end of
    the record, where few columns differ in type, a gain of one is enough if ``base_stats`` confirms it.
    Within a run of similar columns, several shift positions can have the same gain. Ties are broken by
    the number of totals that match their components, then by whether the extra field duplicates its
    neighbour. Cells that remain ambiguous are set to null rather than risk filling the wrong column.

    ``shift`` is 1 for a right shift, -1 for a left shift and 0 otherwise. ``shifted_from`` names the
    first corrected column. A shift within the last six ratings leaves every cell valid, so
    ``tail_is_suspect`` flags unchanged records for which ``base_stats`` can't rule one out.
    """
    passthrough_cols = [quoted(name) for name in raw_df.columns if name not in columns]
    tail_shifted, summary_mismatch = _tail_check_exprs(columns)
    cells = array_of(map(quoted, columns))
    required_gain = f"if({tail_shifted}, 1, {int(min_gain)})"
    # The first and last projections each contain a lambda. Without one, Spark would put the checks for
    # all columns into a single generated method, which is too large for the JVM to compile.
    records = raw_df.selectExpr(
        *passthrough_cols,
        f"{cells} AS cells",
        f"if({_misplaced_count_expr(columns)} >= {required_gain}, {_cell_validity_expr(cells, columns)}, NULL) AS fits",
        f"{required_gain} AS min_gain",
        f"{summary_mismatch} AS unbalanced",
    )
    repaired_df = _with_best_repairs(_with_shift(records), columns)

    consensus_expr = (
        "zip_with(so_far, next, (one, other) -> if(one = other, one, NULL))"
    )
    aligned_df = repaired_df.selectExpr(
        *passthrough_cols,
        "shift",
        "shift = 0 AND unbalanced AS tail_is_suspect",
        "best.start AS starts",
        f"if(shift = 0, cells, aggregate(best.cells, get(best.cells, 0), (so_far, next) -> {consensus_expr})) AS cells",
    )
    cell_exprs = {
        name: f"get(cells, {position}) AS {quoted(name)}"
        for position, name in enumerate(columns)
    }
    output_cols = (cell_exprs.get(name, quoted(name)) for name in raw_df.columns)
    first_shifted_index = (
        "array_min(transform(starts, start -> start - if(shift = 1, 1, 0)))"
    )
    shifted_from = (
        f"get({array_of(map(literal, columns))}, {first_shifted_index}) AS shifted_from"
    )
    return aligned_df.selectExpr(*output_cols, "shift", shifted_from, "tail_is_suspect")


def _tail_check_exprs(columns: Sequence[str]) -> tuple[str, str]:
    """Build SQL predicates for a shift across the last star rating and for a ``base_stats`` sum mismatch."""
    star_col = "international_reputation"
    if "base_stats" not in columns or tuple(columns[-7:]) != (star_col, *SUMMARIES):
        return "false", "false"
    remainder = " - ".join(
        [TOTAL.value("base_stats"), *map(RATING.value, SUMMARIES[:-1])]
    )
    last_col = SUMMARIES[-1]
    shifted_right = f"{WORK_RATE.keeps(star_col)} AND ({remainder} = {RATING.value(last_col)}) IS NOT TRUE"
    shifted_left = f"{last_col} IS NULL AND {remainder} = {RATING.value(star_col)}"
    return (
        f"({shifted_right}) OR ({shifted_left})",
        f"({remainder} != if({last_col} IS NULL, -1, {RATING.value(last_col)})) IS TRUE",
    )


def _misplaced_count_expr(columns: Sequence[str]) -> str:
    """Build a cheap SQL pre-check that counts cells failing their own rule but passing an adjacent column's."""
    rules = [PLAYER_PROFILE[name] for name in columns]
    conditions = ["false"]
    for index, (cell, rule) in enumerate(zip(map(quoted, columns), rules)):
        adjacent_rules = dict.fromkeys(rules[max(index - 1, 0) : index + 2])
        if adjacent_checks := [
            other.keeps(cell) for other in adjacent_rules if other != rule
        ]:
            conditions.append(
                f"{cell} IS NOT NULL AND NOT {rule.keeps(cell)} AND ({' OR '.join(adjacent_checks)})"
            )
    return count_true(conditions)


def _cell_validity_expr(cells: str, columns: Sequence[str]) -> str:
    """Build SQL for each cell's validity, assuming no shift (``home``), a ``right`` shift or a ``left`` shift."""
    valid_in_place = is_kept(columns)
    valid_if_right = f"(column_no > 0 AND {is_kept([columns[0], *columns[:-1]])})"
    valid_if_left = (
        f"(column_no < {len(columns) - 1} AND {is_kept([*columns[1:], columns[-1]])})"
    )
    validity = f"struct(int({valid_in_place}) AS home, int({valid_if_right}) AS `right`, int({valid_if_left}) AS `left`)"
    return f"transform({cells}, (raw_value, column_no) -> {validity})"


def _with_shift(records: DataFrame) -> DataFrame:
    """Add ``shift`` and ``gains``, the net gain in valid cells from realigning from each position onward."""

    def gains_expr(direction: str) -> str:
        merge_lambda = f"(won, cell) -> concat(array(won[0] + cell.`{direction}` - cell.home), won)"
        return f"aggregate(reverse(fits), array(0), {merge_lambda}, won -> slice(won, 1, size(won) - 1))"

    shift = """CASE WHEN array_max(right_gains) >= greatest(array_max(left_gains), min_gain) THEN 1
                    WHEN array_max(left_gains) >= min_gain THEN -1
                    ELSE 0 END"""
    return (
        records.selectExpr(
            "*",
            f"{gains_expr('right')} AS right_gains",
            f"{gains_expr('left')} AS left_gains",
        )
        .selectExpr("*", f"{shift} AS shift")
        .selectExpr(
            "*",
            "CASE shift WHEN 1 THEN right_gains WHEN -1 THEN left_gains END AS gains",
        )
    )


def _with_best_repairs(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``best``, the top-scoring candidate repairs, each with its shift ``start`` and realigned ``cells``."""
    # A right shift starts after the extra field, so never at the first cell.
    starts = "filter(sequence(greatest(shift, 0), size(gains) - 1), start -> gains[start] = array_max(gains))"
    null_padding = "array(string(NULL))"
    realigned_cells = f"""if(shift = 1,
        concat(slice(cells, 1, start - 1), slice(cells, start + 1, size(cells)), {null_padding}),
        concat(slice(cells, 1, start), {null_padding}, slice(cells, start + 1, size(cells) - start - 1)))"""
    candidates = f"transform({starts}, start -> struct(start AS start, {realigned_cells} AS cells))"

    is_duplicate = (
        "shift = 1 AND get(cells, trial.start - 1) <=> get(cells, trial.start)"
    )
    score = f"2 * {_matching_totals_expr('trial.cells', columns)} + int({is_duplicate})"
    scored = f"transform({candidates}, trial -> struct(trial.start AS start, trial.cells AS cells, {score} AS merit))"
    return records.selectExpr(
        "*", f"if(shift = 0, NULL, {scored}) AS repairs"
    ).selectExpr(
        "*",
        "filter(repairs, repair -> repair.merit = array_max(repairs.merit)) AS best",
    )


def _matching_totals_expr(cells: str, columns: Sequence[str]) -> str:
    """Build SQL that counts the totals in an array of raw cells that equal the sum of their components."""
    index_groups = array_of(
        array_of(str(columns.index(name)) for name in (total, *components))
        for total, components in TOTAL_COMPONENTS.items()
        if {total, *components} <= set(columns)
    )
    signed_value = (
        f"if(place = places[0], 1, -1) * {TOTAL.value(f'get({cells}, place)')}"
    )
    difference = f"aggregate(places, 0L, (rest, place) -> rest + {signed_value})"
    return f"size(filter(cast({index_groups} AS ARRAY<ARRAY<INT>>), places -> {difference} = 0))"


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign records shifted by one column and return the cleaned player table."""
    return clean_table(
        realign_shifted_fields(read_player_rows_repartitioned(spark, data_dir))
    )
