"""Exact, linearly interpolated quantiles of columns of any size.

Spark's ``percentile`` collects every distinct value in one task. This module first uses a sketch to estimate a
narrow band around each quantile. A full scan then builds a histogram with one cell per distinct value inside the
bands and one cell per gap between bands. Only the cells are shuffled, and their counts give exact ranks. Sketch
error cannot affect the result: if a target rank falls between bands, the scan is retried with wider bands. When
the bands may contain too many cells to sort in one task, the cells are ranked in blocks across the cluster.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwright.functions.numeric import (
    as_fraction,
    constant_array,
    double_array,
    is_finite,
)
from claimwright.operators.ordering import OrderedFrame
from claimwright.session import get_shuffle_partitions
from claimwright.vocabulary import SEED

MAX_SKETCH_ERROR = 0.002

# Above this many columns, counting the rows and sketching a sample is cheaper than sketching every row.
MAX_COLUMNS_SKETCHED_WHOLE = 2

MAX_CELLS_PER_WINDOW = 2**17

Quantiles = dict[str, list[float]]


class _BandMissError(Exception):
    """Raised when a target rank falls inside a cell that aggregates multiple distinct values."""


def exact_quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return a single quantile of a column, or None if the column has no finite values."""
    return next(iter(exact_quantiles(df, [column], [level])[column]), None)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float | Fraction]
) -> Quantiles:
    """Return each column's quantiles at the given levels, or an empty list for a column with no finite values.

    The quantile at level q is at zero-based position ``q * (n - 1)`` of the sorted finite values. ``df`` is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    return exact_quantiles_within(df, columns, levels, [F.lit(True)])[0]


def exact_quantiles_within(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float | Fraction],
    subset_filters: Sequence[Column],
) -> list[Quantiles]:
    """Compute ``exact_quantiles`` for each filter. Subsets distributed like the full data share one counting pass."""
    levels = [as_fraction(level) for level in levels]
    # Choose the error so that a band contains at most about one shuffle partition's worth of rows.
    error = min(MAX_SKETCH_ERROR, 0.1 / get_shuffle_partitions(df.sparkSession))
    sketch_input, margin, n_rows = df, 2 * error, 0
    if len(columns) > MAX_COLUMNS_SKETCHED_WHOLE:
        n_rows = max(df.count(), 1)
        n_sampled = min(n_rows, 0.25 / error**2)
        # A sample quantile's rank has a standard error of at most 0.5 / sqrt(n); allow for four standard errors.
        sketch_input = df.sample(n_sampled / n_rows, SEED)
        margin = error + 2 / math.sqrt(n_sampled)

    while True:
        edges, n_sketched = _band_edges(sketch_input, columns, levels, margin, error)
        max_cells = max(n_rows, n_sketched) * min(1, 4 * margin * len(levels))
        cells = [{name: [] for name in columns} for _ in subset_filters]
        for cell in _cells_at(
            _with_cell_positions(
                _aggregate_cells(df, columns, edges, subset_filters), max_cells
            ),
            levels,
        ).collect():
            cells[cell.subset_no][columns[cell.column_no]].append(cell)
        try:
            return [
                {
                    name: _interpolate_quantiles(column_cells, levels)
                    for name, column_cells in subset.items()
                }
                for subset in cells
            ]
        except _BandMissError:
            margin *= 4


def _finite_values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    values = df.select(
        *keep, F.posexplode(double_array(columns)).alias("column_no", "value")
    )
    return values.filter(is_finite("value"))


def _band_edges(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    margin: float,
    error: float,
) -> tuple[list[list[float]], int]:
    """Return each column's band edges (lower, then upper, per level) and the largest value count of any column.

    A band that extends below level 0 or above level 1 is unbounded on that side.
    """
    edge_levels = [level + sign * margin for level in levels for sign in (-1, 1)]
    clamped_levels = constant_array(
        [min(max(level, 0.0), 1.0) for level in edge_levels], "double"
    )
    sketches = (
        _finite_values(df, columns)
        .groupBy("column_no")
        .agg(
            F.percentile_approx("value", clamped_levels, math.ceil(1 / error)),
            F.count("*"),
        )
        .collect()
    )
    estimates = {column_no: values for column_no, values, _ in sketches}
    edges = [
        [
            -math.inf if level < 0 else math.inf if level > 1 else estimate
            for level, estimate in zip(
                edge_levels, estimates.get(column_no) or [0.0] * len(edge_levels)
            )
        ]
        for column_no in range(len(columns))
    ]
    return edges, max((n_values for *_, n_values in sketches), default=0)


def _aggregate_cells(
    df: DataFrame,
    columns: Sequence[str],
    edges: list[list[float]],
    subset_filters: Sequence[Column],
) -> DataFrame:
    """Compute the row count and value range of each histogram cell per subset."""
    n_edges = len(edges[0])
    subset_flags = {
        f"in_subset_{subset_no}": condition
        for subset_no, condition in enumerate(subset_filters)
    }
    all_edges = constant_array(
        (edge for column_edges in edges for edge in column_edges), "double"
    )
    values = _finite_values(
        df.withColumns(subset_flags), columns, *subset_flags
    ).withColumn("edges", all_edges)

    def count_edges_crossed(comparison: str, indices: range) -> Column:
        return F.expr(
            " + ".join(
                f"int(value {comparison} edges[{n_edges} * column_no + {i}])"
                for i in indices
            )
        )

    bands_started = count_edges_crossed(">=", range(0, n_edges, 2))
    bands_ended = count_edges_crossed(">", range(1, n_edges, 2))
    # A value is inside a band when more bands have started than ended. Only those values get their own cell.
    banded_values = values.withColumns({"begun": bands_started, "ended": bands_ended})
    subset_aggs = (
        F.expr(
            f"struct({subset_no} AS subset_no, count_if({flag_col}) AS size, "
            f"min(value) FILTER (WHERE {flag_col}) AS low, max(value) FILTER (WHERE {flag_col}) AS high)"
        )
        for subset_no, flag_col in enumerate(subset_flags)
    )
    return (
        banded_values.groupBy(
            "column_no",
            F.expr("begun + ended AS zone"),
            F.expr("if(begun > ended, value, 0) AS in_band"),
        )
        .agg(F.array(*subset_aggs).alias("subsets"))
        .select("column_no", F.inline("subsets"))
        .filter(F.col("size") > 0)
    )


def _with_cell_positions(cells: DataFrame, max_cells: float) -> DataFrame:
    """Add ``last``, the zero-based position of each cell's last value, and ``n_values``, its column's value count."""
    if max_cells > MAX_CELLS_PER_WINDOW:
        totals = (
            OrderedFrame.sort(cells, ["subset_no", "column_no"], ["low"])
            .with_running_totals("size")
            .rows()
        )
        return totals.withColumns(
            {"last": F.col("size_so_far") - 1, "n_values": F.col("size_total")}
        )
    running_window = Window.partitionBy("subset_no", "column_no").orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = F.sum("size")
    return cells.withColumns(
        {"last": totals.over(running_window) - 1, "n_values": totals.over(full_window)}
    )


def _cells_at(placed: DataFrame, levels: Sequence[Fraction]) -> DataFrame:
    """Filter to the cells containing each quantile's two neighbours: at most two rows per subset, column and level."""
    contains_neighbour = " OR ".join(
        f"((n_values - 1) * {level.numerator}) DIV {level.denominator} BETWEEN last - size AND last"
        for level in levels
    )
    return placed.filter(contains_neighbour)


def _interpolate_quantiles(cells: list[Row], levels: Sequence[Fraction]) -> list[float]:
    """Interpolate quantiles with rational arithmetic, so equal neighbours yield exactly their value."""
    quantiles = []
    for level in levels if cells else ():
        position = level * (cells[0].n_values - 1)
        lower = _value_at(cells, math.floor(position))
        upper = _value_at(cells, math.ceil(position))
        quantiles.append(float(lower + (upper - lower) * (position % 1)))
    return quantiles


def _value_at(cells: list[Row], position: int) -> Fraction:
    cell = next(cell for cell in cells if cell.last - cell.size < position <= cell.last)
    if position == cell.last or cell.low == cell.high:
        return Fraction(cell.high)
    if position == cell.last - cell.size + 1:
        return Fraction(cell.low)
    raise _BandMissError
