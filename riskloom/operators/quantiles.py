"""Distributed computation of exact, linearly interpolated quantiles.

Spark's ``percentile`` merges every distinct value in a single task. These functions use histograms
instead, which support map-side aggregation and so avoid skew from heavily repeated values.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident, literal

QUARTILES = (0.25, 0.5, 0.75)

# Doubles span 2,098 binary orders of magnitude on each side of zero, which caps the first
# histogram at about 270,000 bins per column. Typical data fills about a thousand.
_BINS_PER_DOUBLING = 64
_SMALLEST_EXPONENT = -1075
_BINS_PER_REFINEMENT = 65_536


class _Bin(NamedTuple):
    """A histogram bin covering a range of zero-based ranks among a column's ``total`` sorted values."""

    column: int
    total: int
    first_rank: int
    last_rank: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin, or ``None`` if the bin's bounds do not determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.last_rank else None


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    copies: str = "1",
) -> dict[str, list[float | None]]:
    """Compute quantiles for columns of finite numbers, ignoring nulls. Empty columns yield ``None`` values.

    For n sorted values, quantile p is at zero-based position p * (n - 1). The first scan counts values
    in logarithmic bins. Later scans subdivide only the bins containing a target rank, until its value
    is resolved. Two scans are usually enough regardless of column count, and each collects at most
    two rows per column and quantile. ``copies`` is a SQL expression for each row's frequency weight.
    """
    cast_exprs = (
        f"double({ident(name)}) AS x{col_idx}" for col_idx, name in enumerate(columns)
    )
    numeric_df = df.selectExpr(*cast_exprs, f"{copies} AS copies")
    total_counts: dict[int, int] = {}
    rank_values: dict[tuple[int, int], float] = {}
    bin_exprs = [_logarithmic_bins_sql(col_idx) for col_idx in range(len(columns))]
    while bin_exprs:
        unresolved_bins: dict[int, set[_Bin]] = {}
        for quantile_bin in _find_quantile_bins(numeric_df, bin_exprs, probabilities):
            total_counts[quantile_bin.column] = quantile_bin.total
            for rank in _get_quantile_ranks(quantile_bin, probabilities):
                if (value := quantile_bin.value_at(rank)) is None:
                    unresolved_bins.setdefault(quantile_bin.column, set()).add(
                        quantile_bin
                    )
                else:
                    rank_values[quantile_bin.column, rank] = value
        bin_exprs = [
            _subdivided_bins_sql(col_idx, sorted(bins))
            for col_idx, bins in sorted(unresolved_bins.items())
        ]

    def interpolate(col_idx: int, probability: float) -> float | None:
        if col_idx not in total_counts:
            return None
        position = probability * (total_counts[col_idx] - 1)
        lower = rank_values[col_idx, math.floor(position)]
        upper = rank_values[col_idx, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        name: [interpolate(col_idx, p) for p in probabilities]
        for col_idx, name in enumerate(columns)
    }


def _get_quantile_ranks(quantile_bin: _Bin, probabilities: Sequence[float]) -> set[int]:
    ranks = {
        round_fn(p * (quantile_bin.total - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    return {
        rank
        for rank in ranks
        if quantile_bin.first_rank <= rank <= quantile_bin.last_rank
    }


def _binned_value_sql(
    col_idx: int, bin_number: str, rank_offset: int = 0, total: int | None = None
) -> str:
    return (
        f"named_struct('column', {col_idx}, 'skipped', {rank_offset}L, 'total', bigint({literal(total)}),"
        f" 'bin', bigint({bin_number}), 'value', x{col_idx})"
    )


def _logarithmic_bins_sql(col_idx: int) -> str:
    value_column = f"x{col_idx}"
    magnitude = f"floor((log2(abs({value_column})) - ({_SMALLEST_EXPONENT})) * {_BINS_PER_DOUBLING})"
    return _binned_value_sql(
        col_idx, f"IF({value_column} = 0, 0, sign({value_column}) * {magnitude})"
    )


def _subdivided_bins_sql(col_idx: int, bins: Sequence[_Bin]) -> str:
    value_column = f"x{col_idx}"
    when_clauses = []
    for parent in bins:
        low = literal(parent.low)
        high = literal(parent.high)
        bin_number = f"floor(({value_column} - {low}) / ({high} - {low}) * {_BINS_PER_REFINEMENT})"
        bin_expr = _binned_value_sql(
            col_idx, bin_number, parent.first_rank, parent.total
        )
        when_clauses.append(
            f"WHEN {value_column} BETWEEN {low} AND {high} THEN {bin_expr}"
        )
    return f"CASE {' '.join(when_clauses)} END"


def _find_quantile_bins(
    df: DataFrame, bin_exprs: Sequence[str], probabilities: Sequence[float]
) -> list[_Bin]:
    """Build the histograms in one scan and collect only the bins containing a rank needed for interpolation."""
    partition_clause = "PARTITION BY column, skipped"
    contains_target_rank = " OR ".join(
        f"(ceil({p} * (total - 1)) >= through - size AND floor({p} * (total - 1)) < through)"
        for p in (literal(float(probability)) for probability in probabilities)
    )
    bins = (
        df.selectExpr("copies", f"inline(array({', '.join(bin_exprs)}))")
        .filter("value IS NOT NULL")
        .groupBy("column", "skipped", "total", "bin")
        .agg(
            F.expr("sum(copies) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            "column",
            "size",
            "low",
            "high",
            f"coalesce(total, sum(size) OVER ({partition_clause})) AS total",
            f"skipped + sum(size) OVER ({partition_clause} ORDER BY bin) AS through",
        )
        .filter(contains_target_rank)
        .selectExpr("column", "total", "through - size", "through - 1", "low", "high")
    )
    return [_Bin(*row) for row in bins.collect()]


def with_value_ranks(
    histogram: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`histogram_quantile`.

    Expects one row per group and value. Each group is sorted in a single task, so use this only for
    values of bounded cardinality, such as days or fixed-point rates. Null values are kept with zero weight.
    """
    window = Window.partitionBy(*keys)
    weight = F.expr(f"IF({ident(value_column)} IS NULL, 0, {ident(weight_column)})")
    return histogram.withColumns(
        {
            "values_through": F.sum(weight).over(window.orderBy(value_column)),
            "values_total": F.sum(weight).over(window),
        }
    )


def histogram_quantile(value_column: str, probability: float) -> Column:
    """Build a quantile aggregate over :func:`with_value_ranks` output, interpolating in decimal arithmetic."""
    position = f"({probability}BD * (values_total - 1))"
    lower, upper = (
        f"min(IF(values_through > {round_fn}({position}), {ident(value_column)}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"double({lower} + ({upper} - {lower}) * max({position} % 1))")
