"""Exact ranks and quantiles, without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value of a group in one task. Here the first pass builds a
coarse histogram, and each later pass splits only the bins (cells) that contain a requested rank into thousands
of finer ones. Survey-like data takes two passes, and a trillion distinct values take four. The amount of data
shuffled and collected is bounded by the number of bins, regardless of table size or skew.
"""

import math
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortcast.errors import TooManyRowsError
from cohortcast.functions.sql import named_exprs, quoted
from cohortcast.runtime import create_local_df

# The first pass uses log-spaced bins, each 1% wider than the previous one.
CELLS_PER_LOG_UNIT = 100
MAX_CELLS_PER_SPLIT = 16_384
MAX_CELLS = 1_000_000
MAX_PARTS = 512

Parts = frozenset | None


class Rank(NamedTuple):
    """A zero-based position in a column's ascending values, within the given ``parts`` or the whole table."""

    column: str
    position: int
    parts: Parts = None


class Quantile(NamedTuple):
    """A quantile of a column's values, within the given ``parts`` or the whole table."""

    column: str
    probability: float
    parts: Parts = None


class MomentStats(NamedTuple):
    """Summary statistics for a column; ``squares`` is the sum of squared deviations from the mean."""

    n_missing: int
    n_values: int = 0
    mean: float | None = None
    squares: float | None = None
    low: float | None = None
    high: float | None = None


class _ValueRange(NamedTuple):
    """The inclusive range from ``low`` to ``high`` of a column's values, within the given parts."""

    column: str
    parts: Parts
    low: float
    high: float


class _Cells(NamedTuple):
    """Disjoint histogram bins in ascending order, with each bin's minimum, maximum and cumulative count."""

    lows: list[float]
    highs: list[float]
    ends: np.ndarray

    @classmethod
    def of(cls, histogram: pd.DataFrame) -> "_Cells":
        histogram = histogram.sort_values("low")
        return cls(
            histogram["low"].tolist(),
            histogram["high"].tolist(),
            histogram["n"].to_numpy().cumsum(),
        )

    def locate(self, position: int) -> tuple[float, float, int]:
        """Return the tightest known bounds on the value at ``position``, and its offset within those bounds."""
        bin_index = self.ends.searchsorted(position, side="right")
        offset = position - (int(self.ends[bin_index - 1]) if bin_index else 0)
        if offset == 0:
            return self.lows[bin_index], self.lows[bin_index], 0
        if position == self.ends[bin_index] - 1:
            return self.highs[bin_index], self.highs[bin_index], 0
        return self.lows[bin_index], self.highs[bin_index], offset


class OrderStatistics:
    """Computes any number of rank and quantile queries on numeric columns in shared passes.

    ``part`` names a low-cardinality, non-null column, such as a class, fold or panel. Each query can be
    restricted to a set of its values (parts) at no extra cost. Nulls and NaN count as missing.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        part: str | None = None,
        with_moments: bool = False,
    ):
        self._columns = list(dict.fromkeys(columns))
        if all(
            isinstance(df.schema[column].dataType, IntegralType) for column in columns
        ):
            values = [f"CAST({quoted(column)} AS BIGINT)" for column in self._columns]
        else:
            values = [
                f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)"
                for column in self._columns
            ]
        self._values = df.selectExpr(
            f"{quoted(part) if part else 0} AS part",
            f"posexplode(array({', '.join(values)})) AS (slot, value)",
        )
        # The offset keeps the logarithm positive even for the smallest double, so signed bin indices sort by value.
        magnitude = (
            f"floor((ln(abs(CAST(value AS DOUBLE))) + 750) * {CELLS_PER_LOG_UNIT})"
        )
        cell = f"IF(value = 0, 0, {magnitude} * IF(value < 0, -1, 1))"
        moment_aggs = (
            {"mean": "avg(value)", "variance": "var_pop(value)"} if with_moments else {}
        )
        histogram = _count_cells(self._values, ["slot", "part"], cell, **moment_aggs)
        self.parts: list[Hashable] = sorted(histogram["part"].unique().tolist())
        if len(self.parts) > MAX_PARTS:
            raise TooManyRowsError(
                f"Expected at most {MAX_PARTS} distinct values of {part}"
            )
        self._counted = {
            column: histogram[histogram["slot"] == index]
            for index, column in enumerate(self._columns)
        }

    def count(self, column: str, parts: Parts = None) -> int:
        return int(self._known(column, parts)["n"].sum())

    def part_sizes(self, column: str) -> dict[Hashable, int]:
        """Return the number of non-missing values in each part, ordered by part."""
        return {part: self.count(column, frozenset([part])) for part in self.parts}

    def moments(self, column: str, parts: Parts = None) -> MomentStats:
        """Combine the per-bin moments into summary statistics. Requires ``with_moments=True``."""
        bins = self._known(column, parts)
        n_values = int(bins["n"].sum())
        n_missing = int(self._within(column, parts)["n"].sum()) - n_values
        if n_values == 0:
            return MomentStats(n_missing)
        low = float(bins["low"].min())
        high = float(bins["high"].max())
        if low == high:
            return MomentStats(n_missing, n_values, low, 0.0, low, high)
        mean = math.fsum(bins["n"] * bins["mean"]) / n_values
        sum_squares = math.fsum(
            bins["n"] * (bins["variance"] + (bins["mean"] - mean) ** 2)
        )
        return MomentStats(n_missing, n_values, mean, sum_squares, low, high)

    def values_at(self, ranks: Iterable[Rank]) -> dict[Rank, float]:
        """Return the exact value at each rank. Each pass refines the bounds of all unresolved ranks at once."""
        ranks = set(ranks)
        coarse_bins = {
            key: self._coarse_cells(*key)
            for key in {(rank.column, rank.parts) for rank in ranks}
        }
        bounds = {
            rank: coarse_bins[rank.column, rank.parts].locate(rank.position)
            for rank in ranks
        }
        while unresolved := {
            rank: bound for rank, bound in bounds.items() if bound[0] < bound[1]
        }:
            ranges = {
                rank: _ValueRange(rank.column, rank.parts, low, high)
                for rank, (low, high, _) in unresolved.items()
            }
            refined_bins = self._split(list(set(ranges.values())))
            bounds |= {
                rank: refined_bins[ranges[rank]].locate(offset)
                for rank, (_, _, offset) in unresolved.items()
            }
        return {rank: low for rank, (low, _, _) in bounds.items()}

    def quantiles(self, queries: Sequence[Quantile]) -> dict[Quantile, float | None]:
        """Return quantiles interpolated linearly at position (n - 1) * p, or None where there are no values."""
        neighbours = {}
        for quantile in queries:
            if n := self.count(quantile.column, quantile.parts):
                position = (n - 1) * quantile.probability
                ranks = [
                    Rank(quantile.column, round_fn(position), quantile.parts)
                    for round_fn in (math.floor, math.ceil)
                ]
                neighbours[quantile] = (*ranks, position % 1)
        values = self.values_at(
            rank for lower, upper, _ in neighbours.values() for rank in (lower, upper)
        )
        return dict.fromkeys(queries) | {
            quantile: _interpolate(values[lower], values[upper], fraction)
            for quantile, (lower, upper, fraction) in neighbours.items()
        }

    def _within(self, column: str, parts: Parts) -> pd.DataFrame:
        bins = self._counted[column]
        return bins if parts is None else bins[bins["part"].isin(parts)]

    def _known(self, column: str, parts: Parts) -> pd.DataFrame:
        bins = self._within(column, parts)
        return bins[bins["cell"].notna()]

    def _coarse_cells(self, column: str, parts: Parts) -> _Cells:
        bins = self._known(column, parts).groupby("cell")
        return _Cells.of(
            pd.DataFrame(
                {
                    "n": bins["n"].sum(),
                    "low": bins["low"].min(),
                    "high": bins["high"].max(),
                }
            )
        )

    def _split(self, ranges: Sequence[_ValueRange]) -> dict[_ValueRange, _Cells]:
        """Build an equal-width histogram of the values in each range."""
        dtypes = dict(self._values.dtypes)
        bounds_df = create_local_df(
            self._values.sparkSession,
            [
                (
                    range_id,
                    self._columns.index(value_range.column),
                    part,
                    value_range.low,
                    value_range.high,
                )
                for range_id, value_range in enumerate(ranges)
                for part in (
                    self.parts if value_range.parts is None else value_range.parts
                )
            ],
            f"span int, slot int, part {dtypes['part']}, start {dtypes['value']}, stop {dtypes['value']}",
        )
        in_range_df = self._values.join(F.broadcast(bounds_df), ["slot", "part"]).where(
            "value >= start AND value <= stop"
        )
        n_bins = min(MAX_CELLS_PER_SPLIT, max(2, MAX_CELLS // len(ranges) - 1))
        histogram = _count_cells(
            in_range_df, ["span"], f"floor((value - start) / (stop - start) * {n_bins})"
        )
        return {
            ranges[range_id]: _Cells.of(bins)
            for range_id, bins in histogram.groupby("span")
        }


def _count_cells(
    values: DataFrame, by: Sequence[str], cell: str, **extra_aggs: str
) -> pd.DataFrame:
    # The missing-value bin gets bounds of 0 because a null would make pandas cast 64-bit integers to floats.
    agg_exprs = named_exprs(
        n="count(*)",
        low="coalesce(min(value), 0)",
        high="coalesce(max(value), 0)",
        **extra_aggs,
    )
    histogram = (
        values.groupBy(*by, *named_exprs(cell=cell))
        .agg(*agg_exprs)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(histogram) > MAX_CELLS:
        raise TooManyRowsError(f"Expected at most {MAX_CELLS} histogram cells")
    return histogram.to_pandas()


def _interpolate(lower: float, upper: float, fraction: float) -> float:
    return float(lower if lower == upper else lower + (upper - lower) * fraction)
