"""Exact medians and other order statistics, without sorting and in bounded memory.

Spark's exact ``median`` gathers every distinct value in one task. Here each pass builds a
histogram of a few thousand bins, and the next pass refines only the bin containing the target
rank. Prices and ratings need two passes; a trillion distinct values need five.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Number = int | float | Decimal
RankSelector = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Sequence[int]]]

BINS_PER_LOG_UNIT = 64
BINS_PER_ZOOM = 4096


class _Bin(NamedTuple):
    low: Number
    high: Number
    weight: int


class _RankSearch(NamedTuple):
    """Search state: the series, the bin containing the target value, and its rank in that bin."""

    series: Hashable
    bin: _Bin
    rank: int

    @property
    def value(self) -> Number | None:
        """The target value if it is known to be the bin's minimum or maximum, otherwise None."""
        if self.rank == 1 or self.bin.low == self.bin.high:
            return self.bin.low
        return self.bin.high if self.rank == self.bin.weight else None


def values_at_ranks(
    values: DataFrame, select_ranks: RankSelector
) -> dict[Hashable, list[Number]]:
    """Return the values at selected ranks for a small number of series, using shared passes.

    ``values`` has the columns ``series``, ``value`` (neither null nor NaN) and ``weight``, the
    value's frequency. ``select_ranks`` receives the size of each series and returns the 1-based
    target ranks.
    """
    value = F.col("value").cast("double")
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    histograms = _histograms(values, F.col("series"), log_bin)
    sizes = {
        series: sum(bin_.weight for bin_ in bins) for series, bins in histograms.items()
    }
    searches = [
        _find_rank_bin(series, histograms[series], rank)
        for series, ranks in select_ranks(sizes).items()
        for rank in ranks
    ]
    while any(search.value is None for search in searches):
        searches = _refine_searches(values, searches)

    results = defaultdict(list)
    for search in searches:
        results[search.series].append(search.value)
    return dict(results)


def medians(
    rows: DataFrame, columns: Mapping[str, Column], weight: Column | None = None
) -> dict[str, Number | None]:
    """Return the exact median of each named expression, ignoring nulls; None if all are null.

    For an even count, the median is the mean of the two middle values. ``weight`` gives each
    row's frequency, so pre-aggregated counts can be used instead of raw rows.
    """
    map_args = [arg for name, value in columns.items() for arg in (F.lit(name), value)]
    values = rows.select(
        F.explode(F.create_map(*map_args)).alias("series", "value"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    ).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    middle_values = values_at_ranks(
        values,
        lambda sizes: {name: ((n + 1) // 2, n // 2 + 1) for name, n in sizes.items()},
    )
    return {
        name: sum(middle_values[name]) / 2 if name in middle_values else None
        for name in columns
    }


def median(rows: DataFrame, column: str) -> Number | None:
    """Return the exact median of one column."""
    return medians(rows, {column: F.col(column)})[column]


def _histograms(
    values: DataFrame, group_key: Column, bin_id: Column
) -> dict[Hashable, list[_Bin]]:
    """Collect each group's bins in ascending order. The bin count is bounded at any input size."""
    bins_df = values.groupBy(group_key, bin_id).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    histograms = defaultdict(list)
    for key, _, low, high, weight in bins_df.collect():
        histograms[key].append(_Bin(low, high, weight))
    return {key: sorted(bins) for key, bins in histograms.items()}


def _find_rank_bin(series: Hashable, bins: Sequence[_Bin], rank: int) -> _RankSearch:
    for bin_ in bins:
        if 1 <= rank <= bin_.weight:
            return _RankSearch(series, bin_, rank)
        rank -= bin_.weight
    raise ValueError(f"series {series!r} has no value at the wanted rank")


def _refine_searches(
    values: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Narrow every unresolved search to a finer bin, in one pass over the values."""
    windows = list(
        {(search.series, search.bin) for search in searches if search.value is None}
    )
    bin_exprs = []
    for index, (series, (low, high, _)) in enumerate(windows):
        in_window = F.col("series").eqNullSafe(series) & F.col("value").between(
            low, high
        )
        fraction = (F.col("value") - F.lit(low)).cast("double") / float(high - low)
        bin_key = F.struct(
            F.lit(index).alias("window"), F.floor(fraction * BINS_PER_ZOOM).alias("bin")
        )
        bin_exprs.append(F.when(in_window, bin_key))
    binned_df = values.withColumn("place", F.coalesce(*bin_exprs)).filter(
        F.col("place").isNotNull()
    )
    histograms = _histograms(binned_df, F.col("place.window"), F.col("place.bin"))
    refined_bins = {windows[index]: bins for index, bins in histograms.items()}
    return [
        (
            search
            if search.value is not None
            else _find_rank_bin(
                search.series, refined_bins[search.series, search.bin], search.rank
            )
        )
        for search in searches
    ]
