"""Skew-tolerant window functions: running totals, lag and lead over groups of any size.

A window function sorts each group in a single task, which fails on skewed keys such as a page with
a third of all edits or a namespace with most titles. :func:`scan` range-partitions such groups into
*slices* and applies the window to each slice, padded with two carry rows that summarize all
preceding and following slices. The result matches a plain window for any choice of boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wikilake.functions.columns import evaluate_once
from wikilake.session import materialize

# Spark config key and default for the average number of rows per slice.
SLICE_ROWS_SETTING = "spark.wikilake.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slice boundaries are broadcast, so their number is capped. Past the cap, slices get larger.
_MAX_BOUNDARIES = 2**16 - 1
# Groups with fewer sampled boundaries than this are small enough not to be split.
_LARGE_GROUP_BOUNDARIES = 3

_BEFORE, _WITHIN, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class _RunningSum:
    value: Column
    inclusive: bool
    side: int = _BEFORE

    def of_other_rows(self, name: str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def of_row(self, name: str, window: WindowSpec) -> Column:
        preceding_sum = self.of_other_rows(name, window)
        return preceding_sum + zeroifnull(name) if self.inclusive else preceding_sum

    def of_slice(self, name: str) -> Column:
        return F.sum(name)


@dataclass(frozen=True)
class _NearestNonNull:
    value: Column
    side: int

    def of_other_rows(self, name: str, window: WindowSpec) -> Column:
        function = "lag" if self.side == _BEFORE else "lead"
        return expr(f"{function}(`{name}`) IGNORE NULLS").over(window)

    of_row = of_other_rows

    def of_slice(self, name: str) -> Column:
        agg_func = max_by if self.side == _BEFORE else min_by
        return agg_func(name, when(col(name).isNotNull(), col("_point")))


WindowStep = _RunningSum | _NearestNonNull


def running_sum(value: Column, inclusive: bool = True) -> WindowStep:
    """Return a step for the cumulative sum of an integer column, or 0 if there are no values."""
    return _RunningSum(value.cast("long"), inclusive)


def position() -> WindowStep:
    """Return a step for the 1-based row number within each group."""
    return running_sum(lit(1))


def previous_non_null(value: Column) -> WindowStep:
    """Return a step for the previous non-null value. Wrap ``value`` in a struct for a plain lag."""
    return _NearestNonNull(value, _BEFORE)


def next_non_null(value: Column) -> WindowStep:
    """Return a step for the next non-null value."""
    return _NearestNonNull(value, _AFTER)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    cuts_from: DataFrame | None = None,
    **steps: WindowStep,
) -> DataFrame:
    """Add one column per window step, partitioned by ``keys`` and sorted ascending by ``order``.

    Sampling the slice boundaries takes a pass over the key and order columns. If ``df`` is
    expensive to compute, set ``cuts_from`` to a cheaper DataFrame that has these columns with a
    similar distribution, such as the source table of ``df``.
    """
    values_df = df.withColumns({name: step.value for name, step in steps.items()})
    sliced_df = _assign_slices(
        values_df, df if cuts_from is None else cuts_from, keys, order
    )
    if sliced_df is None:
        return _apply_window_steps(
            values_df, Window.partitionBy(*keys).orderBy(*order), steps
        )
    padded_df = sliced_df.drop("_point").withColumn("_side", lit(_WITHIN))
    padded_df = padded_df.unionByName(
        _build_carry_rows(sliced_df, keys, steps), allowMissingColumns=True
    )
    windowed_df = _apply_window_steps(
        padded_df, Window.partitionBy(*keys, "_slice").orderBy("_side", *order), steps
    )
    return windowed_df.filter(col("_side") == _WITHIN).drop("_side", "_slice")


def _apply_window_steps(
    df: DataFrame, window: WindowSpec, steps: dict[str, WindowStep]
) -> DataFrame:
    return df.withColumns(
        {name: step.of_row(name, window) for name, step in steps.items()}
    )


def _build_carry_rows(
    sliced_df: DataFrame, keys: Sequence[str], steps: dict[str, WindowStep]
) -> DataFrame:
    """Build two rows per slice of a large group, summarizing the preceding and following slices."""
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    side = col("_side")
    return (
        sliced_df.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(step.of_slice(name).alias(name) for name, step in steps.items()))
        .withColumns(
            {
                name: step.of_other_rows(name, group_window)
                for name, step in steps.items()
            }
        )
        .withColumn("_side", explode(lit([_BEFORE, _AFTER])))
        .withColumns(
            {name: when(side == step.side, col(name)) for name, step in steps.items()}
        )
    )


def _assign_slices(
    df: DataFrame, source_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add each row's sort key (``_point``) and slice index (``_slice``, null in small groups).

    Boundaries are randomly sampled from ``source_df``. Returns None if the sample shows no group
    large enough to split.
    """
    sort_cols = {"_group": xxhash64(*keys), "_point": struct(*order)}
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    sample_df = source_df.select(*keys, *order).sample(
        fraction=1 / rows_per_slice, seed=0
    )
    sample_df = sample_df.withColumns(sort_cols).select(*sort_cols)
    candidates_df = (
        sample_df.orderBy(xxhash64(*sort_cols)).limit(_MAX_BOUNDARIES).persist()
    )
    try:
        if _max_boundaries_per_group(candidates_df) < _LARGE_GROUP_BOUNDARIES:
            return None
        boundaries_df = materialize(candidates_df)
    finally:
        candidates_df.unpersist()

    max_boundaries = _max_boundaries_per_group(boundaries_df)
    group_boundaries_df = (
        boundaries_df.groupBy("_group")
        .agg(sort_array(collect_list("_point")).alias("_cuts"), lit(0).alias("_slice"))
        .filter(size("_cuts") >= _LARGE_GROUP_BOUNDARIES)
    )
    df = df.withColumns(sort_cols).join(
        broadcast(group_boundaries_df), "_group", "left"
    )
    # Binary search for the number of boundaries at or before the row, unrolled to allow codegen.
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        boundary_reached = f"get(_cuts, _slice + {stride - 1}) <= _point"
        df = df.withColumn(
            "_slice", expr(f"_slice + if({boundary_reached}, {stride}, 0)")
        )
    return df.withColumn("_slice", evaluate_once(col("_slice"))).drop("_group", "_cuts")


def _max_boundaries_per_group(boundaries_df: DataFrame) -> int:
    return max(Counter(boundaries_df.select("_group").collect()).values(), default=0)
