"""Skew-resistant partitioning strategies that keep hot keys from overloading a single task."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

BEFORE, WITHIN, AFTER = -1, 0, 1

# Range bounds are sent to every task, so cap their number. Past the cap, ranges get larger instead.
_MAX_RANGES = 2**18
# Ranges are hash-partitioned across tasks; assigning several per task balances the load.
_RANGES_PER_TASK = 4


class RangePartitioner:
    """Split ``df`` into contiguous ranges of up to roughly ``size`` rows, in ascending ``order``.

    Unlike a range shuffle, this reads only the sort columns to compute the bounds, scales the
    number of ranges with the data, and supports overlapping ranges.
    """

    def __init__(self, df: DataFrame, order: Sequence[str], size: int):
        spark = df.sparkSession
        self._rows = df
        self._point = struct(*order)
        sort_keys_df = df.select(self._point.alias("point"))
        n_rows = sort_keys_df.count()
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_ranges = min(_RANGES_PER_TASK * n_partitions, isqrt(n_rows) + 1)
        n_ranges = min(max(min_ranges, n_rows // size), _MAX_RANGES)
        bounds_df = (
            sort_keys_df.repartitionByRange(n_ranges, "point")
            .groupBy(spark_partition_id().alias("range"))
            .agg(F.min("point").alias("first"), F.max("point").alias("last"))
            .drop("range")
        )
        bounds_table = bounds_df.toArrow()
        self._count = bounds_table.num_rows
        self._ends = spark.createDataFrame(bounds_table, bounds_df.schema)

    def numbered(self, borrow: Sequence[int] = ()) -> DataFrame:
        """Return the rows with their ``range`` index.

        With ``borrow``, each range also gets a copy of the row just ``BEFORE`` or ``AFTER`` it,
        wrapping around at the ends. ``side`` distinguishes these copies from the rows ``WITHIN``.
        """
        bounds = self._ends.agg(
            sort_array(collect_list(struct("first", "last")))
        ).scalar()
        indexed_df = self._rows.withColumns(
            dict(_bounds=bounds, _point=self._point, _range=lit(0))
        )
        # Binary search for the number of ranges that end before the row, unrolled to allow codegen.
        for stride in (2**power for power in reversed(range(self._count.bit_length()))):
            is_past_range = f"get(_bounds, _range + {stride - 1}).last < _point"
            indexed_df = indexed_df.withColumn(
                "_range", expr(f"_range + if({is_past_range}, {stride}, 0)")
            )

        def assign_range(side: int) -> Column:
            range_index = pmod(col("_range") - side, lit(max(self._count, 1)))
            assignment = struct(range_index.alias("range"), lit(side).alias("side"))
            boundary = get("_bounds", col("_range"))[
                "last" if side == BEFORE else "first"
            ]
            return (
                assignment
                if side == WITHIN
                else when(boundary == col("_point"), assignment)
            )

        assignments = explode(array(*map(assign_range, (WITHIN, *borrow)))).alias(
            "_place"
        )
        assigned_df = indexed_df.select(*self._rows.columns, assignments).filter(
            "_place IS NOT NULL"
        )
        return assigned_df.select(*self._rows.columns, "_place.*")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``range``, with a few ranges per partition."""
        return df.repartition(self._count // _RANGES_PER_TASK + 1, "range")


def replicate_to_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row into one ``tile`` per block index below ``partner_blocks``.

    A large group is split into blocks of bounded size. A tile is a pair of blocks that a single
    task compares. ``is_low`` and ``is_high`` indicate which of the two blocks contains the row;
    both are true when a block is paired with itself.
    """
    paired_df = df.withColumn("_block", block).withColumn(
        "_partner", explode(sequence(lit(0), partner_blocks - 1))
    )
    low = least("_block", "_partner")
    high = greatest("_block", "_partner")
    return paired_df.select(
        *df.columns,
        struct(low.alias("low"), high.alias("high")).alias("tile"),
        (col("_block") == low).alias("is_low"),
        (col("_block") == high).alias("is_high"),
    )
