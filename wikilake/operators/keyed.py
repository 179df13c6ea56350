"""Key-based deduplication, join and filter helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    count,
    expr,
    getbit,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Spark config key and default for the maximum number of keys to broadcast.
BROADCAST_KEYS_SETTING = "spark.wikilake.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 1_000_000

_NUM_KEY_RANGES = 16


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, plus the aggregates in ``aggs``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key regardless
    of how many rows or duplicates the key has.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    grouped_df = rows.groupBy(*keys).agg(
        latest_row, *(col.alias(name) for name, col in aggs.items())
    )
    return grouped_df.select(*keys, "_winner.*", *aggs).select(*rows.columns, *aggs)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to the per-key ``lookup_df``.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small. Otherwise AQE splits
    skewed partitions across tasks, but only if the join shares no shuffle with an upstream or
    downstream aggregation or window. Adding a hash of the keys to the join keys forces dedicated
    shuffles.
    """
    key_hash = xxhash64(*keys)
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    right_df = lookup_df.withColumns(key_casts).withColumn("_spread", key_hash)
    return (
        rows.withColumn("_spread", key_hash)
        .join(right_df, [*keys, "_spread"], how)
        .drop("_spread")
    )


def bulky(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a DataFrame containing page text is never broadcast.

    The planner estimates size from the files on disk, but decompressed text can be 100x larger.
    """
    return rows.hint("merge")


def broadcast_if_small(keys_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a materialized table of fixed-width rows if its row count is within the limit.

    This avoids shuffling the text-heavy side of the join. AQE would only switch to a broadcast
    join after that side had been shuffled.
    """
    limit = _get_broadcast_limit(keys_df)
    return (
        broadcast(keys_df)
        if (keys_df.count() if row_count is None else row_count) <= limit
        else keys_df
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose integer ``column`` is in the materialized ``keys_df``, without shuffling them.

    If there are too many keys to broadcast, a single-hash Bloom filter is broadcast instead. It
    allows false positives, so callers must follow up with an exact join on the narrow columns.
    """
    limit = _get_broadcast_limit(keys_df)
    if keys_df.count() <= limit:
        return rows.join(broadcast(keys_df.select(column)), column, "left_semi")
    key_hash = xxhash64(F.col(column).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(max(limit, 1)))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (getbit("_bits", bit_index) == 1)
    return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def min_max_predicate(rows: DataFrame, *columns: str) -> Column:
    """Build a predicate that limits the integer ``columns`` to their min/max range in ``rows``.

    IDs increase over time, so file statistics let a table scan skip most files.
    """
    bounds = rows.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    predicate = lit(True)
    for name, (low, high) in zip(columns, bounds):
        predicate &= F.col(name).between(lit(low), lit(high))
    return predicate


def key_ranges_predicate(rows: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering all values of the integer ``column`` in ``rows``.

    On a table sorted by that column, the scan skips files that fall between the ranges.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return lit(False)
    bucket = shiftright(F.col(column), ((high - low) // _NUM_KEY_RANGES).bit_length())
    ranges = rows.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return expr(
        " OR ".join(f"{column} BETWEEN {start}L AND {end}L" for _, start, end in ranges)
    )


def content_checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum in a single pass, without shuffling the rows."""
    row_hash = xxhash64(
        *(part for name in rows.columns for part in (name, isnull(name)))
    )
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first())
