"""Helpers for processing text in Python with size-bounded Arrow batches and per-worker models."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A slice ends with the first row that crosses this limit, so peak memory depends on the longest text.
_SLICE_BYTES = 2**19
_BYTES_PER_ROW = 256
# Spark keeps several off-heap copies of each batch, and the default batch limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_bytes(column: Column | str) -> Column:
    """Return the result of :func:`sanitize_text` as UTF-8 bytes."""
    return sanitize_text(column).cast("binary")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on text data, setting a small session batch size if none is configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def _release_free_memory() -> None:
    """Return unused memory to the OS, so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about 512 KiB of ``column`` each."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
            + _BYTES_PER_ROW
        )
        slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Iterable[Sequence]],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Compute the columns declared in ``output_ddl`` for every row, without a shuffle.

    ``func`` takes one list per input column, with the text first, and returns one sequence per
    output column. The result starts with the passthrough columns in ``keep``. An output column
    replaces a passthrough column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    types = [to_arrow_type(field.dataType) for field in output_schema]
    keep = [
        name for name in keep if name.lower() not in map(str.lower, output_schema.names)
    ]
    input_df = df.select(*map(named, keep), *input_cols)
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType([*input_df.schema[: len(keep)], *output_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(keep)):
            results = func(
                *(column.to_pylist() for column in batch.columns[len(keep) :])
            )
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[: len(keep)], *columns], names=schema.names
            )

    return map_batches(input_df, process_partition, schema).toDF(
        *keep, *output_schema.names
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: object
) -> Callable[[], Any]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker.

    The arguments must be plain data. They are broadcast, and the result is cached in the broadcast
    value so that it persists across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_model() -> Any:
        state = broadcast_state.value
        if "model" not in state:
            # Workers are reused across stages and rarely collect garbage left by earlier ones.
            gc.collect()
            state["model"] = factory(*state["arguments"])
        return state["model"]

    return get_model
