"""Split a sorted table into bounded chunks that the graph operators contract within each task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark config key and default for the maximum number of rows a task holds in memory at once.
CHUNK_ROWS_SETTING = "spark.wikilake.chunkRows"
DEFAULT_CHUNK_ROWS = 1_000_000


def get_chunk_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, range-partitioned and sorted by ``order`` if given.

    Chunks are split by row count, even within a key, so a skewed key cannot overload a task.
    """
    chunk_size = get_chunk_rows(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            while buffered_rows + batch.num_rows >= chunk_size:
                buffer.append(batch.slice(0, chunk_size - buffered_rows))
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                batch = batch.slice(chunk_size - buffered_rows)
                buffer = []
                buffered_rows = 0
            buffer.append(batch)
            buffered_rows += batch.num_rows
        if buffered_rows:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return df.mapInArrow(process_partition, schema)
