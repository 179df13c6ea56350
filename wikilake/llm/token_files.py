"""Token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and a long compressed stream makes random access slow.
With a dictionary trained on id arrays, each document is a small frame fetched in a single read::

    dictionary.zstd   the compression dictionary
    shards/*.ids      magic bytes, the dictionary's SHA-256, then frames by ascending doc_id
    index/            Parquet: each document's file, byte offset, frame size and token count
    starts/           Parquet: each shard's global token offset
    manifest.json     the dictionary's SHA-256 and the id dtype; written last

Each task attempt writes uniquely named shards. Only shards referenced by the index are valid.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from wikilake.llm.batches import map_batches, map_texts, to_utf8_bytes
from wikilake.llm.layout import RangePartitioner
from wikilake.llm.tokenizing import ID_DTYPE, TextTokenizer
from wikilake.session import write_table
from wikilake.sources.files import HadoopFolder, resolve_arrow_filesystem

_MAGIC_BYTES = b"WLIDS\x00\x00\x01"
_INDEX_SCHEMA = """
    doc_id BIGINT, shard INT, file STRING, offset BIGINT, size BIGINT, n_tokens BIGINT,
    start_in_shard BIGINT
"""
_SHARD_STARTS_SCHEMA = "shard INT, shard_start BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, ids BINARY"

_COMPRESSION_LEVEL = 3
# Fix the segment and match lengths to skip the trainer's parameter search.
_DICTIONARY_TRAINING_PARAMS = {"k": 256, "d": 6, "level": _COMPRESSION_LEVEL}
# Training documents are chunked so that any part of a long document can be sampled.
_IDS_PER_CHUNK = 4096
_IDS_PER_BATCH = 2**19
_SHARDS_PER_TASK = 4


class TokenFiles:
    """Reads and writes token files under ``folder``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = HadoopFolder(spark, folder)
        self._folder = self._files.uri()

    def write(
        self,
        docs: DataFrame,
        tokenizer: TextTokenizer,
        end_id: int | None = None,
        sample_docs: int = 1000,
        dictionary_bytes: int = 2**17,
        docs_per_shard: int = 50_000,
    ) -> TokenFiles:
        """Write the ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

        The dictionary is trained on about ``sample_docs`` full documents sampled from all input.
        If they exceed 4,096 * ``sample_docs`` ids, chunks are sampled across them to fit that limit.

        Null texts are treated as empty and a null ``doc_id`` sorts first. Rows that share a
        ``doc_id`` are all written, ordered by frame bytes. Empty input produces a valid, empty
        dataset. The output folder must be unused.
        """
        docs = docs.select(col("doc_id").cast("long"), "text")
        id_type = "<u2" if max(tokenizer.highest_id, end_id or 0) < 2**16 else "<u4"
        sample = tokenizer.encode(_sample_documents(docs, sample_docs), end_id)
        dictionary = _train_dictionary(sample, sample_docs, id_type, dictionary_bytes)
        digest = hashlib.sha256(dictionary)
        self._files.create("dictionary.zstd", dictionary)

        encode = tokenizer.encoder(end_id)
        partitioner = RangePartitioner(docs, ["doc_id"], docs_per_shard)
        frames = map_texts(
            partitioner.numbered(),
            [to_utf8_bytes("text")],
            lambda texts: _compress_documents(encode(texts), id_type, dictionary),
            "frame BINARY, n_tokens BIGINT",
            keep=["doc_id", "range"],
        )
        sharded_df = partitioner.gather(frames).withColumnRenamed("range", "shard")
        sorted_df = sharded_df.sortWithinPartitions("shard", "doc_id", "frame")
        write = partial(
            _write_shards, f"{self._folder}/shards", _MAGIC_BYTES + digest.digest()
        )
        index = write_table(
            map_batches(sorted_df, write, _INDEX_SCHEMA), f"{self._folder}/index"
        )

        # An unpartitioned window is safe: there is one row per shard and the shard count is bounded.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        start = zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias(
            "shard_start"
        )
        shard_totals.select("shard", start).write.parquet(f"{self._folder}/starts")
        manifest = {
            "dictionary_sha256": digest.hexdigest(),
            "id_type": id_type,
            "end_id": end_id,
        }
        self._files.create("manifest.json", json.dumps(manifest))
        return self

    def index(self) -> DataFrame:
        """Return each document's location and ``start``, its token offset across all shards."""
        index = self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")
        start = col("shard_start") + col("start_in_shard")
        joined_df = index.join(broadcast(self._starts()), "shard").withColumn(
            "start", start
        )
        return joined_df.drop("shard_start", "start_in_shard")

    def read(self, where: Column | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and packed ``ids`` for the index rows matching ``where``.

        Only matching frames are read. A corrupt frame or a dictionary mismatch fails the job.
        """
        manifest = json.loads(self._files.read("manifest.json"))
        dictionary = self._files.read_bytes("dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self._folder} is not the one in its manifest"
            )
        entries = self.index() if where is None else self.index().filter(where)
        read = partial(
            _read_shards, f"{self._folder}/shards", dictionary, manifest["id_type"]
        )
        # Index rows are far smaller than their documents, so set the partition count explicitly.
        n_partitions = self._starts().count() // _SHARDS_PER_TASK + 1
        sorted_df = entries.repartition(n_partitions, "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_df.mapInArrow(read, _DOCUMENTS_SCHEMA)

    def _starts(self) -> DataFrame:
        return self._spark.read.schema(_SHARD_STARTS_SCHEMA).parquet(
            f"{self._folder}/starts"
        )


def _sample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    return docs.filter(
        pmod(xxhash64("doc_id"), lit(docs.count() // sample_size + 1)) == 0
    )


def _train_dictionary(sample: DataFrame, limit: int, id_type: str, size: int) -> bytes:
    chunk_bytes = _IDS_PER_CHUNK * ID_DTYPE.itemsize
    starts = explode(
        sequence(lit(1), greatest(length("ids"), lit(1)), lit(chunk_bytes))
    )
    chunks = sample.withColumn("start", starts).withColumn(
        "ids", substring("ids", col("start"), chunk_bytes)
    )
    # The budget allows ``limit`` full chunks, and each document may also end in a partial chunk.
    rows = chunks.orderBy(xxhash64("doc_id", "start", "ids")).limit(2 * limit).collect()
    running_totals = accumulate(len(row.ids) for row in rows)
    within_budget = (
        row.ids
        for row, total in zip(rows, running_totals)
        if total <= limit * chunk_bytes
    )
    arrays = [
        np.frombuffer(ids, ID_DTYPE).astype(id_type).tobytes() for ids in within_budget
    ]
    try:
        return zstandard.train_dictionary(
            size, arrays, **_DICTIONARY_TRAINING_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them as a raw content dictionary instead.
        return _MAGIC_BYTES + b"".join(arrays)[:size]


def _compress_documents(
    documents: list[bytes], id_type: str, dictionary: bytes
) -> list[list]:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    arrays = [np.frombuffer(ids, ID_DTYPE).astype(id_type) for ids in documents]
    return [
        [compressor.compress(ids.tobytes()) for ids in arrays],
        [len(ids) for ids in arrays],
    ]


def _split_on_value_change(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(values)])
    )


def _group_by_shard(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[tuple[object, Iterator]]:
    """Group consecutive batches by shard, keyed by the shard's value in column ``name``."""
    parts = (
        part
        for batch in batches
        for part in _split_on_value_change(batch, batch["shard"].to_numpy())
    )
    return groupby(parts, lambda part: part[name][0].as_py())


def _write_shards(
    folder: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_filesystem(folder)
    for shard, shard_batches in _group_by_shard(batches, "shard"):
        filename = f"{shard:06d}-{uuid.uuid4().hex}.ids"
        written_tokens = 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", buffer_size=2**20) as file:
            file.write(header)
            for batch in shard_batches:
                offset, n_tokens = file.tell(), batch["n_tokens"].to_numpy()
                sizes = np.array(
                    [file.write(frame.as_buffer()) for frame in batch["frame"]]
                )
                entries = {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(filename, batch.num_rows),
                    "offset": offset + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "n_tokens": n_tokens,
                    "start_in_shard": written_tokens + np.cumsum(n_tokens) - n_tokens,
                }
                written_tokens += n_tokens.sum()
                yield pa.record_batch(entries)


def _read_shards(
    folder: str, dictionary: bytes, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_filesystem(folder)
    header = _MAGIC_BYTES + hashlib.sha256(dictionary).digest()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for filename, shard_batches in _group_by_shard(batches, "file"):
        with fs.open_input_file(f"{path}/{filename}") as file:
            if file.read(len(header)) != header:
                raise ValueError(f"{filename} was not written with this dictionary")
            for batch in shard_batches:
                for entries in _split_on_value_change(
                    batch, np.cumsum(batch["n_tokens"]) // _IDS_PER_BATCH
                ):
                    decompressed = map(decompress, _read_frames(file, entries))
                    ids = [
                        np.frombuffer(ids, id_type).astype(ID_DTYPE).tobytes()
                        for ids in decompressed
                    ]
                    yield entries.select(["doc_id", "start"]).append_column(
                        "ids", pa.array(ids)
                    )


def _read_frames(file: pa.NativeFile, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frames for ``entries`` in file order, coalescing adjacent frames into one read."""
    sizes = entries["size"].to_numpy()
    skipped_bytes = entries["offset"].to_numpy() - (np.cumsum(sizes) - sizes)
    for adjacent in _split_on_value_change(entries, skipped_bytes):
        ends = np.cumsum(adjacent["size"]).tolist()
        content = file.read_at(ends[-1], adjacent["offset"][0].as_py())
        yield from (content[start:end] for start, end in pairwise([0, *ends]))
