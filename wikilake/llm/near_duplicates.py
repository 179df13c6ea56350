"""Near-duplicate document clustering using LSH banding over SetSketch registers.

Documents whose registers match across a whole band share a *bucket*. Two bucket members get an edge
if they pass the sketch likelihood test and exact verification on their full shingle sets. A cluster
only needs enough edges to be connected, so the pairs in a bucket are never fully enumerated:

1. Deduplicate documents with identical shingle sets.
2. Compare each member with its bucket's leader (most central member). This resolves most buckets.
3. Where the other members still span multiple clusters, prune those that share too few shingles
   with other clusters to match any. This eliminates large buckets caused by shared boilerplate.
4. Compare the rest in bounded-size tiles, each of which returns only a spanning forest.

Bucket sizes are not capped. An edge is missed only if the pair shares no band or fails the
likelihood test, and ``miss_chance`` bounds the probability of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wikilake.llm import setsketch
from wikilake.llm.batches import map_texts, named, to_utf8_bytes
from wikilake.llm.hashing import hash_shingles, count_values
from wikilake.llm.layout import replicate_to_tiles
from wikilake.llm.words import Words
from wikilake.operators.components import components_from_edges
from wikilake.operators.keyed import skew_join, broadcast_if_small, bulky
from wikilake.session import materialize

# Target number of shingles per tile block. Each document counts as at least _MIN_WEIGHT shingles.
_BLOCK_SHINGLES = 200_000
_MIN_WEIGHT = 400
_COLUMNS_PER_PRODUCT = 4096
# Texts with more shingles than this are sketched in chunks, and the sketches are merged.
_SHINGLES_PER_SKETCH = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def band_width(self) -> int:
        return setsketch.band_width(self.threshold, self.miss_chance)

    def hashed_shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        words = Words([text.lower() for text in texts])
        shingle_hashes = (
            hash_shingles(hashes, min(self.shingle_words, len(hashes) or 1))
            for hashes in words.by_text(words.hashes)
        )
        return [count_values(hashes)[0] for hashes in shingle_hashes]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, n_common, n_first, n_second):
        """Check the Jaccard threshold from intersection and set sizes, in integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * n_common >= ratio.numerator * (
            n_first + n_second - n_common
        )

    def confirms(self, first: bytes, second: bytes) -> bool:
        first_set = self.shingles(first)
        second_set = self.shingles(second)
        return self.holds(len(first_set & second_set), len(first_set), len(second_set))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A cluster is a connected component of matching documents. The lowest ``doc_id`` is the cluster
    id and the document kept. A text that is null or has no words has no shingles and forms a
    singleton cluster. Duplicate rows get the same result; rows with a null id are not matched and
    have no cluster. Texts are never truncated, and the threshold is inclusive. Extra columns are
    ignored, and empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    sketches = materialize(sketch_documents(docs, config))
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    min_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "registers")
    )
    deduped = materialize(sketches.where(is_eligible).groupBy("digest").agg(*min_aggs))

    clusters = _with_cluster_id(
        deduped.select("digest", "doc_id"), _classes(docs, deduped, config)
    )
    members = sketches.select("doc_id", "n_shingles", "digest")
    labelled = skew_join(members, clusters.drop("doc_id"), ["digest"])
    component = when(is_eligible, col("class")).otherwise(col("doc_id"))
    is_kept = (component == col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, preserving all columns and all null-id rows."""
    clustered = cluster_near_duplicates(docs, config).where("doc_id IS NOT NULL")
    doc_stats = clustered.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = materialize(doc_stats.where("NOT kept OR rows > 1"))
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.where("kept").select("doc_id")).isEmpty():
        deduped = deduped.unionByName(
            _filter_by_doc_ids(docs, repeated_ids).dropDuplicates(["doc_id"])
        )
    return deduped.select(*map(named, docs.columns))


def sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, ``digest`` and sketch ``registers`` of each document's shingle set."""

    def sketch_batch(texts: list[bytes]) -> list[list]:
        shingle_sets = config.hashed_shingles(texts)
        size = _SHINGLES_PER_SKETCH
        doc_chunks = [
            [s[i : i + size] for i in range(0, len(s) + 1, size)] for s in shingle_sets
        ]
        sketches = iter(
            setsketch.sketch([chunk for chunks in doc_chunks for chunk in chunks])
        )
        registers = [
            reduce(setsketch.merge, (next(sketches) for _ in chunks))
            for chunks in doc_chunks
        ]
        return [
            [len(hashes) for hashes in shingle_sets],
            [xxh3_128_digest(hashes) for hashes in shingle_sets],
            [sketch.tobytes() for sketch in registers],
        ]

    schema = "n_shingles BIGINT, digest BINARY, registers BINARY"
    return map_texts(
        docs,
        [to_utf8_bytes(col("text").cast("string"))],
        sketch_batch,
        schema,
        ["doc_id"],
    )


def _classes(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster id (``class``) of every ``doc_id`` with at least one match."""
    members = materialize(_find_candidate_buckets(sketches, config))
    candidates = materialize(
        members.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    sketches = sketches.drop("digest").join(candidate_ids, "doc_id", "left_semi")
    texts = docs.join(candidate_ids, "doc_id", "left_semi")
    texts = materialize(texts.groupBy("doc_id").agg(F.max("text").alias("text")))

    most_central = min_by("doc_id", struct(-col("centrality"), "doc_id")).alias(
        "leader"
    )
    leaders = members.join(candidates, "doc_id").groupBy("bucket").agg(most_central)
    non_leaders = materialize(
        skew_join(members, leaders, ["bucket"]).where("doc_id != leader")
    )
    pairs = non_leaders.select("doc_id", "leader").distinct()
    edges = materialize(
        _verify_pairs(_filter_pairs_by_sketch(pairs, sketches, config), texts, config)
    )
    clusters = materialize(components_from_edges(edges).toDF("doc_id", "class"))

    sizes = sketches.drop("registers")
    with_sizes = non_leaders.select("bucket", "doc_id").join(sizes, "doc_id")
    unresolved = materialize(
        _filter_multi_cluster_buckets(_with_cluster_id(with_sizes, clusters))
    )
    if not unresolved.isEmpty():
        unresolved = materialize(
            _filter_multi_cluster_buckets(
                _filter_by_shingle_overlap(unresolved, texts, config)
            )
        )
    if unresolved.isEmpty():
        return clusters
    tile_edges = _links_in_tiles(unresolved, bulky(texts).join(sizes, "doc_id"), config)
    return components_from_edges(tile_edges.union(clusters)).toDF("doc_id", "class")


def _filter_by_doc_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(ids), "doc_id", "left_semi")


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "doc_id", "left").withColumn(
        "class", coalesce("class", "doc_id")
    )


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and member ``count`` for LSH buckets with multiple members."""
    band_width = config.band_width()
    band_bytes = band_width * setsketch.REGISTER_DTYPE.itemsize
    bucket_keys = (
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(setsketch.NUM_REGISTERS // band_width)
    )
    members = sketches.select("doc_id", explode(array(*bucket_keys)).alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    return members.join(broadcast_if_small(shared_buckets), "bucket")


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of each pair, prefixing leader columns with ``leader_``."""
    renames = {name: f"leader_{name}" for name in details.columns} | {
        "doc_id": "leader"
    }
    with_details = pairs.join(bulky(details), "doc_id")
    return skew_join(
        with_details, bulky(details.withColumnsRenamed(renames)), ["leader"], "inner"
    )


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def check_batch(
        first: list[bytes], second: list[bytes], *sizes: list[int]
    ) -> list[np.ndarray]:
        registers = setsketch.from_bytes(first), setsketch.from_bytes(second)
        estimator = setsketch.JaccardEstimator(*registers, *map(np.array, sizes))
        return [estimator.may_reach(config.threshold, config.miss_chance)]

    inputs = ["registers", "leader_registers", "n_shingles", "leader_n_shingles"]
    checked = map_texts(
        _join_pair_details(pairs, sketches),
        inputs,
        check_batch,
        "passed BOOLEAN",
        pairs.columns,
    )
    return checked.where("passed").drop("passed")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    checked = map_texts(
        _join_pair_details(pairs, texts),
        ["text", "leader_text"],
        lambda first, second: [list(map(config.confirms, first, second))],
        "passed BOOLEAN",
        keep=["doc_id", "leader"],
    )
    return checked.where("passed").drop("passed").toDF("source", "target")


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets and add each bucket's ``smallest`` shingle count."""
    members = members.select("bucket", "doc_id", "class", "n_shingles")
    buckets = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("mixed"),
        F.min("n_shingles").alias("smallest"),
    )
    return skew_join(members, buckets.where("mixed").drop("mixed"), ["bucket"], "inner")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other clusters for a match to be possible."""
    member_texts = (
        members.select("doc_id", "class").distinct().join(bulky(texts), "doc_id")
    )
    shingle_sets = map_texts(
        member_texts,
        ["text"],
        lambda batch: [
            [hashes.view(np.int64) for hashes in config.hashed_shingles(batch)]
        ],
        "shingles ARRAY<BIGINT>",
        keep=["doc_id", "class"],
    )
    postings = materialize(shingle_sets).select(
        "doc_id", "class", explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("class") != F.max("class")).alias("mixed")
    )
    shared_shingles = materialize(shingle_flags.where("mixed").select("shingle"))
    counts = (
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("doc_id")
        .count()
    )
    # Upper bound: the other document has all these shingles and is as small as the bucket allows.
    can_match = config.holds(
        col("count"), col("n_shingles"), greatest("count", "smallest")
    )
    return members.join(counts, "doc_id").where(can_match)


def _links_in_tiles(
    members: DataFrame, details: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find cross-cluster edges within each ``family`` (documents connected by shared buckets)."""
    min_ids = members.groupBy("bucket").agg(F.min("doc_id").alias("target"))
    edges = skew_join(members, min_ids, ["bucket"]).select(
        col("doc_id").alias("source"), "target"
    )
    families = components_from_edges(edges.distinct()).toDF("doc_id", "family")
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    docs = members.select("doc_id", "class", weight).distinct()
    docs = materialize(docs.join(families, "doc_id"))

    # Blocks of a family's highest-weight cluster are numbered last and need not be compared with
    # each other.
    cluster_weights = docs.groupBy("family", "class").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = cluster_weights.groupBy("family").agg(
        max_by("class", struct("weight", "class")).alias("main_class"),
        ceil(F.max("weight") / _BLOCK_SHINGLES).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias(
            "other_blocks"
        ),
    )
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    is_main = col("class") == col("main_class")
    doc_hash = xxhash64("doc_id")
    tiles = replicate_to_tiles(
        skew_join(docs, block_counts, ["family"]).join(details, "doc_id"),
        block=when(is_main, n_other + pmod(doc_hash, n_main)).otherwise(
            pmod(doc_hash, n_other)
        ),
        partner_blocks=when(is_main, n_other).otherwise(n_other + n_main),
    )
    return tiles.groupBy("family", "tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, config), "source BIGINT, target BIGINT"
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return spanning-forest edges between a tile's two blocks, one per cluster merge."""
    texts = tile["text"].to_pylist()
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    clusters = tile["class"].to_numpy().copy()
    low, high = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
    )
    n_common = _count_common_shingles(config.hashed_shingles(texts), low, high)
    is_similar = config.holds(n_common, sizes[low, None], sizes[high])

    edges = []
    for row, match_mask in zip(low, is_similar):
        for other in high[match_mask & (clusters[high] != clusters[row])]:
            if clusters[other] != clusters[row] and config.confirms(
                texts[row], texts[other]
            ):
                clusters[clusters == clusters[other]] = clusters[row]
                edges.append((ids[row], ids[other]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["source", "target"]
    )


def _count_common_shingles(
    shingle_sets: list[np.ndarray], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``low`` and ``high``.

    Documents in a family are too similar for sketches to distinguish, so exact counts are computed
    by multiplying indicator matrices with one column per shingle that occurs more than once.
    """
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )
    shingle_ids, _ = pd.factorize(np.concatenate(shingle_sets))
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    n_common = np.zeros((len(low), len(high)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        indicator = np.zeros(
            (len(shingle_sets), min(_COLUMNS_PER_PRODUCT, n_columns - start)),
            np.float32,
        )
        in_chunk = (start <= columns) & (columns < start + _COLUMNS_PER_PRODUCT)
        indicator[rows[in_chunk], columns[in_chunk] - start] = 1
        n_common += (indicator[low] @ indicator[high].T).astype(np.int64)
    return n_common
