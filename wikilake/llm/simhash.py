"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Each of the 64 bits is a weighted majority vote over the hashes of a text's terms. The fraction of
bits in which two fingerprints differ then estimates the angle between the texts' term vectors.

The search splits the bits into more blocks than the radius, so near-duplicates match exactly on
some blocks. Each table permutes one combination of blocks into a prefix and buckets by it (Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). It has no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    cos,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    lpad,
    pi,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wikilake.llm.batches import map_texts, named, sanitize_text
from wikilake.llm.hashing import mix64, hash_shingles, count_values
from wikilake.llm.layout import replicate_to_tiles
from wikilake.llm.words import Words
from wikilake.operators.keyed import skew_join, broadcast_if_small
from wikilake.session import materialize

FINGERPRINT_BITS = 64

# A term's length in bytes is stored in the low bits of its hash, capped at this value.
_MAX_TERM_LENGTH = np.uint64(31)
# Weights are integers, summed in chunks small enough to stay exact in float32.
_WEIGHT_SCALE = 16
_TERMS_PER_VOTE = 1024
_LEADING_BLOCKS = 3
_FINGERPRINTS_PER_BLOCK = 512


def fingerprint(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and the 64-bit ``fingerprint`` of each row's full ``text``.

    Terms are lowercase word unigrams and bigrams. A term's weight grows with the logarithm of its
    count and with its length, because frequent words are short. A fingerprint therefore depends
    only on its own text. Null texts and texts without words get fingerprint 0, and tied bits are
    set to 0. Duplicate rows are preserved, a ``fingerprint`` column in ``keep`` is overwritten,
    and empty input returns no rows.
    """

    def fingerprint_batch(texts: list[str]) -> list[np.ndarray]:
        words = Words([text.lower().encode() for text in texts])
        unigrams = _encode_terms(words.hashes, words.lengths)
        bigrams = _encode_terms(
            hash_shingles(words.hashes, 2), words.lengths[:-1] + words.lengths[1:]
        )
        spans = pairwise(words.bounds.tolist())
        terms = (
            np.concatenate([unigrams[a:b], bigrams[a : max(a, b - 1)]])
            for a, b in spans
        )
        return [np.frombuffer(b"".join(map(_compute_fingerprint, terms)), "<i8")]

    return map_texts(
        docs, [sanitize_text("text")], fingerprint_batch, "fingerprint BIGINT", keep
    )


def distance(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(first.bitwiseXOR(second))


def estimate_cosine_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' term vectors, from 0 to 1."""
    return greatest(cos(pi() * distance(first, second) / FINGERPRINT_BITS), lit(0.0))


def to_hex(value: Column | str) -> Column:
    return lower(lpad(F.hex(value), FINGERPRINT_BITS // 4, "0"))


def find_near_pairs(df: DataFrame, radius: int = 3) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Returns ``fingerprint``, ``other`` (the larger value) and their ``distance``. Documents with
    equal fingerprints form one group, which ``df`` already identifies. Nulls are excluded.
    """
    neighbours = _find_neighbours(_count_by_fingerprint(df), radius)
    pairs = neighbours.select(
        "fingerprint", explode("partners.fingerprint").alias("other")
    )
    hamming_distance = distance(col("fingerprint"), col("other"))
    return pairs.filter("fingerprint < other").withColumn("distance", hamming_distance)


def with_neighbour_counts(df: DataFrame, radius: int = 3) -> DataFrame:
    """Set ``n_near``: the number of other rows within ``radius`` bits of the row's ``fingerprint``.

    Equal fingerprints and duplicate rows are included. A null fingerprint gets a null count.
    """
    df = materialize(df.drop("n_near"))
    exact_counts = _count_by_fingerprint(df)
    near_count = aggregate(
        "partners.count", lit(0).cast("long"), lambda acc, n: acc + n
    )
    counts = (
        _find_neighbours(exact_counts, radius)
        .select("fingerprint", near_count.alias("count"))
        .union(exact_counts)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )
    wrapped = df.select("fingerprint", struct(*map(named, df.columns)).alias("row"))
    return skew_join(wrapped, counts, ["fingerprint"]).select("row.*", "n_near")


def _encode_terms(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return hashes & ~_MAX_TERM_LENGTH | np.minimum(
        lengths.astype(np.uint64), _MAX_TERM_LENGTH
    )


def _compute_fingerprint(occurrences: np.ndarray) -> bytes:
    terms, counts = count_values(occurrences)
    weights = np.rint(_WEIGHT_SCALE * (1 + np.log(counts))) * (terms & _MAX_TERM_LENGTH)
    hash_bytes = (
        mix64(terms)
        .astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
    )
    set_bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(terms), _TERMS_PER_VOTE):
        chunk = slice(start, start + _TERMS_PER_VOTE)
        bits = np.unpackbits(hash_bytes[chunk].reshape(-1)).reshape(
            -1, FINGERPRINT_BITS
        )
        set_bit_weights += weights[chunk].astype(np.float32) @ bits.astype(np.float32)
    return np.packbits(set_bit_weights > weights.sum() - set_bit_weights).tobytes()


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    return materialize(
        df.filter("fingerprint IS NOT NULL").groupBy("fingerprint").count()
    )


def _permuted_prefix(value: Column, blocks: Sequence[tuple[int, int]]) -> Column:
    """Return the prefix of ``value`` after permuting the bit ranges in ``blocks`` to the front."""
    prefix = lit(0).cast("long")
    for start, end in blocks:
        block = shiftrightunsigned(value, start).bitwiseAND(2 ** (end - start) - 1)
        prefix = shiftleft(prefix, end - start).bitwiseOR(block)
    return prefix


def _find_neighbours(copies: DataFrame, radius: int) -> DataFrame:
    """Return ``partners`` arrays that together list each neighbour of a ``fingerprint`` once."""
    if not 0 <= radius <= FINGERPRINT_BITS - _LEADING_BLOCKS:
        raise ValueError(
            f"the radius must lie between 0 and {FINGERPRINT_BITS - _LEADING_BLOCKS}"
        )
    n_blocks = radius + _LEADING_BLOCKS
    blocks = pairwise(FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
    tables = list(combinations(blocks, _LEADING_BLOCKS))

    def build_prefixes(value: Column) -> Column:
        return array(*(_permuted_prefix(value, table) for table in tables))

    bucket_keys = ["table", "front"]
    simhash = col("fingerprint")
    entries = copies.select(
        "*", posexplode(build_prefixes(simhash)).alias(*bucket_keys)
    )
    bucket_sizes = entries.groupBy(*bucket_keys).agg(count("*").alias("size"))
    collisions = broadcast_if_small(materialize(bucket_sizes.filter("size > 1")))
    n_splits = ceil(col("size") / _FINGERPRINTS_PER_BLOCK)
    tiles = replicate_to_tiles(
        entries.join(collisions, bucket_keys),
        pmod(xxhash64(simhash), n_splits),
        n_splits,
    )
    member = struct("fingerprint", "count", "is_low", "is_high")
    grouped = tiles.groupBy(*bucket_keys, "tile").agg(
        collect_list(member).alias("members")
    )

    def is_neighbour(other: Column) -> Column:
        is_opposite_side = (
            col("is_low") & other["is_high"] | col("is_high") & other["is_low"]
        )
        is_near = distance(simhash, other["fingerprint"]).between(1, radius)
        # A pair can collide in several tables. Deduplicate by keeping it only in the first.
        first_table = (
            array_position(build_prefixes(simhash.bitwiseXOR(other["fingerprint"])), 0)
            - 1
        )
        return is_opposite_side & is_near & (first_table == col("table"))

    members = grouped.select("table", "members", inline("members"))
    return members.select(
        "fingerprint", F.filter("members", is_neighbour).alias("partners")
    )
