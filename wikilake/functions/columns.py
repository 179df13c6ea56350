"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    nullif,
    octet_length,
    sha2,
    unhex,
)


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how the result is used downstream.

    The optimizer inlines an expression into every downstream filter that references it, which would
    parse a response body several times. A generator acts as an optimization barrier.
    """
    return explode(array(value))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def byte_length(text: Column | str) -> Column:
    """Return the length of the text in UTF-8 bytes."""
    return octet_length(text).cast("long")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use in equality comparisons."""
    return unhex(sha2(text, 256))


def total(value: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def map_lookup(
    key_col: str, mapping: Mapping[int, int | str], value_type: str
) -> Column:
    """Look up an integer column in a small mapping without a join. Missing keys return null."""
    literal_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return literal_map.cast(f"MAP<BIGINT, {value_type}>")[col(key_col)]
