"""Quality filters based on repetition counts and divergence from per-language profiles.

Each document has two histograms: character classes, and the common words of its language plus one
bin for all other words. Both are compared with the language profile using Jensen-Shannon distance.
The first detects all-caps text and symbol noise, and the second detects keyword lists. Short texts
have more sampling noise, so the thresholds are relaxed as texts get shorter, and histograms below
a minimum size are not assessed.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
)

from wikilake.llm.batches import (
    map_batches,
    map_texts,
    named,
    cache_per_worker,
    slice_batches,
    to_utf8_bytes,
)
from wikilake.llm.hashing import GOLDEN_GAMMA, hash_shingles, count_values
from wikilake.llm.words import Words, split_normalized_words
from wikilake.schemas import arrow_schema
from wikilake.session import collect_small, materialize

# Digits share a class with punctuation; otherwise a few dates would make normal prose an outlier.
CHARACTER_CLASSES = ("letter", "capital", "space", "digit or mark", "symbol")
# Unicode classifies most of these as punctuation, but they are rare in prose.
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3

_SHARE_BINS = 1000
# Each task aggregates and flushes its buffered counts once they exceed this many rows.
_MAX_BUFFERED_COUNTS = 300_000
_COUNTS_SCHEMA = "lang STRING, word STRING, class INT, share INT, count BIGINT"
_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, char_distance DOUBLE, word_distance DOUBLE
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; the maximums here apply to long texts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.27
    # Minimum number of characters or words needed to assess a histogram.
    min_histogram_chars: int = 200
    min_histogram_words: int = 25
    # A profile uses the top `common_words` words by frequency, up to `common_word_bytes` long.
    common_words: int = 16
    common_word_bytes: int = 6
    # Minimum number of documents passing the base rules needed to fit a language profile.
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over ``CHARACTER_CLASSES`` and common ``words`` plus "other"."""

    char_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` from all of its documents that pass the base rules.

    Character shares are medians across documents, which makes them robust to low-quality outliers.
    """
    texts = docs.select(
        to_utf8_bytes("text").alias("text"), _language_column(docs).alias("lang")
    )
    count_partition = partial(
        _count_partition_frequencies, rules, arrow_schema(_COUNTS_SCHEMA)
    )
    counts = map_batches(
        texts.where("lang IS NOT NULL"), count_partition, _COUNTS_SCHEMA
    )
    counts = materialize(
        counts.groupBy("lang", "word", "class", "share").agg(
            F.sum("count").alias("count")
        )
    )
    median = percentile("share", 0.5, col("count")).alias("share")
    char_shares = (
        counts.where("class IS NOT NULL")
        .groupBy("lang", "class")
        .agg(median, F.sum("count").alias("docs"))
        .where(col("docs") >= rules.min_reference_docs)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("class", "share")))["share"].alias("shares")
        )
    )
    # The empty string is a sentinel for the total word count, so it ranks first.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        counts.where("word IS NOT NULL")
        .withColumn("rank", rank)
        .where(col("rank") <= rules.common_words + 1)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("words"))
    )
    profiles = {}
    for lang, shares, (total, *common) in collect_small(
        char_shares.join(top_words, "lang"), "languages"
    ):
        word_counts = [entry["count"] for entry in common]
        profiles[lang] = LanguageProfile(
            tuple(_normalize_counts(shares).tolist()),
            tuple(entry["word"] for entry in common),
            tuple(
                _normalize_counts(
                    [*word_counts, total["count"] - sum(word_counts)]
                ).tolist()
            ),
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, quality metrics for each full ``text``, and a ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. ``base_failed`` flags texts with too
    few words or too much repetition, including all null or empty texts.

    If ``lang`` is missing, null or has no profile, or the document does not fit that profile, the
    nearest profile is used. A distance is null, and never causes rejection, if the text is too
    short or there are no profiles. Distance thresholds are inclusive. Duplicate rows are preserved.
    Metrics overwrite ``keep`` columns of the same name, and empty input returns no rows.
    """
    profile_dicts = {lang: vars(profile) for lang, profile in profiles.items()}
    get_assessor = cache_per_worker(
        docs.sparkSession, partial(_QualityAssessor, rules), profile_dicts
    )
    inputs = [to_utf8_bytes("text"), _language_column(docs)]
    return map_texts(
        docs, inputs, lambda *columns: get_assessor()(*columns), _METRICS_SCHEMA, keep
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`assess_quality`, preserving all columns."""
    other_cols = struct(*map(named, docs.drop("text").columns)).alias("others")
    wrapped = docs.select("text", _language_column(docs).alias("lang"), other_cols)
    assessed = assess_quality(wrapped, profiles, rules, keep=["text", "others"])
    return (
        assessed.where("kept")
        .select("text", "others.*")
        .select(*map(named, docs.columns))
    )


def jensen_shannon_distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance along the last axis: 0 if identical, 1 if disjoint."""
    probs = np.array(np.broadcast_arrays(first, second), float)
    ratios = np.divide(
        probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return np.sqrt(np.clip((probs * np.log2(ratios)).sum(axis=-1).mean(axis=0), 0, 1))


def _language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _normalize_counts(counts: Sequence) -> np.ndarray:
    counts = np.asarray(counts, float)
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = hash_shingles(words.hashes, _REPEAT_WINDOW)
    text_indices = words.owners[: len(ngrams)]
    valid_starts = np.flatnonzero(text_indices == words.owners[_REPEAT_WINDOW - 1 :])
    keys = (ngrams + text_indices.astype(np.uint64) * GOLDEN_GAMMA)[valid_starts]
    unique_keys, counts = count_values(keys)
    repeat_starts = valid_starts[
        pd.Series(keys).isin(unique_keys[counts > 1]).to_numpy()
    ]
    is_covered = np.zeros(len(words.owners), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.sums(is_covered)


def _fails_base_rules(
    rules: QualityRules, n_words: np.ndarray, n_repeated: np.ndarray
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class _CharacterClassCounter:
    """Counts characters by class, caching the class of each code point."""

    _UNKNOWN = len(CHARACTER_CLASSES)

    def __init__(self) -> None:
        self._classes = np.full(0x110000, self._UNKNOWN, np.uint8)

    def histograms(self, texts: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        classes = self._classes.take(code_points)
        if len(uncached := np.unique(code_points[classes == self._UNKNOWN])):
            names = (self._class_of(chr(code_point)) for code_point in uncached)
            self._classes[uncached] = list(map(CHARACTER_CLASSES.index, names))
            classes = self._classes.take(code_points)
        spans = list(pairwise(np.cumsum([0, *map(len, texts)]).tolist()))
        masks = (classes == class_id for class_id in range(self._UNKNOWN))
        return np.array(
            [[np.count_nonzero(mask[a:b]) for a, b in spans] for mask in masks]
        ).T

    @staticmethod
    def _class_of(character: str) -> str:
        category = unicodedata.category(character)
        if character.isspace():
            return "space"
        if character in _SYMBOLS:
            return "symbol"
        if category in ("Lu", "Lt"):
            return "capital"
        class_by_prefix = {
            "L": "letter",
            "M": "letter",
            "N": "digit or mark",
            "P": "digit or mark",
        }
        return class_by_prefix.get(category[0], "symbol")


def _count_partition_frequencies(
    rules: QualityRules, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial per-language counts of short words and binned character-class shares."""
    char_counter, buffer = _CharacterClassCounter(), []

    def aggregate_buffer() -> list[pa.RecordBatch]:
        counts = pa.concat_tables(
            [schema.empty_table(), *buffer], promote_options="permissive"
        )
        sums = counts.group_by(schema.names[:-1], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns(schema.names).cast(schema).to_batches()

    for batch in slice_batches(batches, "text"):
        raw_texts = batch["text"].to_pylist()
        words = Words(raw_texts)
        is_valid = ~_fails_base_rules(
            rules, np.diff(words.bounds), _count_repeated_words(words)
        )
        if texts := [raw_text.decode() for raw_text in compress(raw_texts, is_valid)]:
            langs = batch["lang"].filter(is_valid)
            buffer += _count_words(
                split_normalized_words(texts), langs, rules.common_word_bytes
            )
            shares = np.rint(
                _SHARE_BINS * _normalize_counts(char_counter.histograms(texts))
            ).astype(int)
            rows, classes = np.indices(shares.shape).reshape(2, -1)
            columns = {
                "lang": langs.take(rows),
                "class": classes,
                "share": shares.reshape(-1),
            }
            buffer.append(pa.table(columns | {"count": np.ones_like(rows)}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_buffer()
            buffer.clear()
    yield from aggregate_buffer()


def _count_words(words: Words, langs: pa.Array, max_bytes: int) -> list[pa.Table]:
    """Count each short word by language, recording total word counts under the empty string."""
    short_indices = np.flatnonzero(words.lengths <= max_bytes)
    lang_ids = langs.dictionary_encode().indices.to_numpy().astype(np.uint64)
    codes, uniques = pd.factorize(
        words.hashes[short_indices]
        + lang_ids[words.owners[short_indices]] * GOLDEN_GAMMA
    )
    positions = np.empty(len(uniques), int)
    positions[codes] = short_indices
    word_counts = {
        "lang": langs.take(words.owners[positions]),
        "word": pa.array(words.spelled(positions), pa.string()),
        "count": np.bincount(codes),
    }
    totals = {
        "lang": langs,
        "word": pa.repeat("", len(langs)),
        "count": np.diff(words.bounds),
    }
    return [pa.table(word_counts), pa.table(totals)]


class _QualityAssessor:
    # Sampling n items from k bins has an expected divergence of about (k - 1) / (8 n ln 2) bits.
    # Allow twice that.
    _CHANCE = 2 / (8 * np.log(2))

    def __init__(self, rules: QualityRules, profiles: Mapping[str, dict]):
        self._rules = rules
        self._characters = _CharacterClassCounter()
        self._references = {
            lang: LanguageProfile(**profiles[lang]) for lang in sorted(profiles)
        }
        vocab = Words(
            [" ".join(profile.words).encode() for profile in self._references.values()]
        )
        codes, hashes = pd.factorize(vocab.hashes)
        self._common_words = pd.Index(hashes)
        self._columns = vocab.by_text(codes + 1)

    def __call__(self, raw_texts: list[bytes], langs: list[str | None]) -> list:
        words = Words(raw_texts)
        texts = [raw_text.decode() for raw_text in raw_texts]
        n_words = np.diff(words.bounds)
        n_repeated = _count_repeated_words(words)
        base_failed = _fails_base_rules(self._rules, n_words, n_repeated)
        max_ratio, *distances = self._divergence(texts, np.array(langs, object))
        return [
            n_words,
            words.sums(words.lengths)
            - [len(a) - len(b) for a, b in zip(raw_texts, texts)],
            [
                len(text) - len(text.translate(None, _SYMBOLS.encode()))
                for text in raw_texts
            ],
            list(map(_count_duplicate_lines, raw_texts)),
            n_repeated,
            base_failed,
            (max_ratio <= 1) & ~base_failed,
            *map(np.ma.masked_invalid, distances),
        ]

    def _divergence(self, texts: list[str], langs: np.ndarray) -> np.ndarray:
        """Return three rows: max distance/threshold ratio, character distance and word distance."""
        rules = self._rules
        char_counts = self._characters.histograms(texts)
        words = split_normalized_words(texts)
        n_bins = len(self._common_words) + 1
        flat_indices = (
            words.owners * n_bins + self._common_words.get_indexer(words.hashes) + 1
        )
        word_counts = np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

        best_metrics = np.full((3, len(texts)), [[0], [np.nan], [np.nan]])
        best_rank = np.full(len(texts), np.inf)
        for (lang, profile), columns in zip(self._references.items(), self._columns):
            other_counts = word_counts.sum(axis=1) - word_counts[:, columns].sum(axis=1)
            counts = np.column_stack([word_counts[:, columns], other_counts])
            char_dist, char_ratio = self._compare(
                char_counts,
                profile.char_shares,
                rules.min_histogram_chars,
                rules.max_char_distance,
            )
            word_dist, word_ratio = self._compare(
                counts,
                profile.word_shares,
                rules.min_histogram_words,
                rules.max_word_distance,
            )
            max_ratio = np.maximum(char_ratio, word_ratio)
            rank = np.where((langs == lang) & (max_ratio <= 1), -1, max_ratio)
            best_metrics = np.where(
                rank < best_rank, [max_ratio, char_dist, word_dist], best_metrics
            )
            best_rank = np.minimum(rank, best_rank)
        return best_metrics

    def _compare(
        self, counts: np.ndarray, expected: tuple, min_size: int, threshold: float
    ) -> tuple:
        """Return each histogram's distance and ratio to the threshold (NaN and 0 if too small)."""
        sizes = counts.sum(axis=1)
        distances = jensen_shannon_distance(
            _normalize_counts(counts), np.array(expected)
        )
        distances[sizes < max(min_size, 1)] = np.nan
        adjusted_thresholds = np.sqrt(
            threshold**2 + self._CHANCE * (len(expected) - 1) / np.maximum(sizes, 1)
        )
        return distances, np.nan_to_num(distances / adjusted_thresholds)
