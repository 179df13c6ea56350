"""Toxicity classification by compression distance, with one zstandard dictionary per class.

Each word yields two *windows*: the word itself and the stem it shares with its other forms. A
window is compressed with the toxic and non-toxic dictionaries, and is a *hit* if the toxic one
saves enough bytes. Windows are this short because a single insult saves only a few bytes, which
would be lost in the noise of a full sentence. A document's score is based on the hits in its
densest passage, so abuse is detected in long texts too.

Labels are document-level, and most of a toxic document is non-toxic text, so the toxic dictionary
is trained only on discriminative windows. The hit threshold and the score are calibrated on
out-of-fold documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from statistics import median
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from wikilake.llm.batches import (
    map_batches,
    map_texts,
    named,
    cache_per_worker,
    slice_batches,
    sanitize_text,
)
from wikilake.llm.hashing import hash_shingles, count_values
from wikilake.llm.words import WordCache, Words, split_normalized_words
from wikilake.operators.keyed import union_by_name
from wikilake.session import materialize

_STEM_CHARS = 5
_PASSAGE_WORDS = 300

# zstandard skips matching on tiny inputs and trailing bytes, so windows are delimited and padded.
_OPENING = b"[<{("
_CLOSING = b")}>]"
_FILLER = bytes(24)
_SPELLING_OVERHEAD = 2
_COMPRESSION_LEVEL = 6
_DICTIONARY_BYTES = 2**18
_SEGMENT_BYTES = 2**12
_NON_TOXIC_WINDOWS = 15_000

_MODEL_SCHEMA = """
    toxic_dictionary BINARY, ordinary_dictionary BINARY, threshold BIGINT, weights ARRAY<DOUBLE>
"""
# Shingles checked per document. If half were already seen, it is dropped as a near-duplicate.
_DUPLICATE_PROBES = 24
_NUM_FOLDS = 4
# Candidate thresholds: the percentage of a window's bytes that the toxic dictionary saves.
_THRESHOLDS = range(20, 85, 5)
_LOSS_MARGIN = 2.0
# A discriminative window occurs mostly in toxic documents, with odds below e^-6 of that by chance.
_MIN_TOXIC_SHARE = 0.6
_MIN_EVIDENCE = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the hit threshold and the logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    threshold: int
    weights: tuple[float, ...]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8000, max_bytes: int = 2**25
) -> ToxicityModel:
    """Train a model on each ``text`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Uses a stratified random sample of at most ``max_docs`` documents and ``max_bytes`` of text,
    with a quarter of ``max_docs`` reserved for toxic documents. Other label values and texts
    without words are ignored, conflicting labels resolve to 1, and near-duplicates count once.
    Without any toxic examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = materialize(
        valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    quotas = {1: max_docs // 4, 0: max_docs - max_docs // 4}
    hashed_labels = valid_labels.withColumn("draw", xxhash64("doc_id"))
    sampled_labels = union_by_name(
        hashed_labels.filter(col("toxic") == label).orderBy("draw").limit(quota)
        for label, quota in quotas.items()
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        texts.groupBy("draw", "toxic").agg(F.max("text").alias("text"))
    )
    class_weights = [
        max(class_counts.get(label, 0) / max(quotas[label], 1), 1) for label in (0, 1)
    ]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_model(
            _TrainingSet(slice_batches(batches, "text")), np.array(class_weights)
        )
        yield pa.RecordBatch.from_pylist([vars(model)])

    train_df = (
        _limit_to_byte_budget(sample, max_bytes)
        .coalesce(1)
        .sortWithinPartitions("draw")
    )
    *dictionaries, threshold, weights = map_batches(
        train_df, fit, _MODEL_SCHEMA
    ).collect()[0]
    return ToxicityModel(*map(bytes, dictionaries), threshold, tuple(weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` and ``n_hits`` for each row's full ``text``.

    The score is the estimated probability that the text is toxic, independent of other rows. Null
    texts and texts without words score 0. Duplicate rows are preserved, output columns overwrite
    ``keep`` columns of the same name, and empty input returns no rows.
    """
    dictionaries = model.toxic_dictionary, model.ordinary_dictionary
    get_scorer = cache_per_worker(docs.sparkSession, _CompressionScorer, *dictionaries)
    threshold = model.threshold
    weights = np.array(model.weights)

    def score_batch(texts: list[str]) -> list:
        savings = get_scorer().savings(split_normalized_words(texts))
        probs = _sigmoid((_build_features(savings, threshold) * weights).sum(axis=1))
        return [
            probs * [len(doc_savings) > 0 for doc_savings in savings],
            [np.count_nonzero(doc_savings >= threshold) for doc_savings in savings],
        ]

    return map_texts(
        docs, [sanitize_text("text")], score_batch, "score DOUBLE, n_hits BIGINT", keep
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` that score below ``limit``, preserving all columns."""
    wrapped = docs.select(
        "text", struct(*map(named, docs.drop("text").columns)).alias("others")
    )
    non_toxic_df = score_toxicity(wrapped, model, wrapped.columns).filter(
        col("score") < limit
    )
    return non_toxic_df.select("text", "others.*").select(*map(named, docs.columns))


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Return the first documents in sampling order whose total size fits within ``max_bytes``."""
    sample = sample.filter(octet_length("text") <= max_bytes)
    sizes = sorted(sample.select("draw", octet_length("text")).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, side="right"
    )
    return (
        sample
        if cutoff == len(sizes)
        else sample.filter(col("draw") < sizes[cutoff][0])
    )


def _stem(word: bytes) -> bytes:
    """Return the word's prefix, uppercased to mark it as a stem. Shorter words are unchanged."""
    letters = word.decode()
    return (
        letters[:_STEM_CHARS].upper().encode() if len(letters) >= _STEM_CHARS else word
    )


def _frame_window(window: bytes) -> bytes:
    return _OPENING + window + _CLOSING


class _CompressionScorer:
    """Computes the percentage that the toxic dictionary saves over the non-toxic one, per word."""

    def __init__(self, toxic: bytes, non_toxic: bytes):
        self._toxic = _build_cost_function(toxic)
        self._ordinary = _build_cost_function(non_toxic)
        self._stems = WordCache()
        self._words = WordCache()

    def savings(self, words: Words) -> list[np.ndarray]:
        packed_savings = self._words.join(words, self._measure_words)
        return [np.frombuffer(packed, np.uint8) for packed in packed_savings]

    def _measure_words(self, words: list[bytes]) -> Iterable[bytes]:
        stem_savings = self._stems.join(Words(list(map(_stem, words))), self._measure)
        return map(max, self._measure(words), stem_savings)

    def _measure(self, windows: list[bytes]) -> Iterator[bytes]:
        for window in windows:
            # Cap the baseline at the literal encoding cost, so that poor compression by the
            # non-toxic dictionary does not count as a saving.
            toxic_cost = self._toxic(window)
            baseline = len(window) + _SPELLING_OVERHEAD
            if toxic_cost < baseline:
                baseline = max(min(baseline, self._ordinary(window)), 1)
            yield bytes([min(max(100 * (baseline - toxic_cost) // baseline, 0), 100)])


def _build_cost_function(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes how many bytes a window adds to a compressed frame."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(level=_COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict).compress
    overhead = len(compress(_FILLER))
    return lambda window: len(compress(_frame_window(window) + _FILLER)) - overhead


def _build_features(savings: Sequence[np.ndarray], threshold: int) -> np.ndarray:
    """Build each text's features: intercept, hits in the densest passage and hits per passage."""
    features = np.zeros((len(savings), 3))
    features[:, 0] = 1
    for row, doc_savings in zip(features, savings):
        if len(hits := np.flatnonzero(doc_savings >= threshold)):
            max_hits = (
                np.searchsorted(hits, hits + _PASSAGE_WORDS) - np.arange(len(hits))
            ).max()
            # Discount isolated hits in longer texts, but not clusters of hits.
            hit_rate = max(_PASSAGE_WORDS * len(hits) / len(doc_savings), max_hits - 1)
            row[1:] = max_hits / (max_hits + 1), hit_rate / (hit_rate + 1)
    return features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class _WeightedWindows(NamedTuple):
    """A document's windows with their log-frequency weights."""

    windows: np.ndarray
    weights: np.ndarray


class _TrainingSet:
    """Training documents with their words and windows encoded as integer ids."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self.words: list[bytes] = []
        examples = list(self._without_copies(batches))
        self.texts = [text for text, _ in examples]
        self.toxic = np.array([label for _, label in examples], bool)
        stems = self._number_stems()
        self._uses = []
        for text in self.texts:
            windows, counts = count_values(
                np.concatenate([text, stems[text][stems[text] != text]])
            )
            self._uses.append(
                _WeightedWindows(windows, 1 + np.log(counts, dtype=np.float32))
            )

    def _without_copies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        id_cache, seen = WordCache(), (set(), set())
        for batch in batches:
            words = split_normalized_words(batch["text"].to_pylist())
            word_ids = id_cache.join(words, self._number)
            rows = zip(
                word_ids, words.by_text(words.hashes), batch["toxic"].to_pylist()
            )
            for packed, hashes, label in rows:
                shingles, _ = count_values(
                    hash_shingles(hashes, min(5, len(hashes) or 1))
                )
                probes = set(shingles[:_DUPLICATE_PROBES].tolist())
                if 2 * len(probes & seen[label]) < len(probes):
                    yield np.frombuffer(packed, "<i4"), label
                seen[label].update(probes)

    def _number_stems(self) -> np.ndarray:
        """Build the window vocabulary, words first, and return the id of each word's stem."""
        words = pa.array(self.words, pa.binary())
        stems = (
            pa.array(map(_stem, chunk), pa.binary())
            for chunk in batched(self.words, 10_000)
        )
        encoded = pa.concat_arrays([words, *stems]).dictionary_encode()
        self._windows = encoded.dictionary
        return encoded.indices.to_numpy()[len(words) :]

    def _number(self, words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            yield len(self.words).to_bytes(4, "little")
            self.words.append(word)

    def dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Train the toxic and non-toxic dictionaries on documents selected by ``train_mask``."""
        toxic, non_toxic = (
            [
                self._uses[row]
                for row in np.flatnonzero(train_mask & (self.toxic == label))
            ]
            for label in (True, False)
        )
        toxic_freq, non_toxic_freq = np.zeros((2, len(self._windows)))
        for totals, documents in ((toxic_freq, toxic), (non_toxic_freq, non_toxic)):
            for windows, weights in documents:
                totals[windows] += weights
        base_rate = (len(toxic) + 1) / (len(toxic) + len(non_toxic) + 2)
        toxic_ids = _select_toxic_windows(toxic, toxic_freq, non_toxic_freq, base_rate)
        non_toxic_freq[toxic_ids] = 0
        common_ids = np.argsort(-non_toxic_freq, kind="stable")[:_NON_TOXIC_WINDOWS]
        common_ids = common_ids[non_toxic_freq[common_ids] > 0]
        non_toxic_dict = _train_dictionary(self._windows.take(common_ids).to_pylist())
        if not len(toxic_ids):
            return non_toxic_dict, non_toxic_dict
        windows = self._windows.take(toxic_ids).to_pylist()
        toxic_dict = _train_dictionary(windows)
        # The trainer selects segments and can truncate windows at their edges, so append any missing.
        missing = (
            framed for framed in map(_frame_window, windows) if framed not in toxic_dict
        )
        return toxic_dict + b"".join(missing) + _frame_window(b""), non_toxic_dict


def _select_toxic_windows(
    toxic: Sequence[_WeightedWindows],
    toxic_freq: np.ndarray,
    non_toxic_freq: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Select the windows that distinguish toxic documents.

    In a large vocabulary, some windows occur in toxic documents purely by chance, but stronger
    candidates explain those documents too. Each document therefore splits one credit among its
    candidates, weighted by their evidence (log-likelihood ratio). A window is selected if its
    evidence is statistically significant or it accumulates a full credit.
    """
    toxic_share = (toxic_freq + base_rate / 100) / (
        toxic_freq + non_toxic_freq + 1 / 100
    )
    evidence = toxic_freq * np.log(toxic_share / base_rate)
    evidence += non_toxic_freq * np.log((1 - toxic_share) / (1 - base_rate))
    evidence[
        (toxic_share < max(_MIN_TOXIC_SHARE, base_rate)) | (evidence < _MIN_EVIDENCE)
    ] = 0
    credits, n_docs = np.zeros((2, len(evidence)))
    for windows, _ in toxic:
        weights = evidence[windows] ** 2
        credits[windows] += weights / (weights.sum() or 1)
        n_docs[windows] += 1
    # Repeated occurrences within one document are not independent evidence.
    adjusted_evidence = evidence * n_docs / np.maximum(toxic_freq, 1)
    is_significant = adjusted_evidence > np.log1p(len(evidence)) + _MIN_EVIDENCE
    return np.flatnonzero(is_significant | (credits >= 1) & (n_docs > 1))


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    samples = [_frame_window(window) for window in chain([b""], windows)]
    # Repeat small sample sets to give the trainer enough input.
    samples *= 1 + 4 * _SEGMENT_BYTES // sum(map(len, samples))
    zstd_dict = zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        samples,
        k=_SEGMENT_BYTES,
        d=8,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    )
    return zstd_dict.as_bytes()


def _fit_model(examples: _TrainingSet, class_weights: np.ndarray) -> ToxicityModel:
    toxic = examples.toxic
    folds = np.argsort(np.argsort(toxic, kind="stable")) % _NUM_FOLDS
    savings = [np.zeros(0, np.uint8)] * len(toxic)
    for fold in np.unique(folds):
        holdout_rows = np.flatnonzero(folds == fold)
        word_ids, _ = count_values(
            np.concatenate([examples.texts[row] for row in holdout_rows])
        )
        word_savings = np.zeros(len(examples.words), np.uint8)
        words = Words([b" ".join(examples.words[word_id] for word_id in word_ids)])
        (word_savings[word_ids],) = _CompressionScorer(
            *examples.dictionaries(folds != fold)
        ).savings(words)
        for row in holdout_rows:
            savings[row] = word_savings[examples.texts[row]]

    sample_weights = (class_weights / class_weights.min())[toxic.astype(int)]
    fits = {
        t: _fit_logistic_regression(_build_features(savings, t), toxic, sample_weights)
        for t in _THRESHOLDS
    }
    # Many thresholds often have similar loss. The one closest to the median is the safest choice.
    min_loss = min(loss for loss, _ in fits.values())
    candidates = (t for t, (loss, _) in fits.items() if loss <= min_loss + _LOSS_MARGIN)
    threshold = min(
        candidates, key=lambda candidate: abs(candidate - median(_THRESHOLDS))
    )
    dictionaries = examples.dictionaries(np.ones(len(toxic), bool))
    return ToxicityModel(*dictionaries, threshold, tuple(fits[threshold][1].tolist()))


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple:
    """Fit a logistic regression with a prior favouring non-toxic, and return (loss, weights)."""
    prior = np.zeros(features.shape[1])
    prior[0], l2_penalty = -2.0, 0.05
    weights = np.zeros(len(prior))
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - toxic)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
    margins = np.where(toxic, 1, -1) * (features @ weights)
    return sample_weights @ np.logaddexp(0, -margins), weights
