"""Predict which new edits will be immediately reverted, so the archive can skip vandalism.

The model is a random forest on the change in page size and the time since the previous edit.
Features never use data from after the edit.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, log1p, struct, unix_micros, when

from wikilake.functions.columns import null_if_empty
from wikilake.models import training
from wikilake.operators.ordered import next_non_null, previous_non_null
from wikilake.revisions.history import apply_history_window, deduplicate_revisions


def extract_edit_features(revisions: DataFrame) -> DataFrame:
    """Return each revision's ``time``, model ``inputs`` and ``reverted_at`` (null if not reverted).

    An edit counts as reverted if the next revision restores the previous text. Times are in
    microseconds since the epoch.
    """
    state = struct(
        unix_micros("rev_time").alias("time"),
        col("rev_size").cast("double").alias("size"),
        null_if_empty("rev_sha1").alias("sha1"),
    )
    rev = col("own")
    prev_rev = col("before")
    next_rev = col("after")
    edits = deduplicate_revisions(revisions, "rev_size", "rev_sha1").withColumn(
        "own", state
    )
    edits = apply_history_window(
        edits, revisions, before=previous_non_null(rev), after=next_non_null(rev)
    )
    is_reverted = (prev_rev.sha1 == next_rev.sha1) & ~rev.sha1.eqNullSafe(prev_rev.sha1)
    return edits.select(
        "rev_id",
        "page_id",
        "own.time",
        training.feature_array(_build_features(), precision=0.25).alias("inputs"),
        when(is_reverted, next_rev.time).alias("reverted_at"),
    )


def train(edits: DataFrame, cutoff: int) -> RandomForestClassificationModel:
    """Train on the extracted edit features, using only edits and reverts up to ``cutoff``."""
    reverted_by_cutoff = (col("reverted_at") <= cutoff).eqNullSafe(True)
    examples = edits.filter(col("time") <= cutoff).withColumn(
        "label", reverted_by_cutoff
    )
    classifier = RandomForestClassifier(numTrees=12, maxDepth=6, maxBins=64, seed=1)
    return training.fit(classifier, examples, width=len(_build_features()))


def predict_revert_risk(
    model: RandomForestClassificationModel, edits: DataFrame
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``reverted`` label for each edit."""
    reverted = col("reverted_at").isNotNull().alias("reverted")
    return training.score(
        model, edits.select("rev_id", "page_id", "inputs", reverted), "risk"
    )


def _build_features() -> list[Column]:
    rev, prev_rev = col("own"), col("before")
    size_delta = rev.size - prev_rev.size
    return [
        log1p(rev.size),
        asinh(size_delta),
        log1p(rev.size) - log1p(prev_rev.size),
        size_delta.isNull(),
        log1p(rev.time - prev_rev.time),
    ]
