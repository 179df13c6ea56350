"""Predict which pages will change soon, so a crawl with a limited budget can prioritize them.

The model is a logistic regression on edit frequency and recency. Training splits the history one
horizon before the cutoff: earlier revisions provide the features and later ones the label.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    unix_micros,
    when,
)

from wikilake.models import training
from wikilake.models.training import MICROS_PER_DAY

HORIZON_DAYS = 28

_LOOKBACK_DAYS = (7, 28, 91, 182)


def train(revisions: DataFrame, cutoff: int) -> LogisticRegressionModel:
    """Train on the revisions up to ``cutoff``, given in microseconds since the epoch."""
    history = revisions.filter(unix_micros("rev_time") <= cutoff)
    examples = _aggregate_page_activity(history, cutoff - HORIZON_DAYS * MICROS_PER_DAY)
    classifier = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4)
    labelled = examples.withColumnRenamed("changed", "label")
    return training.fit(classifier, labelled, width=len(_build_features()))


def predict_changes(
    model: LogisticRegressionModel, revisions: DataFrame, cutoff: int
) -> DataFrame:
    """Return the change ``probability`` and ``changed`` label of pages that exist at ``cutoff``."""
    return training.score(
        model, _aggregate_page_activity(revisions, cutoff), "probability"
    )


def _aggregate_page_activity(revisions: DataFrame, as_of: int) -> DataFrame:
    # Count active days instead of edits, so a burst counts once and duplicate rows have no effect.
    age = floor((as_of - unix_micros("rev_time")) / MICROS_PER_DAY)
    return (
        revisions.select("page_id", age.alias("age"))
        .distinct()
        .groupBy("page_id")
        .agg(
            training.feature_array(_build_features(), precision=0.1).alias("inputs"),
            (F.min("age") < 0).alias("changed"),
            (F.max("age") >= 0).alias("existed"),
        )
        .filter("existed")
        .drop("existed")
    )


def _build_features() -> list[Column]:
    age = col("age")
    active_days = count_if(age >= 0)
    lifetime_days = greatest(F.max(age), lit(0))
    return [
        *(log1p(count_if(age.between(0, days - 1))) for days in _LOOKBACK_DAYS),
        log((active_days + 0.5) / (lifetime_days + HORIZON_DAYS)),
        log1p(F.min(when(age >= 0, age))),
        log1p(lifetime_days),
    ]
