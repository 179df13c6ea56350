"""Training and scoring helpers shared by the change and revert classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, rint, unix_micros, zeroifnull

from wikilake.functions.times import SECONDS_PER_DAY
from wikilake.session import create_local_df, materialize

MICROS_PER_DAY = SECONDS_PER_DAY * 10**6


def get_cutoff_micros(revisions: DataFrame, days: int) -> int:
    """Return the timestamp ``days`` before the latest revision, in microseconds since the epoch."""
    latest_micros = revisions.agg(F.max(unix_micros("rev_time"))).first()[0] or 0
    return latest_micros - days * MICROS_PER_DAY


def feature_array(features: Sequence[Column], precision: float) -> Column:
    """Assemble features into an array, rounded to multiples of ``precision``. Nulls become 0."""
    buckets = (
        rint(zeroifnull(feature.cast("double")) / precision) for feature in features
    )
    return array(*(bucket * precision for bucket in buckets))


def fit(
    classifier: ProbabilisticClassifier, examples: DataFrame, width: int
) -> ProbabilisticClassificationModel:
    """Fit on ``examples``, which have ``inputs`` arrays of length ``width`` and a boolean ``label``.

    Duplicate examples are aggregated into one weighted row. Every example still contributes, but
    the training iterations run over a table that barely grows with the wiki.

    One all-zero example per class is added as a prior. Its effect on real data is negligible, but a
    wiki with little or single-class history gets a neutral model instead of none.
    """
    prior_rows = ({"inputs": [0.0] * width, "label": label} for label in (False, True))
    prior = create_local_df(
        examples.sparkSession, prior_rows, "inputs ARRAY<DOUBLE>, label BOOLEAN"
    )
    weighted = (
        examples.select("inputs", "label")
        .union(prior)
        .groupBy("inputs", "label")
        .count()
    )
    train_df = materialize(weighted).select(
        array_to_vector("inputs").alias("features"),
        col("label").cast("double"),
        "count",
    )
    return classifier.setWeightCol("count").fit(train_df)


def score(
    model: ProbabilisticClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Replace the ``inputs`` column with the positive-class probability, named ``output_col``."""
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    probability = vector_to_array("probability")[1].alias(output_col)
    return scored.select(
        *(probability if column == "inputs" else column for column in df.columns)
    )
