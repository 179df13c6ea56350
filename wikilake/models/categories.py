"""Suggest a category for every article, using a model trained on the words of tagged articles.

The model is a table of word-category weights. A weight measures how much more often articles with
the word have the category than articles overall. Training and scoring use joins, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    size,
    struct,
    when,
)

from wikilake.content.current import articles
from wikilake.functions.wikitext import category_targets, strip_category_tags, words
from wikilake.operators.keyed import skew_join

# Hold out one in this many tagged articles, selected by page id, as the test set.
HOLD_OUT_ONE_IN = 5

# Discount each weight as if this many extra articles had the word but not the category.
_SMOOTHING = 5
# Sentinel word added to every article. Its one zero-weight row makes the largest category the fallback.
_ANY_WORD = ""


def extract_article_features(pages: DataFrame) -> DataFrame:
    """Return each article's ``categories``, distinct non-tag ``words`` and split (``role``)."""
    features = articles(
        pages,
        categories=lambda text: array_distinct(category_targets(text)),
        words=lambda text: array_distinct(words(strip_category_tags(text))),
    )
    role = (
        when(size("categories") == 0, "untagged")
        .when(col("page_id") % HOLD_OUT_ONE_IN == 0, "test")
        .otherwise("train")
    )
    return features.withColumn("role", role).drop("title")


def train(features: DataFrame, min_weight: float = 0.05) -> DataFrame:
    """Compute the ``(word, category, weight)`` table from the 'train' split.

    A word must raise the category's probability by at least ``min_weight``. Its weights sum to at
    most the mean tag count of its articles, so each word has few rows and common words have none.
    """
    examples = features.filter(col("role") == "train")
    tags = examples.select("words", explode("categories").alias("category"))
    word = explode("words").alias("word")
    category_sizes = tags.groupBy("category").agg(count("*").alias("size"))
    doc_freqs = examples.select(word).groupBy("word").agg(count("*").alias("holders"))
    pair_counts = (
        tags.select("category", word)
        .groupBy("word", "category")
        .count()
        .filter("count > 1")
    )

    expected_count = col("holders") * (col("size") / max(examples.count(), 1))
    weight = (col("count") - expected_count) / (col("holders") + _SMOOTHING)
    word_weights = (
        skew_join(
            skew_join(pair_counts, doc_freqs, ["word"]), category_sizes, ["category"]
        )
        .select("word", "category", weight.alias("weight"))
        .filter(col("weight") >= min_weight)
    )
    largest_category = category_sizes.orderBy(desc("size"), "category").limit(1)
    return word_weights.union(
        largest_category.select(lit(_ANY_WORD), "category", lit(0.0))
    )


def suggest_categories(word_weights: DataFrame, features: DataFrame) -> DataFrame:
    """Return each article's top-scoring category, with ``hit`` set if it already has that tag."""
    word = explode(array_append("words", _ANY_WORD)).alias("word")
    page_words = features.select("page_id", word)
    # Decimal sums are independent of addition order, which keeps tie-breaking deterministic.
    support = F.sum(col("weight").cast("decimal(8, 7)")).alias("support")
    top_categories = (
        skew_join(page_words, word_weights, ["word"], "inner")
        .groupBy("page_id", "category")
        .agg(support)
        .groupBy("page_id")
        .agg(F.min(struct(-col("support"), "category"))["category"].alias("suggested"))
    )
    is_hit = array_contains("categories", col("suggested")).eqNullSafe(True)
    suggestions = features.join(top_categories, "page_id", "left")
    return suggestions.select("page_id", "role", "suggested", is_hit.alias("hit"))
