"""Cluster articles into topics using k-means with cosine distance on TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
)

from wikilake.content.current import articles
from wikilake.functions.wikitext import strip_category_tags, words
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize, materialize_measured

# Document frequency bounds for vocabulary words: minimum count and maximum fraction of articles.
_MIN_DOC_FREQUENCY = 2
_MAX_DOC_FRACTION = 0.3


def find_topics(
    pages: DataFrame,
    num_topics: int = 8,
    num_top_words: int = 10,
    dimensions: int = 2**16,
) -> DataFrame:
    """Return each article's zero-based ``topic`` and that topic's most distinctive ``top_words``.

    Category tags are stripped from the text. Articles with no vocabulary words are assigned topic 0.
    Words are hashed into ``dimensions`` features, so the model size does not grow with the wiki.
    """
    docs = articles(
        pages, words=lambda text: array_distinct(words(strip_category_tags(text)))
    )
    docs, metrics = materialize_measured(docs.drop("title"), articles=count("*"))
    clustered = materialize(
        _cluster_articles(docs, metrics["articles"], num_topics, dimensions)
    )
    topic_words = _get_top_words(clustered, metrics["articles"], num_top_words)
    # Safe to broadcast: there is only one row per topic.
    joined = clustered.join(broadcast(topic_words), "topic", "left")
    top_words = coalesce("top_words", array().cast("array<string>"))
    return joined.select("page_id", "topic", top_words.alias("top_words"))


def _cluster_articles(
    docs: DataFrame, num_docs: int, num_topics: int, dimensions: int
) -> DataFrame:
    page_words = docs.select("page_id", explode("words").alias("word"))
    max_freq = max(_MAX_DOC_FRACTION * num_docs, _MIN_DOC_FREQUENCY)
    vocab = (
        page_words.groupBy("word")
        .count()
        .filter(col("count").between(_MIN_DOC_FREQUENCY, max_freq))
    )
    by_page = skew_join(page_words, vocab, ["word"], "left_semi").groupBy("page_id")
    hasher = HashingTF(inputCol="words", outputCol="counts", numFeatures=dimensions)
    counts = hasher.transform(by_page.agg(collect_list("word").alias("words"))).drop(
        "words"
    )
    counts = materialize(counts.sortWithinPartitions("page_id"))
    if counts.isEmpty():
        return docs.withColumn("topic", lit(0))
    # Add one empty document so that every IDF weight stays positive.
    empty_doc = hasher.transform(
        counts.limit(1).select(array().cast("array<string>").alias("words"))
    )
    idf = IDF(inputCol="counts", outputCol="features")
    vectors = idf.fit(
        counts.select("counts").union(empty_doc.select("counts"))
    ).transform(counts)
    model = KMeans(
        k=num_topics, distanceMeasure="cosine", predictionCol="topic", seed=1
    ).fit(vectors)
    assignments = model.transform(vectors).select("page_id", "topic")
    return docs.join(assignments, "page_id", "left").fillna({"topic": 0})


def _get_top_words(
    clustered: DataFrame, num_docs: int, num_top_words: int
) -> DataFrame:
    """Return each topic's words whose document frequency most exceeds that expected for its size."""
    topic_sizes = clustered.groupBy("topic").agg(count("*").alias("size"))
    doc_freqs = (
        clustered.select("topic", explode("words").alias("word"))
        .filter(col("word") == lower("word"))
        .groupBy("topic", "word")
        .count()
    )
    total_doc_freq = F.sum("count").over(Window.partitionBy("word"))
    excess = col("count") - total_doc_freq * (col("size") / num_docs)
    # Spark pushes the rank limit down into each task, before the shuffle.
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("excess"), "word")
    )
    return (
        doc_freqs.join(broadcast(topic_sizes), "topic")
        .withColumn("excess", excess)
        .withColumn("rank", rank)
        .filter(col("rank") <= num_top_words)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("rank", "word")))["word"].alias("top_words")
        )
    )
