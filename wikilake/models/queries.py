"""Run the models on a directory of input tables. Trained models are saved to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wikilake.models import categories, change, reverts, topics, training
from wikilake.session import materialize, new_shared_path, write_table
from wikilake.sources.tables import TableCatalog


def recrawl_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older edits and predict which pages change in the feed's last four weeks.

    A crawl with a limited budget should fetch the highest-probability pages first. ``changed`` is
    the ground truth label for evaluation.
    """
    revisions = TableCatalog(spark, data_dir)["page_revisions"]
    cutoff = training.get_cutoff_micros(revisions, change.HORIZON_DAYS)
    model = change.train(revisions, cutoff)
    model.save(new_shared_path(spark, "change-model"))
    return change.predict_changes(model, revisions, cutoff)


def revert_risk_model(
    spark: SparkSession, data_dir: str, held_out_days: int = 90
) -> DataFrame:
    """Train on older edits and score each recent edit's risk of being immediately reverted.

    The archive can defer high-risk revisions. ``reverted`` is the ground truth label for evaluation.
    """
    revisions = TableCatalog(spark, data_dir)["page_revisions"]
    cutoff = training.get_cutoff_micros(revisions, held_out_days)
    edits = materialize(reverts.extract_edit_features(revisions))
    model = reverts.train(edits, cutoff)
    model.save(new_shared_path(spark, "revert-model"))
    return reverts.predict_revert_risk(model, edits.filter(col("time") > cutoff))


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on most of the tagged articles and suggest a category for every article.

    This lets readers browse untagged articles too. Use the hit rate on the 'test' split to evaluate
    the model.
    """
    pages = TableCatalog(spark, data_dir).for_parsing("archive_pages")
    features = materialize(categories.extract_article_features(pages))
    word_weights = write_table(
        categories.train(features), new_shared_path(spark, "category-model")
    )
    return categories.suggest_categories(word_weights, features)


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the articles into eight topics.

    Together with each topic's top words, this gives an overview of an unfamiliar wiki.
    """
    return topics.find_topics(
        TableCatalog(spark, data_dir).for_parsing("archive_pages")
    )
