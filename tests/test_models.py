"""Check model accuracy on held-out data and guard against label leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.dirty_wiki import generate_dirty_tables
from tests.support import at, edit, frame, page, rows
from wikilake.models import categories, change, queries, reverts, topics
from wikilake.sources.tables import TableCatalog


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def described(spark, folder):
    features_df = categories.extract_article_features(
        TableCatalog(spark, folder)["archive_pages"]
    )
    return {row.page_id: row for row in features_df.collect()}


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_change_model_beats_base_rate(spark, folder):
    predictions = queries.recrawl_change_model(spark, folder).toPandas()
    assert predictions.page_id.is_unique and predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions.probability, predictions.changed) >= 0.72
    assert (
        (predictions.probability - predictions.changed) ** 2
    ).mean() < predictions.changed.var(ddof=0)


def test_saved_change_model_ignores_edits_after_cutoff(spark, tmp_path):
    edits = generate_dirty_tables(seed=3)["page_revisions"]
    cutoff_time = at(days=50)
    cutoff_micros = int(cutoff_time.timestamp()) * 10**6
    full_df = frame(spark, "page_revisions", edits)
    truncated_df = frame(
        spark,
        "page_revisions",
        (row for row in edits if row["rev_time"] <= cutoff_time),
    )
    change.train(truncated_df, cutoff_micros).save(str(tmp_path / "model"))

    expected_df = change.predict_changes(
        LogisticRegressionModel.load(str(tmp_path / "model")),
        truncated_df,
        cutoff_micros,
    )
    actual_df = change.predict_changes(
        change.train(full_df, cutoff_micros), full_df, cutoff_micros
    )
    expected = dict(rows(expected_df, "page_id", "probability"))
    assert dict(rows(actual_df, "page_id", "probability")) == pytest.approx(expected)
    changed_ids = {row["page_id"] for row in edits if row["rev_time"] > cutoff_time}
    assert dict(rows(actual_df, "page_id", "changed")) == {
        page_id: page_id in changed_ids for page_id in expected
    }


def test_revert_model_ranks_reverted_edits_higher(spark, folder):
    predictions = queries.revert_risk_model(spark, folder).toPandas()
    assert predictions.rev_id.is_unique and predictions.risk.between(0, 1).all()
    assert area_under_roc(predictions.risk, predictions.reverted) >= 0.85


def test_edit_features_do_not_depend_on_later_edits(spark):
    hashes = ["a", "b", "a", None, "a", "a", "a", "", "c", ""]
    edits = [
        edit(i, minutes=i, rev_sha1=sha1, rev_size=i**2 or None)
        for i, sha1 in enumerate(hashes)
    ]
    full_df = reverts.extract_edit_features(frame(spark, "page_revisions", edits * 2))
    truncated_df = reverts.extract_edit_features(
        frame(spark, "page_revisions", edits[:4])
    )
    assert rows(full_df.where("reverted_at IS NOT NULL"), "rev_id") == [(1,), (3,)]
    assert (
        rows(truncated_df, "rev_id", "inputs") == rows(full_df, "rev_id", "inputs")[:4]
    )


def test_category_suggestions_beat_most_frequent_category_baseline(
    spark, folder, described
):
    suggestions = queries.category_suggestions(spark, folder).collect()
    category_counts = Counter(
        name
        for row in described.values()
        if row.role == "train"
        for name in row.categories
    )
    ((top_category, _),) = category_counts.most_common(1)
    held_out = [row for row in suggestions if row.role == "test"]
    hits = sum(row.hit for row in held_out)
    assert sorted(row.page_id for row in suggestions) == sorted(described)
    assert all(row.suggested in category_counts for row in suggestions)
    assert all(
        row.hit == (row.suggested in described[row.page_id].categories)
        for row in suggestions
    )
    assert hits >= 0.4 * len(held_out)
    assert hits >= 2 * sum(
        top_category in described[row.page_id].categories for row in held_out
    )


def test_category_tags_do_not_leak_into_article_features(spark):
    texts = dict.fromkeys((1, 2, 3), "water [[Category:Rivers]]")
    texts |= dict.fromkeys((6, 7), "stone [[Category:Towers]]")
    texts |= {5: "stone [[Category:Rivers|water water]]", 8: "stone", 9: ""}
    pages_df = frame(
        spark,
        "archive_pages",
        (page(page_id, str(page_id), texts[page_id]) for page_id in texts),
    )
    features_df = categories.extract_article_features(pages_df)
    suggestions_df = categories.suggest_categories(
        categories.train(features_df), features_df
    )
    assert rows(suggestions_df.where("role != 'train'")) == [
        (5, "test", "Category:Towers", False),
        (8, "untagged", "Category:Towers", False),
        (9, "untagged", "Category:Rivers", False),
    ]


def test_articles_in_same_category_tend_to_share_topic(spark, folder, described):
    assignments = queries.article_topics(spark, folder).collect()
    topic_sizes = Counter()
    topics_by_category = defaultdict(Counter)
    words_by_topic = defaultdict(set)
    for row in assignments:
        topic_sizes[row.topic] += 1
        words_by_topic[row.topic].update(described[row.page_id].words)
        for name in described[row.page_id].categories:
            topics_by_category[name][row.topic] += 1

    def compute_same_topic_rate(groups):
        same_topic_pairs = sum(
            comb(size, 2) for group in groups for size in group.values()
        )
        return same_topic_pairs / sum(comb(group.total(), 2) for group in groups)

    assert sorted(row.page_id for row in assignments) == sorted(described)
    assert (
        set(topic_sizes) <= set(range(8))
        and max(topic_sizes.values()) <= len(assignments) / 2
    )
    assert compute_same_topic_rate(
        topics_by_category.values()
    ) >= 2 * compute_same_topic_rate([topic_sizes])
    assert len({(row.topic, *row.top_words) for row in assignments}) == len(topic_sizes)
    assert all(
        len(words_by_topic[row.topic].intersection(row.top_words)) == 10
        for row in assignments
    )


@pytest.mark.parametrize(
    "texts", [[""], ["same words"] * 12, ["", "rare pair", "rare pair"] * 3]
)
def test_assigns_topic_to_every_article_with_minimal_vocabulary(spark, texts):
    pages = [
        page(page_id, str(page_id), text)
        for page_id, text in enumerate(texts + [""] * 20)
    ]
    assignments = rows(topics.find_topics(frame(spark, "archive_pages", pages)))
    assert [row[0] for row in assignments] == list(range(len(pages)))
    assert all(
        0 <= topic < 8 and top_words is not None for _, topic, top_words in assignments
    )


@pytest.mark.parametrize("dimensions", [16, 2**16])
def test_clusters_small_corpus_by_shared_words(spark, dimensions):
    texts = ["river water boat", "river water boat", "tower stone", "tower stone"]
    pages_df = frame(
        spark,
        "archive_pages",
        (page(page_id, str(page_id), text) for page_id, text in enumerate(texts)),
    )
    assignments = rows(topics.find_topics(pages_df, dimensions=dimensions))
    first, second, third, fourth = (topic for _, topic, _ in assignments)
    assert first == second != third == fourth
