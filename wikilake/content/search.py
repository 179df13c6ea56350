"""Full-text article search backed by a persisted inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log1p, size

from wikilake.content.current import articles
from wikilake.functions.columns import total
from wikilake.functions.wikitext import words
from wikilake.session import run_concurrently, create_local_df
from wikilake.sources.store import Store, Table

# Each file indexes a subset of the articles and is sorted by word. This avoids shuffling postings,
# spreads frequent terms across all files, and lets queries skip most of each file.
POSTINGS = Table(
    "postings", "word STRING, page_id BIGINT, occurrences BIGINT, length INT"
)
TITLES = Table("titles", "page_id BIGINT, title STRING")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


class SearchIndex(Store):
    """An inverted index of all article terms, reusable across queries."""

    def build(self, pages: DataFrame) -> SearchIndex:
        """Index the articles in ``pages``. Any previous index serves queries until the commit."""
        # Articles are already partitioned by title, so grouping by it avoids another shuffle.
        postings = (
            articles(pages, words=words)
            .select("title", "page_id", size("words").alias("length"), "words")
            .withColumn("word", explode("words"))
            .groupBy("title", "page_id", "length", "word")
            .agg(count("*").alias("occurrences"))
        )
        with self.transaction() as commit:
            run_concurrently(
                self.spark,
                lambda: commit.replace(POSTINGS, postings.sortWithinPartitions("word")),
                lambda: commit.replace(TITLES, articles(pages)),
            )
            commit.notes["articles"] = commit.read(TITLES).count()
            commit.notes["words"] = (
                commit.read(POSTINGS).agg(total("occurrences")).first()[0]
            )
        return self

    def search(self, query: str) -> DataFrame:
        """Return articles matching any query term, with a ``matched`` term count and BM25 score."""
        snapshot = self.version()
        if not snapshot.number:
            raise FileNotFoundError(f"no search index at {self.root}")
        doc_count = snapshot.notes["articles"]
        avg_doc_length = snapshot.notes["words"] / max(doc_count, 1)
        query_df = create_local_df(self.spark, [{"query": query}], "query STRING")
        terms = query_df.select(words(col("query"))).first()[0]
        hits = snapshot.read(POSTINGS).filter(col("word").isin(terms))
        doc_freq = count("*")
        idf = log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        # Small enough to broadcast: at most one row per query term.
        idf_by_term = broadcast(hits.groupBy("word").agg(idf.alias("rarity")))
        term_freq = col("occurrences")
        relative_length = col("length") / avg_doc_length
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        term_score = (
            col("rarity") * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
        )
        return (
            hits.join(idf_by_term, "word")
            .groupBy("page_id")
            .agg(
                count("*").cast("int").alias("matched"),
                F.sum(term_score).alias("score"),
            )
            .join(snapshot.read(TITLES), "page_id")
            .select("page_id", "title", "matched", "score")
        )
