"""A wiki client that replays the recorded responses of an earlier crawl offline."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from wikilake.crawl.listings import BATCH_KEY, LISTING_KEY, decode_batches
from wikilake.crawl.pages import REQUEST_KEY, get_final_responses
from wikilake.operators.chains import walk_chains
from wikilake.operators.keyed import skew_join, bulky


@dataclass(frozen=True)
class RecordedWiki:
    """Drop-in replacement for ``LiveWikiClient`` that joins requests to recorded responses."""

    listing_responses: DataFrame | None = None
    page_responses: DataFrame | None = None
    wave_size: int = sys.maxsize

    def follow_listings(self, requests: DataFrame) -> DataFrame:
        """Return the recorded batches reachable by following each listing's cursors.

        A request matches the listing's first batch that was requested with the same cursor pair.
        """
        recorded = self.listing_responses.join(requests, LISTING_KEY, "left_semi")
        sent_cursor = expr("struct(sent_continue AS token, sent_apcontinue AS at)")
        next_cursor = expr("struct(next_continue AS token, next_apcontinue AS at)")
        nodes = (
            decode_batches(recorded)
            .groupBy(*LISTING_KEY, sent_cursor.alias("request"))
            .agg(
                F.min("batch_no").alias("node"),
                min_by(when(col("has_cursor"), next_cursor), "batch_no").alias(
                    "cursor"
                ),
            )
        )
        successors = recorded.groupBy(*LISTING_KEY, sent_cursor.alias("cursor")).agg(
            F.min("batch_no").alias("successor")
        )
        edges = skew_join(nodes, successors, [*LISTING_KEY, "cursor"]).withColumn(
            "is_head", col("request.token").isNull() & col("request.at").isNull()
        )
        steps = walk_chains(edges, LISTING_KEY).withColumnRenamed("node", "batch_no")
        return bulky(recorded.dropDuplicates(BATCH_KEY)).join(steps, BATCH_KEY)

    def fetch_pages(self, requests: DataFrame, wave_id: int) -> DataFrame:
        """Join each request to its latest recorded response, or set the error to 'unanswered'."""
        final_responses = bulky(get_final_responses(self.page_responses))
        error = when(col("response_id").isNull(), "unanswered").otherwise(col("error"))
        return requests.join(final_responses, REQUEST_KEY, "left").withColumn(
            "error", error
        )
