"""Purge the text of revisions hidden by the wiki from every table that stores a copy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from wikilake.functions.columns import byte_length, digest
from wikilake.operators.keyed import skew_join, broadcast_if_small, union_by_name
from wikilake.schemas import TABLES
from wikilake.session import run_concurrently, materialize
from wikilake.sources.store import Store, Table

# Maps each table that stores page text to a SQL expression that distinguishes rows of the same page.
SOURCE_ID_EXPRS = {
    "archive_pages": "0L",
    "snapshot_pages": "snapshot_id",
    "page_records": "record_id",
}
PURGED_TABLES = {name: Table(name, TABLES[name]) for name in SOURCE_ID_EXPRS}
PURGE_LOG = Table(
    "purge_log",
    """source STRING, source_id BIGINT, page_id BIGINT, rev_id BIGINT, reason STRING,
    removed_bytes BIGINT""",
)

_REVISION = ["page_id", "rev_id"]
_TEXT = ["page_id", "digest"]


def purge_hidden_revisions(
    store: Store, sources: Mapping[str, DataFrame], revisions: DataFrame
) -> DataFrame:
    """Commit purged copies of ``sources`` and a log to ``store``, and return the log.

    A revision is hidden if its hash is null. The text and hash are cleared in its rows ('hidden')
    and in other rows of the same page with identical text ('same_text'). The copies are read back
    and committed only if their row counts match the sources and no hidden text remains.
    """
    hidden_revisions = materialize(
        revisions.filter("rev_sha1 IS NULL").select(*_REVISION).distinct()
    )
    hidden_revisions = broadcast_if_small(
        hidden_revisions.withColumn("is_hidden", lit(True))
    )
    hidden_texts = (
        union_by_name(sources.values())
        .filter("text != ''")
        .join(hidden_revisions, _REVISION, "left_semi")
    )
    banned_digests = materialize(
        hidden_texts.select("page_id", digest("text").alias("digest")).distinct()
    )
    banned_digests = broadcast_if_small(
        banned_digests.withColumn("is_banned", lit(True))
    )

    def flag_banned_rows(df: DataFrame) -> DataFrame:
        return skew_join(df.withColumn("digest", digest("text")), banned_digests, _TEXT)

    def write_purged(name: str) -> None:
        redacted_columns = {
            c: expr(f"if(is_banned, '', {c})") for c in ("text", "rev_sha1")
        }
        txn.replace(
            PURGED_TABLES[name],
            flag_banned_rows(sources[name]).withColumns(redacted_columns),
        )
        counts = (
            flag_banned_rows(txn.read(PURGED_TABLES[name]))
            .agg(count("*"), count("is_banned"))
            .first()
        )
        if tuple(counts) != (sources[name].count(), 0):
            raise RuntimeError(f"the purged {name} has lost rows or kept a hidden text")

    def build_purge_log(name: str) -> DataFrame:
        return skew_join(
            flag_banned_rows(sources[name]).filter("is_banned"),
            hidden_revisions,
            _REVISION,
        ).select(
            lit(name).alias("source"),
            expr(SOURCE_ID_EXPRS[name]).alias("source_id"),
            *_REVISION,
            when(col("is_hidden"), "hidden").otherwise("same_text").alias("reason"),
            byte_length("text").alias("removed_bytes"),
        )

    with store.transaction() as txn:
        write_log = partial(
            txn.append,
            PURGE_LOG,
            union_by_name(map(build_purge_log, sources)).distinct(),
        )
        purge_log, *_ = run_concurrently(
            store.spark, write_log, *(partial(write_purged, n) for n in sources)
        )
    return purge_log
