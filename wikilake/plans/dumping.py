"""Export every verified revision that was ever archived, so that a lost wiki can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from wikilake.archive.quality import has_valid_checksum
from wikilake.functions.times import format_timestamp
from wikilake.operators.keyed import get_latest_per_key, union_by_name
from wikilake.schemas import ARCHIVE_COLUMNS
from wikilake.session import materialize, write_table
from wikilake.sources.xml_dumps import write_dumps

EXCLUDED_ROWS_FOLDER = "_left_out"

# For rows retrieved in the same second, prefer page records, then the archive, then snapshots.
_RECENCY_ORDER = ["retrieved_at", "precedence", "source_id"]


def export_history(
    pages_df: DataFrame,
    snapshot_pages_df: DataFrame,
    records_df: DataFrame,
    namespaces_df: DataFrame,
    output_dir: str,
    **dump_options,
) -> DataFrame:
    """Write XML history dumps to a new directory and return a report of the excluded rows.

    A row is valid if it has a positive ``rev_id`` and its text matches its checksum. Each revision
    is deduplicated to its latest valid row, and each page takes its namespace and title from the
    page's latest valid row.
    """
    timestamped_df = records_df.withColumn(
        "retrieved_at", format_timestamp("fetched_at")
    )
    sources = {
        "snapshot_pages": (snapshot_pages_df, col("snapshot_id")),
        "archive_pages": (pages_df, lit(0)),
        "page_records": (timestamped_df, col("record_id")),
    }
    combined_df = union_by_name(
        df.select(
            lit(name).alias("source"),
            lit(precedence).alias("precedence"),
            source_id.alias("source_id"),
            *ARCHIVE_COLUMNS,
        )
        for precedence, (name, (df, source_id)) in enumerate(sources.items())
    )
    reason = when(zeroifnull("rev_id") <= 0, "no_revision").when(
        ~has_valid_checksum(), "unverified"
    )
    revisions_df = materialize(
        get_latest_per_key(
            combined_df.filter(reason.isNull()), ["page_id", "rev_id"], _RECENCY_ORDER
        )
    )
    titles_df = revisions_df.select("page_id", "namespace", "title", *_RECENCY_ORDER)
    write_dumps(
        get_latest_per_key(titles_df, ["page_id"], _RECENCY_ORDER),
        revisions_df,
        namespaces_df,
        output_dir,
        **dump_options,
    )
    report_df = combined_df.select(
        "source", "source_id", "page_id", "rev_id", reason.alias("reason")
    )
    return write_table(
        report_df.dropna(subset="reason").distinct(),
        f"{output_dir}/{EXCLUDED_ROWS_FOLDER}",
    )
