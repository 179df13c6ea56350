"""Explicit schemas for the input tables. Schema inference is never used."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PAGE_FIELDS = """
    page_id BIGINT, namespace INT, title STRING, text STRING, rev_id BIGINT, parent_id BIGINT,
    rev_timestamp STRING, rev_sha1 STRING, rev_size BIGINT, content_model STRING,
    content_format STRING
"""

ARCHIVE_SCHEMA = f"{_PAGE_FIELDS}, retrieved_at STRING"
ARCHIVE_COLUMNS = tuple(field.split()[0] for field in ARCHIVE_SCHEMA.split(","))

TABLES = {
    "crawl_runs": """
        run_id BIGINT, started_at TIMESTAMP, api_url STRING, user_agent STRING,
        namespaces ARRAY<INT>, page_limit BIGINT, release_upload STRING, release_tag STRING,
        release_asset STRING, release_overwrite STRING
    """,
    "listing_responses": """
        run_id BIGINT, ns_ord BIGINT, namespace INT, batch_no BIGINT, sent_continue STRING,
        sent_apcontinue STRING, status INT, body STRING, error STRING, fetched_at TIMESTAMP,
        landed_at TIMESTAMP
    """,
    "page_responses": """
        response_id BIGINT, run_id BIGINT, title STRING, status INT, body STRING, error STRING,
        fetched_at TIMESTAMP, landed_at TIMESTAMP
    """,
    "archive_pages": ARCHIVE_SCHEMA,
    "page_records": f"record_id BIGINT, {_PAGE_FIELDS}, fetched_at TIMESTAMP",
    "snapshot_pages": f"snapshot_id BIGINT, {ARCHIVE_SCHEMA}",
    "release_assets": "snapshot_id BIGINT, tag STRING, asset STRING, published_at TIMESTAMP",
    "page_revisions": """
        rev_id BIGINT, page_id BIGINT, parent_id BIGINT, rev_time TIMESTAMP, rev_size BIGINT,
        rev_sha1 STRING, landed_at TIMESTAMP
    """,
    "title_requests": "request_id BIGINT, namespace INT, title STRING, by_prefix BOOLEAN",
    "wiki_namespaces": "namespace BIGINT, prefix STRING",
}


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
