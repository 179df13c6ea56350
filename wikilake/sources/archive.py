"""The persistent archive, with one row per page id. Rows are upserted and never deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wikilake.schemas import ARCHIVE_SCHEMA, ARCHIVE_COLUMNS
from wikilake.sources.store import Store, Table

# The run and response that wrote each page, if any. Stored but not exposed to readers.
PROVENANCE_COLUMNS = ("run_id", "response_id")

# Partitioned by namespace, with files covering disjoint title ranges, so a lookup by namespace
# and title or prefix can prune partitions and skip row groups using their statistics.
PAGES = Table(
    "pages",
    f"{ARCHIVE_SCHEMA}, run_id BIGINT, response_id BIGINT",
    key=("page_id",),
    partition_by=("namespace",),
    sort_by=("namespace", "title", "page_id"),
    bulky=True,
)


class ArchiveNotFoundError(FileNotFoundError):
    """Raised when no archive exists at the given location."""


class Archive(Store):
    """A store for archived pages and the records of the jobs that process them."""

    def create(self, pages: DataFrame | None = None) -> Archive:
        """Create the archive, either empty or from ``pages``. Does nothing if it already exists."""
        if not self.exists():
            with self.transaction() as txn:
                if pages is None:
                    txn.append(PAGES, txn.read(PAGES))
                else:
                    txn.replace(PAGES, _with_provenance(pages))
        return self

    def require(self) -> Archive:
        """Raise :class:`ArchiveNotFoundError` unless the archive exists."""
        if not self.exists():
            raise ArchiveNotFoundError(f"no archive at {self.root}")
        return self

    def pages(self, version: int | None = None) -> DataFrame:
        """Read the archive columns as of ``version``, defaulting to the latest commit."""
        return self.require().version(version).read(PAGES).select(*ARCHIVE_COLUMNS)

    def upsert(self, pages: DataFrame) -> None:
        """Upsert ``pages`` by page id in a single commit. Input page ids must be unique."""
        with self.transaction() as txn:
            txn.upsert(PAGES, _with_provenance(pages))
            txn.rebase_if_due(PAGES)

    def lookup(self, namespace: int, title: str, by_prefix: bool = False) -> DataFrame:
        """Return the pages in ``namespace`` that match ``title`` exactly or by prefix."""
        title_filter = (
            col("title").startswith(title) if by_prefix else col("title") == title
        )
        return self.pages().filter((col("namespace") == namespace) & title_filter)


def _with_provenance(pages: DataFrame) -> DataFrame:
    missing_columns = (name for name in PROVENANCE_COLUMNS if name not in pages.columns)
    return pages.withColumns({name: lit(None).cast("long") for name in missing_columns})
