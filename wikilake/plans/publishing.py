"""Publish the archive as a dated, compressed snapshot."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wikilake.crawl.runs import CrawlRun
from wikilake.session import collect_small, run_concurrently
from wikilake.sources.archive import Archive
from wikilake.sources.releases import (
    AssetExistsError,
    ReleaseStore,
    resolve_release_name,
)
from wikilake.sources.store import Transaction

log = logging.getLogger(__name__)

PUBLISHED, REFUSED = "published", "refused"

_PENDING_PUBLICATION_KEY = "to_publish"


def publish_archive(
    archive: Archive,
    releases: ReleaseStore,
    tag: str | None = None,
    asset: str | None = None,
    overwrite: bool = False,
    today: date | None = None,
    run_id: int | None = None,
) -> str:
    """Publish the current archive and return the status, either 'published' or 'refused'.

    If the asset already exists and ``overwrite`` is not set, it is left unchanged and the status is
    'refused'. Raises ``ArchiveNotFoundError`` if the archive does not exist.
    """
    tag, asset = resolve_release_name(tag, asset, today)
    try:
        releases.publish(archive.pages(), tag, asset, overwrite, run_id)
    except AssetExistsError as exc:
        log.warning("not published: %s", exc)
        return REFUSED
    log.info("published %s under the tag %s", asset, tag)
    return PUBLISHED


def set_pending_publication(txn: Transaction, run: CrawlRun | None) -> None:
    """Record a pending publication for ``run`` in the commit metadata so it survives a restart.

    Passing None clears the pending publication.
    """
    txn.notes[_PENDING_PUBLICATION_KEY] = None
    if run:
        tag, asset = resolve_release_name(
            run.release_tag, run.release_asset, run.started_on
        )
        release_name = {"tag": tag, "asset": asset}
        txn.notes[_PENDING_PUBLICATION_KEY] = {
            **release_name,
            "overwrite": run.overwrite,
            "run_id": run.run_id,
        }


def publish_pending(archive: Archive, releases: ReleaseStore) -> str | None:
    """Complete the last run's pending publication, if any, without publishing it twice."""
    pending = archive.version().notes.get(_PENDING_PUBLICATION_KEY)
    if not pending:
        return None
    asset_version = releases.asset(pending["tag"], pending["asset"]).version()
    is_published = asset_version.notes.get("run_id") == pending["run_id"]
    status = (
        PUBLISHED if is_published else publish_archive(archive, releases, **pending)
    )
    # Clear the pending publication so it cannot overwrite a later correction to the release.
    with archive.transaction() as txn:
        set_pending_publication(txn, None)
    return status


def backfill_snapshots(
    releases: ReleaseStore, snapshot_pages_df: DataFrame, release_assets_df: DataFrame
) -> list[tuple[str, str]]:
    """Backfill past snapshots into ``releases`` and return (tag, asset) pairs in snapshot order."""

    def publish_if_missing(snapshot_id: int, tag: str, asset: str) -> tuple[str, str]:
        if not releases.asset(tag, asset).exists():
            releases.publish(
                snapshot_pages_df.filter(col("snapshot_id") == snapshot_id), tag, asset
            )
        return tag, asset

    release_rows = collect_small(
        release_assets_df.select("snapshot_id", "tag", "asset"), "releases"
    )
    return run_concurrently(
        releases.spark,
        *(partial(publish_if_missing, *row) for row in sorted(release_rows)),
    )
