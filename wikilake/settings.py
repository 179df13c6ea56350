"""Settings for the scheduled crawl, loaded from a YAML file and environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path
from typing import Any

from wikilake.crawl.runs import DEFAULT_LIMIT, DEFAULT_NAMESPACES, UNLIMITED, CrawlRun
from wikilake.sources.releases import FORMATS

ENVIRONMENT_PREFIX = "WIKILAKE_"


@dataclass(frozen=True)
class Settings:
    """Crawl configuration: target wiki, rate limits, output path and release options."""

    api_url: str
    output_path: str
    user_agent: str | None = None
    namespaces: tuple[int, ...] = DEFAULT_NAMESPACES
    limit: int = DEFAULT_LIMIT
    max_in_flight: int = 1
    pause: float = 0.0
    titles_per_listing: int | None = None
    release_upload: bool = False
    release_tag: str | None = None
    release_asset: str | None = None
    release_overwrite: bool = False
    release_format: str = "parquet"

    def run(self, run_id: int, today: date) -> CrawlRun:
        return CrawlRun(
            run_id,
            self.namespaces,
            self.limit,
            self.api_url,
            self.user_agent,
            started_on=today,
            publish=self.release_upload,
            release_tag=self.release_tag,
            release_asset=self.release_asset,
            overwrite=self.release_overwrite,
        )


def load_settings(
    path: str | None = None, environment: Mapping[str, str] = os.environ
) -> Settings:
    """Load settings from ``path``, if given, with environment overrides like ``WIKILAKE_LIMIT``."""
    field_names = [field.name for field in fields(Settings)]
    file_settings = _read_yaml(path) if path else {}
    if unknown := sorted(set(file_settings) - set(field_names)):
        raise ValueError(f"unknown settings in {path}: {', '.join(unknown)}")
    values = {}
    for name in field_names:
        value = environment.get(ENVIRONMENT_PREFIX + name.upper()) or file_settings.get(
            name
        )
        if value is None or value == "":
            continue
        try:
            values[name] = _PARSERS.get(name, str)(value)
        except (TypeError, ValueError):
            raise ValueError(f"the setting {name} cannot be {value!r}") from None
    if missing := [name for name in ("api_url", "output_path") if name not in values]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    return Settings(**values)


def _read_yaml(path: str) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as exc:
        raise ValueError("install PyYAML to read settings from a file") from exc
    return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}


def _parse_namespaces(value: str | int | list[int]) -> tuple[int, ...]:
    parts = (
        value if isinstance(value, list) else filter(str.strip, str(value).split(","))
    )
    return tuple(map(int, parts))


def _parse_limit(value: str | int) -> int:
    return UNLIMITED if value == "all" else int(value)


def _parse_bool(value: str | bool) -> bool:
    return str(value).lower() not in ("false", "no", "off")


def _parse_release_format(value: str) -> str:
    if value not in FORMATS:
        raise ValueError(value)
    return value


_PARSERS = {
    "namespaces": _parse_namespaces,
    "limit": _parse_limit,
    "max_in_flight": int,
    "pause": float,
    "titles_per_listing": int,
    "release_upload": _parse_bool,
    "release_overwrite": _parse_bool,
    "release_format": _parse_release_format,
}
