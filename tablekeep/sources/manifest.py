"""Versioned manifests that track the Parquet folders of each table in an output folder.

Data is only written to new folders. Publishing the next manifest version commits a change atomically
across all affected tables.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from tablekeep.sources import files
from tablekeep.specs import TableSpec


@dataclass
class Manifest:
    """Table metadata for one version of an output folder.

    `folders` lists each table's folders relative to the output folder; other tables are read from `source`.
    A partition folder ends in `<column>=<value>`. If only some of a folder's files are rewritten, its entry
    is replaced by the remaining files.

    `consumed` lists superseded source files by table, and `copied` lists ingested files by source and table.
    `lacking` maps each write to the columns added after it, and `views` maps each table to its view's namespace.
    """

    version: int = 0
    source: str | None = None
    specs: dict[str, TableSpec] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    consumed: dict[str, list[str]] = field(default_factory=dict)
    copied: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    lacking: dict[str, list[str]] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_manifests/{version:010d}.json"


def _latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search. Versions are consecutive from 1, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the latest manifest in `folder`, or return an empty one if none has been published."""
    version = _latest_version(spark, folder)
    if not version:
        return Manifest()
    payload = json.loads(files.read_text(spark, _manifest_path(folder, version)))
    specs = {spec["name"]: TableSpec.from_json(spec) for spec in payload["specs"]}
    return Manifest(**payload | {"version": version, "specs": specs})


def publish_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> Manifest:
    """Save `manifest` as the next version. Raises `FileExistsError` if another writer already published it."""
    published = replace(manifest, version=manifest.version + 1)
    payload = vars(published) | {
        "specs": [spec.to_json() for spec in manifest.specs.values()]
    }
    files.write_new_text(
        spark, _manifest_path(folder, published.version), json.dumps(payload, indent=1)
    )
    return published
