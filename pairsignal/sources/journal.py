"""A commit log stored as a folder of numbered JSON entries. The latest entry is current, and appends are atomic."""

import json
from typing import Any

from pyspark.sql import SparkSession

from pairsignal.sources import files


def read_latest_entry(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the latest entry, including its ``version``, or ``None`` if the journal is empty."""
    names = files.list_names(spark, folder)
    return (
        json.loads(files.read_text(spark, f"{folder}/{names[-1]}")) if names else None
    )


def append_entry(
    spark: SparkSession, folder: str, after: dict[str, Any] | None, **fields: Any
) -> dict[str, Any]:
    """Write and return the entry that follows ``after``. Fails if a concurrent job already wrote that version."""
    entry = {**fields, "version": after["version"] + 1 if after else 1}
    files.publish_text(
        spark, f"{folder}/{entry['version']:010d}.json", json.dumps(entry)
    )
    return entry
