"""Atomic replacement of a job's output without deleting existing files.

The first edition (version) of an output is written directly to its folder. Each later edition is written to a new
subfolder and becomes current once a journal entry references it::

    _editions/edition-<unique>/part-*
    _editions/journal/0000000001.json

An interrupted replacement leaves the previous edition readable, and a mistyped output path causes no data loss.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pairsignal.sources import files, journal

log = logging.getLogger(__name__)

_EDITIONS_FOLDER = "_editions"
_JOURNAL_FOLDER = f"{_EDITIONS_FOLDER}/journal"


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the path of the output's current edition, or ``path`` itself if it has never been replaced."""
    entry = files.is_folder(spark, path) and journal.read_latest_entry(
        spark, f"{path}/{_JOURNAL_FOLDER}"
    )
    return f"{path}/{_EDITIONS_FOLDER}/{entry['edition']}" if entry else path


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty or nonexistent folder to write to. It replaces the output only if the block succeeds."""
    if files.is_missing_or_empty(spark, path):
        yield path
        return
    if not files.is_folder(spark, path):
        raise FileExistsError(f"{path} is a file. Name a folder for the output.")
    previous_entry = journal.read_latest_entry(spark, f"{path}/{_JOURNAL_FOLDER}")
    folder = files.ManagedFolder(spark, f"{path}/{_EDITIONS_FOLDER}", "edition")
    try:
        yield folder.path
    except Exception:
        folder.remove()
        raise
    journal.append_entry(
        spark, f"{path}/{_JOURNAL_FOLDER}", after=previous_entry, edition=folder.name
    )
    log.warning(
        "%s was replaced and its old files were kept. Other tools must now read %s.",
        path,
        folder.path,
    )
