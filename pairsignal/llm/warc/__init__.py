"""Read and write WARC 1.1 archives as tables of payload chunks."""

from pairsignal.llm.warc.pages import read_pages
from pairsignal.llm.warc.reading import (
    archive_paths,
    read_chunks,
    record_summaries,
    resolve_revisits,
)
from pairsignal.llm.warc.writing import page_chunks, write_chunks, write_pages

__all__ = [
    "archive_paths",
    "page_chunks",
    "read_chunks",
    "read_pages",
    "record_summaries",
    "resolve_revisits",
    "write_chunks",
    "write_pages",
]
