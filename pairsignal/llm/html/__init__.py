"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011)."""

from pairsignal.llm.html.extraction import extract_main_text, node_densities

__all__ = ["extract_main_text", "node_densities"]
