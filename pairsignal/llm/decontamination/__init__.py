"""Detect benchmark contamination in training documents with latent semantic retrieval and word-level verification."""

from pairsignal.llm.decontamination.leaks import drop_contaminated, find_leaks
from pairsignal.llm.decontamination.verification import Thresholds

__all__ = ["Thresholds", "drop_contaminated", "find_leaks"]
