"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions."""

from pairsignal.llm.pii.detectors import DETECTORS, Detector, detected_spans
from pairsignal.llm.pii.disclosure import revealing_terms
from pairsignal.llm.pii.sanitising import redact, sanitise, with_spans

__all__ = [
    "DETECTORS",
    "Detector",
    "detected_spans",
    "redact",
    "revealing_terms",
    "sanitise",
    "with_spans",
]
