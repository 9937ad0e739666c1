"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression."""

from pairsignal.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    with_toxicity,
)
from pairsignal.llm.toxicity.storage import load_toxicity_model, save_toxicity_model

__all__ = [
    "ToxicityModel",
    "fit_toxicity_model",
    "load_toxicity_model",
    "save_toxicity_model",
    "with_toxicity",
]
