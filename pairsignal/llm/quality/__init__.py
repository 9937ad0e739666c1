"""An interpretable quality classifier: an additive model with pairwise interactions, stored as lookup tables."""

from pairsignal.llm.quality.additive import AdditiveModel
from pairsignal.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from pairsignal.llm.quality.storage import (
    load_quality_model,
    model_table,
    save_quality_model,
)

__all__ = [
    "AdditiveModel",
    "drop_low_quality",
    "fit_quality_model",
    "load_quality_model",
    "model_table",
    "quality_score",
    "save_quality_model",
]
