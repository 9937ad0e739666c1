"""Save and load fitted toxicity models so they can be reused across corpora."""

import json

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pairsignal.llm.common.arrays import matrix_to_list_array
from pairsignal.llm.toxicity.classifier import ToxicityModel
from pairsignal.llm.toxicity.features import FEATURES
from pairsignal.llm.toxicity.lexicon import Lexicon
from pairsignal.sources import files

_SUMMARY_FILE = "model.json"


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model to a directory that does not already contain one.

    The summary file is written last, so a partially written model cannot be loaded.
    """
    if model.stages is not None:
        columns = {
            "term": model.lexicon.terms.view(np.int64),
            "weights": matrix_to_list_array(model.lexicon.weights),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/lexicon")
        model.stages.save(f"{path}/stages")
    summary = {
        "base_rate": model.base_rate,
        "has_trees": model.stages is not None,
        "features": FEATURES,
    }
    files.publish_text(spark, f"{path}/{_SUMMARY_FILE}", json.dumps(summary))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a saved model. Raises ``ValueError`` if its features differ from the current ``FEATURES``."""
    files.require_path(spark, f"{path}/{_SUMMARY_FILE}", "the toxicity model")
    summary = json.loads(files.read_text(spark, f"{path}/{_SUMMARY_FILE}"))
    if tuple(summary["features"]) != FEATURES:
        raise ValueError(
            f"The toxicity model at {path} was fitted on other features. Fit it again."
        )
    if not summary["has_trees"]:
        return ToxicityModel(summary["base_rate"])
    lexicon = Lexicon.of(spark.read.parquet(f"{path}/lexicon"))
    return ToxicityModel(
        summary["base_rate"], lexicon, PipelineModel.load(f"{path}/stages")
    )
