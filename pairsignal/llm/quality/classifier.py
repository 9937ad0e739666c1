"""Fit the quality model on labelled documents and score a corpus in a single pass."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pairsignal.llm.common.arrays import matrix_to_list_array
from pairsignal.llm.common.examples import sample_labelled_examples
from pairsignal.llm.common.words import make_blockwise_udf
from pairsignal.llm.quality.additive import AdditiveModel, fit_additive
from pairsignal.llm.quality.features import FEATURES, quality_features
from pairsignal.session import register_pickle_by_value
from pairsignal.sources.scratch import short_lived_scratch

register_pickle_by_value(__name__)

MAX_EXAMPLES = 100_000
MIN_SCORE = 0.3


@short_lived_scratch()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit the quality model on the texts of at most ``max_examples`` labelled documents.

    Features are computed on the executors; only the bounded feature matrix is collected. Null ids and labels are
    excluded, and duplicate rows count once. With no examples, the model scores every text 0.5.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    features = make_blockwise_udf(_extract_features, "array<float>")("text").alias(
        "features"
    )
    table = examples.select("id", "label", features).toArrow().sort_by("id")
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(matrix, table["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality.

    Null is treated as an empty string, and identical texts get identical scores.
    """
    return make_blockwise_udf(partial(_score_texts, model=model), "double")(text)


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving duplicates and all columns."""
    return docs.filter(quality_score(text_col, model) >= min_score)


def _extract_features(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(quality_features(texts))


def _score_texts(texts: pa.Array, model: AdditiveModel) -> pa.Array:
    return pa.array(model.probability(quality_features(texts)))
