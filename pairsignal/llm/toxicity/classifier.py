"""Fit the lexicon, GBT classifier and calibrator, and score a corpus with them in a single pass."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.arrays import matrix_to_list_array
from pairsignal.llm.common.examples import sample_labelled_examples
from pairsignal.llm.common.words import (
    Words,
    make_blockwise_udf,
    hash_spans,
    mix64,
    iter_text_blocks,
    get_utf8_buffers,
)
from pairsignal.llm.toxicity.features import toxicity_features
from pairsignal.llm.toxicity.lexicon import N_FOLDS, Lexicon, learn_lexicon
from pairsignal.operators.partitioning import compute_task_count
from pairsignal.session import register_pickle_by_value
from pairsignal.sources.scratch import materialize_measured, short_lived_scratch

register_pickle_by_value(__name__)

MAX_EXAMPLES = 200_000
GBT_PARAMS = {
    "maxIter": 30,
    "maxDepth": 3,
    "stepSize": 0.2,
    "maxBins": 128,
    "minInstancesPerNode": 3,
    # Subsample features at each split so the score doesn't over-rely on the most discriminative one.
    "featureSubsetStrategy": "sqrt",
    "seed": 42,
}
_CALIBRATION_FOLD = 0
_MINHASH_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon and calibrated GBT pipeline. If they are absent, every text is scored with the base rate."""

    base_rate: float
    lexicon: Lexicon | None = None
    stages: PipelineModel | None = None


@short_lived_scratch()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on the text of at most ``max_examples`` labelled documents.

    Rows with a null id or label are dropped. Exact and near duplicates count once; otherwise the neutral words
    in a widely copied insult would enter the lexicon. One fold is held out from GBT training for calibration,
    unless either split would be missing a class. With fewer than two classes overall, the model falls back to
    the smoothed base rate.
    """
    examples, stats = materialize_measured(
        _deduplicate_examples(
            sample_labelled_examples(
                docs, labels, label_col, max_examples, id_col, text_col
            )
        ),
        n_rows=F.count("*"),
        n_toxic=F.count_if(F.col("label") == 1),
        sides=F.collect_set(F.struct(F.col("fold") == _CALIBRATION_FOLD, "label")),
    )
    base_rate = (stats["n_toxic"] + 1) / (stats["n_rows"] + 2)
    if stats["n_toxic"] in (0, stats["n_rows"]):
        return ToxicityModel(base_rate)

    lexicon = learn_lexicon(examples, base_rate)
    features_df = examples.mapInArrow(
        partial(_featurise_batches, lexicon=lexicon),
        "label int, fold int, row array<double>",
    )
    n_tasks = compute_task_count(
        docs.sparkSession, stats["n_rows"], min_rows_per_task=20_000
    )
    sorted_df = features_df.repartition(n_tasks).sortWithinPartitions(
        "label", "fold", "row"
    )
    dataset = sorted_df.select(
        "label", "fold", array_to_vector("row").alias("features")
    ).checkpoint()
    train_df = calibration_df = dataset
    if len(stats["sides"]) == 4:
        train_df, calibration_df = (
            dataset.filter(f"fold {op} {_CALIBRATION_FOLD}") for op in ("!=", "=")
        )
    gbt = GBTClassifier(**GBT_PARAMS).fit(train_df)
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    return ToxicityModel(
        base_rate,
        lexicon,
        PipelineModel([gbt, calibrator.fit(gbt.transform(calibration_df))]),
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the probability that each full text is toxic.

    Null text is scored as empty, and identical texts get identical scores. All rows and columns are preserved,
    except that an existing ``score_col`` is replaced.
    """
    if model.stages is None:
        return docs.withColumn(score_col, F.lit(model.base_rate))
    features = make_blockwise_udf(
        partial(_extract_features, lexicon=model.lexicon), "array<double>"
    )(text_col)
    model_input = docs.drop(score_col).select(
        F.struct("*").alias("doc"), array_to_vector(features).alias("features")
    )
    return model.stages.transform(model_input).select(
        "doc.*", F.col("calibrated").alias(score_col)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash to drop near duplicates, and derive its ``fold`` from that hash."""
    return (
        examples.withColumn(
            "family", make_blockwise_udf(_compute_minhashes, "long")("text")
        )
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "text", "label", F.pmod("family", F.lit(N_FOLDS)).cast("int").alias("fold")
        )
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    data, offsets = get_utf8_buffers(texts)
    minhashes = hash_spans(data, offsets[:-1], np.diff(offsets))
    shingles, text_idx = Words(texts).ngrams(_MINHASH_SHINGLE_WORDS)
    np.minimum.at(minhashes, text_idx, mix64(shingles))
    return pa.array(minhashes.view(np.int64))


def _featurise_batches(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch.select(["label", "fold"])
        for block in iter_text_blocks(batch["text"]):
            block_rows = remaining[: len(block)]
            remaining = remaining[len(block) :]
            features = matrix_to_list_array(
                toxicity_features(block, lexicon, block_rows["fold"].to_numpy())
            )
            yield block_rows.append_column("row", features)


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    return matrix_to_list_array(
        toxicity_features(texts, lexicon, np.full(len(texts), N_FOLDS))
    )
