"""Vectorized Arrow UDFs that evaluate a forest on Spark executors.

A forest's size depends on its tree count and depth, not on data volume, so it is serialized in the task closure.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pairsignal.model.forest import Forest
from pairsignal.model.shapley import ShapleyExplainer
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)


def margin(forest: Forest, inputs: Sequence[Column]) -> Column:
    """Return a column with the model's predicted log-odds."""

    @F.arrow_udf(DoubleType())
    def forest_margin(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.margins(_to_matrix(columns)))

    return forest_margin(*inputs)


def contributions(explainer: ShapleyExplainer, inputs: Sequence[Column]) -> Column:
    """Return an array column with each feature's contribution to the log-odds."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def forest_contributions(*columns: pa.Array) -> pa.Array:
        values = explainer.contributions(_to_matrix(columns)).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
        )

    return forest_contributions(*inputs)


def compute_staged_sums(
    df: DataFrame, forest: Forest, inputs: Sequence[Column]
) -> DataFrame:
    """Compute per-partition row counts and sums of log loss and risk, before the first tree and after each tree."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stages = [0, *(tree.number for tree in forest.trees)]
        n_rows = 0
        loss_sums = np.zeros(len(stages))
        risk_sums = np.zeros(len(stages))
        for batch in batches:
            (labels,), features = np.split(_to_matrix(batch.columns), [1])
            margins = np.full(len(labels), forest.base_margin)
            n_rows += len(labels)
            for stage in range(len(stages)):
                if stage:
                    margins += forest.trees[stage - 1].leaf_values(features)
                softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
                loss_sums[stage] += np.sum(softplus - labels * margins)
                risk_sums[stage] += np.sum(np.exp(margins - softplus))
        if n_rows:
            counts = {
                "last_tree": pa.array(stages, pa.int32()),
                "n_rows": [n_rows] * len(stages),
            }
            yield pa.record_batch(
                {**counts, "loss_sum": loss_sums, "risk_sum": risk_sums}
            )

    aliased_inputs = [column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    schema = "last_tree int, n_rows bigint, loss_sum double, risk_sum double"
    return df.select("label", *aliased_inputs).mapInArrow(sum_partition, schema)


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )
