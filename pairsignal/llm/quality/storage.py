"""Save and load the quality model as a table of lookup cells, for inspection and for scoring in downstream jobs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pairsignal.llm.quality.additive import AdditiveModel
from pairsignal.llm.quality.features import FEATURES
from pairsignal.sources.parquet import read_table

_CELL_SCHEMA = "features array<string>, upper_edges array<double>, log_odds double"


def model_table(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup cell with its ``features``, bin ``upper_edges`` and ``log_odds`` contribution.

    The intercept row has empty ``features`` and ``upper_edges``.
    """
    upper_edges = [[*edges.tolist(), float("inf")] for edges in model.edges]
    rows = [([], [], model.intercept)] + [
        (
            [FEATURES[feature] for feature in term],
            [upper_edges[f][bin_idx] for f, bin_idx in zip(term, cell)],
            float(value),
        )
        for term, table in model.tables.items()
        for cell, value in np.ndenumerate(table)
    ]
    return spark.createDataFrame(rows, _CELL_SCHEMA)


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write the ``model_table`` as Parquet. ``path`` must not already exist."""
    model_table(spark, model).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a saved model. The size of the collected table depends only on the number of features and bins."""
    intercept, *cells = sorted(
        read_table(spark, path, _CELL_SCHEMA, "the quality model").collect()
    )
    values, edges = {}, [[] for _ in FEATURES]
    for feature_names, upper_edges, log_odds in cells:
        term = tuple(map(FEATURES.index, feature_names))
        values.setdefault(term, []).append(log_odds)
        if len(term) == 1:
            edges[term[0]] += upper_edges
    tables = {
        term: np.reshape(flat, [len(edges[feature]) for feature in term])
        for term, flat in values.items()
    }
    return AdditiveModel(
        intercept.log_odds,
        [np.array(feature_edges[:-1]) for feature_edges in edges],
        tables,
    )
