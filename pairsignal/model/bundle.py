"""Model persistence. A bundle folder contains three Parquet tables, each partitioned by ``model_name``.

* ``model_bundles.parquet``: the base margin and the ordered feature names.
* ``model_nodes.parquet``: one row per tree node.
* ``model_pair_stats.parquet``: the pair statistics from training.

The format is independent of the training library, so models from other libraries can be loaded too.
A replacement for a served model is saved in its own folder under ``releases`` and recorded in a journal.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.errors import MissingInputError
from pairsignal.model.forest import Forest
from pairsignal.sources import files, journal
from pairsignal.sources.parquet import read_table, write_table

# The nodes are the only data collected to the driver in bulk. 100 trees of depth 4 have at most 3,100 nodes.
MAX_NODES = 1_000_000

_METADATA_SCHEMA = "base_margin double, feature_names array<string>"
_NODE_SCHEMA = """node_id bigint, tree_no int, node_depth int, feature_no int, threshold double,
    left_id bigint, right_id bigint, leaf_value double, cover bigint"""
_PAIR_STATS_SCHEMA = "pair_id string, pair_days bigint, pair_rate double"
_BUNDLE_TABLES = (
    ("model_bundles.parquet", _METADATA_SCHEMA, "the model's feature names"),
    ("model_nodes.parquet", _NODE_SCHEMA, "the model's trees"),
    ("model_pair_stats.parquet", _PAIR_STATS_SCHEMA, "the model's pair statistics"),
)


@dataclass(frozen=True)
class ModelBundle:
    """All that scoring needs: the trees with their ordered feature names, and the pair statistics."""

    name: str
    forest: Forest
    pair_stats: DataFrame


def read_bundle_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The feature names, nodes and pair statistics of all models in a folder, each in its latest release."""
    tables = _read_tables(spark, folder)
    for name in files.list_names(spark, f"{folder}/releases"):
        if files.find_first_file_name(
            spark, _release_journal_path(folder, name)
        ).endswith(".json"):
            release_tables = _read_tables(
                spark, _resolve_release_folder(spark, folder, name)
            )
            tables = [
                old.filter(F.col("model_name") != name).unionByName(new)
                for old, new in zip(tables, release_tables)
            ]
    return tables


def load_bundle(spark: SparkSession, folder: str, name: str = "current") -> ModelBundle:
    """Load a model, using its latest release if any. Raise ``MissingInputError`` if it is missing or incomplete."""
    tables = _read_tables(spark, _resolve_release_folder(spark, folder, name))
    metadata, nodes, pair_stats = (
        table.filter(F.col("model_name") == name).drop("model_name") for table in tables
    )
    metadata_row = metadata.first()
    if metadata_row is None:
        raise MissingInputError(
            f"There is no finished model named {name!r} in {folder}. Train it first."
        )
    node_rows = nodes.limit(MAX_NODES + 1).toArrow().to_pylist()
    if not node_rows:
        raise MissingInputError(
            f"The trees of model {name!r} are missing from {folder}."
        )
    if len(node_rows) > MAX_NODES:
        raise ValueError(
            f"Model {name!r} has over {MAX_NODES} nodes, too many to send to every task."
        )
    return ModelBundle(
        name,
        Forest.from_nodes(
            metadata_row.feature_names, metadata_row.base_margin, node_rows
        ),
        pair_stats,
    )


def save_bundle(bundle: ModelBundle, folder: str) -> None:
    """Save a model, replacing any existing model with the same name.

    Metadata is written last, so an interrupted first save leaves a model that fails to load.
    Each subsequent save creates a new release.
    """
    paths = *_table_paths(folder, bundle.name), _release_journal_path(
        folder, bundle.name
    )
    if any(files.exists(bundle.pair_stats.sparkSession, path) for path in paths):
        release_bundle(bundle, folder)
    else:
        _write_tables(bundle, folder)


def release_bundle(bundle: ModelBundle, folder: str) -> None:
    """Atomically replace a served model. Readers load either the old or the new version, even after a crash."""
    spark = bundle.pair_stats.sparkSession
    journal_path = _release_journal_path(folder, bundle.name)
    previous = journal.read_latest_entry(spark, journal_path)
    release_dir = files.ManagedFolder(spark, f"{folder}/releases", bundle.name)
    _write_tables(bundle, release_dir.path)
    journal.append_entry(spark, journal_path, after=previous, release=release_dir.name)


def _release_journal_path(folder: str, name: str) -> str:
    return f"{folder}/releases/{name}"


def _resolve_release_folder(spark: SparkSession, folder: str, name: str) -> str:
    release = journal.read_latest_entry(spark, _release_journal_path(folder, name))
    return f"{folder}/releases/{release['release']}" if release else folder


def _read_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(
            spark, f"{folder}/{table}", f"{schema}, model_name string", description
        )
        for table, schema, description in _BUNDLE_TABLES
    ]


def _table_paths(folder: str, name: str) -> list[str]:
    return [f"{folder}/{table}/model_name={name}" for table, _, _ in _BUNDLE_TABLES]


def _write_tables(bundle: ModelBundle, folder: str) -> None:
    spark = bundle.pair_stats.sparkSession
    forest = bundle.forest
    metadata_path, nodes_path, stats_path = _table_paths(folder, bundle.name)
    metadata_table = pa.table(
        {"base_margin": [forest.base_margin], "feature_names": [forest.feature_names]}
    )
    metadata = spark.createDataFrame(metadata_table, _METADATA_SCHEMA)
    nodes = spark.createDataFrame(
        pa.Table.from_pylist(list(forest.to_nodes())), _NODE_SCHEMA
    )
    write_table(nodes.coalesce(1), nodes_path)
    write_table(bundle.pair_stats, stats_path)
    write_table(metadata, metadata_path)
