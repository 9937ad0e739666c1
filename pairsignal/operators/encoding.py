"""Count and target encoding of ``pair_id``: the number of labelled days and the escalation rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, KEY, FeatureSpec
from pairsignal.functions.frames import UNBOUNDED_WINDOW, expanding_window
from pairsignal.operators.joins import broadcast_if_small
from pairsignal.settings import UNLABELLED_DAYS
from pairsignal.sources.scratch import materialize


def compute_pair_statistics(df: DataFrame) -> DataFrame:
    """Compute ``pair_days`` and ``pair_rate`` for each pair with at least one label."""
    labelled = df.filter("label IS NOT NULL")
    return labelled.groupBy("pair_id").agg(
        F.expr("count(*) AS pair_days"), F.expr("avg(label) AS pair_rate")
    )


def with_pair_statistics(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Left join the pair statistics, defaulting to zero for unseen pairs.

    The statistics grow with the number of pairs, so Spark decides by size whether to broadcast them. Rows
    from a panel are already partitioned by pair, and aren't shuffled again either way.
    """
    zero_filled = {
        name: F.expr(f"coalesce({name}, 0)") for name in ("pair_days", "pair_rate")
    }
    return df.join(statistics, "pair_id", "left").withColumns(zero_filled)


def build_training_matrix(
    features: DataFrame, spec: FeatureSpec = CURRENT_SPEC, is_stored: bool = False
) -> DataFrame:
    """Return the labelled rows of a feature table, with the model's input columns in order.

    The pair statistics use all of a pair's labels, including the row's own and later ones. This target
    leakage makes validation on the matrix optimistic; the purged folds avoid it.

    Rows from a panel are already partitioned by pair, so a window computes the statistics in the same pass. With
    ``is_stored``, only the statistics are materialized and joined in, which keeps the matrix cheap to re-read.
    """
    labelled = features.filter("label IS NOT NULL")
    if is_stored:
        statistics = materialize(
            compute_pair_statistics(labelled).withColumnRenamed("pair_id", "of_pair")
        )
        encoded = labelled.join(
            broadcast_if_small(statistics), F.expr("pair_id <=> of_pair"), "left"
        )
    else:
        encoded = labelled.selectExpr(
            "*",
            f"count(*) {UNBOUNDED_WINDOW} AS pair_days",
            f"avg(label) {UNBOUNDED_WINDOW} AS pair_rate",
        )
    return encoded.select(*KEY, *spec.model_features, "label")


def with_leak_free_encoding(df: DataFrame) -> DataFrame:
    """Compute point-in-time pair statistics from the labels known on each day, plus ``full_rate`` from all labels."""
    history_window = expanding_window(UNLABELLED_DAYS)
    return df.selectExpr(
        *KEY,
        f"count(label) {history_window} AS pair_days",
        f"coalesce(avg(label) {history_window}, 0) AS pair_rate",
        f"coalesce(avg(label) {UNBOUNDED_WINDOW}, 0) AS full_rate",
    )
