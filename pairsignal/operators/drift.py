"""Feature drift between the training rows and the most recent, still unlabelled days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.operators.ordering import range_partition
from pairsignal.settings import TOLERANCE
from pairsignal.sources.scratch import materialize

N_BINS = 10
# Lower bound on a bin's share, which keeps the population stability index finite when a bin is empty.
MIN_BIN_SHARE = 0.0001


def feature_drift(
    features: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Compute each feature's training and recent counts and means, and its population stability index (PSI).

    The PSI uses the training deciles as bins. The result is empty if either split is empty. Rows are
    pre-aggregated by value, so inactive days add very little cost.
    """
    values = ", ".join(f"'{name}', double({name})" for name in columns)
    value_counts = (
        features.select(
            is_training.alias("is_training"),
            F.expr(f"stack({len(columns)}, {values}) AS (feature, value)"),
        )
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(is_training) AS train"),
            F.expr("count_if(NOT is_training) AS recent"),
        )
    )
    partitioned = materialize(range_partition(value_counts, ["feature", "value"]))
    bin_index = " + ".join(
        f"int(value - cuts[{i}] > {TOLERANCE})" for i in range(N_BINS - 1)
    )
    splits = ("train", "recent")
    # The broadcast boundaries have one row per feature, and the result has one row per feature and bin.
    bins = (
        partitioned.join(
            F.broadcast(_compute_decile_boundaries(partitioned)), "feature"
        )
        .groupBy("feature", F.expr(f"{bin_index} AS bin"))
        .agg(
            *(F.expr(f"sum({split}) AS {split}") for split in splits),
            *(_stable_sum(split).alias(f"{split}_sum") for split in splits),
        )
    )
    share = f"greatest(try_divide({{0}}, sum({{0}}) OVER (PARTITION BY feature)), {MIN_BIN_SHARE}D) AS {{0}}_share"
    return (
        bins.selectExpr("*", *map(share.format, splits))
        .groupBy("feature")
        .agg(
            *(F.expr(f"sum({split}) AS n_{split}") for split in splits),
            *(
                F.expr(f"try_divide(sum({split}_sum), sum({split})) AS {split}_mean")
                for split in splits
            ),
            F.expr(
                "sum((recent_share - train_share) * ln(recent_share / train_share)) AS stability_index"
            ),
        )
        .filter("n_recent > 0")
    )


def _stable_sum(count_col: str) -> Column:
    """Sum ``value`` weighted by ``count_col``, adding the integer and fractional parts separately.

    Integer parts sum exactly, so the fractions aren't lost when large values cancel out.
    """
    parts = ("rint(value)", "(value - rint(value))")
    return F.expr(
        " + ".join(
            f"sum({part} * {count_col}) FILTER (WHERE {count_col} > 0)"
            for part in parts
        )
    )


def _compute_decile_boundaries(partitioned: DataFrame) -> DataFrame:
    """Compute each feature's training deciles. Prefix sums over range partitions avoid sorting a whole feature."""
    training = partitioned.filter("train > 0")
    range_sizes = training.groupBy("feature", "range_no").agg(
        F.expr("sum(train) AS size")
    )
    offsets = range_sizes.selectExpr(
        "feature",
        "range_no",
        "sum(size) OVER (PARTITION BY feature ORDER BY range_no) - size AS earlier",
        "sum(size) OVER (PARTITION BY feature) AS n_train",
    )
    # The offsets are safe to broadcast: at most one row per range, plus one per feature.
    ranked = training.join(F.broadcast(offsets), ["feature", "range_no"]).selectExpr(
        "*",
        "earlier + sum(train) OVER (PARTITION BY feature, range_no ORDER BY value) AS place",
    )
    boundaries = ", ".join(
        f"min(value) FILTER (WHERE place * {N_BINS} >= {k} * n_train)"
        for k in range(1, N_BINS)
    )
    return ranked.groupBy("feature").agg(F.expr(f"array({boundaries}) AS cuts"))
