"""Assign token pieces to their slots in the bin-packing plan and assemble them into sequences."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import SALTS_PER_PARTITION, unique_column_name
from pairsignal.llm.packing.planning import N_GROUPS, Run, plan_bins
from pairsignal.llm.packing.tokens import MAX_TOKENS
from pairsignal.operators.partitioning import get_shuffle_partitions
from pairsignal.sources.scratch import materialize

_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ("first_rank", "end_rank", "repeats", "first_sequence", "first_offset"),
        pa.int64(),
    )
)


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    n_groups: int = N_GROUPS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``. Pieces are laid out contiguously from offset 0.

    ``pieces`` must have the id column, ``piece`` and a ``length`` from 1 to ``max_tokens``. All rows are preserved,
    including duplicates, and existing ``sequence_id`` or ``offset`` columns are overwritten. Pieces of equal length
    are assigned to slots in a deterministic order, so the result doesn't depend on the partitioning. Only the
    length histogram is collected to the driver, and the size of the broadcast plan depends only on ``max_tokens``.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces)
    counts = dict(materialized.groupBy("length").count().collect())
    if not all(length and 0 < length <= max_tokens for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {max_tokens}.")
    rank_col = unique_column_name(materialized, "rank")
    slot_col = unique_column_name(materialized, "slot")
    slots = spark.createDataFrame(
        _build_slot_table(plan_bins(counts, max_tokens, n_groups))
    ).toDF("length", slot_col)
    rank, slot = F.col(rank_col), F.col(slot_col)
    joined = _rank_by_length(materialized, counts, id_col, rank_col).join(
        F.broadcast(slots), "length"
    )
    rank_in_slot = rank - slot.first_rank
    columns = {
        "sequence_id": slot.first_sequence
        + F.call_function("div", rank_in_slot, slot.repeats),
        "offset": slot.first_offset + rank_in_slot % slot.repeats * F.col("length"),
    }
    return (
        joined.filter((rank_in_slot >= 0) & (rank < slot.end_rank))
        .withColumns(columns)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    piece = F.struct("offset", F.col(id_col).alias("id"), "length", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _rank_by_length(
    pieces: DataFrame, counts: dict[int, int], id_col: str, rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths are sharded to avoid skewed window partitions."""
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)
    rows_per_shard = sum(counts.values()) // n_salts + 1
    shard_counts = (
        counts.get(length, 0) // rows_per_shard + 1
        for length in range(max(counts, default=0) + 1)
    )
    n_shards = F.expr(f"get(array({', '.join(map(str, shard_counts))}), int(length))")
    shard = unique_column_name(pieces, "shard")
    sharded = pieces.withColumn(shard, F.pmod(F.xxhash64(id_col, "piece"), n_shards))
    # Small enough to broadcast: at most one row per length plus n_salts additional rows.
    shard_offsets = (
        sharded.groupBy("length", shard)
        .count()
        .selectExpr(
            "length",
            shard,
            f"sum(count) OVER (PARTITION BY length ORDER BY {shard}) - count AS {rank_col}",
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", shard).orderBy(id_col, "piece", F.xxhash64("*"))
    )
    ranked = sharded.join(F.broadcast(shard_offsets), ["length", shard]).withColumn(
        rank_col, F.col(rank_col) + row_num - 1
    )
    return ranked.drop(shard)


def _build_slot_table(runs: list[Run]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to sequences and offsets."""
    lengths = []
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            first_rank = n_assigned[length]
            n_assigned[length] += run.n_bins * repeats
            lengths.append(length)
            slots.append(
                (first_rank, n_assigned[length], repeats, first_sequence, offset)
            )
            offset += length * repeats
        first_sequence += run.n_bins
    return pa.table(
        {"length": pa.array(lengths, pa.int64()), "slot": pa.array(slots, _SLOT_TYPE)}
    )
