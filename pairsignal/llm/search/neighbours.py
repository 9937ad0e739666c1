"""Distributed k-NN search: run every query block against every index shard and merge the top-k results."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsignal.llm.search.multi_index import MultiIndex
from pairsignal.session import register_pickle_by_value
from pairsignal.sources.scratch import materialize_measured

register_pickle_by_value(__name__)

# A shard's lookup tables use about ten times as much memory as its codes.
SHARD_BYTES = 8 << 20
# Cap the result rows per query block, but keep enough queries in it to amortise building the lookup tables.
MAX_BLOCK_ANSWERS, MIN_BLOCK_QUERIES = 1 << 20, 64


def sign_code(vector: Column | str) -> Column:
    """Quantise a vector to a binary code: one bit per component, set if positive, zero-padded to whole bytes.

    Null and NaN components map to 0. A null or empty vector yields a null code.
    """

    def encode_hex_byte(byte_idx: Column) -> Column:
        components = (
            F.nanvl(F.get(vector, 8 * byte_idx + bit), F.lit(0)) for bit in range(8)
        )
        value = sum(
            F.when(component > 0, 128 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        )
        return F.lpad(F.hex(value), 2, "0")

    byte_indices = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indices, encode_hex_byte), "")),
    )


def nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the exact ``k`` nearest ``codes`` for each query by Hamming distance.

    Returns ``query_id``, a one-based ``rank``, the neighbour's id and ``distance``. Ties are broken by the
    smaller id, and a query present in ``codes`` matches itself. Rows with a null id or a null or empty code are
    dropped, and both inputs are deduplicated. A query id with several codes gets a separate ranking for each.
    Shorter codes are zero-padded and other columns are ignored. With fewer than ``k`` codes, all are returned.
    """
    # Only the k smallest ids per code can appear in a result. Tasks drop the rest before the shuffle.
    id_rank = F.dense_rank().over(Window.partitionBy("code").orderBy("id"))
    eligible = (
        _select_valid_codes(codes, id_col, code_col)
        .withColumn("place", id_rank)
        .filter(f"place <= {k}")
        .drop("place")
    )
    metrics = {
        "n_rows": F.count("*"),
        "n_bytes": F.coalesce(F.max(F.length("code")), F.lit(1)),
    }
    index_df, index_stats = materialize_measured(eligible.distinct(), **metrics)
    query_df, query_stats = materialize_measured(
        _select_valid_codes(queries, id_col, code_col).distinct(), **metrics
    )

    n_bytes = max(index_stats["n_bytes"], query_stats["n_bytes"])
    n_queries = query_stats["n_rows"]
    cores = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = index_stats["n_rows"] * n_bytes // shard_bytes + 1
    n_blocks = (
        max(
            n_queries * k // MAX_BLOCK_ANSWERS,
            min(cores // n_shards - 1, n_queries // MIN_BLOCK_QUERIES),
        )
        + 1
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "id",
            f"rpad(code, {n_bytes}, X'00') AS code",
            f"int(pmod(xxhash64(id, code), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        ).repartition(min(2 * n_shards * n_blocks, 16 * cores), "shard", "block")

    schema = f"query_id {query_df.dtypes[0][1]}, query_code binary, id {index_df.dtypes[0][1]}, distance int"
    matches = (
        bucket_and_replicate(query_df, "block", n_blocks, "shard", n_shards)
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(
                index_df, "shard", n_shards, "block", n_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(partial(_search_shard, k=k), schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_code").orderBy("distance", "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "distance"
    ).filter(f"rank <= {k}")


def _select_valid_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    return (
        df.select(id_col, code_col)
        .toDF("id", "code")
        .filter("id IS NOT NULL AND length(code) > 0")
    )


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    shard, k = shard.sort_by("id"), min(k, len(shard))
    row_indices, distances = np.empty((2, len(queries), k), np.int32)
    if row_indices.size:
        index = MultiIndex(_codes_to_matrix(shard))
        query_codes = _codes_to_matrix(queries)
        for i, (code, segment_values) in enumerate(
            zip(query_codes, index.segment_values(query_codes).T)
        ):
            row_indices[i], distances[i], _ = index.nearest(code, segment_values, k)
    repeated_queries = queries.take(np.repeat(np.arange(len(queries)), k))
    neighbours = {
        "id": shard["id"].take(row_indices.ravel()),
        "distance": distances.ravel(),
    }
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "query_code": repeated_queries["code"],
            **neighbours,
        }
    )


def _codes_to_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_numpy()), np.uint8).reshape(
        len(table), -1
    )
