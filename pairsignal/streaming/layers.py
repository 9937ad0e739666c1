"""Log-structured tables where each micro-batch appends only its own rows, regardless of table size."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.sources.parquet import column_names
from pairsignal.sources.versioned import VersionedTable

# Number of layers at one level that are compacted into a single layer at the next level.
FAN_IN = 8

MergeFunction = Callable[[DataFrame], DataFrame]
"""Merges several layers into one row per key, by combining partial aggregates or keeping the latest row."""


class LayeredTable(VersionedTable):
    """A versioned table whose partitions consist of layers that are merged on read by the ``fold`` function.

    After n batches, a row has been rewritten about log n times and a partition has about log n layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Column | None,
        fold: MergeFunction,
    ) -> None:
        super().__init__(spark, root, schema, partition_by)
        self._columns = column_names(schema)
        self._fold = fold

    def folded(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read and merge the layers of the given partitions, or of the whole table by default."""
        return self._fold(self.read(partitions))

    def append(self, df: DataFrame, is_gathered: bool = False, **notes: Any) -> None:
        """Append ``df`` as a new layer.

        The same commit compacts the newest ``FAN_IN`` layers of each partition if they are all at the same level.
        """
        levels = self.notes.get("levels", {})
        to_compact = {
            partition
            for partition, stack in levels.items()
            if stack[-FAN_IN:] == stack[-1:] * FAN_IN
        }
        if to_compact:
            df = self._fold(
                self.read(to_compact, newest=FAN_IN).unionByName(
                    df.select(*self._columns)
                )
            )

        def build_level_metadata(written_partitions: list[str]) -> dict[str, Any]:
            compacted = {
                partition: [*levels[partition][:-FAN_IN], levels[partition][-1] + 1]
                for partition in to_compact
            }
            return {
                "levels": levels
                | {
                    partition: [*levels.get(partition, ()), 0]
                    for partition in written_partitions
                }
                | compacted
            }

        self.commit(
            df,
            drop=to_compact,
            newest=FAN_IN,
            note_written=build_level_metadata,
            is_gathered=is_gathered and not to_compact,
            **notes
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``df``."""
        self.commit(df, drop=self.partitions, levels={}, **notes)


def latest_by_key(*key: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``batch`` for each key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*key).agg(
            *(F.max_by(name, "batch").alias(name) for name in df.drop(*key).columns)
        )
        return latest_df.select(*df.columns)

    return get_latest_records
