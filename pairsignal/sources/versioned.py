"""A versioned Parquet table with atomic commits, used by the incremental and streaming jobs.

Spark's overwrite mode deletes the old files before the new ones are complete. Instead, each commit writes to
a new folder and then publishes a small metadata file listing the folders that make up the table::

    data/v7-<unique>/part=<partition>/*.parquet
    versions/0000000007.json

An interrupted job leaves the last committed version readable, and partitions unaffected by a commit are
never rewritten. Only one job may write to a table at a time.
"""

from collections import deque
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.errors import MissingInputError
from pairsignal.sources import files, journal
from pairsignal.sources.parquet import column_names
from pairsignal.sources.scratch import materialize_measured

# Files that a run has written and then replaced are retained for this many versions, for in-flight readers.
RETAINED_VERSIONS = 16

_PARTITION_PREFIX = "part="


class VersionedTable:
    """A table partitioned by the string value of the ``partition_by`` expression (a date, number or simple name).

    ``notes`` holds a job's progress metadata. It is committed atomically with the data, so the two stay consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema = schema
        self._partition = (F.lit(0) if partition_by is None else partition_by).cast(
            "string"
        )
        self._state = _read_latest_state(spark, self.root) or {
            "version": 0,
            "partitions": {},
            "notes": {},
        }
        self._own_folders: list[files.ManagedFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    @property
    def version(self) -> int:
        """The number of completed commits."""
        return self._state["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The progress metadata accumulated across commits."""
        return dict(self._state["notes"])

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._state["partitions"])

    def read(
        self, partitions: Iterable[str] | None = None, newest: int = 0
    ) -> DataFrame:
        """Read the current version, optionally limited to ``partitions`` and the last ``newest`` folders of each.

        The result is a snapshot, unaffected by later commits.
        """
        partition_map = self._state["partitions"]
        selected = partition_map if partitions is None else partitions
        return self._scan(
            (folder, name)
            for name in selected
            for folder in partition_map.get(name, [])[-newest:]
        )

    def commit(
        self,
        df: DataFrame,
        drop: Iterable[str] = (),
        newest: int = 0,
        note_written: Callable[[list[str]], dict[str, Any]] = lambda partitions: {},
        is_gathered: bool = False,
        **notes: Any,
    ) -> None:
        """Atomically truncate the partitions in ``drop``, append ``df`` and record ``notes``.

        If ``newest`` is nonzero, only that many of the latest folders are dropped from each of those partitions.
        ``note_written`` derives additional notes from the names of the written partitions. Set ``is_gathered``
        to skip the shuffle when each task already holds rows from only a few partitions.
        """
        folder = files.ManagedFolder(
            self.spark, f"{self.root}/data", f"v{self.version + 1}"
        )
        self._own_folders.append(folder)
        keyed = self._keyed(df if is_gathered else self.gather(df))
        keyed.write.mode("append").partitionBy("part").parquet(folder.path)
        written = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in files.list_names(self.spark, folder.path)
        ]

        partition_map = self._state["partitions"]
        retained = partition_map | {
            name: partition_map.get(name, [])[:-newest] for name in drop
        }
        partitions = retained | {
            name: [*retained.get(name, ()), folder.name] for name in written
        }
        self._state = journal.append_entry(
            self.spark,
            f"{self.root}/versions",
            after=self._state,
            schema=self._schema,
            partitions={
                name: folders for name, folders in partitions.items() if folders
            },
            notes=self.notes | notes | note_written(written),
        )
        self._remove_own_stale_folders()

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition key, so a small partition goes to one task and a large one is split across many."""
        return (
            df.withColumn("part", self._partition)
            .hint("rebalance", "part")
            .drop("part")
        )

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize incoming rows and return them with the names of the existing partitions they affect."""
        staged, metrics = materialize_measured(
            df, partitions=F.collect_set(self._partition)
        )
        return staged, sorted(set(metrics["partitions"]) & set(self.partitions))

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.select(*column_names(self._schema), self._partition.alias("part"))

    def _scan(self, locations: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [
            f"{self.root}/data/{folder}/{_PARTITION_PREFIX}{name}"
            for folder, name in locations
        ]
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _remove_own_stale_folders(self) -> None:
        self._recently_used.append(set().union(*self._state["partitions"].values()))
        in_use = set().union(*self._recently_used)
        for folder in self._own_folders:
            if folder.name not in in_use:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in in_use
        ]


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Return whether the path contains a versioned table."""
    return files.is_folder(spark, root) and files.exists(spark, f"{root}/versions")


def open_versioned(spark: SparkSession, root: str) -> VersionedTable:
    """Open an existing versioned table for reading."""
    return VersionedTable(spark, root, _read_committed_state(spark, root)["schema"])


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return open_versioned(spark, root).read()


def list_stale_folders(spark: SparkSession, root: str) -> list[str]:
    """List folders not referenced by the latest version: expired days, replaced data and aborted commits.

    A run only deletes files it wrote itself, so these are left for storage-level cleanup.
    """
    state = _read_committed_state(spark, root)
    return [
        f"{root}/data/{folder}/{name}"
        for folder in files.list_names(spark, f"{root}/data")
        if int(folder.partition("-")[0].removeprefix("v")) <= state["version"]
        for name in files.list_names(spark, f"{root}/data/{folder}")
        if folder
        not in state["partitions"].get(name.removeprefix(_PARTITION_PREFIX), ())
    ]


def _read_committed_state(spark: SparkSession, root: str) -> dict[str, Any]:
    state = _read_latest_state(spark, root)
    if state is None:
        raise MissingInputError(f"Can't find a finished table at {root}.")
    return state


def _read_latest_state(spark: SparkSession, root: str) -> dict[str, Any] | None:
    return journal.read_latest_entry(spark, f"{root}/versions")
