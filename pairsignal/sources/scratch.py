"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``.

Results that are read more than once are materialized there. Unlike cached data, they survive executor loss,
and downstream steps get column pruning and accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from pairsignal.sources.files import ManagedFolder
from pairsignal.sources.parquet import write_measured, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_clean_up", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="pairsignal-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder under the shared folder. It is deleted no later than application exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "pairsignal")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return an unused path in a new scratch folder."""
    return f"{create_scratch_folder(spark).path}/{label}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Can also decorate a job that persists its output."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return write_table(rows, create_scratch_path(rows.sparkSession))


def materialize_measured(
    rows: DataFrame, *aliased: Column, **named: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect aggregate metrics in the same pass."""
    return write_measured(
        rows, create_scratch_path(rows.sparkSession), *aliased, **named
    )


def materialize_final(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    path = create_scratch_path(spark)
    with short_lived_scratch():
        return write_table(compute(), path)
