"""Event tables that are updated incrementally instead of being rebuilt on every run."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pairsignal.functions.checksums import DELIVERY_KEY, checksum
from pairsignal.functions.clock import utc_day, utc_midnight
from pairsignal.functions.parsing import parse_day
from pairsignal.jobs.outcome import JobResult, finish_job
from pairsignal.operators.cleaning import (
    REJECTION_REASONS,
    get_rejected_events,
    select_events,
)
from pairsignal.operators.partitioning import batch_keys_by_size
from pairsignal.settings import Lookback
from pairsignal.sources.events import (
    NEWS_EVENT_TYPES,
    NEWS_EVENT_SCHEMA,
    ActorSource,
    read_events,
    read_watched,
)
from pairsignal.sources.parquet import Source, write_measured
from pairsignal.sources.scratch import (
    materialize,
    materialize_measured,
    short_lived_scratch,
)
from pairsignal.sources.versioned import VersionedTable

LATEST_EVENTS_SCHEMA = f"{NEWS_EVENT_SCHEMA}, first_published_at timestamp"

# Number of event ids per range partition. The feed assigns ids sequentially, so a batch touches only
# a few ranges, and only those are rewritten regardless of how large the history grows.
IDS_PER_RANGE = 1 << 22

# Maximum number of duplicate ids to broadcast. Broadcasting lets all other rows bypass the merge.
BROADCAST_IDS = 2_000_000

# An event that reappears in a later month of the run is staged in a partition named after that month, not in its id range.
_PENDING_PREFIX = "until-"


def quarantine_events(
    spark: SparkSession,
    events: Source,
    watched: ActorSource,
    lookback: Lookback,
    output: str,
) -> JobResult:
    """Write the full rows rejected by cleaning with their rejection reason, and report the count per reason."""
    rejected_df = get_rejected_events(
        read_events(spark, events), read_watched(spark, watched), lookback
    )
    count_exprs = {
        reason: F.expr(f"count_if(reason = '{reason}')") for reason in REJECTION_REASONS
    }
    stored_df, counts = write_measured(rejected_df, output, **count_exprs)
    return finish_job("quarantine", stored_df, **counts)


def upsert_events(
    spark: SparkSession, events: Source, store: str, ids_per_range: int = IDS_PER_RANGE
) -> JobResult:
    """Upsert events into a table of each event's latest version, one UTC publication month at a time.

    The upsert is idempotent and independent of batch order. Each batch is tracked by a checksum of its keys,
    so a restart skips completed batches but reprocesses any month that has changed.
    """
    id_range = F.expr(f"event_id DIV {ids_per_range}")
    table = VersionedTable(
        spark,
        store,
        LATEST_EVENTS_SCHEMA,
        F.coalesce("waits_in", id_range.cast("string")),
    )
    if table.version and table.notes.get("ids_per_range") != ids_per_range:
        raise ValueError(
            f"The store at {store} wasn't made with ranges of {ids_per_range} ids."
        )

    versions_df = read_events(spark, events).withColumn(
        "first_published_at", F.col("published_at")
    )
    months = _monthly_batches(versions_df, id_range)
    merged_checksums = table.notes.get("months", {})
    pending_months = [
        month for month in months if merged_checksums.get(month.name) != month.checksum
    ]
    if pending_months:
        _merge_months(
            table, versions_df, pending_months, id_range, ids_per_range=ids_per_range
        )
    return finish_job(
        "upsert",
        table.read(),
        batches_merged=len(pending_months),
        batches_skipped=len(months) - len(pending_months),
    )


def roll_event_window(
    spark: SparkSession,
    events: Source,
    watched: ActorSource,
    lookback: Lookback,
    store: str,
) -> JobResult:
    """Advance a rolling window of raw events, partitioned by event date, so that it matches a full rebuild.

    ``events`` must contain the full history, and each day's checksum is compared with the stored one. If a day
    has only gained newly published rows, they are appended as new files. Any other change, such as a late batch,
    rewrites the day's partition. Days before the cutoff are dropped, and all others are left untouched. Returns
    the before, added, expired and after row counts for each day.
    """
    table = VersionedTable(spark, store, NEWS_EVENT_SCHEMA, F.col("event_date"))
    last_run = date.fromisoformat(table.notes["run_date"]) if table.version else None
    if last_run and (
        lookback.run_date < last_run or lookback.cutoff_text < table.notes["cutoff"]
    ):
        raise ValueError(
            f"The window at {store} stands at {last_run} and can only move forward."
        )

    published_df = read_events(spark, events).filter(
        _is_published_by(lookback.run_date)
    )
    selected_df = select_events(published_df, read_watched(spark, watched), lookback)
    stored_checksums = table.notes.get("checksums", {})
    up_to_watermark = (
        f"published_at <= timestamp_micros({table.notes.get('published_through', 0)})"
    )
    daily_stats = (
        selected_df.groupBy("event_date")
        .agg(
            checksum(*DELIVERY_KEY).alias("whole"),
            checksum(*DELIVERY_KEY, where=up_to_watermark).alias("old"),
            F.expr("unix_micros(max(published_at)) AS newest"),
        )
        .collect()
    )
    metadata = {
        "checksums": {day.event_date: day.whole for day in daily_stats},
        "published_through": max((day.newest for day in daily_stats), default=0),
        "run_date": str(lookback.run_date),
        "cutoff": lookback.cutoff_text,
    }
    retained_partitions = [
        day.event_date
        for day in daily_stats
        if day.old and day.old == stored_checksums.get(day.event_date)
    ]
    dropped_partitions = set(table.partitions) - set(retained_partitions)

    before_df = table.read()
    replaced_df = table.read(dropped_partitions)
    if metadata != table.notes:
        table.commit(
            selected_df.filter(
                ~(
                    F.expr(up_to_watermark)
                    & F.col("event_date").isin(retained_partitions)
                )
            ),
            drop=dropped_partitions,
            **metadata,
        )
    key_cols = ("event_date", *DELIVERY_KEY)
    changes_df = _summarise_window_changes(
        before_df,
        replaced_df.select(*key_cols).exceptAll(
            table.read(dropped_partitions).select(*key_cols)
        ),
        table.read(),
    )
    n_expired = len(dropped_partitions - metadata["checksums"].keys())
    return finish_job(
        "roll",
        changes_df,
        days_stored=len(daily_stats),
        days_expired=n_expired,
        days_redone=len(dropped_partitions) - n_expired,
    )


def _is_published_by(day: date) -> Column:
    return F.col("published_at") < utc_midnight(day + timedelta(1))


def _publication_month() -> Column:
    return F.trunc(utc_day("published_at"), "month")


def _is_published_in(*months: Row) -> str:
    return " OR ".join(
        f"published_at BETWEEN timestamp_micros({month.low}) AND timestamp_micros({month.high})"
        for month in months
    )


def _monthly_batches(events: DataFrame, id_range: Column) -> list[Row]:
    """Return the min and max timestamps, checksum and id ranges of each publication month, in chronological order."""
    months_df = events.groupBy(_publication_month().cast("string").alias("name")).agg(
        F.expr("unix_micros(min(published_at)) AS low"),
        F.expr("unix_micros(max(published_at)) AS high"),
        checksum(*DELIVERY_KEY).alias("checksum"),
        F.collect_set(id_range).alias("ranges"),
    )
    return sorted(months_df.collect(), key=lambda month: month.low)


@short_lived_scratch()
def _merge_months(
    table: VersionedTable,
    events: DataFrame,
    months: list[Row],
    id_range: Column,
    **notes: int,
) -> None:
    """Commit monthly batches in order. Ids are compared once, and a range is rewritten only to replace a row in it."""
    # Rows staged by an interrupted run go into the first batch, since this run may process different months.
    leftover_partitions = {
        name for name in table.partitions if name.startswith(_PENDING_PREFIX)
    }
    incoming_df = events.filter(_is_published_in(*months)).select(
        "event_id", _publication_month().alias("month")
    )
    incoming_df = incoming_df.union(
        table.read(leftover_partitions).select(
            "event_id", F.lit(months[0].name).cast("date")
        )
    )
    stored_df = table.read(
        {str(range_id) for month in months for range_id in month.ranges}
    )

    month_filters = [F.col("month") == month.name for month in months]
    duplicate_ids_df, metrics = materialize_measured(
        _find_duplicate_ids(stored_df, incoming_df),
        n_ids=F.array(*map(F.count_if, month_filters)),
        ranges=F.array(
            *(
                F.collect_set(F.when(in_month & F.col("is_in_range"), id_range))
                for in_month in month_filters
            )
        ),
    )
    rewritten_ranges = {
        month.name: set(map(str, ranges))
        for month, ranges in zip(months, metrics["ranges"], strict=True)
    }
    replaced_partitions = {
        name: ranges | {f"{_PENDING_PREFIX}{name}"}
        for name, ranges in rewritten_ranges.items()
    }

    # Group months whose duplicate ids fit in one broadcast, so their versions are resolved in a single pass.
    for month_indices, n_ids in batch_keys_by_size(
        dict(enumerate(metrics["n_ids"])), BROADCAST_IDS
    ):
        month_group, use_broadcast = [
            months[index] for index in month_indices
        ], n_ids <= BROADCAST_IDS
        if use_broadcast:
            existing_df = table.read(
                leftover_partitions.union(
                    *(replaced_partitions[month.name] for month in month_group)
                )
            )
            revisions_df = materialize(
                _resolve_versions_by_month(
                    existing_df, events, duplicate_ids_df, month_group
                )
            )
        for month in month_group:
            in_month, dropped_partitions = (
                F.col("month") == month.name,
                leftover_partitions | replaced_partitions[month.name],
            )
            batch_df = events.filter(_is_published_in(month))
            if use_broadcast:
                batch_df, ranges = (
                    batch_df.unionByName(table.read(leftover_partitions)),
                    rewritten_ranges[month.name],
                )
                merged_df = _merge_versions(
                    table,
                    ranges,
                    batch_df,
                    duplicate_ids_df.filter(in_month),
                    revisions_df.filter(in_month),
                )
            else:
                latest_df = _newest_versions(
                    table.read(dropped_partitions).unionByName(batch_df)
                )
                staged_ids_df = (
                    duplicate_ids_df.filter(in_month)
                    .filter("waits_in IS NOT NULL")
                    .select("event_id", "waits_in")
                )
                merged_df = table.gather(
                    latest_df.join(staged_ids_df, "event_id", "left")
                )
            merged_checksums = {
                **table.notes.get("months", {}),
                month.name: month.checksum,
            }
            table.commit(
                merged_df,
                drop=dropped_partitions,
                is_gathered=True,
                months=merged_checksums,
                **notes,
            )
            leftover_partitions = set()


def _find_duplicate_ids(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per event id and arrival ``month`` for events with multiple versions.

    ``is_merged`` means the event may have multiple versions by that month, and ``is_in_range`` that one is stored
    in its range partition. ``waits_in`` names its staging partition if a later month contains another version.
    """
    ids_df = incoming_df.unionByName(
        stored_df.select("event_id"), allowMissingColumns=True
    )
    counts_df = ids_df.groupBy("event_id").agg(
        F.expr("count(*) AS n_versions"),
        F.expr("any(month IS NULL) AS is_stored"),
        F.expr("sort_array(collect_set(month)) AS months"),
    )
    by_month_df = counts_df.filter("n_versions > 1").selectExpr(
        "*", "posexplode(months) AS (n_earlier, month)"
    )
    return by_month_df.selectExpr(
        "event_id",
        "month",
        "n_earlier > 0 OR n_versions > size(months) AS is_merged",
        "n_earlier = 0 AND is_stored AS is_in_range",
        f"if(event_id IS NULL, NULL, concat('{_PENDING_PREFIX}', get(months, n_earlier + 1))) AS waits_in",
    ).sortWithinPartitions("month")


def _resolve_versions_by_month(
    stored_df: DataFrame,
    events: DataFrame,
    duplicate_ids_df: DataFrame,
    months: list[Row],
) -> DataFrame:
    """For events merged in any of ``months``, return the latest version as of each ``month`` in which one arrives."""
    to_merge_df = duplicate_ids_df.filter(
        F.col("is_merged") & F.col("month").between(months[0].name, months[-1].name)
    )
    ids_df = F.broadcast(to_merge_df.selectExpr("event_id AS repeated_id"))
    incoming_df = events.filter(_is_published_in(*months)).withColumn(
        "month", _publication_month()
    )
    versions_df = stored_df.withColumn(
        "month", F.lit(months[0].name).cast("date")
    ).unionByName(incoming_df)
    monthly_df = _newest_versions(
        versions_df.join(ids_df, F.expr("event_id <=> repeated_id"), "semi")
    )
    # Rows with a null id are merged only within their month.
    running_window = (
        "OVER (PARTITION BY event_id, if(event_id IS NULL, month, NULL) ORDER BY month)"
    )
    snapshots_df = monthly_df.selectExpr(
        "month",
        f"max_by(struct({', '.join(NEWS_EVENT_TYPES)}), published_at) {running_window} AS newest",
        f"min(first_published_at) {running_window} AS first_published_at",
    )
    return snapshots_df.select(
        "month", "newest.*", "first_published_at"
    ).sortWithinPartitions("month")


def _merge_versions(
    table: VersionedTable,
    ranges: set[str],
    batch: DataFrame,
    duplicate_ids_df: DataFrame,
    revisions_df: DataFrame,
) -> DataFrame:
    """Merge a batch with the stored rows of the given id ranges and return the rows to write.

    Events flagged ``is_merged`` in ``duplicate_ids_df`` are replaced by ``revisions_df``, without shuffling stored rows.
    """
    ids_df = F.broadcast(
        duplicate_ids_df.selectExpr("event_id AS repeated_id", "is_merged", "waits_in")
    )

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.join(ids_df, F.expr("event_id <=> repeated_id"), "left").filter(
            "is_revision = (is_merged IS TRUE)"
        )

    stored_df, batch = (
        df.withColumn("is_revision", F.lit(False)) for df in (table.read(ranges), batch)
    )
    added_df = batch.unionByName(
        revisions_df.drop("month").withColumn("is_revision", F.lit(True))
    )
    return drop_superseded(stored_df).unionByName(
        table.gather(drop_superseded(added_df))
    )


def _newest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version, keyed by event id and any columns outside the store's schema.

    Uses an aggregate rather than a window so that partial aggregation collapses duplicates before the shuffle.
    """
    value_cols = [name for name in NEWS_EVENT_TYPES if name != "event_id"]
    key_cols = versions.drop(*value_cols, "first_published_at").columns
    latest_df = versions.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({', '.join(value_cols)}), published_at) AS newest"),
        F.expr("min(first_published_at) AS first_published_at"),
    )
    return latest_df.select(*key_cols, "newest.*", "first_published_at")


def _summarise_window_changes(
    before: DataFrame, expired: DataFrame, after: DataFrame
) -> DataFrame:
    dfs_by_state = {"before": before, "expired": expired, "after": after}
    tagged_dfs = (
        df.selectExpr("event_date", f"'{state}' AS state")
        for state, df in dfs_by_state.items()
    )
    combined_df = reduce(DataFrame.union, tagged_dfs)
    daily_counts_df = combined_df.groupBy("event_date").agg(
        *(F.expr(f"count_if(state = '{state}') AS n_{state}") for state in dfs_by_state)
    )
    n_added = F.expr("n_after - n_before + n_expired AS n_added")
    return daily_counts_df.select(
        parse_day("event_date").alias("event_date"),
        "n_before",
        n_added,
        "n_expired",
        "n_after",
    )
