"""Test CSV import and export, versioned tables and scratch storage."""

import random
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pairsignal import MissingInputError
from pairsignal.sources import files, scratch, versioned
from pairsignal.sources.csv import write_csv
from pairsignal.sources.events import EVENT_COLUMNS, FEED_COLUMN_NAMES, read_events
from pairsignal.sources.versioned import VersionedTable, read_versioned
from tests.sample_data import make_event, make_utc_timestamp
from tests.support import assert_same_rows, make_df


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic values that stress CSV quoting, escaping and encoding.
    tokens = [*" ,'\"\\\n\r\t#ü𝐀0\ufeff\x00\x1a\x85", '""', "\r\n", "NaN", "null"]
    rng, day = random.Random(1), date(2024, 3, 1)
    rows = [
        make_event(0, day, source_url="x" * 100_000),
        make_event(1, day, **dict.fromkeys(EVENT_COLUMNS)),
    ]
    for i in range(3000):
        fields = {
            name: "".join(rng.choices(tokens, k=rng.randrange(4)))
            for name in (*EVENT_COLUMNS, "source_url")
        }
        rows.append(
            make_event(
                i,
                day,
                published_at=make_utc_timestamp(day) + timedelta(microseconds=i),
                **fields,
            )
        )
    for _ in range(2):
        write_csv(make_df(spark, "news_events", rows).repartition(3), str(tmp_path))
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_events(spark, str(tmp_path)), expected)


def test_reads_csv_with_feed_column_names_in_any_order(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        ",".join(reversed(FEED_COLUMN_NAMES)) + "\n-6,2,-5,4,CCC,AAA,20240301\n"
    )
    rows = read_events(spark, f"{tmp_path}/raw.csv").select(*EVENT_COLUMNS).collect()
    assert rows == [("20240301", "AAA", "CCC", "4", "-5", "2", "-6")]


def test_read_events_raises_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw events"):
        read_events(spark, f"{tmp_path}/raw.csv")
    (tmp_path / "raw.csv").write_text(",".join(EVENT_COLUMNS[:-1]) + "\n")
    with pytest.raises(MissingInputError, match="tone"):
        read_events(spark, f"{tmp_path}/raw.csv")


def numbers_table(spark, folder) -> VersionedTable:
    return VersionedTable(spark, str(folder), "id bigint", F.expr("id DIV 10"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_commit_drops_partitions_and_appends_rows_atomically(spark, tmp_path):
    table = numbers_table(spark, tmp_path)
    assert ids(table.read()) == []
    table.commit(spark.range(8, 12), step=1)
    first_version_df = table.read()
    table.commit(spark.range(19, 21), drop=["0"], other="note")

    reopened = numbers_table(spark, tmp_path)
    assert (reopened.version, reopened.partitions, reopened.notes) == (
        2,
        ["1", "2"],
        {"step": 1, "other": "note"},
    )
    assert ids(read_versioned(spark, str(tmp_path))) == [10, 11, 19, 20]
    assert ids(reopened.read(["2", "7"])) == [20]
    assert ids(first_version_df) == [8, 9, 10, 11]


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = numbers_table(spark, tmp_path)
    table.commit(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(50).selectExpr("if(id = 40, raise_error('stopped'), id) AS id"),
            drop=["0"],
        )
    assert ids(read_versioned(spark, str(tmp_path))) == [0, 1, 2]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = numbers_table(spark, tmp_path)
    second_writer = numbers_table(spark, tmp_path)
    first_writer.commit(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.commit(spark.range(5))
    assert ids(read_versioned(spark, str(tmp_path))) == [0]


def test_writer_deletes_only_its_own_stale_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 2)
    numbers_table(spark, tmp_path).commit(spark.range(1))
    table = numbers_table(spark, tmp_path)
    for n_rows in (2, 3, 4):
        table.commit(spark.range(n_rows), drop=table.partitions)
    assert sorted(
        folder.name.split("-")[0] for folder in (tmp_path / "data").iterdir()
    ) == ["v1", "v3", "v4"]
    assert [
        path.split("/")[-2][:2]
        for path in versioned.list_stale_folders(spark, str(tmp_path))
    ] == ["v1", "v3"]


def test_materialize_writes_to_configured_checkpoint_directory(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            scratch.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.short_lived_scratch():
        scoped_files = scratch.materialize(spark.range(2)).inputFiles()
    assert scoped_files and not any(files.exists(spark, file) for file in scoped_files)
    assert ids(outer_df) == [0]


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
