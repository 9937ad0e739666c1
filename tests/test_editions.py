"""Test that table overwrites are atomic for all of the library's readers and never delete files."""

from datetime import date

import pytest

from pairsignal.cli import main
from pairsignal.sources.archives import ARCHIVE_SCHEMA, read_archives
from pairsignal.sources.manifest import MANIFEST_SCHEMA, read_manifest
from pairsignal.sources.parquet import read_table, write_table
from pairsignal.streaming.runner import read_stream


def read_stored_ids(spark, path) -> list[int]:
    return sorted(
        row.id
        for row in read_table(spark, str(path), "id bigint", "the numbers").collect()
    )


def test_overwrite_preserves_existing_files_and_locate_prints_latest_version(
    spark, tmp_path, capsys
):
    write_table(spark.range(5), str(tmp_path))
    (tmp_path / "unrelated.txt").write_text("Not the library's own.")
    for count in (3, 0, 2):
        files_before = set(tmp_path.rglob("*"))
        assert write_table(spark.range(count), str(tmp_path)).count() == count
        assert read_stored_ids(spark, tmp_path) == list(
            range(count)
        ) and files_before < set(tmp_path.rglob("*"))
    assert main(["locate", "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(50).selectExpr("if(id = 40, raise_error('stopped'), id) AS id"),
            str(tmp_path),
        )
    assert read_stored_ids(spark, tmp_path) == [0, 1, 2]


def test_write_rejects_existing_file_as_output_path(spark, tmp_path):
    (path := tmp_path / "notes.txt").write_text("Keep this.")
    with pytest.raises(FileExistsError, match="is a file"):
        write_table(spark.range(1), str(path))
    assert path.read_text() == "Keep this."


@pytest.mark.parametrize(
    "schema, read, column",
    [(MANIFEST_SCHEMA, read_manifest, "line"), (ARCHIVE_SCHEMA, read_archives, "url")],
)
def test_feed_readers_return_latest_version_after_overwrite(
    spark, tmp_path, schema, read, column
):
    for value in ("old", "new"):
        write_table(spark.createDataFrame([{column: value}], schema), str(tmp_path))
    assert [row[column] for row in read(spark, str(tmp_path)).collect()] == ["new"]


def test_restarted_stream_resumes_with_latest_version(spark, tmp_path):
    source_path = f"{tmp_path}/source"
    processed_ids = []
    for start in (0, 10, 20):
        write_table(spark.range(start, start + 2), source_path)
        writer = read_stream(spark, source_path, "id bigint").writeStream.trigger(
            availableNow=True
        )
        batch_writer = writer.foreachBatch(
            lambda batch_df, _: processed_ids.extend(
                row.id for row in batch_df.collect()
            )
        )
        batch_writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert sorted(processed_ids) == [0, 1, 10, 11, 20, 21]
