from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custodymart import session
from custodymart.session import checkpointed, shared_folder
from custodymart.sources.export import write_flat_export, read_export, replace_export
from custodymart.sources.store import (
    VersionedFolder,
    read_stored_table,
    overwrite_table,
)
from tests.support.compare import assert_same_rows


def test_overwrite_replaces_rows_and_schema_when_reading_from_same_table(
    spark, tmp_path
):
    old_df = overwrite_table(spark.range(3), str(tmp_path), "numbers")
    overwrite_table(
        old_df.filter("id > 0").select(F.col("id").cast("string").alias("text")),
        str(tmp_path),
        "numbers",
    )
    current_df = read_stored_table(spark, str(tmp_path), "numbers")
    assert current_df.columns == ["text"]
    assert_same_rows(current_df, [("1",), ("2",)])
    assert old_df.count() == 3


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="gave up"):
        overwrite_table(
            spark.range(9).filter("id < 8 OR raise_error('gave up') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert read_stored_table(spark, str(tmp_path), "numbers").count() == 3


def test_resumed_version_ignores_files_from_interrupted_write(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    partial_file = Path(folder.begin(name="nightly").path, "numbers", "part-0.parquet")
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated Parquet file left behind by a killed writer.
    partial_file.write_bytes(b"PAR1")

    resumed = folder.begin(name="nightly")
    assert resumed.folder_of("numbers") is None
    resumed.write("numbers", spark.range(2))
    resumed.publish()
    assert folder.current().read("numbers").count() == 2
    assert partial_file.exists()


def test_append_is_idempotent_per_version_number(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in (0, 1, 1):
        with folder.publishing(version_number) as version:
            version.write("numbers", spark.range(version_number, version_number + 1))
    folder.begin(2).write("numbers", spark.range(2, 3))
    assert_same_rows(folder.read_appended("numbers"), [(0,), (1,)])


def test_exports_drop_geometry_and_preserve_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        '"',
        '""',
        'a,"b"',
        "line\nbreak\r\nand\rmore",
        "back\\slash\\",
        "#1",
        "007",
        "Peña",
    ]
    schema = "text string, x double, geometry_a binary"
    df = spark.createDataFrame([(text, 0.1 + 0.2, b"\x01") for text in texts], schema)
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(2):
        with folder.publishing() as version:
            write_flat_export(df, version)
    expected_df = df.drop("geometry_a")
    for file_format in ("parquet", "csv", "json"):
        assert_same_rows(
            read_export(folder.current(), file_format, expected_df.schema), expected_df
        )


def test_replaced_export_has_no_duplicates_when_read_directly(spark, tmp_path):
    for row_count in (5, 3):
        replace_export(spark.range(row_count), str(tmp_path))
    for file_format in ("parquet", "csv", "json"):
        exported_df = spark.read.load(
            str(tmp_path / file_format), file_format, "id long", header=True
        )
        assert_same_rows(exported_df, [(0,), (1,), (2,)])
    [archived_dir] = tmp_path.glob("_replaced/*/parquet")
    assert spark.read.parquet(str(archived_dir)).count() == 5


def test_export_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    with pytest.raises(FileExistsError):
        replace_export(spark.range(1), str(tmp_path))


def test_checkpoints_are_written_to_shared_folder(spark):
    files = checkpointed(spark.range(1)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_scratch_deletes_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    checkpointed_df = checkpointed(spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    with session.temporary_scratch(spark):
        session.run_in_parallel(spark, checkpointed, [checkpointed_df, checkpointed_df])
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
