from pathlib import Path

import pytest
from formsift.sources.outputs import (
    release_materialized,
    materialize,
    resolve_output,
    scratch_path,
)
from formsift.streaming.runner import merge_stream


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_uncommitted_version_is_never_read(spark, tmp_path):
    output = resolve_output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    output.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), output.new_version() as version:
        version.write("numbers", spark.range(100))
        raise KeyboardInterrupt
    assert output.read("numbers").count() == 3
    output.write("numbers", spark.range(5))
    assert (
        output.read("numbers").count(),
        output.read_all("numbers", "id bigint").count(),
    ) == (5, 8)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "table").startswith(checkpoint_dir)
    assert scratch_path(spark, "table") != scratch_path(spark, "table")


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    output_df = resolve_output(spark, str(tmp_path)).write("numbers", spark.range(3))
    files = [get_first_input_file(scratch_df), get_first_input_file(output_df)]
    release_materialized(scratch_df.filter("id > 0"), output_df, None)
    assert [file.exists() for file in files] == [True, True]
    release_materialized(scratch_df, scratch_df)
    assert [file.exists() for file in files] == [False, True]


def test_stream_deletes_scratch_tables_of_completed_batches(spark, tmp_path):
    spark.range(0, 4, 1, 2).write.parquet(str(tmp_path / "feed"))
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    output = resolve_output(spark, str(tmp_path / "out"))
    files = []

    def merge_batch(batch_df, version):
        materialized_df = materialize(batch_df)
        files.append(get_first_input_file(materialized_df))
        version.write("numbers", materialized_df)

    merge_stream(stream_df, output, merge_batch)
    assert output.read_all("numbers", "id bigint").count() == 4
    assert [file.exists() for file in files] == [False, False]
