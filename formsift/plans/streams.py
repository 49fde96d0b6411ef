"""Structured Streaming jobs for incoming submissions.

Each job reads the files that land in the ``feed`` directory or, if none is given, replays the stored table to
backfill its output. It processes the available data and returns its table, unless the trigger interval ``every``
keeps it running. Rerunning with the same ``output`` resumes where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.models.bayes import Counts
from formsift.operators.features import (
    FeatureSpace,
    normalize_answer,
    featurize_responses,
    build_forest_features,
    with_dense_features,
)
from formsift.operators.labels import filter_labelled
from formsift.operators.scaling import Scaler
from formsift.plans.shared import (
    load_feature_space,
    fit_scaler,
    read_stop_words,
    load_stored_forest,
    load_stored_network,
)
from formsift.sources.csv_files import ranges_to_uploads, stream_ranges
from formsift.sources.exports import read_all_loaded, filter_new_uploads, write_records
from formsift.sources.outputs import Output, Version, resolve_output
from formsift.sources.tables import Tables, read_table
from formsift.streaming.export_table import ExportTable
from formsift.streaming.feeds import (
    deduplicate_stream,
    replay_table_as_stream,
    stream_table_folder,
)
from formsift.streaming.rare import release_non_unique_answers
from formsift.streaming.runner import append_stream, merge_stream

# Compact the Bayes counts into a full snapshot after this many batches, to keep reads cheap.
BATCHES_PER_SNAPSHOT = 20


def _read_submission_stream(
    spark: SparkSession, data: Tables, output: Output, feed: str | None
) -> DataFrame:
    if feed:
        stream = stream_table_folder(spark, "submissions", feed)
    else:
        stream = replay_table_as_stream(
            read_table(spark, data, "submissions"), "submissions", output / "replay"
        )
    return deduplicate_stream(stream, "submission_id")


def _read_export_stream(
    spark: SparkSession, data: Tables, output: Output, feed: str | None
) -> DataFrame:
    if feed:
        return stream_ranges(spark, feed)
    if "path" in (response_files := read_table(spark, data, "response_files")).columns:
        raise ValueError("give a folder of CSV files to this job as its feed")
    return replay_table_as_stream(response_files, "response_files", output / "replay")


def _get_pinned_feature_space(
    spark: SparkSession, data: Tables, output: Output
) -> FeatureSpace:
    """Return the feature space pinned on the first run, so that keyword list changes cannot shift feature indices."""
    space_dir = output / "space"
    if space_dir.versions():
        return FeatureSpace.load(space_dir.latest())
    space = load_feature_space(spark, data)
    with space_dir.new_version() as version:
        space.save(version)
    return space


def stream_ingest_files(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each CSV export once as it lands, and quarantine malformed files and records with a reason.

    A modified file resent under the same name counts as a new upload, so files must be written atomically.
    """
    output_dir = resolve_output(spark, output)

    def load_batch(batch: DataFrame, version: Version) -> None:
        write_records(
            filter_new_uploads(ranges_to_uploads(batch) if feed else batch, output_dir),
            version,
        )

    merge_stream(
        _read_export_stream(spark, data, output_dir, feed),
        output_dir,
        load_batch,
        every,
    )
    return read_all_loaded(output_dir).responses


def stream_resent_exports(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the response table in sync with exports that sites correct and resend under the same name.

    Each export's rows come from its latest non-rejected upload, ordered by ``file_id`` for the stored table
    and by modification time for a directory. Malformed files and records are quarantined with a reason.
    """
    table = ExportTable(resolve_output(spark, output))

    def merge_batch(batch: DataFrame, version: Version) -> None:
        if feed:
            uploads = ranges_to_uploads(batch).withColumn("sent", F.col("modified"))
        else:
            content_id = F.xxhash64("file_name", F.sha2("content", 256))
            uploads = batch.withColumns(
                {"sent": F.col("file_id"), "file_id": content_id}
            )
        table.merge(uploads, version)

    merge_stream(
        _read_export_stream(spark, data, table.output, feed),
        table.output,
        merge_batch,
        every,
    )
    return table.responses()


def stream_features(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming submissions and append their feature vectors to a table."""
    output_dir = resolve_output(spark, output)
    space = _get_pinned_feature_space(spark, data, output_dir)
    features = featurize_responses(
        _read_submission_stream(spark, data, output_dir, feed),
        space,
        ["submission_id", "row_id", "label"],
    )
    return with_dense_features(
        append_stream(features, output_dir, "features", every), space.size
    )


def stream_mlp_scores(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming submissions with the stored network. The scaler is fitted on the responses once and reused."""
    output_dir = resolve_output(spark, output)
    space = _get_pinned_feature_space(spark, data, output_dir)
    if not output_dir.versions():
        output_dir.write("scaler", fit_scaler(spark, data, space).to_table(spark))
    model = load_stored_network(
        spark, data, Scaler.from_table(output_dir.read("scaler"))
    )
    features = featurize_responses(
        _read_submission_stream(spark, data, output_dir, feed), space, ["submission_id"]
    )
    return append_stream(model.predict(features), output_dir, "predictions", every)


def stream_forest_daily_accuracy(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of daily prediction counts and accuracy for the stored forest.

    Each submission counts toward the date it was sent, however late it arrives.
    """
    output_dir = resolve_output(spark, output)
    space = _get_pinned_feature_space(spark, data, output_dir)
    sent_date = F.to_date(F.coalesce("submitted_at", "received_at"))
    submissions = _read_submission_stream(spark, data, output_dir, feed).withColumn(
        "sent_date", sent_date
    )
    forest = load_stored_forest(spark, data, space)
    group_keys = ["sent_date", "predicted"]
    is_correct = F.col("label") == F.col("predicted")
    counts = {
        "n_forms": F.count("*"),
        "n_labelled": F.count("label"),
        "n_correct": F.count_if(is_correct),
    }
    schema = "sent_date date, predicted string, n_forms bigint, n_labelled bigint, n_correct bigint"

    def read_daily_totals() -> DataFrame:
        return output_dir.read_all("daily", schema, output_dir.versions()[-1:])

    def merge_batch(batch: DataFrame, version: Version) -> None:
        combined = read_daily_totals().union(
            forest.predict(batch).groupBy(group_keys).agg(*counts.values())
        )
        version.write(
            "daily",
            combined.groupBy(group_keys).agg(
                *[F.sum(name).alias(name) for name in counts]
            ),
        )

    merge_stream(
        build_forest_features(
            submissions, space, ["submission_id", "sent_date", "label"]
        ),
        output_dir,
        merge_batch,
        every,
    )
    return read_daily_totals().withColumn(
        "share_correct", F.try_divide("n_correct", "n_labelled")
    )


def stream_bayes_counts(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update a stored Naive Bayes model's counts with each labelled submission.

    The initial counts match those of ``bayes_fit``, and ``bayes_predict`` can use them at any time.
    Between snapshots, each batch writes only its own counts as a delta.
    """
    output_dir = resolve_output(spark, output)
    stop_words = read_stop_words(spark, data)
    if not output_dir.versions():
        with output_dir.new_version(0) as initial_version:
            Counts.of(read_table(spark, data, "responses"), stop_words).save(
                initial_version
            )

    def merge_batch(batch: DataFrame, version: Version) -> None:
        if version.number % BATCHES_PER_SNAPSHOT:
            Counts.of(batch, stop_words).save(version, added=True)
        else:
            (Counts.load(output_dir) + Counts.of(batch, stop_words)).save(version)

    merge_stream(
        filter_labelled(_read_submission_stream(spark, data, output_dir, feed)),
        output_dir,
        merge_batch,
        every,
    )
    return Counts.load(output_dir).with_label_totals()


def stream_rare_answer_filter(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit incoming submissions, buffering any with a unique movie answer until that answer occurs a second time."""
    output_dir = resolve_output(spark, output)
    movie = normalize_answer("q5").alias("movie")
    submissions = _read_submission_stream(spark, data, output_dir, feed).select(
        "submission_id", movie, "label"
    )
    return release_non_unique_answers(
        submissions, "submission_id", "movie", output_dir, every
    )
