"""Feature tables: engineered feature vectors and the model-specific training inputs derived from them."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.numbers import extract_counts, extract_prices
from formsift.operators import labels
from formsift.operators.cleaning import prepare_columns
from formsift.operators.features import (
    FeatureSpace,
    featurize_responses,
    with_dense_features,
)
from formsift.operators.parsing import parse_quantities
from formsift.operators.scaling import (
    compute_correlations,
    standardize,
    write_standardized,
)
from formsift.plans.shared import (
    load_feature_space,
    fit_scaler,
    build_forest_inputs,
    build_network_inputs,
)
from formsift.sources.exports import RECORD_KEY, load_uploads
from formsift.sources.outputs import Output, materialize, resolve_output
from formsift.sources.tables import Tables, read_responses, read_submissions, read_table
from formsift.sources.workbooks import load_workbooks, get_latest_keyword_lists
from formsift.streaming.feature_table import FeatureTable


def _write_features(
    features: DataFrame, space: FeatureSpace, output: Output
) -> DataFrame:
    with output.new_version() as version:
        space.save(version)
        return with_dense_features(version.write("features", features), space.size)


def feature_catalog(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the index, name and source question of each feature."""
    return (
        load_feature_space(spark, data)
        .catalog()
        .select("feature_index", "name", "question")
    )


def response_features(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Write each response's sparse feature vector along with the feature names, and return dense vectors."""
    space = load_feature_space(spark, data)
    features = featurize_responses(
        read_responses(spark, data), space, ["row_id", "label"]
    )
    return _write_features(features, space, resolve_output(spark, output))


def files_to_feature_table(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Build and write a feature table from raw CSV exports and the latest valid keyword workbook."""
    output_dir = resolve_output(spark, output)
    workbook_lists = load_workbooks(
        read_table(spark, data, "keyword_workbooks"), output_dir / "workbooks"
    )
    space = FeatureSpace(get_latest_keyword_lists(workbook_lists))
    records = load_uploads(
        read_table(spark, data, "response_files"), output_dir / "exports"
    ).responses
    return _write_features(
        featurize_responses(records, space, [*RECORD_KEY, "label"]), space, output_dir
    )


def feature_scaler(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Fit and save each feature's fill value, mean and standard deviation for reuse at scoring time."""
    scaler = fit_scaler(spark, data, load_feature_space(spark, data))
    return resolve_output(spark, output).write("scaler", scaler.to_table(spark))


def standardize_submissions(spark: SparkSession, data: Tables) -> DataFrame:
    """Standardize new submissions with a scaler fitted only on the stored responses, to avoid data leakage."""
    space = load_feature_space(spark, data)
    features = featurize_responses(
        read_submissions(spark, data), space, ["submission_id"]
    )
    return standardize(features, fit_scaler(spark, data, space))


def network_matrix(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Write the imputed, standardized features with indexed and one-hot labels, plus the fitted parameters."""
    features, space, scaler = build_network_inputs(spark, data)
    label_order = labels.labels_by_appearance(features, "row_id")
    with resolve_output(spark, output).new_version() as version:
        version.write("scaler", scaler.to_table(spark))
        labels.save_labels(version, label_order)
        space.save(version)
        return write_standardized(
            version,
            "matrix",
            labels.encode_labels(features, label_order).drop("label"),
            scaler,
        )


def forest_matrix(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the unscaled forest training matrix, with missing values as 0 and single-occurrence movies dropped."""
    space = load_feature_space(spark, data)
    return with_dense_features(build_forest_inputs(spark, data, space), space.size)


def prepare_by_column_type(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    table: DataFrame | str | None = None,
    leave_out: Sequence[str] = ("row_id", "label"),
) -> DataFrame:
    """Encode mixed-type columns as imputed numeric vectors, and write them with the feature names and fill values.

    ``table`` is any DataFrame or Parquet path. It defaults to the responses with their parsed counts and prices.
    """
    if table is None:
        responses = read_responses(spark, data).drop("id")
        parsed = parse_quantities(
            responses, {"q2": extract_counts, "q4": extract_prices}
        )
        table = materialize(
            parsed.select(
                *responses.columns, "q2_avg", "q2_range", "q4_avg", "q4_range"
            )
        )
    prepared, feature_names = prepare_columns(
        spark.read.parquet(table) if isinstance(table, str) else table, leave_out
    )
    with resolve_output(spark, output).new_version() as version:
        version.write("feature_names", feature_names)
        return version.write("prepared", prepared)


def feature_correlations(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute pairwise correlations of the imputed features over all responses, to find redundant features."""
    features, space, scaler = build_network_inputs(spark, data)
    pairs = compute_correlations(features, scaler)
    feature_names = space.catalog().select("feature_index", "name")
    for suffix in "ab":
        pairs = pairs.join(
            F.broadcast(feature_names.toDF(f"index_{suffix}", f"name_{suffix}")),
            f"index_{suffix}",
        )
    return pairs.select("index_a", "index_b", "name_a", "name_b", "correlation")


def index_labels(spark: SparkSession, data: Tables) -> DataFrame:
    """Encode each response's label as an index, in order of first appearance, and as a one-hot target."""
    responses = read_table(spark, data, "responses").select("row_id", "label")
    return labels.encode_labels(
        responses, labels.labels_by_appearance(responses, "row_id")
    )


def class_weights(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute balanced class weights, so that every label has the same total weight in training."""
    return labels.class_weights(read_table(spark, data, "responses"))


def _batch_by_receipt_time(submissions: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the submissions into ``batches`` consecutive, equal-length ``received_at`` intervals."""
    received_at = F.col("received_at")
    min_time, max_time = submissions.agg(F.min(received_at), F.max(received_at)).first()
    for batch_number in range(1, batches if min_time else 0):
        cutoff = F.lit(
            str(min_time + (max_time - min_time) * batch_number / batches)
        ).cast("timestamp_ntz")
        yield submissions.filter(received_at < cutoff)
        submissions = submissions.filter(received_at >= cutoff)
    yield submissions


def upsert_response_features(
    spark: SparkSession, data: Tables, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert new and edited submissions into the feature table, split into ``batches`` by receipt time.

    The first run initializes the table from the responses. It is safe to rerun, with or without new submissions.
    """
    table = FeatureTable(resolve_output(spark, output))
    table.start(read_responses(spark, data), load_feature_space(spark, data))
    for batch in _batch_by_receipt_time(
        read_table(spark, data, "submissions"), batches
    ):
        table.merge(batch)
    return with_dense_features(
        table.read().select("row_id", "submission_id", "label", "features"),
        table.space.size,
    )
