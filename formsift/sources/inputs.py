"""Input tables loaded from raw files instead of Parquet."""

from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from formsift.sources.csv_files import read_uploads
from formsift.sources.exports import load_uploads, with_row_ids
from formsift.sources.outputs import Output, materialize, resolve_output
from formsift.sources.tables import SCHEMAS, read_table, create_small_table
from formsift.sources.workbooks import (
    load_workbooks,
    get_latest_keyword_lists,
    read_workbook_folder,
)


@dataclass(frozen=True)
class FileInputs:
    """Exposes raw files as input tables for any query or job. Tables are loaded lazily on first access.

    Attributes:
        data: Directory of Parquet tables, used as the fallback for tables that no other attribute supplies.
        responses: CSV files to load as ``responses``. Their ``row_id`` is independent of the directory's location.
        exports: CSV files to load as ``response_files``.
        workbooks: Workbooks to load as ``keyword_workbooks``. The latest valid one supplies ``keyword_lists``.
        stop_words: Text file with one word per line. If this and ``data`` are unset, Spark's English list is used.
        output: The job's output directory. Loaded and quarantined records are stored in its ``inputs`` subdirectory.
    """

    spark: SparkSession
    data: str | None = None
    responses: str | None = None
    exports: str | None = None
    workbooks: str | None = None
    stop_words: str | None = None
    output: str | None = None
    _loaded: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def _kept(self, name: str) -> Output:
        return resolve_output(self.spark, self.output) / "inputs" / name

    def _load(self, name: str) -> DataFrame:
        if name == "responses" and self.responses:
            records = load_uploads(
                read_uploads(self.spark, self.responses), self._kept(name)
            ).responses
            return materialize(with_row_ids(records))
        if name == "response_files" and self.exports:
            return read_uploads(self.spark, self.exports)
        if name == "keyword_workbooks" and self.workbooks:
            return read_workbook_folder(self.spark, self.workbooks)
        if name == "keyword_lists" and self.workbooks:
            return get_latest_keyword_lists(
                load_workbooks(self["keyword_workbooks"], self._kept(name))
            )
        if name == "stop_words" and self.stop_words:
            return self.spark.read.text(self.stop_words).toDF("word")
        if self.data:
            return read_table(self.spark, self.data, name)
        if name == "stop_words":
            return create_small_table(
                self.spark,
                zip(StopWordsRemover.loadDefaultStopWords("english")),
                SCHEMAS[name],
            )
        raise ValueError(f"no input supplies the table {name}")
