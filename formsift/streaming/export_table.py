"""A response table that tracks corrected exports re-uploaded under the same file name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.operators.sizing import skew_safe_left_join, measure
from formsift.questionnaire import EXPORT_COLUMNS
from formsift.sources.exports import read_all_loaded, filter_new_uploads, write_records
from formsift.sources.outputs import Output, Version

_EXPORTS_SCHEMA = (
    "file_name string, sent bigint, batch int, file_id bigint, n_records bigint"
)
_ACCEPTED_SCHEMA = "file_id bigint, n_records bigint"


@dataclass(frozen=True)
class ExportTable:
    """Records from every uploaded file version, plus an ``exports`` manifest that points to the current versions.

    Replacing an export updates only its manifest row, so the change is atomic and rewrites no other records.
    """

    output: Output

    def _exports(self) -> DataFrame:
        return self.output.read_all(
            "exports", _EXPORTS_SCHEMA, self.output.versions()[-1:]
        )

    def merge(self, uploads: DataFrame, version: Version) -> None:
        """Load uploads and upsert them into the manifest by file name.

        ``file_id`` must identify the file name and content, and ``sent`` must order uploads with the same name.
        Previously loaded content is not parsed again. Rejected or stale uploads do not replace an export.
        """
        dedup_keys = [
            column for column in ("file_id", "start") if column in uploads.columns
        ]
        loaded = write_records(
            filter_new_uploads(uploads, self.output).dropDuplicates(dedup_keys), version
        )
        counts = (
            loaded.records.filter("kind <> 'quarantine'")
            .groupBy("file_id")
            .agg(F.count("*").alias("n_records"))
        )
        accepted = self.output.read_all("accepted", _ACCEPTED_SCHEMA).union(
            version.write("accepted", counts)
        )
        upload_events = uploads.select(
            "file_name", "sent", F.lit(version.number).alias("batch"), "file_id"
        ).distinct()
        candidates = self._exports().unionByName(
            upload_events.join(accepted, "file_id")
        )
        latest = F.max(F.struct("sent", "batch", "file_id", "n_records")).alias(
            "latest"
        )
        version.write(
            "exports",
            candidates.groupBy("file_name").agg(latest).select("file_name", "latest.*"),
        )

    def responses(self) -> DataFrame:
        """Return the accepted records of each export's current version, keyed by ``file_name`` and ``record_no``."""
        current_exports = measure(
            self._exports().select("file_id", "file_name", "n_records")
        )
        records = skew_safe_left_join(
            read_all_loaded(self.output).responses,
            current_exports,
            ["file_id"],
            "n_records",
        )
        return records.filter(F.col("n_records").isNotNull()).select(
            "file_name", "record_no", *EXPORT_COLUMNS
        )
