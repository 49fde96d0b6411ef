"""A persistent feature table that supports upserts of new and edited forms."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.operators.features import FeatureSpace, featurize_responses
from formsift.operators.statistics import top_per_group
from formsift.sources.outputs import Output

# Compact the table into a new snapshot after this many merges to keep reads cheap.
MERGES_PER_SNAPSHOT = 20

_PASSTHROUGH_COLUMNS = ("row_id", "submitted_at", "submission_id", "label")


def _edit_order() -> Column:
    """Return the chronological sort key for edits. Nulls sort first, so any submission supersedes an unedited row."""
    return F.struct("submitted_at", "submission_id")


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    return top_per_group(edits, ["row_id"], [_edit_order().desc()], 1).drop("place")


@dataclass(frozen=True)
class FeatureTable:
    """A merge-on-read table keyed by ``row_id``, stored as a snapshot plus edits so merges write only changed rows.

    Each row records its source submission, which makes merges idempotent and order-independent.
    Each merge is committed atomically.
    """

    output: Output

    def start(self, responses: DataFrame, space: FeatureSpace) -> None:
        """Write the initial snapshot if none exists. Its keyword lists apply to all later merges."""
        if self.output.versions():
            return
        null_cols = {
            "submitted_at": F.lit(None).cast("timestamp_ntz"),
            "submission_id": F.lit(None).cast("bigint"),
        }
        self._write_snapshot(
            featurize_responses(
                responses.withColumns(null_cols), space, _PASSTHROUGH_COLUMNS
            ),
            space,
        )

    @cached_property
    def space(self) -> FeatureSpace:
        """The feature space the table was initialized with."""
        return FeatureSpace.load(self.output.versions_since("snapshot")[0])

    def read(self) -> DataFrame:
        """Return the current rows, with sparse ``features``."""
        snapshot_version, *merge_versions = self.output.versions_since("snapshot")
        snapshot = snapshot_version.read("snapshot")
        if not merge_versions:
            return snapshot
        edits = self.output.read_all("edits", snapshot.schema.toDDL(), merge_versions)
        return snapshot.join(edits, "row_id", "left_anti").unionByName(
            _get_latest_edits(edits)
        )

    def merge(self, submissions: DataFrame) -> None:
        """Upsert the latest submission for each ``row_id``, unless the existing row is at least as recent."""
        existing = (
            self.read()
            .filter(F.col("submission_id").isNotNull())
            .select("row_id", _edit_order().alias("stored"))
        )
        candidates = _get_latest_edits(submissions)
        stale_ids = (
            existing.join(candidates, "row_id")
            .filter(F.col("stored") >= _edit_order())
            .select("row_id")
        )
        edits = featurize_responses(
            candidates.join(stale_ids, "row_id", "left_anti"),
            self.space,
            _PASSTHROUGH_COLUMNS,
        )
        self.output.write("edits", edits)
        if len(self.output.versions_since("snapshot")) > MERGES_PER_SNAPSHOT:
            self._write_snapshot(self.read(), self.space)

    def _write_snapshot(self, df: DataFrame, space: FeatureSpace) -> None:
        """Write a self-contained snapshot, so earlier versions are never read again."""
        with self.output.new_version() as version:
            version.write("snapshot", df)
            space.save(version)
