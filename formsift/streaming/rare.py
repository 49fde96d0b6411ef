"""Buffer each form in a stream until a second form with the same answer arrives.

Grouped state would route all forms with a common answer through a single task. State is instead kept in
the ``answers`` table, with at most two rows per answer across all versions: one for the form that is
``held`` while the answer is unique, and one for when the answer becomes ``shared``. Each batch is aggregated
to one row per answer before being joined to that table, and its forms are only joined on their unique key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.sources.outputs import Output, Version
from formsift.streaming.runner import merge_stream

# Compact the answer state into a snapshot after this many batches to keep reads cheap.
BATCHES_PER_SNAPSHOT = 20


def _get_answer_state_changes(
    batch: DataFrame, state: DataFrame, key_col: str, answer_col: str
) -> DataFrame:
    """Return new unique answers with the form to buffer, and newly shared answers with any previously buffered form."""
    answered = batch.filter(F.col(answer_col).isNotNull())
    answer_counts = answered.groupBy(answer_col).agg(
        F.count("*").alias("n_forms"), F.min(key_col).alias(key_col)
    )
    matched_state = (
        state.join(answer_counts, answer_col, "left_semi")
        .groupBy(answer_col)
        .agg(
            F.first("held", ignorenulls=True).alias("held"),
            F.bool_or("shared").alias("shared"),
        )
    )
    is_unique = F.col("shared").isNull() & (F.col("n_forms") == 1)
    return (
        answer_counts.join(matched_state, answer_col, "left")
        .filter(~F.col("shared").eqNullSafe(True))
        .join(answered.select(key_col, F.struct(*batch.columns).alias("form")), key_col)
        .select(
            answer_col,
            F.when(is_unique, F.col("form")).otherwise(F.col("held")).alias("held"),
            (~is_unique).alias("shared"),
        )
    )


def release_non_unique_answers(
    forms: DataFrame,
    key_col: str,
    answer_col: str,
    output: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Stream forms whose answer is null or non-unique into the ``released`` table. Input must be deduplicated."""
    form_schema = forms.schema.toDDL()
    state_schema = (
        f"{answer_col} string, held {forms.schema.simpleString()}, shared boolean"
    )

    def process_batch(batch: DataFrame, version: Version) -> None:
        recent_versions = output.versions_since("snapshot")
        state = output.read_all("snapshot", state_schema, recent_versions[:1])
        state = state.union(output.read_all("answers", state_schema, recent_versions))
        if len(recent_versions) >= BATCHES_PER_SNAPSHOT:
            state = version.write("snapshot", state)
        changes = version.write(
            "answers", _get_answer_state_changes(batch, state, key_col, answer_col)
        )
        buffered = changes.filter(F.col("held").isNotNull())
        released, held = (
            buffered.filter(F.col("shared") == is_shared).select("held.*")
            for is_shared in (True, False)
        )
        version.write(
            "released", batch.join(held, key_col, "left_anti").unionByName(released)
        )

    merge_stream(forms, output, process_batch, trigger_interval)
    return output.read_all("released", form_schema)
