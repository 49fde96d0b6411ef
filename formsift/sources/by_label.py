"""Storage partitioned by label, so one class can be read without scanning the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.sources.outputs import Output


def _label_partition_value(label: Column) -> Column:
    """Return the partition value for a label, hashing any label that a file system might alter."""
    return F.when(label.rlike(r"\A[A-Z][a-z]{0,40}\z"), label).otherwise(
        F.concat(F.lit("x"), F.sha2(label, 256))
    )


def write_by_label(df: DataFrame, output: Output) -> DataFrame:
    """Write the ``responses`` table partitioned by label and read it back.

    Each task writes its own files to each partition directory, which avoids shuffling a label's rows to one task.
    """
    keyed_df = df.withColumn("food", _label_partition_value(F.col("label")))
    return output.write("responses", keyed_df, partition_by=["food"]).drop("food")


def read_label(output: Output, label: str) -> DataFrame:
    """Read the rows for one label, scanning only its partition."""
    return (
        output.read("responses")
        .filter(F.col("food") == _label_partition_value(F.lit(label)))
        .drop("food")
    )
