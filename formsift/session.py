"""SparkSession helpers with recommended defaults. The library also works with any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Skip recording the call site of every column expression, which makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "formsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The running session, or a new one. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def with_defaults(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply the config values that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults that let each task list and read many small files."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 256 << 10,
    }
    return with_defaults(spark, settings)
