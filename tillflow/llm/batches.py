"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

MAX_BATCH_BYTES = 8 * 1024**2

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`MAX_BATCH_BYTES`, unless the session already sets a limit.

    Splitting text into words multiplies its memory footprint, and workers retain that memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
