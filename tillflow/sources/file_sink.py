"""Wrapper around Spark's streaming file sink for jobs that write each batch to multiple tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_SINK_CLASS = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
_SESSION_CLASS = "org.apache.spark.sql.classic.SparkSession"
_PARQUET_FORMAT_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
)


class FileSink:
    """The sink behind ``writeStream.format("parquet")``, with the same files and metadata log.

    PySpark exposes it only as a query's sole sink, so a second output would have to read the
    stream again. This wrapper lets a batch handler call it directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str],
        rows_per_file: int,
    ):
        jvm = spark._jvm
        partition_cols = jvm.PythonUtils.toSeq(list(partition_by))
        options = jvm.PythonUtils.toScalaMap({"maxRecordsPerFile": str(rows_per_file)})
        file_format = getattr(jvm, _PARQUET_FORMAT_CLASS)()
        self._sink = getattr(jvm, _SINK_CLASS)(
            spark._jsparkSession, location, file_format, partition_cols, options
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. The write is atomic for Spark readers."""
        # The sink plans with the thread's active session, which the handler thread does not have.
        spark = batch_df.sparkSession
        getattr(spark._jvm, _SESSION_CLASS).setActiveSession(spark._jsparkSession)
        self._sink.addBatch(batch_id, batch_df._jdf)
