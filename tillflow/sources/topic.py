"""The sales topic, backed by Kafka or by a folder of Parquet files.

Both sources stream the columns ``topic_partition``, ``topic_offset``, ``broker_time`` and ``raw``.
"""

import json
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming.listener import SourceProgress

from tillflow.functions.times import from_epoch_millis
from tillflow.schemas import MESSAGE
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import OUTBOX
from tillflow.sources.table import Table

# Cap the micro-batch size so that stopping during a large backlog loses a bounded amount of work.
MAX_BYTES_PER_BATCH = 128 * 1024**3
# Number of topic partitions to use when there is no broker to assign them.
FOLDER_PARTITIONS = 6


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet folder or single file at ``location`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The streaming file source accepts a single file only if its path is a glob.
    parent, separator, name = location.rstrip("/").rpartition("/")
    is_file = name.endswith(".parquet")
    return reader.parquet(f"{parent}{separator}{{{name}}}" if is_file else location)


class PartitionOffsets(NamedTuple):
    """A partition's end offset (next to write) and committed offset (next to read)."""

    end: int
    committed: int

    @property
    def backlog(self) -> int:
        return max(self.end - self.committed, 0)


@dataclass
class FolderTopic:
    """A topic whose messages arrive as new Parquet files in a folder.

    Each input split is decoded by one task. If batches have too few files for good parallelism,
    set ``tasks`` to repartition their messages across that many tasks.
    """

    location: str
    max_files_per_batch: int | None = None
    tasks: int | None = None
    _counted: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _messages: int = field(default=0, init=False, repr=False, compare=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        stream_df = read_parquet_stream(
            spark, self.location, MESSAGE, self.max_files_per_batch
        )
        return stream_df.repartition(self.tasks) if self.tasks else stream_df

    def offsets(
        self, spark: SparkSession, source_progress: SourceProgress | None, consumed: int
    ) -> dict[int, PartitionOffsets]:
        """Return offsets for the folder as a single partition with ``consumed`` messages read.

        Only files added since the last call are counted, using their Parquet footers.
        """
        reader = spark.read.schema(MESSAGE).option("recursiveFileLookup", True)
        current_files = set(reader.parquet(self.location).inputFiles())
        if new_files := current_files - self._counted:
            self._messages += reader.parquet(*map(unquote, new_files)).count()
        self._counted = current_files
        return {0: PartitionOffsets(self._messages, consumed)}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package."""

    servers: str
    name: str = "pos.transactions"
    min_tasks: int = 4
    max_messages_per_batch: int = 10_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            .option("minPartitions", self.min_tasks)
            .option("maxOffsetsPerTrigger", self.max_messages_per_batch)
            .load()
        )

    def append(self, messages_df: DataFrame, progress: Progress | None = None) -> None:
        """Publish ``message_key`` and ``raw`` rows at least once: a replayed batch is resent."""
        (
            to_kafka_records(messages_df)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.name)
            .option("kafka.acks", "all")
            .option("kafka.compression.type", "gzip")
            .save()
        )

    def offsets(
        self, spark: SparkSession, source_progress: SourceProgress | None, consumed: int
    ) -> dict[int, PartitionOffsets]:
        """Return each partition's offsets as last reported in ``source_progress``."""
        if source_progress is None:
            return {}
        latest = self._offsets(source_progress.latestOffset)
        committed = self._offsets(source_progress.endOffset)
        return {
            int(partition): PartitionOffsets(end, committed.get(partition, 0))
            for partition, end in latest.items()
        }

    def _offsets(self, offsets_json: str) -> dict[str, int]:
        """Parse the per-partition offsets. Spark reports the string ``None`` until it has any."""
        return (
            json.loads(offsets_json).get(self.name, {})
            if offsets_json.startswith("{")
            else {}
        )


Topic = FolderTopic | KafkaTopic
# A table with the outbox layout can be read back as a FolderTopic.
MessageSink = Table | KafkaTopic


def resolve_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port,.../name``, or a folder topic otherwise."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name) if name else KafkaTopic(servers)


def resolve_sink(spark: SparkSession, address: str) -> MessageSink:
    """Return a sink that writes to the topic :func:`resolve_topic` returns for ``address``."""
    topic = resolve_topic(address)
    return topic if isinstance(topic, KafkaTopic) else Table(spark, address, OUTBOX)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    return records_df.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("broker_time"),
        col("value").cast("string").alias("raw"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to key/value records for Spark's Kafka sink."""
    return messages_df.select(
        col("message_key").alias("key"), col("raw").alias("value")
    )
