"""Landing zone that stores sales from the topic as Parquet files partitioned by event hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, format_string, unix_micros
from pyspark.sql.types import StructField, StructType

from tillflow.functions.times import ALL_TIME, MICROSECOND, Period
from tillflow.operators import new_fields, upkeep
from tillflow.schemas import SALE_FIELDS
from tillflow.sources import layouts
from tillflow.sources.batches import TableSnapshot, Progress
from tillflow.sources.file_sink import FileSink
from tillflow.sources.files import FileSystem
from tillflow.sources.layouts import Layout, identifier, empty_dataframe
from tillflow.sources.table import Table
from tillflow.streaming.runner import BatchHandler

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

_MERGE_WATERMARK_KEY = "files_written_before"


class LandingZone:
    """Sales files under ``location``/year=/month=/day=/hour=, in Spark's file sink layout.

    Landed files are never modified, so direct readers of the partitions see each sale once.
    Compaction copies small files into larger ones in ``merged``, outside the partition tree, and
    :meth:`read` uses those copies instead of the originals.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout = layouts.LANDING
    ):
        self.spark = spark
        self.location = str(location)
        self.layout = layout
        self.merged = Table(spark, f"{location}/_merged", layout)
        self._declared = Table(
            spark, f"{location}/_fields", Layout("field string, type string")
        )
        self._files = FileSystem(spark, self.location)

    def sink(
        self, fields: Sequence[new_fields.NewField], rows_per_file: int
    ) -> BatchHandler:
        """Return a batch handler that writes one stream's sales to hourly partitions exactly once.

        The output has the standard sale columns plus a column for each of ``fields``.
        """
        columns = [*SALE_FIELDS, *(identifier(field.column) for field in fields)]
        partition_exprs = [
            f"{sql} AS {name}" for name, sql in self.layout.partition_by.items()
        ]
        file_sink = FileSink(
            self.spark, self.location, HOUR_PARTITION_COLUMNS, rows_per_file
        )

        def write_batch(sales: DataFrame, progress: Progress) -> None:
            file_sink.add(
                sales.selectExpr(*columns, *partition_exprs), progress.position
            )

        return write_batch

    def append(self, sales: DataFrame, rows_per_file: int = 0) -> None:
        """Append sales in batch mode. The zone must have no streaming writer or running compaction."""
        if self._files.exists(f"{self.location}/_spark_metadata"):
            raise ValueError(
                f"a stream feeds {self.location}, so Spark would ignore other files"
            )
        writer = self.layout.arrange(sales).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self.location, mode="append", partitionBy=HOUR_PARTITION_COLUMNS)

    def stream(self) -> DataFrame | None:
        """Return a streaming DataFrame of landed sales, or None if the zone does not exist yet."""
        if not self._files.exists(self.location):
            return None
        schema = StructType([*self.layout.schema, *self.added_columns()])
        return self.spark.readStream.schema(schema).parquet(self.location)

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the landed sales in ``period``, pruning the hourly partitions outside it."""
        snapshot = self.merged.listing()
        extra = self.added_columns()
        sales = self.merged.read(snapshot.folders, extra)
        if (unmerged := self._not_merged(snapshot, extra)) is not None:
            sales = sales.unionByName(unmerged)
        hour_key = concat(*HOUR_PARTITION_COLUMNS)
        predicate = period.covers("timestamp")
        if period.start:
            predicate &= hour_key >= f"{period.start.year:04}{period.start:%m%d%H}"
        if inclusive_end := period.end and period.end - MICROSECOND:
            predicate &= hour_key <= f"{inclusive_end.year:04}{inclusive_end:%m%d%H}"
        return sales.filter(predicate)

    def compact(self) -> None:
        """Compact the small files landed since the last call into a few files per hour.

        Files are selected by modification time. Those with the latest time are deferred to the
        next call, since an in-flight batch could write more files with the same time.
        """
        snapshot = self.merged.listing()
        extra = self.added_columns()
        if (unmerged := self._not_merged(snapshot, extra)) is None:
            return
        watermark = unmerged.agg(F.max(_file_modification_micros())).first()[0] or 0
        if watermark > _get_merge_watermark(snapshot):
            to_merge = unmerged.filter(_is_merged(watermark))
            self.merged.append(
                to_merge,
                Progress(_MERGE_WATERMARK_KEY, watermark),
                after=snapshot,
                extra=extra,
            )
            upkeep.compact_files(self.merged)

    def replaced_files(self) -> DataFrame:
        """Return the ``path`` of each landed file on disk that has been compacted."""
        watermark = _get_merge_watermark(self.merged.listing())
        if not watermark:
            return empty_dataframe(self.spark, StructType.fromDDL("path string"))
        # A glob makes Spark list the directories instead of reading the sink's metadata log.
        year_glob = f"{self.location}/year=*"
        files = self.spark.read.load(year_glob, "binaryFile", recursiveFileLookup=True)
        return files.filter(_is_merged(watermark)).select("path")

    def note_fields(
        self, declared_fields: DataFrame, progress: Progress | None = None
    ) -> None:
        """Register new ``field`` and ``type`` pairs to be added as columns."""
        unregistered = declared_fields.distinct().join(
            self._declared.read(), ["field", "type"], "left_anti"
        )
        self._declared.append(unregistered, progress)

    def fields(self) -> list[new_fields.NewField]:
        """Return the registered fields that files may have in addition to the sale schema."""
        if not (folders := self._declared.listing().folders):
            return []
        registered = self._declared.read(folders, with_batch=True)
        ordered = registered.orderBy(
            "first_batch", col("type") != "string", desc("field"), "type"
        )
        return new_fields.assign_column_names(ordered.select("field", "type").collect())

    def added_columns(self) -> list[StructField]:
        return [field.stored for field in self.fields()]

    def _not_merged(
        self, snapshot: TableSnapshot, extra: list[StructField]
    ) -> DataFrame | None:
        """Read the uncompacted files. Spark prunes the others without opening them."""
        if not self._files.exists(self.location):
            return None
        reader = self.spark.read.schema(StructType([*self.layout.schema, *extra]))
        return reader.parquet(self.location).filter(
            ~_is_merged(_get_merge_watermark(snapshot))
        )


def hour_partition_path() -> Column:
    """Return a landed sale's partition path as ``year=YYYY/month=MM/day=dd/hour=HH``."""
    return format_string(
        "/".join(f"{name}=%s" for name in HOUR_PARTITION_COLUMNS),
        *HOUR_PARTITION_COLUMNS,
    )


def _get_merge_watermark(snapshot: TableSnapshot) -> int:
    return snapshot.progress.get(_MERGE_WATERMARK_KEY, 0)


def _file_modification_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _is_merged(watermark: int) -> Column:
    return (_file_modification_micros() < watermark) & (
        col("_metadata.file_size") < upkeep.SMALL_FILE_BYTES
    )
