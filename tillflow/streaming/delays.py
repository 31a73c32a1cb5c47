"""Estimate consumer lag, in messages and in time, from sampled consumer group offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, greatest, lit, when

from tillflow.functions.times import Period, during, millis_between
from tillflow.operators.upserts import KeyedTable
from tillflow.schemas import OFFSET_SAMPLE
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import Layout, by_date
from tillflow.sources.table import Table

MAX_DELAY = timedelta(seconds=30)

_CONSUMER_KEYS = ["consumer_group", "topic_partition"]
_SAMPLE_KEYS = [*_CONSUMER_KEYS, "sample_time"]
_SAMPLES_LAYOUT = Layout(
    f"{OFFSET_SAMPLE}, event_date date",
    derived=by_date("sample_time"),
    sort_by=["sample_time"],
)
_ALERTS_LAYOUT = Layout(
    "consumer_group string, topic_partition bigint, sample_time timestamp_ntz, backlog bigint, "
    "delay_ms bigint, alert boolean, version bigint"
)


class DelayAlerts:
    """Track backlog, delay and alert status per consumer group, partition and sample time.

    The delay is a lower bound on the age of the oldest unconsumed message, measured from the first
    sample that shows it was produced.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_delay: timedelta = MAX_DELAY
    ):
        samples_table = Table(spark, f"{location}/samples", _SAMPLES_LAYOUT)
        self.samples = KeyedTable(samples_table, _SAMPLE_KEYS, ["end_offset"])
        self.alerts = KeyedTable(
            Table(spark, f"{location}/alerts", _ALERTS_LAYOUT),
            _SAMPLE_KEYS,
            ["version"],
        )
        self._max_delay_ms = max_delay // timedelta(milliseconds=1)

    def add(self, samples_df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert a batch of samples and evaluate their alerts.

        Later samples are re-evaluated too, since late-arriving samples can increase their delay.
        """
        min_sample_time = samples_df.agg(F.min("sample_time")).first()[0]
        if min_sample_time is None:
            return
        self.samples.add(samples_df, progress)
        snapshot = self.samples.table.listing()
        history_df = self.samples.table.read(snapshot.folders)
        affected_df = during(history_df, Period(min_sample_time), "sample_time").dropna(
            subset="committed_offset"
        )
        alerts_df = _with_delays(affected_df, history_df).withColumns(
            {
                "alert": col("delay_ms") > self._max_delay_ms,
                "version": lit(snapshot.last_batch),
            }
        )
        self.alerts.add(alerts_df, progress)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("version")


def _with_delays(samples_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute ``backlog`` and ``delay_ms`` for ``samples_df`` without a sample-to-sample join.

    Committed and end offsets are unioned and scanned in descending order. A running minimum gives
    the earliest time a higher end offset was observed. History rows at or below the lowest
    committed offset in ``samples_df`` are filtered out before the aggregation shuffle.
    """
    min_offsets_df = samples_df.groupBy(_CONSUMER_KEYS).agg(
        F.min("committed_offset").alias("lowest")
    )
    end_offsets_df = (
        history_df.join(min_offsets_df, _CONSUMER_KEYS)
        .filter("end_offset > lowest")
        .groupBy(*_CONSUMER_KEYS, col("end_offset").alias("offset"))
        .agg(F.min("sample_time").alias("written"))
    )
    offsets_df = samples_df.withColumn("offset", col("committed_offset")).unionByName(
        end_offsets_df, True
    )
    offset_window = Window.partitionBy(_CONSUMER_KEYS).orderBy(
        desc("offset"), asc_nulls_first("written")
    )
    backlog = greatest(col("end_offset") - col("committed_offset"), lit(0))
    delay_ms = millis_between(col("waiting_since"), col("sample_time"))
    return (
        offsets_df.withColumn("waiting_since", F.min("written").over(offset_window))
        .filter("written IS NULL")
        .select(
            *_SAMPLE_KEYS,
            backlog.alias("backlog"),
            when(backlog > 0, delay_ms).otherwise(0).alias("delay_ms"),
        )
    )
