"""Monitor the backlog, throughput and latency of a running hot or cold path."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.functions.times import EPOCH, as_utc, instant
from tillflow.operators.service_levels import BACKLOG_LIMIT
from tillflow.operators.upkeep import compact_files
from tillflow.schemas import OFFSET_SAMPLE
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table
from tillflow.sources.topic import PartitionOffsets, Topic
from tillflow.streaming import runner
from tillflow.streaming.delays import DelayAlerts
from tillflow.streaming.delivery import OBSERVATION_NAME

log = logging.getLogger(__name__)

SAMPLES_LAYOUT = Layout(
    "job_id string, batch_id bigint, sampled_at timestamp_ntz, messages bigint, refused bigint, "
    "duration_ms bigint, per_second double, delay_ms bigint, backlog bigint, alert boolean",
    rebalance=True,
)
_COMPACTION_INTERVAL = 100


class IngestMonitor:
    """Records a metrics sample for each batch of a query and logs a warning for each alert.

    ``backlog`` counts the batch's messages plus those queued behind it, and ``alert`` is true when
    it exceeds ``limit``. ``delay_ms`` is the latency from broker arrival to write for the batch's
    oldest message. A poll that finds no completed batch records a sample with a null ``batch_id``,
    so a stalled query also raises alerts.

    If ``delays`` is set, each poll also passes it the offsets of the consumer ``group`` and logs a
    warning when a message exceeds the delay threshold.

    A folder topic's backlog is computed by subtracting the message counts in the recorded samples,
    so its query must be monitored from the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        topic: Topic,
        limit: int = BACKLOG_LIMIT,
        delays: DelayAlerts | None = None,
        group: str = "hot_path",
    ):
        self.samples = Table(spark, location, SAMPLES_LAYOUT)
        self._topic = topic
        self._limit = limit
        self._delays, self._group = delays, group
        self._consumed = 0
        self._last_batch = -1

    def watch(
        self,
        query: StreamingQuery,
        *others: StreamingQuery,
        every: timedelta = timedelta(seconds=15),
    ) -> None:
        """Poll the query's progress until it and ``others`` have terminated, or one fails."""
        prior_samples_df = self.read().filter(col("job_id") == query.id)
        state_df = prior_samples_df.selectExpr(
            "coalesce(sum(messages), 0)", "coalesce(max(batch_id), -1)"
        )
        self._consumed, self._last_batch = state_df.first()
        runner.finish(
            query, *others, look=lambda: self._store(self._look_at(query)), every=every
        )

    def read(self) -> DataFrame:
        return self.samples.read()

    def _look_at(self, query: StreamingQuery) -> list[dict]:
        reports = query.recentProgress
        new_reports = [
            r for r in reports if r.batchId > self._last_batch and r.numInputRows
        ]
        samples = [_describe(report) for report in new_reports]
        samples = samples or [{"sampled_at": as_utc(datetime.now(UTC)), "messages": 0}]
        self._consumed += sum(sample["messages"] for sample in samples)
        self._last_batch = new_reports[-1].batchId if new_reports else self._last_batch

        source = reports[-1].sources[0] if reports else None
        offsets = self._topic.offsets(self.samples.spark, source, self._consumed)
        self._check_delay(offsets)
        backlog = sum(
            partition_offsets.backlog for partition_offsets in offsets.values()
        )
        for sample in reversed(samples):
            backlog += sample["messages"]
            sample.update(job_id=query.id, backlog=backlog, alert=backlog > self._limit)
        if backlog > self._limit:
            log.warning(
                "%d messages waited in the topic; the limit is %d", backlog, self._limit
            )
        return samples

    def _check_delay(self, offsets: dict[int, PartitionOffsets]) -> None:
        if self._delays is None:
            return
        now = as_utc(datetime.now(UTC))
        rows = [
            (partition, self._group, now, *values)
            for partition, values in offsets.items()
        ]
        self._delays.add(self.samples.spark.createDataFrame(rows, OFFSET_SAMPLE))
        alerts_df = self._delays.read().filter(
            col("alert") & (col("sample_time") == instant(now))
        )
        if max_delay_ms := alerts_df.agg(F.max("delay_ms")).first()[0]:
            log.warning(
                "a message has waited %d ms in the topic for %s",
                max_delay_ms,
                self._group,
            )

    def _store(self, samples: list[dict]) -> None:
        batch_id = self.samples.append(
            self.samples.spark.createDataFrame(samples, SAMPLES_LAYOUT.columns)
        )
        if batch_id % _COMPACTION_INTERVAL == 0:
            compact_files(self.samples)


def _describe(report: StreamingQueryProgress) -> dict:
    duration_ms = report.durationMs["triggerExecution"]
    end_time = as_utc(datetime.fromisoformat(report.timestamp)) + timedelta(
        milliseconds=duration_ms
    )
    metrics = report.observedMetrics[OBSERVATION_NAME]
    return {
        "batch_id": report.batchId,
        "sampled_at": end_time,
        "messages": report.numInputRows,
        "refused": metrics["refused"],
        "duration_ms": duration_ms,
        "per_second": float(report.processedRowsPerSecond),
        "delay_ms": (end_time - EPOCH) // timedelta(milliseconds=1)
        - metrics["oldest_ms"],
    }
