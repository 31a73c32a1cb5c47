"""Latency and completeness metrics from POS terminal to storage, measured against the SLOs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from tillflow.functions.text import normalise_terminal_id
from tillflow.functions.times import (
    Period,
    to_utc_date,
    during,
    floor_time,
    millis_between,
)

# A sale should reach the hot table in under 5 seconds and a landed file in under 60.
INGEST_TARGET_MS = 5_000
LANDING_TARGET_MS = 60_000
# Maximum acceptable lag per consumer group, in messages.
BACKLOG_LIMIT = 10_000
# Query latency target for each store path.
QUERY_TARGETS_MS = {"raw": 1_000, "rollup": 100, "federated": 5_000}

_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def with_lag(sales: DataFrame, arrival_col: str = "insert_time") -> DataFrame:
    """Add ``lag_ms``, the delay from event time to ``arrival_col``; it can be negative."""
    return sales.withColumn(
        "lag_ms", millis_between(col("timestamp"), col(arrival_col))
    )


def ingest_lag(sales: DataFrame, target_ms: int = INGEST_TARGET_MS) -> DataFrame:
    """Compute hot table ingest lag and SLO breaches per insert date and region."""
    return (
        with_lag(sales)
        .groupBy(to_utc_date("insert_time").alias("date"), "region")
        .agg(
            count("*").alias("tx_count"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            avg("lag_ms").alias("avg_lag_ms"),
            count_if(col("lag_ms") >= target_ms).alias("breaches"),
        )
        .withColumn("breach_share", col("breaches") / col("tx_count"))
    )


def ingest_lag_percentiles(sales: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate p50, p95 and p99 lag per region, within a relative rank error of ``rank_error``.

    Only bounded quantile summaries are shuffled, which avoids sorting a region in a single task.
    """
    estimates = percentile_approx(
        "lag_ms", list(_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        with_lag(sales)
        .groupBy("region")
        .agg(
            count("*").alias("tx_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def landing_lag(landed: DataFrame, target_ms: int = LANDING_TARGET_MS) -> DataFrame:
    """Compute lag per landing hour and count the rows and files that breach the SLO."""
    file_stats = (
        with_lag(landed, "landed_at")
        .withColumn("hour", floor_time("landed_at", "hour"))
        .groupBy("hour", "file_id")
        .agg(
            count("*").alias("sales"),
            F.sum(col("lag_ms").cast("double")).alias("total_lag"),
            F.max("lag_ms").alias("max_lag"),
            count_if(col("lag_ms") >= target_ms).alias("slow"),
        )
    )
    return file_stats.groupBy("hour").agg(
        count("*").alias("files"),
        F.sum("sales").alias("tx_count"),
        (F.sum("total_lag") / F.sum("sales")).alias("avg_lag_ms"),
        F.max("max_lag").alias("max_lag_ms"),
        F.sum("slow").alias("slow_rows"),
        count_if(col("slow") > 0).alias("slow_files"),
    )


def landing_completeness(
    hot: DataFrame, landed: DataFrame, period: Period
) -> DataFrame:
    """Count the rows present in only one of ``hot`` and ``landed``, per event hour.

    Both paths consume the same topic, so a row that is still ``not_landed`` when it expires from
    the hot table is permanently lost. Rows are matched on transaction ID and timestamp, with
    duplicates counted individually.
    """
    match_keys = ["transaction_id", "timestamp"]
    hot_keys = during(hot, period).select(*match_keys, lit(True).alias("is_hot"))
    key_counts = (
        hot_keys.union(during(landed, period).select(*match_keys, lit(False)))
        .groupBy(match_keys)
        .agg(count_if("is_hot").alias("hot"), count_if(~col("is_hot")).alias("landed"))
    )
    return (
        key_counts.withColumn("hour", floor_time("timestamp", "hour"))
        .groupBy("hour")
        .agg(
            F.sum("hot").alias("hot_rows"),
            F.sum("landed").alias("landed_rows"),
            expr("sum(greatest(hot - landed, 0)) AS not_landed"),
            expr("sum(greatest(landed - hot, 0)) AS not_in_hot"),
        )
    )


def query_latency(
    timings: DataFrame, targets_ms: Mapping[str, int] = QUERY_TARGETS_MS
) -> DataFrame:
    """Compute the share of attempts under the latency target, per query and store path.

    Warm-up runs and paths without a target are excluded. Failed attempts count as breaches.
    """
    store_path = col("store_path")
    target = coalesce(
        *(when(store_path == name, limit) for name, limit in targets_ms.items())
    )
    return (
        timings.withColumn("target_ms", target)
        .filter("attempt > 0 AND target_ms IS NOT NULL")
        .groupBy("query_name", "store_path", "target_ms")
        .agg(
            count("*").alias("attempts"),
            count_if(col("elapsed_ms").isNull()).alias("failures"),
            F.max("elapsed_ms").alias("max_ms"),
            expr("count_if(elapsed_ms < target_ms) / count(*) AS share_in_time"),
        )
    )


def consumer_lag(samples: DataFrame, limit: int = BACKLOG_LIMIT) -> DataFrame:
    """Compute hourly lag per consumer group from each partition's latest sample in that hour."""
    lag = greatest(col("end_offset") - col("committed_offset"), lit(0))
    partition_lags = (
        samples.filter(col("committed_offset").isNotNull())
        .withColumn("hour", floor_time("sample_time", "hour"))
        .groupBy("consumer_group", "hour", "topic_partition")
        .agg(max_by(lag, "sample_time").alias("lag"))
    )
    highest_lag_first = struct(-col("lag"), "topic_partition")
    return partition_lags.groupBy("consumer_group", "hour").agg(
        count("*").alias("partition_count"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        min_by("topic_partition", highest_lag_first).alias("worst_partition"),
        (F.sum("lag") > limit).alias("breach"),
    )


def terminal_last_seen(landed: DataFrame) -> DataFrame:
    """Return the latest sale time, amount and region per normalised terminal ID.

    Rows are pre-aggregated by raw ID, so normalisation runs once per ID rather than once per sale.
    """

    def latest_non_null(column: str) -> Column:
        sort_key = struct("timestamp", "file_id", "row_no", column)
        return F.max(when(col(column).isNotNull(), sort_key))

    raw_id_stats = (
        landed.filter(col("pos_id").isNotNull())
        .groupBy("pos_id")
        .agg(
            count("*").alias("sales"),
            F.max("timestamp").alias("time"),
            latest_non_null("total_amount").alias("priced"),
            latest_non_null("region").alias("placed"),
        )
    )
    return raw_id_stats.groupBy(
        normalise_terminal_id(col("pos_id")).alias("pos_id")
    ).agg(
        F.sum("sales").alias("tx_count"),
        F.max("time").alias("last_time"),
        F.max("priced")["total_amount"].alias("last_amount"),
        F.max("placed")["region"].alias("last_region"),
    )
