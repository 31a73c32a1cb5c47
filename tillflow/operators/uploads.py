"""Deduplicate sales sheets uploaded by shops against the online channel, which takes precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from tillflow.functions.times import to_utc_date
from tillflow.schemas import SALE_FIELDS, UPLOAD
from tillflow.sources.layouts import Layout
from tillflow.sources.scratch import staged
from tillflow.sources.table import Table

# Rows that match on all of these columns are duplicates of the same sale.
BUSINESS_KEYS = [
    "transaction_id",
    "pos_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "timestamp",
]
_NON_KEY_FIELDS = tuple(name for name in SALE_FIELDS if name not in BUSINESS_KEYS)

STAGING = Layout(f"{UPLOAD}, status string", partition_by={"status": "status"})


def has_business_keys() -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in BUSINESS_KEYS))


class StagingTable:
    """All processed upload rows, partitioned by ``status``.

    The statuses are ``invalid`` (a business key is null), ``duplicate_online``,
    ``duplicate_upload`` and ``accepted``. Accepted and rejected rows are committed atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, STAGING)

    def accepted(self) -> DataFrame:
        """Return the accepted sales, which are unique by business key."""
        return self.table.read().filter("status = 'accepted'").drop("status")

    def admit(self, uploads: DataFrame, online: DataFrame) -> None:
        """Classify and append unprocessed upload rows. ``online`` is not modified.

        Both channels go through a single aggregation, so each key is shuffled once. Only keys
        duplicated online or within the uploads are joined back to the uploads, where Spark splits
        skewed keys across tasks.
        """
        snapshot = self.table.listing()
        new_uploads = uploads.join(self.table.read(), "upload_row_id", "left_anti")
        # Only online sales from the same day can match, and the set of distinct days is small.
        # Broadcast them as integers, for which Spark builds a much smaller hash table.
        day = unix_date(to_utc_date("timestamp"))
        sale_days = broadcast(new_uploads.select(day.alias("day")).distinct())
        online_candidates = _online_keys(online).join(
            sale_days, day == col("day"), "left_semi"
        )
        # Previously accepted rows take precedence, even over new rows with an earlier upload time.
        upload_candidates = new_uploads.withColumn("is_new", lit(True)).unionByName(
            self.accepted().withColumn("is_new", lit(False))
        )
        arrival_order = struct("is_new", "uploaded_at", "upload_row_id")
        duplicate_keys = (
            upload_candidates.filter(has_business_keys())
            .select(*BUSINESS_KEYS, "is_new", arrival_order.alias("arrival"))
            .unionByName(online_candidates, allowMissingColumns=True)
            .groupBy(*BUSINESS_KEYS)
            .agg(
                F.min("arrival")["upload_row_id"].alias("first_row"),
                F.max("is_new").alias("asked"),
                F.max("is_online").alias("is_online"),
                count("*").alias("copies"),
            )
            .filter("asked AND copies > 1")
            .drop("asked", "copies")
        )
        with staged(duplicate_keys) as staged_duplicates:
            status = (
                when(~has_business_keys(), "invalid")
                .when(col("is_online"), "duplicate_online")
                .when(col("upload_row_id") != col("first_row"), "duplicate_upload")
                .otherwise("accepted")
            )
            flagged_uploads = uploads.join(staged_duplicates, BUSINESS_KEYS, "left")
            to_append = flagged_uploads.join(
                self.table.read(), "upload_row_id", "left_anti"
            )
            self.table.append(to_append.withColumn("status", status), after=snapshot)


def dedup_rate(uploads: DataFrame, online: DataFrame) -> DataFrame:
    """Compute the share of each upload's rows that already exist in the online channel.

    Duplicates are aggregated before the join, so a key appears once per upload and once online.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        uploads.groupBy("upload_id", *BUSINESS_KEYS)
        .count()
        .join(_online_keys(online).distinct(), BUSINESS_KEYS, "left")
        .groupBy("upload_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(~has_business_keys()).alias("invalid_rows"),
            count_rows_where(col("is_online")).alias("online_duplicates"),
        )
        .withColumn("dedup_rate", col("online_duplicates") / col("row_count"))
    )


def deduplicate_sales(online: DataFrame, uploads: DataFrame) -> DataFrame:
    """Deduplicate both channels by business key, with each key's row count in ``copies``.

    Online rows take precedence. Ties are broken by earliest arrival, then by the non-key fields in
    ascending order with nulls last. Using an aggregate reduces duplicates before the shuffle.
    """
    all_sales = online.selectExpr(
        *SALE_FIELDS, "false AS is_offline", "insert_time AS arrived_at"
    ).unionByName(
        uploads.filter(has_business_keys()).selectExpr(
            *SALE_FIELDS, "true AS is_offline", "uploaded_at AS arrived_at"
        )
    )
    tiebreakers = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in _NON_KEY_FIELDS
    )
    preferred_row = expr(f"min(struct(is_offline, arrived_at, {tiebreakers}))")
    return (
        all_sales.groupBy(*BUSINESS_KEYS)
        .agg(preferred_row.alias("winner"), count("*").alias("copies"))
        .select(*BUSINESS_KEYS, "winner.*", "copies")
        .selectExpr(
            *SALE_FIELDS,
            "if(is_offline, 'offline', 'online') AS channel",
            "arrived_at",
            "copies",
        )
    )


def _online_keys(online: DataFrame) -> DataFrame:
    """Select the business keys of each online row and add an ``is_online`` flag."""
    key_exprs = [
        f"int({key}) AS {key}" if key == "quantity" else key for key in BUSINESS_KEYS
    ]
    return online.selectExpr(*key_exprs).withColumn("is_online", lit(True))
