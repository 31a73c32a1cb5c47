"""Topic health reports: throughput, offset gaps, malformed messages and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    shiftright,
    when,
)

from tillflow.functions.money import coalesce_zero
from tillflow.functions.times import to_utc_date, floor_time
from tillflow.operators import envelope
from tillflow.operators.ranking import top_n_per_group
from tillflow.sources.scratch import materialize

# A consumer stops at a block with more malformed messages than this.
MAX_MALFORMED_MESSAGES = 100

STANDARD_SIGNATURE = ",".join(
    f"{field['field']}:{field['type']}" for field in envelope.STANDARD_SCHEMA["fields"]
)


def throughput(messages: DataFrame) -> DataFrame:
    """Compute messages and bytes per minute, with the peak per-second rate and a running total."""
    per_second = (
        messages.withColumn("second", floor_time("broker_time", "second"))
        .groupBy("second")
        .agg(
            count("*").alias("sent"),
            coalesce_zero(F.sum(octet_length("raw"))).alias("size"),
        )
    )
    per_minute = materialize(
        per_second.withColumn("minute", floor_time("second", "minute"))
        .groupBy("minute")
        .agg(
            F.sum("sent").alias("messages"),
            F.sum("size").alias("total_bytes"),
            (F.sum("sent") / 60).alias("per_second"),
            F.max("sent").alias("peak_per_second"),
        )
    )
    # Add prior days to an intraday running total, so the unpartitioned window has one row per day.
    per_day = per_minute.groupBy(to_utc_date("minute").alias("day")).agg(
        F.sum("messages").alias("count")
    )
    prior_days_total = F.sum("count").over(Window.orderBy("day")) - col("count")
    intraday_total = F.sum("messages").over(Window.partitionBy("day").orderBy("minute"))
    return (
        per_minute.withColumn("day", to_utc_date("minute"))
        .join(per_day.select("day", prior_days_total.alias("earlier")), "day")
        .select(
            *per_minute.columns, (col("earlier") + intraday_total).alias("total_sent")
        )
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Compute each partition's share of the messages and count its missing offsets.

    Gaps are counted without sorting a partition. Offsets are packed into 64-bit bitmaps before the
    shuffle, and a run of consecutive offsets starts at each set bit whose predecessor is clear.
    """
    bitmaps = messages.groupBy(
        "topic_partition", shiftright("topic_offset", 6).alias("word")
    ).agg(
        expr("bit_or(shiftleft(1L, int(topic_offset & 63)))").alias("bits"),
        count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
    # A run that spans adjacent bitmaps is counted in both. To correct this, emit a row for each
    # bitmap's lower and upper boundary, and subtract one run where the bits on both sides are set.
    boundaries = bitmaps.selectExpr(
        "topic_partition",
        "first_offset",
        "last_offset",
        """stack(
            2,
            word, bits & 1, messages, bit_count(bits & ~shiftleft(bits, 1)),
            word + 1, shiftrightunsigned(bits, 63), 0L, 0
        ) AS (border, touches, messages, runs)""",
    )
    offset_aggs = [
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    partition_stats = (
        boundaries.groupBy("topic_partition", "border")
        .agg(*offset_aggs, expr("sum(runs) - int(sum(touches) = 2)").alias("runs"))
        .groupBy("topic_partition")
        .agg(*offset_aggs, (F.sum("runs") - 1).alias("gap_count"))
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return partition_stats.select(
        "topic_partition",
        "messages",
        (col("messages") / messages.agg(count("*")).scalar()).alias("share"),
        "first_offset",
        "last_offset",
        (expected_count - col("messages")).alias("missing_offsets"),
        "gap_count",
    )


def check_error_budget(
    messages: DataFrame, limit: int = MAX_MALFORMED_MESSAGES
) -> DataFrame:
    """Check the number of malformed messages per partition and hour against ``limit``.

    A message is malformed if it is not a JSON object. ``stop_offset`` is the offset of the first
    one over the limit. Messages are parsed once, and only malformed ones are shuffled individually.
    """
    group_keys = ["topic_partition", "hour"]
    malformed_offset = when(~envelope.is_parseable(), col("topic_offset"))
    counts = (
        messages.withColumn("hour", floor_time("broker_time", "hour"))
        .groupBy(*group_keys, malformed_offset.alias("broken_offset"))
        .count()
    )
    hourly_stats = counts.groupBy(group_keys).agg(
        F.sum("count").alias("messages"), count("broken_offset").alias("broken")
    )
    # Also ordering by count keeps both plans for ``counts`` identical, so they share one scan.
    first_malformed = top_n_per_group(
        counts, group_keys, [asc_nulls_last("broken_offset"), "count"], limit + 1
    )
    offset_over_limit = when(col("place") > limit, col("broken_offset"))
    stop_offsets = first_malformed.groupBy(group_keys).agg(
        F.max(offset_over_limit).alias("stop_offset")
    )
    return hourly_stats.withColumn("over_limit", col("broken") > limit).join(
        stop_offsets, group_keys, "full_outer"
    )


def audit_delivery(
    messages: DataFrame, hot: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count stored, quarantined, ``lost`` and duplicated (``doubled``) messages per partition.

    A message counts as lost if it is in neither table, which includes pending messages and expired
    sales. Stored rows with no match in ``messages`` are ignored.
    """
    offset_keys = ["topic_partition", "topic_offset"]
    tables = {"messages": messages, "stored": hot, "quarantined": quarantine}
    tagged_offsets = (
        df.select(*offset_keys, lit(name).alias("place")) for name, df in tables.items()
    )
    delivery_count = col("stored") + col("quarantined")
    return (
        reduce(DataFrame.union, tagged_offsets)
        .groupBy(offset_keys)
        .agg(*(count_if(col("place") == name).alias(name) for name in tables))
        .filter("messages > 0")
        .groupBy("topic_partition")
        .agg(
            *(F.sum(name).alias(name) for name in tables),
            count_if(delivery_count == 0).alias("lost"),
            count_if(delivery_count > 1).alias("doubled"),
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Return each declared schema, as ``field:type,...``, and when it was first and last seen.

    The signature is null for messages without a field list. It is computed once per distinct
    declaration rather than once per message.
    """
    declared_schemas = (
        messages.withColumn("seen", when(envelope.is_parseable(), col("broker_time")))
        .groupBy(envelope.declared_fields().alias("declared"))
        .agg(
            count("seen").alias("messages"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .filter("messages > 0")
    )

    def extract_string_sql(key: str) -> str:
        value = f"try_variant_get(entry, '$.{key}')"
        return f"if(schema_of_variant({value}) = 'STRING', string({value}), '')"

    fields_sql = "try_cast(try_parse_json(declared) AS array<variant>)"
    pairs_sql = f"transform({fields_sql}, entry -> {extract_string_sql('field')} || ':' || {extract_string_sql('type')})"
    is_standard = col("declared") == envelope.STANDARD_FIELDS_MARKER
    signature = when(is_standard, STANDARD_SIGNATURE).otherwise(
        array_join(expr(pairs_sql), ",")
    )
    return (
        declared_schemas.groupBy(signature.alias("signature"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_standard", col("signature").eqNullSafe(STANDARD_SIGNATURE))
    )
