"""Row numbering and access to adjacent rows, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillflow.llm.expressions import unique_column_name


def add_salted_row_number(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    output_col: str,
    num_salts: int = 256,
) -> DataFrame:
    """Add ``output_col``: consecutive row numbers from 0 per value of the non-null ``group_col``.

    Each group is split into ``num_salts`` buckets by a hash of ``keys``. Rows are numbered within
    their bucket and offset by the total size of the preceding buckets. The order is pseudo-random
    but depends only on the keys. Rows with equal keys get consecutive numbers.
    """
    df = df.drop(output_col)
    salt_col, size_col, offset_col = (
        unique_column_name(df, stem) for stem in ("salt", "size", "start")
    )
    salted_df = df.withColumn(salt_col, pmod(xxhash64(*keys), lit(num_salts)))
    cumulative_window = Window.partitionBy(group_col).orderBy(salt_col)
    offsets = (
        salted_df.groupBy(group_col, salt_col)
        .agg(count("*").alias(size_col))
        .select(
            group_col,
            salt_col,
            (F.sum(size_col).over(cumulative_window) - col(size_col)).alias(offset_col),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, salt_col).orderBy(*keys)
    )
    numbered_df = salted_df.join(offsets, [group_col, salt_col]).withColumn(
        output_col, col(offset_col) + bucket_row_number - 1
    )
    return numbered_df.drop(salt_col, offset_col)


def partition_into_ordered_blocks(df: DataFrame, key: Column) -> DataFrame:
    """Range-partition ``df`` by a non-null ``key`` into overlapping blocks, one per partition.

    Returns ``block``, ``side``, ``key`` and the input as the struct ``row``. A block contains its
    own rows (side 0) plus copies of the preceding row (side -1) and the following row (side 1),
    wrapping around from the last row to the first. Sorting by side and key therefore puts each row
    between its global neighbours, regardless of partition boundaries. Only two keys per block are
    collected to the driver.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    ranges = (
        keyed_df.select("key")
        .repartitionByRange(num_partitions, "key")
        .groupBy(spark_partition_id())
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .select("first", "last")
    )
    sorted_ranges = sort_array(collect_list(struct("first", "last")))
    num_blocks, bounds_json = ranges.agg(count("*"), to_json(sorted_ranges)).first()
    bounds = from_json(lit(bounds_json), ArrayType(ranges.schema))

    def bisect(low: Column, step: Column) -> Column:
        return when(
            get(bounds, low + step)["first"] <= col("key"), low + step
        ).otherwise(low)

    steps = [2**power for power in range(num_blocks.bit_length(), -1, -1)]
    range_idx = col("home")
    sides = array(
        lit(0),
        when(get(bounds, range_idx)["first"] == col("key"), 1),
        when(get(bounds, range_idx)["last"] == col("key"), -1),
    )
    return (
        keyed_df.withColumn("home", aggregate(lit(steps), lit(0), bisect))
        .withColumn("side", explode(array_compact(sides)))
        .withColumn("block", pmod(range_idx - col("side"), lit(max(num_blocks, 1))))
        .select("block", "side", "key", "row")
        .repartitionById(max(num_blocks, 1), "block")
    )
