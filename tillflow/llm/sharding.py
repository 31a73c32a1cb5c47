"""Weighted rendezvous hashing: each key is assigned to the shard with the highest hash score.

A shard's score for a key depends only on its own id and weight. Adding a shard therefore moves
records only to that shard, and setting a shard's weight to 0 reassigns only its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillflow.llm.expressions import evaluate_once, nested_literal
from tillflow.llm.ordering import add_salted_row_number

_RANDOM_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for ``key``, distributing keys in proportion to ``weights``.

    Keys are hashed as strings, so 7 and "7" map to the same shard. All null keys map to one shard.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _RANDOM_BITS)
            score = -weight / log((bits + 0.5) / 2.0**_RANDOM_BITS)
            return struct(score.alias("score"), shard.alias("shard"))

        return array_max(
            transform(nested_literal(list(weights), "array<double>"), score_shard)
        )["shard"]

    return evaluate_once(xxhash64(key.cast("string")), select_shard)


def assign_shards(df: DataFrame, key_col: str, weights: Sequence[float]) -> DataFrame:
    """Add a ``shard`` column without a shuffle. Rows with the same key get the same shard."""
    return df.withColumn("shard", shard_for_key(col(key_col), weights))


def assign_slots(sharded_df: DataFrame, key_col: str) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number per shard, in pseudorandom key order."""
    return add_salted_row_number(sharded_df, "shard", [key_col], "slot")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write to a new ``output_dir`` partitioned by ``shard``, splitting large shards across tasks."""
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_dir)
