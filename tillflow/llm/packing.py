"""Best-fit bin packing of document pieces into sequences, without splitting any piece.

Spark computes a histogram of piece lengths, and :mod:`packing_plan` turns it into a plan. Each
piece is then assigned a position from its rank among the pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from tillflow.llm.expressions import unique_column_name
from tillflow.llm.ordering import add_salted_row_number
from tillflow.llm.packing_plan import Configuration, plan_sequences
from tillflow.sources.scratch import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0).

    ``keys`` identify pieces and make the result deterministic; pieces with duplicate or null keys
    still get their own position. A piece whose length is null, below 1 or above ``capacity`` gets
    null in both columns. Empty input gives empty output. ``pieces`` is materialised once to shared
    storage.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_col, rank_col, placement_col = (
        unique_column_name(pieces, stem) for stem in ("length", "rank", "place")
    )
    is_valid_length = col("length").between(1, capacity)
    sized_pieces = pieces.withColumn(
        length_col, when(is_valid_length, col("length")).otherwise(0).cast("bigint")
    )

    demand = np.zeros(capacity + 1, np.int64)
    for length, count in (
        sized_pieces.filter(is_valid_length).groupBy(length_col).count().collect()
    ):
        demand[length] = count
    placement_rows = np.array(list(_places(plan_sequences(demand))), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(placement_rows.T), names=_PLACEMENT_COLUMNS)
    )

    placement = col(placement_col)
    relative_rank = col(rank_col) - placement["first_rank"]
    join_condition = (
        (col(length_col) == placement["length"])
        & (relative_rank >= 0)
        & (col(rank_col) < placement["end_rank"])
    )
    position_columns = {
        "sequence_id": placement["first_sequence"]
        + call_function("div", relative_rank, placement["copies"]),
        "offset": placement["offset"]
        + relative_rank % placement["copies"] * placement["length"],
    }
    # Safe to broadcast: the capacity alone bounds the solver's steps, and so the plan's row count.
    plan = broadcast(
        placements.select(struct(*_PLACEMENT_COLUMNS).alias(placement_col))
    )
    ranked_pieces = add_salted_row_number(sized_pieces, length_col, keys, rank_col)
    return (
        ranked_pieces.join(plan, join_condition, "left")
        .withColumns(position_columns)
        .drop(length_col, rank_col, placement_col)
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into training sequences of at most ``capacity`` token ids.

    Returns ``sequence_id``, ``ids`` (the concatenated token ids), and the ``doc_ids`` and
    ``offsets`` of the pieces, from which a trainer builds its attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _places(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per configuration and length, mapping a rank range to positions."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * count, copies, sequence_id, offset
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
