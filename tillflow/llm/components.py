"""Connected components by union-find within partitions and pointer jumping between them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillflow.sources.scratch import Stage, materialize

EDGE_SCHEMA = "node bigint, root bigint"

_NODES_PER_FOREST = 500_000


class UnionFind:
    """Disjoint sets of integers, each with its smallest member as the root."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parent)

    def find(self, node: int) -> int:
        root = node
        while root in self._parent:
            root = self._parent[root]
        while node != root:
            self._parent[node], node = root, self._parent[node]
        return root

    def union(self, first: int, second: int) -> None:
        min_root, max_root = sorted((self.find(first), self.find(second)))
        if min_root != max_root:
            self._parent[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return a ``(node, root)`` edge for every non-root node."""
        nodes = list(self._parent)
        columns = {"node": nodes, "root": [self.find(node) for node in nodes]}
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )


def connected_components(
    edges_df: DataFrame, checkpoint: Stage = materialize
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``root``. Roots get no row.

    ``edges_df`` has the same columns, with ``root < node``. Each iteration replaces every root with
    its own smallest root, halving long chains, then runs union-find within each partition. Edges
    are partitioned by their larger endpoint, so a star of any size spreads over all tasks.
    ``checkpoint`` materializes each iteration's edges to truncate their lineage.
    """
    edges_df = checkpoint(edges_df)
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        jumped_df = edges_df.join(parents_df, "root", "left").select(
            "node", coalesce("above", "root")
        )
        partitioned_df = (
            jumped_df.toDF("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges_df = checkpoint(partitioned_df.mapInArrow(_merge_partition, EDGE_SCHEMA))
    return edges_df.distinct()


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on edges sorted by node, flushing a full forest only between nodes."""
    forest, previous_node = UnionFind(), None
    for batch in batches:
        for node, root in zip(
            batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True
        ):
            if node != previous_node and len(forest) >= _NODES_PER_FOREST:
                yield forest.links()
                forest = UnionFind()
            forest.union(node, root)
            previous_node = node
    yield forest.links()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node has a single root, and no root has a parent."""
    with_self_loops_df = edges_df.union(edges_df.select("root", "root"))
    conflict_flags_df = with_self_loops_df.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("is_torn")
    )
    return conflict_flags_df.filter("is_torn").count() == 0
