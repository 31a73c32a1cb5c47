"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are collapsed into one canonical document (``original``).
2. Canonical documents whose signatures match in a band share an LSH bucket.
3. Each is verified against its bucket's most central member, the leader. This takes linear time
   and finds most edges.
4. If a bucket still spans several components, its members outside the largest one are verified
   against all others. A candidate pair is skipped only if it is already connected.

Verification runs in tiles of bounded size and returns spanning forests, never lists of pairs. Like
any exact method, step 4 is quadratic in the number of similar but unconnected documents; its tiles
are distributed across the cluster.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm import superminhash
from tillflow.llm.batches import limit_arrow_batch_size
from tillflow.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tillflow.llm.expressions import coalesce_empty
from tillflow.sources.scratch import Stage, materialize, staging

_SIGNED = "doc_id bigint, n_shingles bigint, digest binary, checksum bigint, bands array<bigint>"
_DOCUMENTS_AT_ONCE = 500
_LINKS_AT_ONCE = 200_000
# Approximate tile size: shingles indexed in memory, and documents probed against that index.
TILE_SHINGLES = 1_000_000
TILE_DOCUMENTS = 2_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_size: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are connected if the Jaccard similarity of their shingle sets (see
    :func:`superminhash.hash_shingles`) is at least ``threshold``. Each component is identified by
    its smallest id, which is the document kept. The default bands miss a pair with probability
    5e-6 at similarity 0.8, and 6e-9 at 0.85.

    Null and blank texts have no shingles and form singleton groups. Rows with a null id are
    dropped. Rows that share an id count as one document, whose text is chosen by hash. Other
    columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        coalesce_empty("text").cast("binary").alias("text"),
    ).filter(col("doc_id").isNotNull())
    texts = texts.withColumn("checksum", xxhash64("text"))
    signature_fn = partial(
        _compute_batch_signatures,
        shingle_words=shingle_words,
        bands=bands,
        band_size=band_size,
    )
    verify = partial(
        _verify_candidates,
        shingle_words=shingle_words,
        threshold=Fraction(str(threshold)),
    )

    with staging(docs.sparkSession) as stage:
        signatures = stage(texts.mapInArrow(signature_fn, _SIGNED))
        members = materialize(_with_canonical_ids(signatures, stage))
        canonical_docs = members.filter(col("doc_id") == col("original"))
        buckets = stage(
            _with_bucket_leaders(
                _find_candidate_buckets(signatures, canonical_docs, stage),
                canonical_docs,
                stage,
            )
        )
        candidate_keys = buckets.select("doc_id", "checksum").distinct()
        matched_texts = texts.join(candidate_keys, ["doc_id", "checksum"], "left_semi")
        candidates = stage(
            matched_texts.dropDuplicates(["doc_id", "checksum"]).drop("checksum")
        )
        leader_components = connected_components(
            verify(_build_leader_tiles(buckets, stage), candidates), stage
        )
        follower_edges = stage(
            verify(_build_follower_tiles(buckets, leader_components, stage), candidates)
        )
        components = materialize(
            connected_components(leader_components.union(follower_edges), stage)
        )

    component_id = coalesce("root", "original")
    return members.join(components, col("original") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per near-duplicate group.

    ``options`` are passed to :func:`find_near_duplicate_groups`. Rows with a null id are retained.
    Rows with the same id and text are reduced to one.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options)
        .filter(~col("kept"))
        .select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_AT_ONCE):
            chunk = batch.slice(start, _DOCUMENTS_AT_ONCE)
            shingle_sets = [
                superminhash.hash_shingles(t, shingle_words)
                for t in chunk["text"].to_pylist()
            ]
            band_keys = superminhash.compute_band_keys(
                superminhash.compute_signatures(shingle_sets, bands * band_size), bands
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets]
                    ),
                    "checksum": chunk["checksum"],
                    "bands": pa.array(list(band_keys), pa.list_(pa.int64())),
                }
            )


def _with_canonical_ids(signatures: DataFrame, stage: Stage) -> DataFrame:
    """Return one row per id; ``original`` is the smallest id with the same non-empty shingles."""
    version = F.min(struct("checksum", "n_shingles", "digest")).alias("version")
    members = signatures.groupBy("doc_id").agg(version).select("doc_id", "version.*")
    min_ids = members.groupBy("digest").agg(F.min("doc_id").alias("first"))
    canonical_id = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    return members.join(stage(min_ids), "digest").select(
        "doc_id", "checksum", "n_shingles", canonical_id.alias("original")
    )


def _find_candidate_buckets(
    signatures: DataFrame, canonical_docs: DataFrame, stage: Stage
) -> DataFrame:
    """Return the members and ``size`` of each ``bucket`` with more than one document.

    As elsewhere, the aggregate is staged before it is joined back, because Spark's skew join
    optimisation only splits a hot key when both sides are plain inputs.
    """
    entries = stage(
        signatures.select("doc_id", "checksum", "bands")
        .distinct()
        .join(canonical_docs.filter(col("n_shingles") > 0), ["doc_id", "checksum"])
        .select("doc_id", explode("bands").alias("bucket"))
    )
    sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return stage(entries.join(stage(sizes), "bucket"))


def _with_bucket_leaders(
    buckets: DataFrame, canonical_docs: DataFrame, stage: Stage
) -> DataFrame:
    """Add each bucket's ``leader``: the member with the most collisions across all its buckets.

    Among edited copies of a document this is the source text, which is closest to all of them.
    """
    collision_counts = buckets.groupBy("doc_id").agg(F.sum("size").alias("meetings"))
    members = buckets.join(collision_counts.join(canonical_docs, "doc_id"), "doc_id")
    leader = min_by("doc_id", struct(-col("meetings"), "doc_id")).alias("leader")
    return members.select("bucket", "doc_id", "checksum", "n_shingles").join(
        stage(members.groupBy("bucket").agg(leader)), "bucket"
    )


def _build_leader_tiles(buckets: DataFrame, stage: Stage) -> DataFrame:
    """Build tiles that each index one leader and probe it with followers from all its buckets."""
    pairs = (
        buckets.filter(col("doc_id") != col("leader"))
        .select("leader", "doc_id")
        .distinct()
    )
    num_columns = ceil(count("*") / TILE_DOCUMENTS).alias("columns")
    tile_counts = stage(pairs.groupBy("leader").agg(num_columns))
    followers = pairs.join(tile_counts, "leader").select(
        xxhash64("leader", _hash_partition_id("columns")).alias("tile"),
        "doc_id",
        lit(False).alias("held"),
    )
    leaders = tile_counts.select(
        "leader", explode(_all_partition_ids("columns")).alias("column")
    ).select(xxhash64("leader", "column"), "leader", lit(True))
    derived_columns = {"passed": ~col("held"), "component": col("doc_id")}
    return followers.union(leaders).withColumns(derived_columns)


def _build_follower_tiles(
    buckets: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Build tiles for the pairs of followers that are still in different components.

    Each bucket is a grid of tiles. Followers outside its largest component are hash-partitioned
    across the rows as the build side (``held``), and all its followers across the columns as the
    probe side (``passed``).
    """
    followers = stage(
        buckets.filter(col("doc_id") != col("leader"))
        .join(components, col("doc_id") == col("node"), "left")
        .select(
            "bucket",
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component"),
        )
    )
    grids = (
        followers.groupBy("bucket", "component")
        .agg(count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
        .groupBy("bucket")
        .agg(
            F.max(struct("shingles", "component"))["component"].alias("largest"),
            ceil((F.sum("shingles") - F.max("shingles")) / TILE_SHINGLES).alias("rows"),
            ceil(F.sum("members") / TILE_DOCUMENTS).alias("columns"),
        )
        .filter(col("rows") > 0)
    )
    build_row = when(col("component") != col("largest"), _hash_partition_id("rows"))
    probe_column = _hash_partition_id("columns")

    def make_cell(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    probe_cells = transform(
        _all_partition_ids("rows"), lambda row: make_cell(row, probe_column)
    )
    build_cells = transform(
        _all_partition_ids("columns"), lambda column: make_cell(build_row, column)
    )
    cells = when(build_row.isNull(), probe_cells).otherwise(
        array_union(probe_cells, build_cells)
    )
    return (
        followers.join(stage(grids), "bucket")
        .select("*", inline(cells))
        .select(
            xxhash64("bucket", "row", "column").alias("tile"),
            "doc_id",
            col("row").eqNullSafe(build_row).alias("held"),
            (col("column") == probe_column).alias("passed"),
            "component",
        )
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit(num_partitions_col)), col(num_partitions_col))


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(num_partitions_col) - 1)


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compare each tile's probe side with its build side and return edges between components."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        forest = UnionFind()
        for _, tile in groupby(rows, key=lambda row: row["tile"]):
            _link_tile(tile, forest, shingle_words, threshold)
            if len(forest) >= _LINKS_AT_ONCE:
                yield forest.links()
                forest = UnionFind()
        yield forest.links()

    tiles_with_text = tiles.join(texts, "doc_id").repartition("tile")
    sorted_tiles = tiles_with_text.sortWithinPartitions(
        "tile", desc("held"), "doc_id"
    ).drop("doc_id")
    return sorted_tiles.mapInArrow(link_tiles, EDGE_SCHEMA)


def _link_tile(
    tile: Iterable[dict], forest: UnionFind, shingle_words: int, threshold: Fraction
) -> None:
    """Merge the components of similar documents in ``forest``. Build-side rows must come first."""
    index = None
    for is_build_side, rows in groupby(tile, key=lambda row: row["held"]):
        members = (
            (row, superminhash.hash_shingles(row["text"], shingle_words))
            for row in rows
        )
        if is_build_side:
            members = list(members)
            components = np.array([row["component"] for row, _ in members])
            index = _ShingleIndex([shingles for _, shingles in members])
        if index is None:
            return
        for row, shingles in members:
            if row["passed"]:
                for match_id in set(
                    components[index.similar_to(shingles, threshold)].tolist()
                ):
                    forest.union(row["component"], match_id)


class _ShingleIndex:
    """Inverted index for comparing a query set with many shingle sets at once.

    Only each set's *edits* are indexed: its symmetric difference from the shingles found in most
    sets. Two sets have the same symmetric difference as their edits, and similar sets share few
    edits.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        self._core = shingles[2 * counts > len(shingle_sets)]
        edits = [np.setxor1d(s, self._core, assume_unique=True) for s in shingle_sets]
        self._sizes = np.array([len(s) for s in shingle_sets])
        self._edit_counts = np.array([len(edit_set) for edit_set in edits])
        order = np.argsort(all_edits := np.concatenate(edits))
        self._edits = all_edits[order]
        self._owners = np.repeat(np.arange(len(shingle_sets)), self._edit_counts)[order]

    def similar_to(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a mask of the indexed sets with Jaccard similarity to ``query`` >= threshold."""
        edits = np.setxor1d(query, self._core, assume_unique=True)
        run_ends = np.searchsorted(self._edits, edits, "right")
        run_lengths = run_ends - np.searchsorted(self._edits, edits)
        indices = np.repeat(run_ends - np.cumsum(run_lengths), run_lengths) + np.arange(
            run_lengths.sum()
        )
        shared_edit_counts = np.bincount(
            self._owners[indices], minlength=len(self._sizes)
        )
        diff_sizes = self._edit_counts + len(edits) - 2 * shared_edit_counts
        total_sizes = self._sizes + len(query)
        intersection = (total_sizes - diff_sizes) // 2
        union = (total_sizes + diff_sizes) // 2
        return intersection * threshold.denominator >= union * threshold.numerator
