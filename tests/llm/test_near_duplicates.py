"""Tests that check near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    query_corpus,
    words,
)
from tillflow.llm import near_duplicates, queries, superminhash
from tillflow.llm.components import EDGE_SCHEMA, connected_components
from tillflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillflow.llm.queries_sql import DUPLICATE_GROUPS


@pytest.fixture
def spread_out(spark, without_broadcasts):
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_force_groups(rows, shingle_words: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingle_sets[doc_id] = {tuple(tokens[i : i + shingle_words]) for i in starts}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_sample_corpus_matches_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, DUPLICATE_GROUPS)
    assert_rows(queries.duplicate_groups(spark, sample_dir), expected)


def test_groups_large_cluster_near_threshold_with_small_tiles(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2_000)
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 30)
    rng, variants = random.Random(5), [words(1, 100)]
    for variant_id in range(300):
        variant = list(rng.choice(variants[:20]))
        for i in rng.sample(range(100), rng.randint(0, 8)):
            variant[i] = f"edit{variant_id}"
        variants.append(variant)
    texts = [*map(" ".join, variants), *[prose(2)] * 150, *map(prose, range(3, 30))]
    rng.shuffle(texts)
    expected = brute_force_groups(enumerate(texts), 2)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 250
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts), shingle_words=2), expected
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f",
        "A\tB\vC\fD\r\nE",
        "p q r s t",
        "p q r s",
        "É",
        "é",
        "x\u00a0y",
        "x y",
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), shingle_words=2)
    assert_rows(
        groups_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 5, 6, 7])
    )


def test_handles_edge_case_rows(spark):
    rows_with_id = [row for row in EDGE_CASE_ROWS if row[0] is not None]
    assert_rows(
        find_near_duplicate_groups(make_edge_case_documents(spark)),
        brute_force_groups(rows_with_id, 5),
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group_and_rows_without_shingles(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark)).select(
        "doc_id", "text"
    )
    assert_rows(deduplicated_df, {row for row in EDGE_CASE_ROWS if row[0] != 9})


def test_duplicate_id_resolves_to_one_text(spark):
    rows = [
        (0, prose(1)),
        (0, prose(2)),
        (1, f"{prose(1)} more"),
        (2, f"{prose(2)} more"),
    ]
    assert (
        find_near_duplicate_groups(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        .filter("kept")
        .count()
        == 2
    )


def test_connected_components_of_chain_and_star_graphs(spark, spread_out):
    chain = random.Random(1).sample(range(600), 600)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(5_000, leaf) for leaf in range(1_000, 1_400)]
    expected = [(node, 0) for node in range(1, 600)]
    expected += [(node, 1_000) for node in (*range(1_001, 1_400), 5_000)]
    assert_rows(
        connected_components(spark.createDataFrame(edges * 2, EDGE_SCHEMA)), expected
    )


def test_early_stopping_matches_full_permutation_signatures():
    size, rng = 24, np.random.default_rng(0)
    sets = [
        rng.integers(0, 2**63, count).astype(np.uint64) for count in (1, 2, 7, 30, 400)
    ]
    for elements, signature in zip(
        sets, superminhash.compute_signatures(sets, size), strict=True
    ):
        min_hashes = [2**64] * size
        permutations = [list(range(size)) for _ in elements]
        for rank in range(size):
            swap_indices, hashes = superminhash.draw_swaps_and_hashes(
                elements, rank, size
            )
            for perm, swap_index, hash_value in zip(
                permutations, swap_indices, hashes, strict=True
            ):
                perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
                min_hashes[perm[rank]] = min(min_hashes[perm[rank]], int(hash_value))
        assert signature.tolist() == min_hashes


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**63, (2_000, 40)).astype(np.uint64)
    overlapping_sets = unions[:, :30], unions[:, 10:]
    left, right = (
        superminhash.compute_signatures(list(sets), 64) for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 64
