"""Tests that compare sketch estimates with exact shingle set metrics."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_jvm_only_plan,
    documents,
    make_edge_case_documents,
    words,
)
from tillflow.llm import fingerprints
from tillflow.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)


def shingles(text: str | None) -> set:
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def estimate_similarity_metrics(spark, pairs: list[tuple]) -> list:
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        sketch(col("a")).alias("a"), sketch(col("b")).alias("b")
    )
    left, right = col("a"), col("b")
    distinct_count = fingerprints.estimate_distinct_shingles(left)
    return sketches_df.select(
        estimate_jaccard(left, right), estimate_containment(left, right), distinct_count
    ).collect()


def compute_exact_metrics(left: str, right: str) -> tuple:
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


@pytest.mark.parametrize(("length", "error"), [(100, 1e-12), (5_000, 0.2)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, length, error
):
    tokens = words(1, 3 * length)
    pairs = [
        (
            " ".join(tokens[:length]),
            " ".join(tokens[shift : shift + length + length // 4]),
        )
        for shift in range(0, length + 1, length // 5)
    ]
    for pair, actual in zip(
        pairs, estimate_similarity_metrics(spark, pairs), strict=True
    ):
        assert tuple(actual) == pytest.approx(
            compute_exact_metrics(*pair), rel=error, abs=error / 2
        )


def test_handles_empty_and_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "a"),
        ("a", None),
        ("A  b", "a\nb"),
        ("a b", "b a"),
        ("a", "a a"),
    ]
    expected = [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, 0, 1), (0, 0, 1)]
    assert estimate_similarity_metrics(spark, pairs) == expected


def test_merged_sketches_of_overlapping_chunks_equal_full_sketch(spark):
    tokens = words(2, 3_000)
    chunks = [" ".join(tokens[start : start + 504]) for start in range(0, 3_000, 500)]
    full_sketch = (
        fingerprint_documents(documents(spark, [" ".join(tokens)])).first().sketch
    )
    sketches_df = fingerprint_documents(documents(spark, [*chunks, *chunks, None]))
    books_df = sketches_df.withColumn("book", when(col("text").isNotNull(), "one"))
    assert_rows(
        fingerprints.merge_sketches_by_key(books_df, "book"),
        [("one", full_sketch), (None, [])],
    )
    half_sketches = (
        sketch(lit(" ".join(half))) for half in (tokens[:1504], tokens[1500:])
    )
    assert (
        spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
        == full_sketch
    )


def test_handles_edge_case_rows(spark):
    sketches_df = fingerprint_documents(make_edge_case_documents(spark))
    rows = sketches_df.withColumn("hex", fingerprints.to_hex(col("sketch"))).collect()
    hex_by_id = {row.doc_id: row.hex for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and hex_by_id[8] == hex_by_id[9] != hex_by_id[10]
    )
    assert [len(hex_by_id[doc_id]) for doc_id in range(1, 7)] == [
        0,
        0,
        0,
        16,
        16 * 128,
        16,
    ]
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    assert_jvm_only_plan(sketches_df)
