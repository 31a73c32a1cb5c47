"""Bottom-k fingerprints: the k smallest hashes of a text's distinct word shingles.

A sketch is an ascending ``array<bigint>``. It is a uniform sample of the shingles, taken with the
same hash function for every text, so two sketches can estimate the overlap between their texts.
A sketch with fewer than k hashes contains the full set, and estimates from such sketches are exact.
Sketches must use the same k to be compared or merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from tillflow.llm.expressions import (
    evaluate_once,
    coalesce_empty,
    unique_column_name,
    window_hashes,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text after normalising case and whitespace.

    A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none.
    """
    words = array_remove(split(lower(coalesce_empty(text)), r"\s+"), "")
    return _bottom_k(array_distinct(window_hashes(words, shingle_words)), k)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and the estimated ``n_shingles`` to every row, without a shuffle."""
    sketched_docs = docs.withColumn("sketch", sketch(col("text"), k, shingle_words))
    return sketched_docs.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    return _bottom_k(array_union(left, right), k)


def merge_sketches_by_key(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Return one merged ``sketch`` per ``key`` (e.g. a source or a book), including the null key.

    Spark keeps only the k smallest hashes per key in each task before shuffling by key, so a key
    may have any number of rows. Null sketches contribute no hashes.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    window_spec = Window.partitionBy(key).orderBy(asc_nulls_last(hash_col))
    return (
        df.select(key, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window_spec))
        .filter(col(rank_col) <= k)
        .groupBy(key)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from two sketches. Return 1 if both are empty."""
    similarity = _overlap_fraction(left, right, array_union(left, right), k)
    return when(left == right, 1.0).otherwise(similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Return 1 if ``query`` is empty, and null if ``reference`` is so much larger that no hash of
    ``query`` falls within the range of its sketch.
    """
    return when(size(query) == 0, 1.0).otherwise(
        _overlap_fraction(query, reference, query, k)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    hash_space_fraction = get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        (k - 1) / hash_space_fraction
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)


def _overlap_fraction(left: Column, right: Column, hashes: Column, k: int) -> Column:
    """Return the fraction of ``hashes`` found in both sketches, within the range both cover."""
    upper_bound = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    sample_size = evaluate_once(
        upper_bound, lambda limit: size(F.filter(hashes, lambda h: h <= limit))
    )
    return try_divide(size(array_intersect(left, right)), sample_size)
