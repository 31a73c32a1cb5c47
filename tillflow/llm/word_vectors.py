"""Word vectors built by random indexing, and pooled document vectors.

Each word has a fixed sparse *index vector* with a few random +1/-1 entries. Its *context vector* is
the sum of its neighbours' index vectors across the corpus, so words in similar contexts get similar
vectors. Left and right neighbours use separate index vectors to capture word order.
Words are hashed into a fixed number of buckets, which bounds the table size for any vocabulary.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.expressions import coalesce_empty

# Preserve case and symbol sequences, since they help distinguish prose from spam.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_NONZEROS_PER_INDEX_VECTOR = 4
_TEXTS_PER_BATCH = 200
_SEED = 20250318
_NUM_SUMMARIES = 4


def hash_words_to_buckets(text: str, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each word or symbol sequence, in text order."""
    hashes = map(zlib.crc32, map(str.encode, _TOKEN_PATTERN.findall(text)))
    return np.fromiter(hashes, np.int64) % num_buckets


def compute_context_vectors(
    docs_df: DataFrame, num_buckets: int, num_dims: int
) -> np.ndarray:
    """Compute each bucket's unit context vector over all of ``docs_df``; zero if it has no context.

    Each task accumulates partial sums, which Spark then aggregates. The sums are integers, so the
    result does not depend on how the corpus is partitioned.
    """
    vector_cols = [f"v{dimension}" for dimension in range(num_dims)]

    def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = None
        for batch in batches:
            if sums is None:
                sums = np.zeros((num_buckets, num_dims), np.int64)
                indices, signs = _build_index_vectors(num_buckets, num_dims)
            for texts in batched(batch["text"], _TEXTS_PER_BATCH):
                _accumulate_contexts(sums, texts, indices, signs)
        if sums is not None:
            used_buckets = np.flatnonzero(sums.any(axis=1))
            yield pd.DataFrame(sums[used_buckets], columns=vector_cols).assign(
                bucket=used_buckets
            )

    schema = ", ".join(f"{name} bigint" for name in [*vector_cols, "bucket"])
    totals = (
        docs_df.select(coalesce_empty("text").alias("text"))
        .mapInPandas(sum_contexts, schema)
        .groupBy("bucket")
        .agg(*(F.sum(name).cast("float").alias(name) for name in vector_cols))
        .toArrow()
    )
    vectors = np.zeros((num_buckets, num_dims), np.float32)
    vectors[totals["bucket"].to_numpy()] = np.column_stack(
        [totals[name] for name in vector_cols]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled_size(num_dims: int) -> int:
    """Return the length of the vector produced by :func:`pool_word_vectors`."""
    return 2 * num_dims + _NUM_SUMMARIES


def pool_word_vectors(text: str, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into one feature vector, or all zeros if it has no words.

    Concatenates the mean word vector, the same mean with repeated occurrences zeroed out (which
    shrinks for repetitive text), and four summary features: the first mean's norm, the fraction of
    words that repeat the previous word, the fraction of distinct words and the log word count.
    """
    word_ids = hash_words_to_buckets(text, len(vectors))
    if not len(word_ids):
        return np.zeros(pooled_size(vectors.shape[1]), np.float32)
    distinct_ids, counts = np.unique(word_ids, return_counts=True)
    embeddings = vectors[distinct_ids]
    mean = counts.astype(np.float32) @ embeddings / len(word_ids)
    summaries = [
        np.linalg.norm(mean),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(word_ids),
        len(distinct_ids) / len(word_ids),
        np.log(len(word_ids)),
    ]
    return np.concatenate(
        [mean, embeddings.sum(axis=0) / len(word_ids), summaries], dtype=np.float32
    )


def _build_index_vectors(
    num_buckets: int, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the non-zero entries, each shaped (side, entry, bucket)."""
    rng = np.random.default_rng(_SEED)
    shape = (2, _NONZEROS_PER_INDEX_VECTOR, num_buckets)
    return rng.integers(0, num_dims, shape), rng.choice([-1, 1], shape)


def _accumulate_contexts(
    sums: np.ndarray, texts: Iterable[str], indices: np.ndarray, signs: np.ndarray
) -> None:
    ids_per_text = [hash_words_to_buckets(text, len(sums)) for text in texts]
    left_ids = np.concatenate([ids[:-1] for ids in ids_per_text])
    right_ids = np.concatenate([ids[1:] for ids in ids_per_text])
    for side, (word_ids, neighbour_ids) in enumerate(
        [(right_ids, left_ids), (left_ids, right_ids)]
    ):
        row_offsets = word_ids * sums.shape[1]
        for index, sign in zip(indices[side], signs[side], strict=True):
            np.add.at(
                sums.reshape(-1),
                row_offsets + index[neighbour_ids],
                sign[neighbour_ids],
            )
