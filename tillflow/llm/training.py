"""Shared training utilities for model-based filters: holdout folds, sampling and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillflow.llm.expressions import coalesce_empty

# Logit magnitude for the constant prediction of a model trained without both classes.
SATURATED_LOGIT = 40.0


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` labelled ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored; conflicting labels resolve to 1. The sampled
    ids, bounded by ``limit``, are broadcast to avoid shuffling the text.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs_df.select("doc_id", coalesce_empty("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(logits, float)))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Laplace smoothing to binary labels so calibration never predicts exactly 0 or 1."""
    num_positive = labels.sum()
    return np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Compute the summed binary cross-entropy from logits."""
    return float((np.logaddexp(0, logits) - targets * logits).sum())
