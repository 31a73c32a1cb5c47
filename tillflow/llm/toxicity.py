"""Toxicity detection by segment search: find passages with a high density of toxic terms.

Each word is scored by its log-odds of appearing in toxic versus clean text, smoothed by Dirichlet
priors. Scanning for maximal scoring segments keeps a short toxic passage from being averaged out in
a long text. Segment scores are compared with the extreme value distribution for clean texts of the
same length, and logistic calibration converts this evidence into a probability.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pandas_udf,
    sqrt,
    struct,
    xxhash64,
)

from tillflow.llm.batches import limit_arrow_batch_size
from tillflow.llm.expressions import coalesce_empty, unique_column_name
from tillflow.llm.near_duplicates import find_near_duplicate_groups
from tillflow.llm.segments import ExtremeValues, Segment, find_maximal_segments
from tillflow.llm.training import (
    SATURATED_LOGIT,
    sample_labelled_documents,
    log_loss,
    sigmoid,
    smooth_labels,
)
from tillflow.sources.scratch import staged, staging

_WORD_PATTERN = re.compile(r"\w+")
_PREDICTION_SCHEMA = (
    "score double, "
    "passages array<struct<start: bigint, end: bigint, score: double, p_value: double>>"
)
# Dirichlet pseudo-documents per word, split between the labels in proportion to their word totals.
_PRIOR_DOCUMENTS = 1.0
# Minimum likelihood-ratio statistic and log-odds for a word to count as a toxic term.
# All other words share the background score.
_MIN_SIGNIFICANCE = 7.0
_MIN_LOG_ODDS = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each toxic term, with a slightly negative background score for other words."""

    terms: dict[str, float]
    background: float

    def scan(self, text: str) -> tuple[list[Segment], int]:
        """Return the text's maximal scoring segments, by word position, and its word count."""
        words = _tokenize(text)
        hits = []
        if not self.terms.keys().isdisjoint(words):
            hits = [
                (i, self.terms[word])
                for i, word in enumerate(words)
                if word in self.terms
            ]
        return find_maximal_segments(hits, self.background), len(words)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores text using a lexicon, a null model of segment scores and logistic calibration."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def verdict(self, text: str, max_p_value: float) -> tuple[float, list[dict]]:
        """Return the text's toxicity probability and its statistically significant passages."""
        segments, num_words = self.lexicon.scan(text)
        evidence = self.chance.joint_surprise(
            [segment.score for segment in segments], num_words
        )
        significant = [
            (segment, p_value)
            for segment in segments
            if (p_value := self.chance.p_value(segment.score, num_words)) <= max_p_value
        ]
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)]
            if significant
            else []
        )
        passages = [
            {
                "start": spans[first][0],
                "end": spans[last][1],
                "score": score,
                "p_value": p_value,
            }
            for (first, last, score), p_value in significant
        ]
        return (
            float(sigmoid(self.intercept + self.slope * math.log1p(evidence))),
            passages,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trains a :class:`ToxicityScorer` and applies it to documents."""

    judge: ToxicityScorer

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        max_examples: int = 30_000,
        max_terms: int = 100_000,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels_df.toxic``.

        Keeps the ``max_terms`` most significant words. Texts that share 80% of their word trigrams
        are deduplicated so that rare words in a widely copied text do not appear toxic. Calibration
        uses leave-one-out scores. Unless both classes are present, every text gets a constant
        score: the only observed label, or 0 if there are no examples.
        """
        limit_arrow_batch_size(docs_df.sparkSession)
        with staging(docs_df.sparkSession) as stage:
            sample_df = stage(
                sample_labelled_documents(docs_df, labels_df, "toxic", max_examples)
            )
            examples_df = stage(_deduplicate_examples(sample_df))
            counts = _TermCounts.gather(examples_df, max_terms)
            scans = _scan_examples(
                examples_df, [counts.lexicon(without=0), counts.lexicon(without=1)]
            )

        clean = scans[scans["label"] == 0]
        null_model = ExtremeValues.fit(
            clean["words"].sum(),
            sum(map(len, clean["scores"])),
            sum(map(sum, clean["scores"])),
        )
        if len(clean) in (0, len(scans)):
            is_toxic = len(clean) < len(scans)
            return cls(
                ToxicityScorer(
                    Lexicon({}, -1.0),
                    null_model,
                    SATURATED_LOGIT if is_toxic else -SATURATED_LOGIT,
                    0,
                )
            )
        evidence = np.array(
            list(map(null_model.joint_surprise, scans["scores"], scans["words"]))
        )
        coefficients = _fit_logistic(np.log1p(evidence), scans["label"].to_numpy())
        return cls(ToxicityScorer(counts.lexicon(), null_model, *coefficients))

    def score(self, docs_df: DataFrame, max_p_value: float = 0.01) -> DataFrame:
        """Add ``score``, the document-level toxicity probability, and the toxic ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``p_value``
        of at most ``max_p_value``. Null and empty texts score like any text without toxic terms.
        Rows are scored independently from their text alone, without a shuffle.
        """
        limit_arrow_batch_size(docs_df.sparkSession)
        scorer = self.judge

        @pandas_udf(_PREDICTION_SCHEMA)
        def predict(texts: pd.Series) -> pd.DataFrame:
            predictions = [scorer.verdict(text, max_p_value) for text in texts]
            return pd.DataFrame(predictions, columns=["score", "passages"])

        prediction_col = unique_column_name(docs_df, "verdict")
        scored_df = docs_df.withColumn(prediction_col, predict(coalesce_empty("text")))
        return scored_df.withColumns(
            {n: col(prediction_col)[n] for n in ("score", "passages")}
        ).drop(prediction_col)


@dataclass(frozen=True)
class _TermCounts:
    """Document frequencies of each candidate ``term`` in ``clean`` and ``toxic`` examples."""

    table: pd.DataFrame
    clean_total: int
    toxic_total: int

    @classmethod
    def gather(cls, examples_df: DataFrame, max_terms: int) -> "_TermCounts":
        def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts: dict[str, list[int]] = {}
                for text, label in zip(
                    batch["text"], batch["label"].tolist(), strict=True
                ):
                    for word in set(_tokenize(text)):
                        counts.setdefault(word, [0, 0])[label] += 1
                table = pd.DataFrame(
                    list(counts.values()), columns=["clean", "toxic"], dtype=int
                )
                yield table.assign(term=pd.Series(list(counts), dtype=object))

        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in ("clean", "toxic")
        ]
        partial_df = examples_df.mapInPandas(
            count_terms, "clean bigint, toxic bigint, term string"
        )
        with staged(partial_df.groupBy("term").agg(*sum_exprs)) as counts_df:
            clean_total, toxic_total = counts_df.agg(*sum_exprs).first()
            toxic_rate = (toxic_total + 1) / (clean_total + toxic_total + 2)
            # Prune words that cannot qualify as terms, even with one clean example left out.
            excess = col("toxic") - toxic_rate * (col("toxic") + col("clean") - 1)
            is_candidate = (excess > 0) & (
                col("toxic") * -2 * math.log(toxic_rate) >= _MIN_SIGNIFICANCE
            )
            z_score = excess / sqrt(col("toxic") + col("clean"))
            candidates_df = (
                counts_df.where(is_candidate)
                .orderBy(z_score.desc(), "term")
                .limit(max_terms)
            )
            return cls(candidates_df.toArrow().to_pandas(), clean_total, toxic_total)

    def lexicon(self, without: int | None = None) -> Lexicon:
        """Build the lexicon, using leave-one-out counts for the label ``without`` if given."""
        toxic_rate = (self.toxic_total + 1) / (self.clean_total + self.toxic_total + 2)
        clean = np.maximum(self.table["clean"].to_numpy(float) - (without == 0), 0)
        toxic = np.maximum(self.table["toxic"].to_numpy(float) - (without == 1), 0)
        log_odds = np.log(toxic / toxic_rate + _PRIOR_DOCUMENTS)
        log_odds -= np.log(clean / (1 - toxic_rate) + _PRIOR_DOCUMENTS)
        doc_freq = np.maximum(clean + toxic, 1)
        significance = 2 * (
            toxic * np.log(np.maximum(toxic, 1) / (doc_freq * toxic_rate))
            + clean * np.log(np.maximum(clean, 1) / (doc_freq * (1 - toxic_rate)))
        )
        is_term = (significance >= _MIN_SIGNIFICANCE) & (log_odds >= _MIN_LOG_ODDS)
        background_toxic = 1 - (toxic[is_term].sum() + 1) / (self.toxic_total + 2)
        background_clean = 1 - clean[is_term].sum() / (self.clean_total + 2)
        terms = dict(
            zip(self.table["term"][is_term], log_odds[is_term].tolist(), strict=True)
        )
        return Lexicon(terms, math.log(background_toxic / background_clean))


def _tokenize(text: str) -> list[str]:
    """Return one lowercase word for each ``_WORD_PATTERN`` match in the original text."""
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep the example with the smallest id per label and verified near-duplicate group."""
    keyed_df = sample_df.withColumn("key", xxhash64("text"))
    groups_df = find_near_duplicate_groups(
        keyed_df.selectExpr("key AS doc_id", "text"), shingle_words=3
    )
    joined_df = keyed_df.join(
        broadcast(groups_df.selectExpr("doc_id AS key", "component_id")), "key"
    )
    first_example = F.min(struct("doc_id", "text")).alias("first")
    return (
        joined_df.groupBy("component_id", "label")
        .agg(first_example)
        .select("first.*", "label")
    )


def _scan_examples(examples_df: DataFrame, lexicons: list[Lexicon]) -> pd.DataFrame:
    """Return each example's label, word count and segment scores, using its label's lexicon."""

    @pandas_udf("words bigint, scores array<double>")
    def scan(texts: pd.Series, labels: pd.Series) -> pd.DataFrame:
        scans = (
            lexicons[label].scan(text)
            for text, label in zip(texts, labels, strict=True)
        )
        rows = [
            (num_words, [segment.score for segment in segments])
            for segments, num_words in scans
        ]
        return pd.DataFrame(rows, columns=["words", "scores"])

    scanned_df = examples_df.select(
        "doc_id", "label", scan("text", "label").alias("scan")
    )
    scanned_df = scanned_df.groupBy("doc_id", "label").agg(F.min("scan").alias("scan"))
    return (
        scanned_df.select("doc_id", "label", "scan.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps and return its intercept and slope."""
    features = np.column_stack([np.ones(len(values)), values])
    targets, weights = smooth_labels(labels), np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        candidates = [
            weights - step_size * step for step_size in (0, 0.01, 0.1, 0.5, 1)
        ]
        weights = min(
            candidates, key=lambda candidate: log_loss(features @ candidate, targets)
        )
    return float(weights[0]), float(weights[1])
