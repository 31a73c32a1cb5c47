"""Tests for the quality and toxicity models: held-out accuracy, toxic passages and edge cases."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.compare import assert_rows
from tests.llm.texts import (
    INSULTS,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    insulting,
    junk,
    make_edge_case_documents,
    prose,
)
from tillflow.llm import corpus, queries
from tillflow.llm.network import Network
from tillflow.llm.quality import QualityModel
from tillflow.llm.segments import ExtremeValues, find_maximal_segments
from tillflow.llm.toxicity import ToxicityModel, _deduplicate_examples
from tillflow.llm.training import sample_labelled_documents, sigmoid
from tillflow.llm.word_vectors import compute_context_vectors, hash_words_to_buckets

parametrize_models = pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])


@pytest.fixture(scope="module")
def taught(spark):
    """Fit both models on 200 clean, 40 toxic and 40 junk texts, with some edge-case labels."""
    texts = [
        *map(prose, range(200)),
        *map(insulting, range(200, 240)),
        *map(junk, range(240, 280)),
    ]
    labels = [(n, int(n < 240), int(200 <= n < 240)) for n in range(280)]
    labels += [
        labels[0],
        (1, None, None),
        (None, 0, 1),
        (2, 7, -1),
        (280, 1, 0),
        (999, 0, 1),
    ]
    inputs = documents(spark, [*texts, None]), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    return {
        model_cls: model_cls.fit(*inputs) for model_cls in (QualityModel, ToxicityModel)
    }


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_on_sample_corpus(spark, samples, job, label):
    scores_df = job(spark, samples / "sf0.1").filter("held_out")
    eval_df = scores_df.join(corpus.read(spark, samples / "sf0.1", "labels"), "doc_id")
    recall_df = eval_df.groupBy(label).agg(
        avg((col("predicted") == col(label)).cast("int"))
    )
    min_recall, max_recall = sorted(recall for _, recall in recall_df.collect())
    assert min_recall > 0.9 and max_recall > 0.99


@parametrize_models
def test_edge_case_rows_get_valid_probabilities(spark, taught, kind):
    rows = taught[kind].score(make_edge_case_documents(spark)).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[1], scores[3], scores[9]] == pytest.approx(
        [scores[2], scores[2], scores[8]]
    )
    assert {row["_verdict"] for row in rows} == {"mine"}
    assert taught[kind].score(documents(spark, [])).isEmpty()


@parametrize_models
@pytest.mark.parametrize("label", [None, 0, 1])
def test_score_is_constant_without_both_classes(spark, kind, label):
    docs = (
        make_edge_case_documents(spark) if label is not None else documents(spark, [])
    )
    model = kind.fit(
        docs,
        spark.createDataFrame([(n, label, label) for n in range(11)], LABEL_SCHEMA),
    )
    expected = float(kind is QualityModel if label is None else label)
    assert_rows(
        model.score(documents(spark, [None, prose(1)])).select("score"),
        [(expected,)] * 2,
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, map(str, range(50)))
    labels_df = docs.selectExpr("doc_id", "1 AS toxic")
    first_df, second_df = (
        sample_labelled_documents(docs, labels_df.repartition(n), "toxic", 10)
        for n in (1, 7)
    )
    assert first_df.count() == 10
    assert_rows(first_df, second_df)


def test_quality_model_separates_unseen_junk_from_prose(spark, taught):
    texts = [*map(prose, range(500, 520)), *map(junk, range(520, 540))]
    rows = taught[QualityModel].score(documents(spark, texts)).collect()
    assert all((row.score >= queries.MIN_QUALITY) == (row.doc_id < 20) for row in rows)


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["buy now cheap"]
    docs = documents(spark, texts * 5)
    vectors, repartitioned_vectors = (
        compute_context_vectors(docs.repartition(n), 4096, 64) for n in (1, 6)
    )
    cat, dog, now = vectors[hash_words_to_buckets("cat dog now", 4096)]
    assert cat @ dog == pytest.approx(1) and abs(cat @ now) < 0.5
    assert (vectors == repartitioned_vectors).all()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    labels = (rng.random(12_000) < true_probs).astype(int)
    predicted_probs = Network.fit(
        features[:6000], labels[:6000], hidden=32
    ).probabilities(features[6000:])
    assert np.abs(predicted_probs - true_probs[6000:]).mean() < 0.04


def test_detects_all_toxic_passages_in_long_text(spark, taught):
    toxic_text = " you ".join(INSULTS)
    parts = [
        prose(900, 20_000),
        toxic_text,
        prose(901, 20_000),
        "İ",
        toxic_text.upper(),
    ]
    texts = [" ".join(parts), " ".join(parts[::2][:2])]
    toxic, clean = (
        taught[ToxicityModel].score(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.passages
    passages = [toxic.text[span.start : span.end] for span in toxic.passages]
    for passage, expected in zip(
        passages, [toxic_text, toxic_text.upper()], strict=True
    ):
        assert expected in passage and len(passage.split()) < 100


def test_passage_score_counts_every_occurrence_of_repeated_term(spark, taught):
    # Synthetic toxic passage.
    model = taught[ToxicityModel]
    toxic_text = " ".join([INSULTS[0]] * 12)
    text = " ".join([prose(900, 20_000), toxic_text, prose(901, 20_000)])
    row = model.score(documents(spark, [text])).first()
    assert row.score > 0.9
    [passage] = row.passages
    assert toxic_text in text[passage.start : passage.end]
    assert passage.score > 11.99 * model.judge.lexicon.terms[INSULTS[0]]


def test_lexicon_excludes_neutral_words_from_duplicated_toxic_text(spark):
    duplicates = [f"{insulting(7)} teapot copy{n}" for n in range(100)]
    texts = [
        *map(prose, range(100, 300)),
        *map(insulting, range(300, 340)),
        *duplicates,
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n >= 200)) for n in range(len(texts))], LABEL_SCHEMA
    )
    terms = ToxicityModel.fit(documents(spark, texts), labels_df).judge.lexicon.terms
    assert set(INSULTS) <= terms.keys() and "teapot" not in terms


def test_deduplication_drops_copies_but_keeps_examples_sharing_a_passage(spark):
    texts = [f"{prose(n)} {prose(999, 40)}" for n in range(40)]
    sample_df = documents(spark, [*texts, texts[0], f"{texts[1]} again"]).withColumn(
        "label", lit(0)
    )
    assert_rows(
        _deduplicate_examples(sample_df).select("doc_id"), [(n,) for n in range(40)]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    def search(start: int, end: int) -> list[tuple]:
        spans = [
            (first, last) for first in range(start, end) for last in range(first, end)
        ]
        candidates = [(sum(scores[a : b + 1]), a - b, a, b) for a, b in spans]
        score, _, first, last = max(candidates, default=(0, 0, 0, 0))
        if score <= 0:
            return []
        return [*search(start, first), (first, last, score), *search(last + 1, end)]

    hits = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, background=-1) == search(0, len(scores))


def test_significance_decreases_with_text_length_and_increases_with_segment_count():
    null_model = ExtremeValues(rate=0.001, decay=0.8)
    assert null_model.p_value(9, 100) < null_model.p_value(9, 100_000) < 1
    assert (
        null_model.joint_surprise([9, 9], 100) > null_model.joint_surprise([9], 100) > 0
    )
    assert null_model.joint_surprise([1] * 50, 100_000) == 0
