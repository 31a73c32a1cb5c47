"""Tests that each pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.texts import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    insulting,
    junk,
    make_edge_case_documents,
    prose,
)
from tillflow.llm import corpus
from tillflow.llm.__main__ import main
from tillflow.sources.scratch import materialize

parametrize_stages = pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
TEXTS_BY_CATEGORY = {
    "clean": [prose(seed, 200) for seed in range(150)],
    "toxicity": [insulting(seed) for seed in range(200, 240)],
    "quality": [junk(seed) for seed in range(300, 340)],
    "near_duplicates": [prose(0, 200), prose(0, 200), f"{prose(1, 200)} and so on"],
    "decontamination": [f"{prose(400)} {prose(999, 30)} {prose(401)}"],
}
DOCUMENT_CATEGORIES = [
    category for category, texts in TEXTS_BY_CATEGORY.items() for _ in texts
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, [text for texts in TEXTS_BY_CATEGORY.values() for text in texts]
    )
    labels = [
        (n, int(category != "quality"), int(category == "toxicity"))
        for n, category in enumerate(DOCUMENT_CATEGORIES)
    ]
    tables = {
        "documents": docs.selectExpr(
            "*", "'en' lang", "'web' source", "bigint(len(text)) n_chars"
        ),
        "labels": spark.createDataFrame(labels, LABEL_SCHEMA),
        "benchmark": documents(spark, [prose(999, 30)]).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_dir}/{name}.parquet")
    return str(tmp_dir)


def test_each_stage_removes_only_its_target_category(spark, corpus_dir):
    docs = corpus.read(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = [
            row for row in docs.collect() if DOCUMENT_CATEGORIES[row.doc_id] != name
        ]
        docs = materialize(stage(spark, docs, corpus_dir))
        assert_rows(docs, expected)


def test_run_packs_exactly_the_clean_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_rows(
        packed_df.select("doc_id", "piece"),
        [(n, 0) for n in range(len(TEXTS_BY_CATEGORY["clean"]))],
    )


@parametrize_stages
def test_edge_case_rows_are_unchanged_or_dropped(spark, corpus_dir, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, corpus_dir)
    if stage is corpus_pipeline.packed:
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        rows = result_df.collect()
        assert (
            result_df.columns == docs.columns
            and rows
            and set(rows) <= set(docs.collect())
        )


@parametrize_stages
def test_handles_empty_input(spark, corpus_dir, stage):
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "ids"),
    [("training-sequences", "explode(doc_ids)"), ("document-fingerprints", "doc_id")],
)
def test_cli_runs_job(spark, corpus_dir, tmp_path, job, ids):
    main([job, corpus_dir, f"{tmp_path}/result"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").selectExpr(ids),
        spark.range(len(DOCUMENT_CATEGORIES)),
    )
