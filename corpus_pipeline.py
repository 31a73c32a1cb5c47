"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory, which provides labels and
benchmark items. The first four stages preserve the input schema. Null text is treated as empty,
empty input produces empty output, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillflow.llm import corpus, queries
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.packing import pack_pieces
from tillflow.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Keep all rows if none are labelled toxic."""
    scored_df = queries.train_toxicity_model(docs, sf_dir).score(_wrap_rows(docs))
    return scored_df.filter(col("score") < queries.MIN_TOXICITY).select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Keep all rows if none are labelled low quality."""
    scored_df = queries.train_quality_model(docs, sf_dir).score(_wrap_rows(docs))
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles. Keep rows with a null ID."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain a benchmark item. Keep rows with a null ID."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a training sequence and offset."""
    return pack_pieces(queries.build_document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so scoring cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))
