"""Corpus tables: documents, web pages, labels and benchmark items, stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read one table from the corpus directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(corpus_dir).rstrip('/')}/{name}.parquet"
    )
