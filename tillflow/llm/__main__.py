"""Run a job on a corpus directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import queries
from tillflow.session import build_session

JOBS = {
    "packed-pieces": queries.packed_pieces,
    "training-sequences": queries.training_sequences,
    "quality-scores": queries.quality_scores,
    "document-fingerprints": queries.document_fingerprints,
    "document-shards": queries.document_shards,
    "page-texts": queries.page_texts,
    "toxicity-scores": queries.toxicity_scores,
    "url-verdicts": queries.url_verdicts,
    "document-licenses": queries.document_licenses,
    "duplicate-groups": queries.duplicate_groups,
    "benchmark-leaks": queries.benchmark_leaks,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("corpus_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.corpus_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
