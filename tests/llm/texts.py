"""Test document builders. All text is synthetic, including the toxic and low-quality samples."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ["dimwit", "nitwit", "dolt", "oaf", "buffoon"]

_SYLLABLES = "ka lo mi ne su ra ti vo be da fu gi".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_STOP_WORDS = "the of and a to in is".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(_STOP_WORDS if rng.random() < 0.3 else _WORDS) for _ in range(count)
    ]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count))


def insulting(seed: int, count: int = 80) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(rng.randrange(count), insult)
    return " ".join(tokens)


def junk(seed: int) -> str:
    variants = ("!! ".join(words(seed, 9) * 9).upper(), " | ".join(words(seed, 60)))
    return variants[seed % 2]


# Nulls, blanks, a very long text, a very long word, unusual Unicode, and duplicate texts and rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, prose(5, 60_000)),
    (6, "x" * 20_000),
    (
        7,
        "İstanbul ΟΔΟΣ ß \u0301a e\u0301. 🥛 日本語\x00\x1c\u00a0<|endoftext|> <|ENDOFTEXT|> It's.",
    ),
    (8, prose(8)),
    (9, prose(8)),
    (10, prose(10)),
    (10, prose(10)),
    (None, prose(11)),
    (-(2**63), prose(12)),
    (2**63 - 1, prose(13)),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' internal or output columns."""
    names = (
        "score passages label sketch n_shingles shard slot key row block side hash at words tokens "
        "template length count bucket component_id kept checksum item_id contaminated license "
        "category host path rule verdict anchor items ids _salt _size _rank _verdict _found _url"
    ).split()
    missing_columns = [name for name in [*names, "odd.name"] if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in missing_columns))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )


def query_corpus(corpus_dir: Path, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return connection.sql(sql).fetchall()


def assert_jvm_only_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "Loop")
        if node in plan
    ]
