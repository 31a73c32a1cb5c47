"""Tests for decontamination, using variants of synthetic benchmark questions."""

import re

import pytest

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_jvm_only_plan,
    documents,
    make_edge_case_documents,
    prose,
    query_corpus,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.decontamination import find_benchmark_matches, flag_contaminated

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of flour at the market, and {b} buys {m} {unit}. If {a2} gives {b2} half "
    "of the flour, how much more than {a3} does {b3} carry home?"
)


def make_question(a="Tom", b="Mia", n="3", m="12.5", unit="kg", **overrides) -> str:
    names = {"a": a, "a2": a, "a3": a, "b": b, "b2": b, "b3": b} | overrides
    return QUESTION_TEMPLATE.format(n=n, m=m, unit=unit, **names)


def assert_matches(spark, items: list[str], cases: list[tuple]) -> None:
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    matches_df = find_benchmark_matches(
        documents(spark, [text for text, _ in cases]), benchmark_df
    )
    actual = matches_df.select(
        "doc_id", "item_id", "matched_tokens", "reparameterised"
    ).collect()
    expected = [(doc_id, *match) for doc_id, (_, match) in enumerate(cases) if match]
    assert sorted(map(tuple, actual)) == expected


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, make_question()),
        (1, make_question()),
        (2, "Who wrote it?"),
        (3, None),
        (4, ""),
    ]
    items += [(5, " ".join(map(str, range(20)))), (None, prose(8)), (6, prose(10))]
    return with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))


def test_detects_benchmark_item_variants(spark, benchmark):
    cases = [
        (make_question(), (1, False)),
        (f"{prose(1, 30_000)} {make_question()}", (1, False)),
        (make_question().upper().replace(" ", "!!\n"), (1, False)),
        (make_question().lower(), (1, False)),
        (make_question().title(), (1, False)),
        (" ".join(make_question().split()[4:18]), (1, False)),
        (make_question().replace("gives", "hands"), (1, False)),
        (make_question("Ana", "Émile", "seven", "1,200", "pounds"), (1, True)),
        (make_question("Mia", "Tom"), (1, True)),
        (make_question("Ana", "Bo", a2="Cy", a3="Di", b2="Ed", b3="Flo"), None),
        (make_question("Ana", "Ana"), None),
        (" ".join(make_question().split()[4:14]), None),
        ("Who wrote it", (2, False)),
        ("Nobody knows who wrote it", None),
        (" ".join(map(str, range(20))), (5, False)),
        (" ".join(map(str, range(100, 130))), None),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, [text for text, _ in cases]), benchmark
    )
    expected = [(doc_id, *match) for doc_id, (_, match) in enumerate(cases) if match]
    actual = matches_df.select("doc_id", "item_id", "reparameterised").collect()
    assert sorted(map(tuple, actual)) == expected


def test_matches_placeholder_heavy_questions_but_not_unrelated_tables(spark):
    def make_number_list(start: int) -> str:
        return ", ".join(map(str, range(start, start + 16)))

    template = (
        "{} drives {} km in {} hours and {} km in {} hours. What is his average speed?"
    )
    items = ["Tom has 3 kg, Tom sells 1 kg", template.format("Tom", 60, 2, 90, 3)]
    items += [f"Sort these numbers: {make_number_list(10)}", prose(4).title()]
    cases = [
        ("Ana has 7 lb, Ana sells 2 lb", (0, 8, True)),
        ("Ana has 7 lb, Bo sells 2 oz", None),
        (f"{prose(1)} {template.format('Bo', 80, 4, 50, 1)} {prose(2)}", (1, 18, True)),
        (items[1].title(), (1, 18, False)),
        (f"Sort these numbers: {make_number_list(50)}", (2, 19, True)),
        (f"Lucky numbers: {make_number_list(50)}", None),
        (make_number_list(10), (2, 16, False)),
        (prose(3).title(), None),
    ]
    assert_matches(spark, items, cases)


def test_matches_slot_values_with_different_token_counts(spark):
    template = "a baker sells fresh rolls at the market for {} coins and then walks home in the rain"
    items = [template.format(25), make_question(b="Mary Ann")]
    cases = [
        (f"{prose(1)} {template.format('twenty-five')} {prose(2)}", (0, 18, True)),
        (make_question(b="Mia"), (1, 34, True)),
        (make_question("Jean Luc", "Bo", "two hundred", "forty-one"), (1, 34, True)),
        (make_question("Jean Luc", "Bo", a2="Cy", a3="Di Di", b2="Ed", b3="Flo"), None),
        (f"Home Work. {items[1]}", (1, 34, False)),
        (items[1].partition(" Tom gives")[0], (1, 16, False)),
    ]
    assert_matches(spark, items, cases)


def test_handles_edge_case_rows(spark, benchmark):
    flagged_df = flag_contaminated(make_edge_case_documents(spark), benchmark)
    expected = [
        (doc_id, doc_id == 10, 6 if doc_id == 10 else None, "mine")
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "hash"), expected
    )


def test_handles_empty_input(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert find_benchmark_matches(
        documents(spark, [make_question()]), empty_benchmark_df
    ).isEmpty()


def test_sample_corpus_matches_brute_force_13gram_overlap(spark, samples):
    def extract_ngrams(text: str) -> set:
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[i:] for i in range(13)), strict=False))

    sf_dir = samples / "sf0.01"
    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in query_corpus(sf_dir, "FROM benchmark"))
    )
    texts = query_corpus(sf_dir, "SELECT doc_id, text FROM documents")
    flagged_df = queries.benchmark_leaks(spark, sf_dir)
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts
    ]
    assert_rows(flagged_df.select("doc_id", "contaminated"), expected)
    assert_jvm_only_plan(flagged_df)
