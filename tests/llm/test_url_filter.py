"""Check the curated URL rules against reference SQL and mined rules against a brute-force search."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows
from tests.llm.texts import assert_jvm_only_plan, query_corpus, with_conflicting_columns
from tillflow.llm import queries
from tillflow.llm.queries_sql import LISTED_URL_VERDICTS
from tillflow.llm.url_filter import classify_urls, mine_rules

LABELLED_URL_SCHEMA = "url string, blocked boolean"
WORDS = ["free", "win", "news", "shop", "pills", "garden"]


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str, bool, set]]:
    """Synthetic URLs, blocked for "pills" or for both "free" and "win", with 2% label noise."""
    rng, rows = random.Random(3), []
    for i in range(600):
        path_words = set(rng.sample(WORDS, rng.randint(1, 3)))
        blocked = ("pills" in path_words or {"free", "win"} <= path_words) != (
            rng.random() < 0.02
        )
        tokens = {"host:site", *(f"path:{word}" for word in path_words)}
        rows.append(
            (f"http://site/{'-'.join(sorted(path_words))}/{i}", blocked, tokens)
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, labelled):
    rows = [row[:2] for row in labelled] + [
        labelled[0][:2],
        (None, True),
        ("http://site/x", None),
    ]
    return mine_rules(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)),
        min_support=0.05,
    )


def test_mines_all_minimal_itemsets_meeting_support_and_confidence(labelled, mined):
    blocked_count = sum(row[1] for row in labelled)
    expected_rules = {}
    vocabulary = sorted(set().union(*(tokens for *_, tokens in labelled)))
    for size in range(1, 5):
        for items in combinations(vocabulary, size):
            labels = [
                label for _, label, tokens in labelled if tokens.issuperset(items)
            ]
            is_minimal = not any(set(items).issuperset(rule) for rule in expected_rules)
            if is_minimal and sum(labels) >= max(
                0.05 * blocked_count, 0.95 * len(labels)
            ):
                expected_rules[items] = sum(labels) / blocked_count, sum(labels) / len(
                    labels
                )
    assert expected_rules.keys() == {("path:pills",), ("path:free", "path:win")}
    expected = [(list(items), *metrics) for items, metrics in expected_rules.items()]
    assert_rows(mined.select("items", "support", "confidence"), expected)


def test_curated_rules_take_precedence_over_mined_rules(spark, mined):
    cases = [
        ("http://new.net/WIN/big/free", "new.net", "/WIN/big/free", None, "block"),
        ("http://new.net/win?x#free", "new.net", "/win", None, "allow"),
        ("http://a.org/pills", "a.org", "/pills", "org/", "allow"),
        (
            "HTTP://WWW.Example.ORG/en/12",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("x/y?u=a://com/de/\nb://c", "com", "/de/\nb://c", "com/de/", "block"),
        ("http://a/" + "b/" * 50_000, "a", "/" + "b/" * 50_000, None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.org/es/pills")
        ],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases * 2], "url string")
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, mined)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases * 2
    )
    assert classified_df.filter("anchor != 'mine' OR _url != 'mine'").isEmpty()


def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcde")
    rows = [(f"http://site/{path}/{n}", True) for n in range(9)] + [
        ("http://site/", False)
    ]
    assert mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)).count() == 40


def test_finds_rule_among_tokens_with_higher_individual_confidence(spark):
    distractors = [a + b for a in "abcd" for b in "abcd"]

    def make_urls(
        path_words: list[str], count: int, blocked: bool
    ) -> list[tuple[str, bool]]:
        return [
            (f"http://site/{'/'.join(path_words)}/{n}", blocked) for n in range(count)
        ]

    rows = make_urls([*distractors, "free", "win"], 10, True) + make_urls(
        ["news"], 3, True
    )
    for word in ("free", "win", "news"):
        rows += make_urls([*distractors, word], 2, False) + make_urls(
            [word, "garden"], 30, False
        )
    # Below minimum support, but these URLs yield many baskets, so "news" + "win" looks frequent.
    rows += make_urls([*distractors, "news", "win"], 2, True)
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert_rows(rules_df.drop("anchor"), [(["path:free", "path:win"], 10 / 15, 1.0)])


def test_dominant_blocked_host_does_not_suppress_other_rules_or_rare_keywords(
    spark, tmp_path
):
    # Synthetic host names.
    host_counts = {"casino": 1000, "adult": 4, "poker": 1, "garden": 200}
    urls = [
        f"http://{host}.test/{n}"
        for host, count in host_counts.items()
        for n in range(count)
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    pages_df.withColumn("html", lit("")).write.parquet(str(tmp_path / "pages.parquet"))
    classified_df = queries.url_verdicts(spark, tmp_path).select(
        "host", "verdict", "mined_rule"
    )
    expected = [
        ("casino.test", "block", "host:casino"),
        ("adult.test", "block", "host:adult"),
        ("poker.test", "block", None),
        ("garden.test", "allow", None),
    ]
    assert_rows(classified_df.distinct(), expected)


def test_handles_empty_labels_and_pages(spark):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    assert classify_urls(empty_df, [], mine_rules(empty_df)).isEmpty()


def test_url_verdicts_for_sample_crawl(spark, samples):
    classified_df = queries.url_verdicts(spark, samples / "sf0.1")
    listed_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_rows(
        listed_df.drop("mined_rule"),
        query_corpus(samples / "sf0.1", LISTED_URL_VERDICTS),
    )
    has_blocked_keyword = col("host").rlike(
        rf"\b({'|'.join(queries.BLOCKED_HOST_KEYWORDS)})\b"
    )
    unlisted_df = (
        classified_df.filter("rule IS NULL")
        .select(has_blocked_keyword, "verdict")
        .distinct()
    )
    assert_rows(unlisted_df, [(True, "block"), (False, "allow")])
    assert_jvm_only_plan(classified_df)
