"""URL filtering with a manual allow/block list, and association rules for unlisted URLs.

FP-growth mines frequent token itemsets from blocked URLs. An itemset becomes a rule if it meets the
confidence threshold over all labelled URLs and no proper subset does. Each rule uses its rarest
token as the join key, so a URL is only tested against rules keyed by one of its own tokens.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_overlap,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.expressions import nested_literal, coalesce_empty, unique_column_name
from tillflow.llm.urls import extract_host, extract_path, tokenize_url
from tillflow.sources.scratch import materialize, staged

_MINED_RULE_SCHEMA = (
    "items array<string>, anchor string, support double, confidence double"
)
# Number of tokens per chunk when splitting a URL's tokens into baskets.
_RUN = 3


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def apply_url_rules(pages_df: DataFrame, manual_rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The last two are null if no rule matches. Ties prefer the longer host, then ``block``.
    """
    ranked_rules = sorted(
        manual_rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != "block",
        ),
    )
    fields = "verdict: string, host: string, path: string"
    rules_array = nested_literal(
        [rule._asdict() for rule in ranked_rules], f"array<struct<{fields}>>"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    best_rule = get(F.filter(rules_array, matches_url), 0)
    parsed_df = pages_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed_df.withColumns(
        {
            "rule": concat(best_rule["host"], best_rule["path"]),
            "verdict": best_rule["verdict"],
        }
    )


def generate_seed_labels(
    pages_df: DataFrame, manual_rules: Sequence[UrlRule], keywords: Sequence[str]
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for an unlabelled crawl.

    A URL is labelled blocked if the manual rules block it or a host token is in ``keywords``.
    """
    is_blocked = _host_contains_any(keywords) | col("verdict").eqNullSafe("block")
    return apply_url_rules(pages_df.select("url"), manual_rules).select(
        "url", is_blocked.alias("blocked")
    )


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.0,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    max_items: int = 3,
) -> DataFrame:
    """Mine the minimal token itemsets that predict ``blocked`` from all rows of ``labelled_df``.

    Returns each rule's ``items`` (its tokens), ``anchor`` (the rarest token), ``support`` (the
    fraction of blocked URLs it matches) and ``confidence`` (the fraction of its matches that are
    blocked). A rule must match at least ``min_urls`` blocked URLs. URLs are deduplicated and count
    as blocked if any of their rows is; null URLs and labels are ignored.

    ``min_support`` defaults to 0 because a single large blocked host would otherwise push the rules
    for all other hosts below the threshold.

    Every rule of up to ``max_items`` tokens is found, regardless of how many tokens its URLs have.
    """
    deduplicated_df = (
        labelled_df.filter(col("url").isNotNull() & col("blocked").isNotNull())
        .groupBy("url")
        .agg(F.max(col("blocked").cast("boolean")).alias("blocked"))
        .select(
            xxhash64("url").alias("id"),
            tokenize_url(col("url")).alias("tokens"),
            "blocked",
        )
    )
    with staged(deduplicated_df) as urls_df:
        num_blocked = urls_df.filter("blocked").count()
        min_count = max(min_support * num_blocked, min_urls)
        if num_blocked < max(min_count, 1):
            return labelled_df.sparkSession.createDataFrame([], _MINED_RULE_SCHEMA)
        with staged(
            _build_baskets(urls_df, min_count, min_confidence, max_items)
        ) as baskets_df:
            fp_growth = FPGrowth(
                itemsCol="items",
                minSupport=min((min_count - 1e-6) / max(baskets_df.count(), 1), 1.0),
                numPartitions=int(
                    urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
                ),
            )
            itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(
                size("items") <= max_items
            )
            items = sort_array("items")
            candidates_df = materialize(
                itemsets_df.select(
                    sort_array(items["token"]).alias("items"),
                    items[0]["token"].alias("anchor"),
                )
            )
        url_counts_df = urls_df.groupBy("tokens").agg(
            count("*").alias("urls"), _count_blocked()
        )
        rules_df = materialize(
            _match_rules(url_counts_df, candidates_df)
            .groupBy("items", "anchor")
            .agg(F.sum("hits").alias("hits"), F.sum("urls").alias("urls"))
            .filter(col("hits") >= min_count)
            .select(
                "items",
                "anchor",
                (col("hits") / num_blocked).alias("support"),
                (col("hits") / col("urls")).alias("confidence"),
            )
            .filter(col("confidence") >= min_confidence)
        )
    return materialize(_filter_minimal_rules(rules_df))


def classify_urls(
    pages_df: DataFrame,
    manual_rules: Sequence[UrlRule],
    mined_rules_df: DataFrame,
    keywords: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to rows with a ``url``.

    A matching manual ``rule`` takes precedence. Otherwise the verdict is ``block`` if a rule from
    :func:`mine_rules` matches or a host token, however rare, is in ``keywords``. All other URLs,
    including null and malformed ones, get ``allow``. ``mined_rule`` names the matching mined rule
    with the highest confidence. Duplicate rows get the same verdict.
    """
    key_col = unique_column_name(pages_df, "url")
    rule_col = unique_column_name(pages_df, "mined")
    urls_df = pages_df.select(
        coalesce_empty("url").alias(key_col), tokenize_url(col("url")).alias("tokens")
    )
    best_rule = F.max(
        struct("confidence", "support", array_join("items", " ").alias("name"))
    )
    matches_df = materialize(
        _match_rules(urls_df, mined_rules_df)
        .groupBy(key_col)
        .agg(best_rule["name"].alias(rule_col))
    )
    fallback_verdict = when(
        col(rule_col).isNotNull() | _host_contains_any(keywords), "block"
    ).otherwise("allow")
    return (
        apply_url_rules(
            pages_df.join(matches_df, coalesce_empty("url") == col(key_col), "left"),
            manual_rules,
        )
        .withColumns(
            {
                "verdict": coalesce("verdict", fallback_verdict),
                "mined_rule": col(rule_col),
            }
        )
        .drop(key_col, rule_col)
    )


def _host_contains_any(keywords: Sequence[str]) -> Column:
    host_tokens = nested_literal([f"host:{word}" for word in keywords], "array<string>")
    return arrays_overlap(tokenize_url(col("url")), host_tokens)


def _count_blocked() -> Column:
    return count_if("blocked").alias("hits")


def _match_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join rows to rules on ``anchor``, keeping pairs where ``tokens`` contains all ``items``."""
    exploded_df = df.withColumn("anchor", explode_outer("tokens"))
    joined_df = exploded_df.join(rules_df, "anchor")
    return joined_df.filter(size(array_except("items", "tokens")) == 0)


def _filter_minimal_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules with a proper subset that is also a rule. Subsets are enumerated by bitmask."""
    masks = sequence(lit(0), (F.pow(lit(2), size("items")) - 2).cast("int"))
    subset = F.filter("items", lambda _, i: bit_get("mask", i) == 1).alias("part")
    subsets_df = rules_df.select("items", explode(masks).alias("mask")).select(
        "items", subset
    )
    redundant_df = subsets_df.join(
        rules_df.select(col("items").alias("part")), "part", "left_semi"
    )
    return rules_df.join(redundant_df, "items", "left_anti")


def _build_baskets(
    urls_df: DataFrame, min_count: float, min_confidence: float, max_items: int
) -> DataFrame:
    """Build ``items`` baskets of each blocked URL's frequent tokens, paired with their URL counts.

    FP-growth enumerates every subset of a frequent basket, so baskets are limited to ``max_items``
    chunks of tokens. A longer URL yields one basket per combination of chunks, so any ``max_items``
    of its tokens still co-occur. They may co-occur more than once, so support is recomputed later.
    A token that is a rule by itself cannot be in a longer minimal rule and gets its own basket.
    """
    tokens_df = urls_df.select("id", "blocked", explode("tokens").alias("token"))
    frequent_tokens_df = (
        tokens_df.groupBy("token")
        .agg(count("*").alias("urls"), _count_blocked())
        .filter(col("hits") >= min_count)
    )
    singleton_key = when(col("hits") / col("urls") >= min_confidence, col("token"))
    baskets_df = (
        tokens_df.filter("blocked")
        .join(materialize(frequent_tokens_df), "token")
        .groupBy("id", singleton_key)
        .agg(sort_array(collect_set(struct("urls", "token"))).alias("all"))
        .select("all", F.slice("all", 1, 0).alias("items"), lit(-1).alias("run"))
    )
    num_chunks = greatest(ceil(size("all") / _RUN).cast("int"), lit(max_items))
    for remaining in range(max_items, 0, -1):
        next_chunk_indices = sequence(col("run") + 1, num_chunks - remaining)
        baskets_df = baskets_df.withColumn("run", explode(next_chunk_indices))
        chunk = F.slice("all", col("run") * _RUN + 1, _RUN)
        baskets_df = baskets_df.withColumn("items", concat("items", chunk))
    return baskets_df.select("items")
