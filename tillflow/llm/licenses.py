"""Rule-based licence detection.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
identifiers of known licence sentences. The identifier sequence is then matched against ordered
rules, so "All rights reserved" at the start of a BSD licence is not reported as a separate licence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    col,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillflow.llm.expressions import (
    evaluate_once,
    nested_literal,
    coalesce_empty,
    unique_column_name,
)
from tillflow.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Do not split on single line breaks (licence texts are often hard-wrapped) or within "v. 2".
_SENTENCE_END_PATTERN = r"[.!?](?<![ ,][vV]\.)\s+|\n\s*\n"
_NORMALISATION_RULES = (
    ("©", " copyright "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    ("licenc", "licens"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (" +", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords_pattern: str = LEGAL_KEYWORDS_PATTERN,
) -> DataFrame:
    """Detect the licences in each row's full ``text`` and add them as columns, without a shuffle.

    ``sentence_ids`` lists the matched sentences in text order, and ``licenses`` the sorted distinct
    licences detected. ``license`` and ``category`` describe the most restrictive one, with ties
    going to the name that sorts last. Texts that are null, empty or have no detected licence get
    empty arrays and nulls. The parameters are described in :mod:`license_rules`.
    """
    matches_col = unique_column_name(docs, "found")
    most_restrictive = array_max(matches_col)
    return (
        docs.withColumn(
            "sentence_ids",
            sentence_ids(col("text"), sentence_patterns, keywords_pattern),
        )
        .withColumn(matches_col, _apply_rules(col("sentence_ids"), rules))
        .withColumns(
            {
                "licenses": sort_array(array_distinct(col(matches_col)["license"])),
                "license": most_restrictive["license"],
                "category": get(lit(list(CATEGORIES)), most_restrictive["strictness"]),
            }
        )
        .drop(matches_col)
    )


def sentence_ids(
    text: Column, sentence_patterns: Mapping[str, str], keywords_pattern: str
) -> Column:
    """Return the identifiers of the sentence patterns found in a text, ordered by position."""

    def match_patterns(normalised: Column) -> Column:
        matches = [
            struct(
                regexp_instr(normalised, lit(rf"(?<!\S)(?:{pattern})(?!\S)")).alias(
                    "at"
                ),
                lit(name).alias("id"),
            )
            for name, pattern in sentence_patterns.items()
        ]
        return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
            "id"
        ]

    sentences = split(lower(coalesce_empty(text)), _SENTENCE_END_PATTERN)
    candidates = F.filter(
        sentences, lambda sentence: sentence.rlike(f"(?s){keywords_pattern}")
    )
    return flatten(
        transform(
            candidates,
            lambda sentence: evaluate_once(normalise(sentence), match_patterns),
        )
    )


def normalise(sentence: Column) -> Column:
    """Strip punctuation and comment markers from a lowercase sentence and standardise spelling."""
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the ``strictness`` and ``license`` of each rule that matches unconsumed sentences."""
    rule_table = nested_literal(
        [
            {
                "pattern": "".join(
                    f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
                    for name in rule.sentences
                ),
                "result": {
                    "strictness": CATEGORIES.index(rule.category),
                    "license": rule.license,
                },
            }
            for rule in rules
        ],
        "array<struct<pattern: string, result: struct<strictness: int, license: string>>>",
    )

    def build_state(unmatched: Column, matches: Column) -> Column:
        return struct(unmatched.alias("unused"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        unmatched, matches = acc["unused"], acc["found"]
        remaining = regexp_replace(unmatched, rule["pattern"], lit("-"))
        is_match = unmatched.contains("<") & regexp_like(unmatched, rule["pattern"])
        return when(
            is_match, build_state(remaining, array_append(matches, rule["result"]))
        ).otherwise(acc)

    id_sequence = array_join(
        transform(ids, lambda name: format_string("<%s>", name)), ""
    )
    empty_matches = array().cast("array<struct<strictness: int, license: string>>")
    return aggregate(rule_table, build_state(id_sequence, empty_matches), apply_rule)[
        "found"
    ]
