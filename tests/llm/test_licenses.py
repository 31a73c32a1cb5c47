"""Tests for license detection in common wordings and layouts. Copyright holders are fictional."""

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_jvm_only_plan,
    documents,
    make_edge_case_documents,
    prose,
    query_corpus,
)
from tillflow.llm import queries
from tillflow.llm.license_rules import RULES, SENTENCE_PATTERNS
from tillflow.llm.licenses import scan_licenses

BSD_CLAUSES = [
    "Copyright (c) 2020 Someone.\n * All rights reserved.",
    "Redistribution and use in source and binary forms, with or\n * without modification, is fine:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software.",
]
LICENSE_CASES = {
    "Released under the MIT License.": ["MIT"],
    "a line without an end\nLICENCED UNDER THE APACHE LICENCE, V. 2.0": ["Apache-2.0"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "License: GPLv3": ["GPL-3.0"],
    "You can redistribute it and/or modify\n# it under the terms of the GNU General Public License "
    "as published by\n# the Free Software Foundation; either version 2 or later.": [
        "GPL-2.0"
    ],
    "Distributed under the GNU Lesser General Public License, version 3.": ["LGPL"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "Available under CC-BY.": ["CC-BY"],
    "© 2024 Someone. Tous droits réservés.": ["All-Rights-Reserved"],
    "\n * ".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "\n * ".join(BSD_CLAUSES[:4]): ["BSD-2-Clause"],
    "\n * ".join(reversed(BSD_CLAUSES)): ["All-Rights-Reserved"],
    "This is not released under the MIT License.": [],
    "It isn't licensed under the GPL.": [],
    "They met at MIT and talked about a driving license and the Apache helicopter.": [],
    "The book was published by MIT Press.": [],
    f"{prose(1, 60_000)}. Released under the MIT License.": ["MIT"],
}


def test_detects_license_statements(spark):
    licenses_df = scan_licenses(documents(spark, LICENSE_CASES))
    assert_rows(
        licenses_df.select("doc_id", "licenses"), enumerate(LICENSE_CASES.values())
    )


def test_selects_most_restrictive_license(spark):
    text = "Licensed under CC BY-NC 4.0. Code released under the MIT License. " * 2
    row = scan_licenses(documents(spark, [text])).first()
    assert row.sentence_ids == ["CcByNc", "CcVersion4", "MitNamed"] * 2
    assert (row.license, row.category) == ("CC-BY-NC-4.0", "non_commercial")


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences
    } <= SENTENCE_PATTERNS.keys()


def test_handles_edge_case_rows(spark):
    licenses_df = scan_licenses(make_edge_case_documents(spark))
    actual_df = licenses_df.select("licenses", "license", "category", "_found")
    assert_rows(actual_df, [([], None, None, "mine")] * len(EDGE_CASE_ROWS))
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_licenses_in_sample_corpus(spark, sample_dir):
    license_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "MIT License": "MIT",
    }
    texts = query_corpus(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            [
                license_by_phrase[phrase]
                for phrase in license_by_phrase
                if phrase in text
            ],
        )
        for doc_id, text in texts
    ]
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert_rows(licenses_df.select("doc_id", "licenses"), expected)
    assert_jvm_only_plan(licenses_df)
