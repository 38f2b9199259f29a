"""License templates match only their allowed variants, and mentions are detected at any position."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.license_scan import LicenseScanner, scan_licenses
from holdfast.llm.license_templates import MENTIONS, TEMPLATES, Template
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    to_single_chunk,
    generate_text,
    read_table_rows,
)

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """Copyright (c) 2031 Example Makers Ltd.
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""
BSD_THIRD_CLAUSE = """ 3. Neither the name of Example Makers nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


def matches(texts: list[str], templates=TEMPLATES) -> list[list[dict]]:
    return (
        LicenseScanner(templates)
        .scan(to_single_chunk(texts))
        .field("matches")
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc-4.0"}),
        (
            "This work is licensed under the GNU General Public License, v3.",
            {"gpl", "gpl-3.0"},
        ),
        ("LICENSED UNDER THE APACHE\nLICENCE, VERSION 2.0", {"apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1", {"apache"}),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("we submit license plates, acc by default, émit license", set()),
        (BSD_LICENSE_TEXT.format(""), {"bsd-2-clause"}),
        (BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE), {"bsd-3-clause"}),
        (
            BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"),
            set(),
        ),
    ],
)
def test_assigns_expected_license_labels(text, labels):
    assert {match["label"] for match in matches([text])[0]} == labels


def test_automaton_matches_equivalent_regex():
    markup = (
        'a <<var;name="x";match=".{0,2}">> b <<beginOptional>>a <<beginOptional>>c<<endOptional>> b'
        '<<endOptional>> <<var;name="y";match="c|c a|b b">>'
    )
    pattern = re.compile("a.{0,2}b(ac?b)?(c|ca|bb)")
    texts = [
        "".join(letters)
        for length in range(9)
        for letters in product("abc", repeat=length)
    ]
    actual = matches(
        [" ".join(text) for text in texts], [Template("t", "notice", markup)]
    )
    for text, text_matches in zip(texts, actual, strict=True):
        has_full_match = any(
            (match["first_word"], match["n_words"]) == (0, len(text))
            for match in text_matches
        )
        assert has_full_match == bool(pattern.fullmatch(text))


@pytest.mark.parametrize(
    "markup",
    [
        "one",
        "a <<beginOptional>> b",
        "a b <<endOptional>>",
        '<<var;match=".{1,2}">> a b',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        LicenseScanner([Template("t", "notice", markup)])


def test_matches_do_not_cross_document_boundaries():
    assert matches(["under the mit", "license", "m", "it license"]) == [[]] * 4


@pytest.mark.side_by_side
def test_edge_cases(spark):
    texts = [
        None,
        "",
        "...",
        f"{generate_text(300_000, 1)} Released under the MIT License.",
        "cc by cc by",
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["matches", "score"], lit("mine"))
    )
    rows = sorted(
        scan_licenses(docs_df.union(docs_df)).collect(), key=lambda row: row.doc_id
    )
    assert rows[::2] == rows[1::2]
    assert [
        (row.n_words, len(row.matches), row.labels, row.score) for row in rows[::2]
    ] == [
        *[(0, 0, [], 0.0)] * 3,
        (300_005, 2, ["mit"], 0.8),
        (4, 2, ["cc-by"], 0.3),
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_sample_documents_match_brute_force(spark, sample_dir):
    actual = by_id(jobs.license_scan(spark, sample_dir))
    phrases = {template.label: template.markup.lower().split() for template in MENTIONS}
    for doc in read_table_rows(sample_dir, "documents"):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        mentions = [
            (start, label)
            for label, phrase in phrases.items()
            for start, token in enumerate(tokens)
            if token == phrase[0] and tokens[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in mentions]
        labels = {label for _, label in mentions}
        start_bounds = (min(starts, default=None), max(starts, default=None))
        row = actual[doc["doc_id"]]
        assert row[1:6] == (
            len(tokens),
            len(mentions),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
