"""Tests for licence detection on synthetic files against a brute-force phrase search and hand-labelled notices."""

import re

import pytest

from firmatlas.llm.licence_templates import TEMPLATES
from firmatlas.llm.licences import BASE_PHRASES, scan_licences
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "licensed under cc by-nc-sa 4.0": "cc-by,cc-by-nc-sa-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under the terms of the GNU Lesser General Public License (LGPL), version 2.1": "gpl,lgpl-2.1",
    "# Licensed under the\n# APACHE LICENSE,\n# Version 2.0\nAll rights reserved": "apache-2.0,reserved",
    "Released under the MIT License.": "mit",
    "Released under the MIT roof, with a license.": "",
    "license public general, by cc, reserved rights all": "",
    f"Licensed under the GNU General Public License. {prose(0, 40)} This is version 3.": "gpl",
    "cc_by CC-BY cc cc by écc by cc by all rights reservedé": "cc-by",
}


def reference_licence_features(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    matches = [
        (position, label)
        for position in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    first_and_last_positions = (
        (matches[0][0], matches[-1][0]) if matches else (None, None)
    )
    return (
        len(words),
        len(matches),
        *first_and_last_positions,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrase_positions_match_brute_force_search(spark):
    rows = make_edge_case_rows() + [
        (200 + i, text)
        for i, text in enumerate([*NOTICES, "all rights reserved " * 3000])
    ]
    results = scan_licences(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:6] for row in results],
        [(row[0], *reference_licence_features(row[1] or "")) for row in rows],
    )
    assert all(
        row.labels == "" and row.score == 0
        for row in results
        if (row.doc_id or 0) < 200
    )


def test_template_match_requires_aligned_key_phrases(spark):
    rows = [(i, f"{prose(i, 2000)}\n{notice}") for i, notice in enumerate(NOTICES)]
    results = scan_licences(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.labels for row in results] == list(NOTICES.values())
    assert results[0].score == 1 and results[6].score == 0


def test_detects_all_licences_in_one_file(spark):
    text = "\n\n".join(template_text for _, template_text in TEMPLATES)
    (row,) = scan_licences(documents(spark, [(1, text)])).collect()
    assert row.labels.split(",") == sorted(
        {label for label, _ in TEMPLATES} | set(BASE_PHRASES.values())
    )


def test_rare_words_are_weighted_higher_than_common_words(spark):
    templates = [("own", "{{house terms}} zebra quartz usual plain")]
    background_rows = [(doc_id, "usual plain house terms") for doc_id in range(10, 60)]
    candidate_rows = [
        (1, "house terms zebra quartz x y"),
        (2, "house terms x y usual plain"),
        (3, "house terms x y x y zebra"),
    ]
    matched_df = scan_licences(
        documents(spark, candidate_rows + background_rows), templates, slack=1
    ).filter("labels = 'own'")
    assert [row.doc_id for row in matched_df.collect()] == [1]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(documents(spark, []), [("own", "no braces here")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
