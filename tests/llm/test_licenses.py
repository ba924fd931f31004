"""Tests for license scanning against plain Python and edit distance. Misspellings are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm.jobs import license_findings
from ebbline.llm.licenses import LicenseScanner
from tests.llm.corpus import make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows

LICENSE_NAME_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICE_TEXT = "free to use and share"
SINGLE_NOTICE_SCANNER = LicenseScanner({"free": [NOTICE_TEXT]}, {}, chars_per_edit=7)
# Each edit is (offset, number of characters to delete, text to insert).
TEXT_EDITS = st.tuples(
    st.integers(0, 21), st.integers(0, 1), st.text("xe ", max_size=1)
)


def reference_license_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ends = [i + 1 for i, word in enumerate(words) if word == "license"]
    candidates = [
        (end - n, LICENSE_NAME_LABELS.get(" ".join(words[end - n : end])))
        for end in ends
        for n in (2, 3)
    ]
    positions = [position for position, label in candidates if label]
    labels = ",".join(sorted({label for _, label in candidates if label}))
    return (
        len(words),
        len(positions),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for i, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é😀 Under the MIT Licence.", [("mit", "MIT Licence", 1)]),
        ("GNU Genral\n * Publik License", [("gpl", "Genral\n * Publik License", 2)]),
        (
            "the Lesser General Public License",
            [("lgpl", "Lesser General Public License", 0)],
        ),
        ("Licensed under CC BY-NC-SA 4.0.", [("cc-by-nc-sa", "CC BY-NC-SA", 0)]),
        (
            "SPDX-License-Identifier: MPL-2.0",
            [("mpl", "SPDX-License-Identifier: MPL", 0)],
        ),
        (
            "All rights reservd. Apach License",
            [
                ("all-rights-reserved", "All rights reservd", 1),
                ("apache", "Apach License", 1),
            ],
        ),
        ("They permit license plates, a kit license, and rights reserved for all.", []),
    ],
)
def test_reports_notices_with_span_and_edit_distance(text, expected):
    notices = LicenseScanner().scan(text).notices
    assert [(n.label, text[n.start : n.end], n.edits) for n in notices] == expected


@settings(max_examples=300)
@given(st.lists(TEXT_EDITS, max_size=5))
def test_seed_matching_finds_every_notice_within_max_edit_distance(edits):
    text = NOTICE_TEXT
    for offset, num_deleted, inserted in edits:
        text = text[:offset] + inserted + text[offset + num_deleted :]
    words = f"it is {text} always".split()
    ngrams = (
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    min_distance = min(edit_distance(ngram, NOTICE_TEXT) for ngram in ngrams)
    actual = [
        notice.edits for notice in SINGLE_NOTICE_SCANNER.scan(" ".join(words)).notices
    ]
    assert actual == ([min_distance] if min_distance <= 3 else [])


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_counts_every_license_name_occurrence(spark, small_dir, make_corpus, tables):
    edge_case_rows = make_edge_case_rows(
        "MIT_license mit license; Apache\n\nLICENSE. lesser general public license",
        "émit license mit\xa0license MİT license mit licenses",
    )
    rows = {"odd": edge_case_rows, "empty": []}.get(tables)
    data_dir = small_dir if rows is None else make_corpus(documents=rows)
    findings = license_findings(spark, data_dir).collect()
    doc_rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:6] for row in findings],
        [(doc_id, *reference_license_mentions(text)) for doc_id, text in doc_rows],
    )
    ids_with_mentions = {
        doc_id for doc_id, text in doc_rows if re.search("(?i)licen|rights", text or "")
    }
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels) == (row.doc_id in ids_with_mentions)
