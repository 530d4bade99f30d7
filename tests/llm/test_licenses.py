"""Test the license scan against a sliding-window phrase search."""

import re

from pictopic.llm import queries
from pictopic.llm.license_templates import NOTICES, LicenseTemplate
from pictopic.llm.licenses import scan_licenses
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    collect_dicts,
    with_conflicting_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
TRICKY = [
    "CC-BY cc_by cc by CC cc BY by",
    "all rights\n\nRESERVED.General Public License",
    "all rights not reserved; all rights reservedé; all rights reserved; general public; cc",
    "ALL RİGHTS RESERVED 2cc by",
    "filler " * 30_000 + "cc by",
]


def compute_expected_base_row(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and " ".join(words[start : start + 1 + phrase.count(" ")]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_occurrences_of_base_phrases(spark, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_sample_dir("sf0.01"), "documents")
    ]
    rows += [
        *enumerate([*TRICKY, *EDGE_CASE_TEXTS], 5000),
        (5000, TRICKY[0]),
        (5000, TRICKY[1]),
        (None, "cc by"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scan_df = queries.license_scan(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(scan_df)
    )
    results = collect_dicts(scan_df)
    assert_rows_equal(
        [list(row.values())[:6] for row in results],
        [compute_expected_base_row(*row) for row in rows],
    )
    assert all(
        set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        for row in results
    )
    assert all(
        0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])
        for row in results
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row["labels"] for row in results
    }


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = notice.text.split()
    cases = {
        "whole": ["see", *words],
        "added": [*words[:9], "very", "own", *words[9:]],
        "missing": words[:9] + words[10:20] + words[21:],
        "twice": words + words,
        "fragment": words[:12],
        "torn": [*words[:15], *["other"] * 40, *words[15:]],
        "single": ["Copyleft"],
    }
    docs_df = documents(spark, enumerate(" ".join(case) for case in cases.values()))
    results = collect_dicts(
        scan_licenses(docs_df, [notice, LicenseTemplate("copyleft", "copyleft")])
    )
    spans = {
        list(cases)[row["doc_id"]]: [
            (span["first_word"], span["last_word"], span["score"])
            for span in row["spans"]
        ]
        for row in results
    }
    n = len(words)
    assert spans == {
        "whole": [(1, n, 1)],
        "added": [(0, n + 1, n / (n + 2))],
        "missing": [(0, n - 3, (n - 2) / n)],
        "twice": [(0, n - 1, 1), (n, 2 * n - 1, 1)],
        "fragment": [],
        "torn": [],
        "single": [(0, 0, 1)],
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(scan_licenses(documents(spark, []))) == []
