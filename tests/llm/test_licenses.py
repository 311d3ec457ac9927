"""Test that license scans match a brute-force comparison of all passages and templates, and use no Python UDFs."""

import re
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    to_multiset,
    random_text,
    stored_rows,
    create_df_with_conflicting_columns,
)
from tests.support import get_executed_plan
from tickloom.llm import licenses, reports
from tickloom.llm.license_templates import TEMPLATES
from tickloom.llm.licenses import scan_licenses

# A source file header with a fictional copyright holder.
WRAPPED_HEADER = """\
# Copyright 2031 Example Holder
#
# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public Licence
# as published by the Free Software Foundation; either version 2
# of the Licence, or (at your option) any later version.

import sys
"""


def brute_force_scan(text, templates, min_dice):
    def extract_bigrams(passage):
        return set(
            pairwise(
                re.findall(r"[^\W_]+", passage.lower().replace("licenc", "licens"))
            )
        )

    template_bigrams = [
        (name, extract_bigrams(template)) for name, template in templates
    ]
    best_scores = {}
    text = text or ""
    for bigrams in filter(
        None,
        map(
            extract_bigrams,
            [text, *re.split(r"[.!?] |\n", text), *re.split(r"\n[^\w\n]*\n", text)],
        ),
    ):
        neg_dice, name = min(
            (-2 * len(bigrams & candidate) / (len(bigrams) + len(candidate)), name)
            for name, candidate in template_bigrams
        )
        if -neg_dice >= min_dice:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return [
        {"license": name, "dice": dice}
        for name, dice in sorted(
            best_scores.items(), key=lambda item: (-item[1], item[0])
        )
    ]


def test_detects_notices_headers_and_full_licenses_among_edge_case_rows(spark):
    bsd_3_clause_text = max(
        (template for name, template in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    expected_by_text = {
        f"{random_text(30_000, 1)}\nreleased UNDER the MIT licence!": ("MIT", 1.0),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", 1.0),
        "Licensed under CC BY 4.0.": ("CC-BY-4.0", 1.0),
        "This work is licensed under CC BY-NC-ND 3.0": ("CC-BY-NC-ND-3.0", 1.0),
        "(c) 2031 Example Holder. All rights reserved. Thanks": (
            "All-Rights-Reserved",
            1.0,
        ),
        "Now licensed under the Apache License, Version 2.0": ("Apache-2.0", 14 / 15),
        WRAPPED_HEADER: ("GPL-2.0", 1.0),
        bsd_3_clause_text.replace(". ", ".\n\n"): ("BSD-3-Clause", 1.0),
        "We talked about the MIT License over lunch, and under the trees.": (
            None,
            None,
        ),
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((9, text) for text in expected_by_text),
        (None, WRAPPED_HEADER),
        (None, WRAPPED_HEADER),
    ]
    scanned_df = scan_licenses(create_df_with_conflicting_columns(spark, rows))
    actual = collect_rows(
        scanned_df, "doc_id", "text", "license", "dice", passes_through=True
    )
    assert to_multiset(actual) == to_multiset(
        (*row, *expected_by_text.get(row[1], (None, None))) for row in rows
    )


@pytest.mark.parametrize(("min_dice", "broadcast_limit"), [(0.5, 0), (0.8, 10**6)])
def test_size_filtering_preserves_all_matches(
    spark, monkeypatch, min_dice, broadcast_limit
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    templates = [(f"L{n % 7}", random_text(n, n, 4)) for n in range(1, 22)] + [
        ("A tie", random_text(9, 9, 4))
    ]
    rows = [
        (
            n,
            f"{random_text(n % 25, n, 4)}. {random_text(n % 6, n + 1, 4)}\n\n{random_text(n % 9, n + 2, 4)}",
        )
        for n in range(120)
    ]
    actual = collect_rows(
        scan_licenses(documents(spark, rows), templates, min_dice), "doc_id", "licenses"
    )
    assert sorted(actual) == [
        (doc_id, brute_force_scan(text, templates, min_dice)) for doc_id, text in rows
    ]


def test_report_matches_reference_on_sample_documents(spark, tiny_dir):
    rows = stored_rows(tiny_dir, "documents", "doc_id", "text")
    actual = dict(
        collect_rows(reports.license_scan(spark, tiny_dir), "doc_id", "licenses")
    )
    assert actual == {
        doc_id: brute_force_scan(text, TEMPLATES, 0.8) for doc_id, text in rows
    }
    assert {doc_id for doc_id, text in rows if re.search("icense|rights", text)} == set(
        filter(actual.get, actual)
    )


def test_plan_tokenizes_once_without_python_udfs_or_cross_joins(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    plan = get_executed_plan(reports.license_scan(spark, tiny_dir))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", plan)
    assert plan.count("regexp_extract_all") == 1
