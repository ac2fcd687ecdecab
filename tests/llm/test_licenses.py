"""Tests for the license scanner on notices worded differently from its training examples."""

import random
import re

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, edge_case_rows, prose
from tests.test_scaling import get_query_plan, steps
from tickertone.llm.license_notices import LicenseFamily
from tickertone.llm.licenses import find_notices, fit_license_scanner, scan_licenses

# These notices and the names in them are synthetic test data.
NOTICES = {
    "Our photos may be shared under CC BY-NC 3.0, with credit.": "CC-BY-NC",
    "Content is offered under a Creative Commons Attribution-ShareAlike licence.": "CC-BY-SA",
    "The figures come under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause.": "BSD",
    "Widget is free software under the terms of the GNU Lesser General\nPublic License.": "LGPL",
    "It is shipped under the GNU General Public License as published by its authors.": "GPL",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it.': "Apache",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "PROVIDED UNDER THE MIT LICENCE.": "MIT",
    "© 2021 Example Corp. All rights reserved.": "All-Rights-Reserved",
    "This is free and unencumbered software released into the public domain.": "Public-Domain",
    "The code is distributed under the Frobnitz Public License.": "unknown",
    "He studied at MIT and later drove an Apache helicopter.": "none",
    "Wir fahren mit dem Zug unter die Brücke.": "none",
    "Some prefer the MIT License to longer ones.": "none",
    "The general public has rights under the law.": "none",
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [f"{prose(rng, 60)}\n{notice}\n{prose(rng, 40)}" for notice in NOTICES]
    return create_documents_df(
        spark, enumerate(texts + [prose(rng, 80) for _ in range(200)])
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_license_scanner(corpus)


def test_classifies_notices_and_ignores_other_text(corpus, model):
    result = scan_licenses(corpus, model).select("doc_id", "license")
    assert_rows_equal(result, enumerate([*NOTICES.values(), *["none"] * 200]))


def test_notices_report_paragraph_and_meet_score_thresholds(corpus, model):
    notices = find_notices(corpus, model).collect()
    assert {notice.paragraph_no for notice in notices} == {1}
    assert all(0.5 <= notice.probability <= 1 for notice in notices)
    assert all(
        notice.family == "unknown" or notice.similarity >= 0.8 for notice in notices
    )


def test_reports_all_licenses_per_document(spark, model):
    long_line = prose(random.Random(1), 30_000)
    rows = [
        (1, "All rights reserved. Licensed under the MIT License."),
        (2, f"{long_line} Released under the ISC License."),
        (2, "All rights reserved."),
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, rows), model).drop("probability"),
        [
            (1, "MIT", ["All-Rights-Reserved", "MIT"]),
            (2, "ISC", ["All-Rights-Reserved", "ISC"]),
        ],
    )


def test_detects_no_license_in_edge_case_rows(odd_docs):
    result = scan_licenses(odd_docs, fit_license_scanner(odd_docs))
    assert_rows_equal(
        result, [(doc_id, "none", None, []) for doc_id in dict(edge_case_rows())]
    )


def test_fits_custom_license_families_on_empty_corpus(spark, no_docs):
    model = fit_license_scanner(
        no_docs, {"House": LicenseFamily(("House Rules License",))}
    )
    assert_rows_equal(scan_licenses(no_docs, model), [])
    docs = create_documents_df(spark, [(1, "Published under the House Rules License.")])
    assert scan_licenses(docs, model).first().license == "House"


def test_find_notices_uses_no_python_udfs_or_shuffles(corpus, model):
    plan = get_query_plan(find_notices(corpus, model))
    assert not re.search("Python|Arrow|Pandas", plan) and steps(plan, "Exchange") == 0
