"""Test license detection on wordings and contexts absent from the classifier's training data."""

import pytest

from tests.comparison import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.licenses import LicenseScanner

# Synthetic notices mapped to their expected license family.
NOTICES = {
    "Widgets is open source, and you may use it under the MIT licence.": "MIT",
    "THIS LIBRARY COMES WITH THE APACHE LICENSE 2.0": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Covered by the GNU General Public License, either version 2 or any later one.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server falls under the GNU Affero General Public License.": "AGPL",
    "Photo by a friend, CC BY 2.0": "CC-BY",
    "Photo by a friend, CC BY-SA 3.0": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 licence.": "CC-BY-NC",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and "
    'associated documentation files (the "Software"), to deal in it.': "MIT",
    "Licensed under the Frobnicator Community License.": "unknown",
    "You need a licence to fish in this lake.": "unknown",
    "A lecture on human rights at MIT": "unknown",
    "Nothing legal is said here.": None,
}
SAMPLE_NOTICES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def scanner(odd):
    return LicenseScanner.fit(odd)


def test_classifies_license_families_and_falls_back_to_unknown(spark, scanner):
    texts = [
        f"{generate_text(200, n)}\n\n{notice}\n\n{generate_text(20, n)}"
        for n, notice in enumerate(NOTICES)
    ]
    scanned = scanner.scan(table(spark, enumerate(texts)))
    assert dict(scanned.select("doc_id", "license").collect()) == dict(
        enumerate(NOTICES.values())
    )


def test_finds_all_notices_in_long_document(spark, scanner):
    filler = "Some words.\n" * 50_000
    text = (
        f"Released under the MIT License.\n{filler}Get a license.\nAll rights reserved."
    )
    scanned = scanner.scan(table(spark, [(1, text), (None, text)])).select(
        "notices.paragraph", "notices.family"
    )
    assert_rows(scanned, [([0, 50_001, 50_002], ["MIT", "unknown", "proprietary"])] * 2)


def test_handles_edge_cases_and_empty_input(scanner, odd, nothing):
    scanned = scanner.scan(odd)
    assert_rows(
        scanned.select("doc_id", "license", "notices"),
        [(n, None, []) for n, _ in EDGE_CASE_ROWS],
    )
    assert_conflicting_columns_preserved(scanned)
    assert LicenseScanner.fit(nothing).scan(nothing).isEmpty()


def test_license_notices_job_on_sample_data(spark, data_dir, sample_rows):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for phrase, family in SAMPLE_NOTICES.items()
                    if phrase in text
                )
            ),
        )
        for doc_id, text in sample_rows
    ]
    assert_rows(
        jobs.license_notices(spark, data_dir).select("doc_id", "families"), expected
    )
