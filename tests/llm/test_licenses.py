"""Tests for license detection, using synthetic documents and notices."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import rows
from zonepulse.llm.licenses import fit_license_model
from zonepulse.llm.notices import (
    DENIAL_TEMPLATES,
    FAMILIES,
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    UNLISTED_LICENSES,
)

LICENSE_BY_NOTICE = {
    "Released under the MIT License.": "MIT",
    "This project is distributed under the Apache License, Version 2.0 (see the file).": "Apache",
    "# Redistribute it and/or modify it under\n# the terms of the GNU Lesser General\n# Public License.": "LGPL",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Available under the GNU Affero General Public License.": "AGPL",
    "Photos licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Text licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Licensed under CC BY 4.0.": "CC-BY",
    "© 2020 Example Ltd — ALL RIGHTS RESERVED.": "proprietary",
    "She found the license under the seat, and all the tables were reserved.": "unknown",
    "The general public has rights, said a professor at MIT.": "unknown",
    "This code is not licensed under the MIT License.": "unknown",
    "It was never distributed under the GNU General Public License.": "unknown",
    "Permission is granted under the terms of the GNU Free Documentation License, Version 1.3.": "unknown",
    "Licensed under the Harbour Masters Act.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        *(f"{random_text(rng, 30)} of the {random_text(rng, 5)}." for _ in range(200)),
        *["All rights reserved."] * 50,
        None,
    ]
    return fit_license_model(documents(spark, enumerate(texts)))


def test_classifies_notice_variants_and_ignores_mentions(spark, model):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 50)}.\n{notice}\n{random_text(rng, 50)}."
        for notice in LICENSE_BY_NOTICE
    ]
    scanned = model.scan(documents(spark, enumerate(texts)))
    assert rows(scanned, "doc_id", "license") == list(
        enumerate(LICENSE_BY_NOTICE.values())
    )
    assert scanned.filter("size(licenses) > 1").isEmpty()


def test_detects_two_licenses_in_one_paragraph(spark, model):
    pairs = list(
        combinations(
            [
                notice
                for notice, family in LICENSE_BY_NOTICE.items()
                if family != "unknown"
            ],
            2,
        )
    )
    scanned = (
        model.scan(documents(spark, enumerate(map(" ".join, pairs))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in scanned] == [
        sorted(map(LICENSE_BY_NOTICE.get, pair)) for pair in pairs
    ]
    assert {notice.paragraph for row in scanned for notice in row.notices} == {0}


def test_classifies_full_license_texts_despite_cross_references(spark, model):
    family_overrides = {
        "Artistic": "unknown",
        "CC0": "public-domain",
        "GFDL": "unknown",
    }
    paths = sorted(Path("/usr/share/common-licenses").glob("*"))
    if not paths:
        pytest.skip("This system keeps no licence texts")
    scanned = model.scan(documents(spark, enumerate(map(Path.read_text, paths))))
    stems = (path.name.split("-")[0] for path in paths)
    assert rows(scanned, "doc_id", "license") == list(
        enumerate(family_overrides.get(stem, stem) for stem in stems)
    )


def test_common_headers_match_exactly_one_license(spark, model):
    license_by_header = {
        "Copyright 2020 Example. All rights reserved.\n\nLicensed under the Apache License, Version 2.0": "Apache",
        "Copyright Example.\nAll rights reserved.\n// Use of this code is governed by a BSD-style\n// license": "BSD",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.": "CC-BY-NC",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    }
    scanned = model.scan(documents(spark, enumerate(license_by_header)))
    assert rows(scanned, "doc_id", "licenses") == list(
        enumerate([family] for family in license_by_header.values())
    )


def test_scan_agrees_with_substring_search_for_grants(spark, model):
    rng = random.Random(3)
    family_by_name = {
        name: family for family, spec in FAMILIES.items() for name in spec.names
    }
    grants = [grant for grant in GRANT_TEMPLATES if "^" not in grant]
    templates = [*grants, *grants, *DENIAL_TEMPLATES, *MENTION_TEMPLATES]
    names = [*family_by_name, *UNLISTED_LICENSES]
    texts = [
        f"{random_text(rng, 20)} it {rng.choice(templates).format(rng.choice(names))}, kalo mine"
        for _ in range(600)
    ]
    family_by_phrase = {
        f"it {grant.format(name)},": family
        for name, family in family_by_name.items()
        for grant in grants
    }
    expected = [
        {family for phrase, family in family_by_phrase.items() if phrase in text}
        for text in texts
    ]
    scanned = rows(model.scan(documents(spark, enumerate(texts))), "doc_id", "licenses")
    assert (
        np.mean([set(licenses) == expected[doc_id] for doc_id, licenses in scanned])
        >= 0.98
    )


def test_probabilities_are_calibrated_on_unseen_templates(model):
    grant_templates = [
        "offered under the {}",
        "comes under the terms of the {}",
        "is licensed to you under the {}",
    ]
    non_grant_templates = [
        "wasn't licensed under the {}",
        "an essay on the {}",
        "differs from the {}",
    ]
    cases = [
        (
            template.format(name),
            model.families.index(family if template in grant_templates else "unknown"),
        )
        for template in grant_templates + non_grant_templates
        for family in FAMILIES
        for name in FAMILIES[family].names
    ]
    texts, labels = zip(*cases)
    probabilities = model.probabilities(pa.array(texts))
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert accuracy > 0.8 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.15
    )


def test_breaks_ties_by_paragraph_order_then_license_name(spark, model):
    mit = "Released under the MIT License."
    isc = "Released under the ISC License."
    texts = [f"{mit}\n\n{isc}", f"{mit} {isc}", f"{isc}\n\n{mit}\n\n{mit}"]
    scanned = model.scan(documents(spark, enumerate(texts)))
    assert rows(scanned, "doc_id", "license") == [(0, "MIT"), (1, "ISC"), (2, "MIT")]


def test_classifies_prose_as_unknown_with_high_confidence(model):
    probabilities = model.probabilities(
        pa.array(
            [random_text(random.Random(2), 40), "", "Licensed under the MIT License"]
        )
    )
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and model.families[-1] == "unknown"
    )
    assert (
        probabilities[:2, -1].min() > 0.95
        and probabilities[2, model.families.index("MIT")] > 0.95
    )


def test_prediction_below_min_template_overlap_assigns_no_license(spark, model):
    (row,) = model.scan(
        documents(spark, [(1, "Shipped under the MIT License.")]), min_overlap=0.9
    ).collect()
    assert [
        (notice.family, notice.overlap, notice.confirmed) for notice in row.notices
    ] == [("MIT", 2 / 3, False)]
    assert (row.license, row.licenses) == ("unknown", [])


def test_handles_edge_case_rows(spark, model):
    two_notices = "All rights reserved.\n\nReleased under the MIT License."
    texts = [
        None,
        "",
        two_notices,
        two_notices,
        random_text(random.Random(0), 100_000) + " all rights reserved",
    ]
    scanned = model.scan(
        table_with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "license"
        )
    ).collect()
    assert [row.licenses for row in scanned] == [
        [],
        [],
        *[["MIT", "proprietary"]] * 2,
        ["proprietary"],
    ]
    assert [notice.paragraph for notice in scanned[2].notices] == [0, 1]
    assert_conflicting_columns_preserved(scanned)


def test_fits_model_on_empty_corpus(spark):
    model = fit_license_model(documents(spark, []))
    assert model.scan(documents(spark, [])).collect() == []
    assert rows(
        model.scan(documents(spark, [(1, "All rights reserved.")])), "license"
    ) == [("proprietary",)]
