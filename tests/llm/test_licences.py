"""Test licence detection on synthetic notices worded differently from the training data."""

import random
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    random_words,
    table,
    create_docs_with_edge_cases,
)
from wordwing.llm import licences

NOTICES = {
    "You may use this code as the MIT licence allows.": ["MIT"],
    "(c) 2020 Example. All rights reserved. Provided under the\nApache License 2.0": [
        "Apache"
    ],
    "COVERED BY THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER": ["GPL"],
    "The library follows the GNU Lesser General Public License.": ["LGPL"],
    "Our server is subject to the GNU Affero General Public License.": ["AGPL"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo: Example, CC BY-SA 3.0": ["CC-BY-SA"],
    "Shared as CC BY 4.0": ["CC-BY"],
    "Shared as CC BY-NC-ND 4.0": ["CC-BY-NC"],
    "Code: Mozilla Public License.\nPictures: all rights reserved.": [
        "All-Rights-Reserved",
        "MPL",
    ],
    "This work is licensed under the Example Public License, version 3.": [],
    "They met at MIT, where an Apache helicopter was on show.": [],
    "Renew your license at the public counter.": [],
    "license: mit": ["MIT"],
    "Licence: BSD": ["BSD"],
    "Everything here is licensed under the GPL.": ["GPL"],
    "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": ["Apache", "MIT"],
    "We publish our tools under the ISC license.": ["ISC"],
    "Please send me a cc by Friday.": [],
    "This code is not available under the MIT License.": [],
    "The icons aren't released under the Apache License.": [],
    "The GNU General Public License is a well-known copyleft license.": [],
    "How does the BSD License differ from the MIT License?": [],
    "Wir gehen mit dem Hund.": [],
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [f"{' '.join(random_words(rng, 40))}.\n{notice}" for notice in NOTICES]
    return create_docs_with_edge_cases(spark, texts)[0]


@pytest.fixture(scope="module")
def model(corpus):
    return licences.fit_licence_model(corpus)


def test_detects_licence_families_and_defaults_to_unknown(corpus, model):
    rows = licences.scan_licences(corpus, model).collect()
    expected = dict(enumerate(NOTICES.values())) | dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert {row.doc_id: row.families for row in rows} == expected
    for row in rows:
        assert row.licence in (row.families or ["unknown"])
        assert 0.5 <= row.probability <= 1 if row.families else row.probability is None


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    fragment = "Intro.\nPermission is hereby granted to any person obtaining a copy"
    docs = table(spark, "documents", [(1, fragment)])
    notices_df = licences.find_notices(docs, model).select(
        "paragraph", "family", "confirmed"
    )
    assert_rows(notices_df, [(1, "MIT", False)])
    assert_rows(licences.scan_licences(docs, model), [(1, "unknown", None, [], 1)])


def test_empty_input_returns_no_rows(no_documents):
    model = licences.fit_licence_model(no_documents)
    assert licences.scan_licences(no_documents, model).collect() == []


def test_selects_licence_with_most_evidence_and_breaks_ties_by_name(spark, model):
    bsd_excerpt = (
        "Redistribution and use in source and binary forms, with or without\nmodification,"
        " are permitted provided that the following conditions are met:"
    )
    texts = [
        "\n".join(["Released under the MIT License."] * 20 + [bsd_excerpt]),
        "Released under the MIT License.\nReleased under the ISC License.",
        "All rights reserved.\nLicense: MIT",
    ]
    result_df = licences.scan_licences(
        table(spark, "documents", enumerate(texts)), model
    )
    assert_rows(result_df.select("doc_id", "licence"), enumerate(["BSD", "ISC", "MIT"]))


def test_full_licence_texts_are_not_misclassified_as_cited_licences(spark, model):
    paths = sorted(Path("/usr/share/common-licenses").glob("*"))
    if not paths:
        pytest.skip("this system keeps no copies of the common licences")
    docs = table(spark, "documents", enumerate(path.read_text() for path in paths))
    family_overrides = {
        "Artistic": "unknown",
        "CC0": "Public-Domain",
        "GFDL": "unknown",
    }
    families = [
        family_overrides.get(name, name)
        for name in (p.name.split("-")[0] for p in paths)
    ]
    result_df = licences.scan_licences(docs, model).select("doc_id", "licence")
    assert_rows(result_df, enumerate(families))


def test_training_includes_very_long_paragraphs(spark):
    docs = table(spark, "documents", [(1, f"{LONG_TEXT} reist mit Gepäck")])
    assert licences.fit_licence_model(docs).weights["reist _"] < 0
