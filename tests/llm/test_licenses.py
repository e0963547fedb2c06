"""Tests for license detection, using public license notices embedded in synthetic documents."""

import random
from pathlib import Path

import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.license_catalogue import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
)
from shelfmatch.llm.licenses import MAX_GAP, scan_licenses
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    load_sample_rows,
    table,
    with_edge_case_rows,
)

BSD = """ * Copyright (c) 2020 Someone. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used
 *    to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
PERMISSION_CLAUSE = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "of this software, to deal in the Software without restriction. "
)
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU_HEADER_TEMPLATE = (
    "# you can redistribute it and/or modify it under the terms of the GNU {} Public License\n"
    "# as published by the Free Software Foundation; either version {} of the License, or\n"
    "# (at your option) any later version."
)

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no full stop\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "LICENCED | under | a Creative Commons Attribution-ShareAlike",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    ("Distributed under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (GNU_HEADER_TEMPLATE.format("General", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (
        GNU_HEADER_TEMPLATE.format("Lesser General", "2.1"),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (PERMISSION_CLAUSE + NOTICE_CLAUSE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (PERMISSION_CLAUSE + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (NOTICE_CLAUSE + PERMISSION_CLAUSE, [], "unknown"),
    (
        PERMISSION_CLAUSE + "This license ends on Sundays. " + NOTICE_CLAUSE,
        [],
        "unknown",
    ),
    ("This is not licensed under the MIT License.", [], None),
    ("She studied at MIT and reserved all rights of way under the bridge.", [], None),
    (
        "Available under CC0. Released under the AGPL. " * 2,
        ["CC0-1.0", "AGPL"],
        "copyleft",
    ),
    (
        "It isn't released under the GPL and may not be distributed under CC BY.",
        [],
        None,
    ),
    ("SPDX-License-Identifier: (MIT AND GPL-3.0-only)", ["MIT", "GPL-3.0"], "copyleft"),
    ("SPDX-License-Identifier: GPL-2.0-only OR ISC", ["GPL-2.0", "ISC"], "copyleft"),
    (
        "Licensed under either the MIT License or the LGPL.",
        ["MIT", "LGPL"],
        "weak_copyleft",
    ),
    ("Released under the ISC licence by Harvard and MIT.", ["ISC"], "permissive"),
    (
        generate_text(1, 100_000) + " It is in the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "All rights reserved. Use of it is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    ("This work is not currently licensed under the MIT License.", [], None),
    ("It is not only available under the MIT License.", ["MIT"], "permissive"),
    ("The book was published under the MIT Press imprint.", [], None),
    ("Name: tool\nLicense: MIT\nAuthor: Someone", ["MIT"], "permissive"),
    ('{\n  "license": "Apache-2.0",\n}', ["Apache-2.0"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("Released under the Frobnicator Community License.", [], "unknown"),
    ("He lost his driving licence, and the car's warranty ran out.", [], None),
]

# Many systems ship full license texts in this directory. FULL_TEXTS is keyed by file name.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    **{"LGPL-2.1": "LGPL-2.1", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"},
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = table(spark, [(i, case[0]) for i, case in enumerate(CASES)])
    return {row.doc_id: row for row in scan_licenses(docs).drop("text").collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_category) == CASES[
        number
    ][1:]


def test_unrecognized_clause_is_labeled_unknown(scanned):
    assert scanned[16].license_sentences == ["mit-permission", "unknown", "mit-notice"]


def test_catalogue_is_consistent():
    assert all(
        any(word in pattern for word in KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )
    assert {name.strip(".?") for rule in RULES for name in rule.sentences} <= set(
        SENTENCE_PATTERNS
    )
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_edge_case_rows_and_empty_table(spark):
    rows = with_edge_case_rows([CASES[0][0], "plain"])
    actual = scan_licenses(table(spark, rows))
    assert to_sorted_tuples(
        actual.select("doc_id", "licenses", "found")
    ) == to_sorted_tuples(
        (doc_id, ["MIT"] if text == CASES[0][0] else [], "extra")
        for doc_id, text in rows
    )
    assert scan_licenses(table(spark, [])).collect() == []


def test_full_texts_match_only_their_own_license(spark):
    filenames = [name for name in FULL_TEXTS if (SYSTEM_LICENSE_DIR / name).exists()]
    if not filenames:
        pytest.skip("this system keeps no licence texts")
    rows = list(
        enumerate((SYSTEM_LICENSE_DIR / name).read_text() for name in filenames)
    )
    actual = scan_licenses(table(spark, rows)).select("doc_id", "licenses").collect()
    assert {filenames[i]: names for i, names in actual} == {
        n: [FULL_TEXTS[n]] for n in filenames
    }


def find_match_end(rule, sequence, pos):
    for step in rule.sentences:
        lookahead = sequence[pos : pos + 1 + MAX_GAP * step.startswith("...")]
        if step.strip(".?") in lookahead:
            pos += lookahead.index(step.strip(".?")) + 1
        elif not step.endswith("?"):
            return None
    return pos


def brute_force_matches(sequence):
    matches, pos = {}, 0
    while pos < len(sequence):
        ends = [(rule.license, find_match_end(rule, sequence, pos)) for rule in RULES]
        name, pos = next((match for match in ends if match[1]), (None, pos + 1))
        matches[name] = True
    return [name for name in matches if name]


def test_rules_match_brute_force_on_random_sequences(spark):
    """Map each identifier to a synthetic sentence so that any sequence can be rendered as text."""
    rng = random.Random(0)
    names = [*SENTENCE_PATTERNS, "unknown"]
    sentences = {name: f"this license says s{i}" for i, name in enumerate(names)}

    def perturb_rule(rule):
        for step in rule.sentences:
            yield from [step.strip(".?")] * (rng.random() < 0.85)
            yield from rng.choices(names, k=rng.choice([0, 0, 0, 0, 1, 2]))
            yield from ["unknown"] * MAX_GAP * (rng.random() < 0.01)

    sequences = [
        [s for r in rng.sample(RULES, 3) for s in perturb_rule(r)] for _ in range(300)
    ]
    texts = [
        ". Filler. ".join(sentences[name].title() for name in seq) for seq in sequences
    ]
    patterns = {name: sentences[name] for name in SENTENCE_PATTERNS}
    actual = scan_licenses(table(spark, list(enumerate(texts))), patterns)
    assert to_sorted_tuples(
        actual.select("doc_id", "license_sentences", "licenses")
    ) == to_sorted_tuples(
        (i, seq, brute_force_matches(seq)) for i, seq in enumerate(sequences)
    )


def test_report_detects_notices_in_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = dict(
        queries.license_findings(spark, str(data_dir))["doc_id", "licenses"].collect()
    )
    notices = {
        "under the MIT License": "MIT",
        "the Apache License, Version 2.0": "Apache-2.0",
    }
    for doc_id, text in load_sample_rows(data_dir):
        assert all(
            name in actual[doc_id] for phrase, name in notices.items() if phrase in text
        )
        assert not actual[doc_id] or "licens" in text.lower() or "reserved" in text
    assert set(notices.values()) <= set(actual.values())
