"""Tests for license detection. All notices are synthetic, combining public license wording with fictional holders."""

import re
import textwrap
from dataclasses import replace

import pytest

from playcast.llm.license_catalog import CATALOG, LicenseCatalog, LicenseRule
from playcast.llm.licenses import filter_by_license_category, scan_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, collect_by_doc_id, corpus

BSD_GRANT_CLAUSE = (
    "Copyright (c) 2019 Example Inc. All rights reserved. Redistribution and use in source and binary forms, with or "
    "without modification, are permitted provided that the following conditions are met: "
)
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice and this list of conditions. "
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice in the documentation. "
BSD_ENDORSEMENT_CLAUSE = "3. The name of A. N. Author may not be used to endorse or promote products derived from this software. "
MIT_GRANT_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or any later one."
)

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "Some prose\nLicensed under the Apache License, Version 2.0.\nMore prose",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Use of this text is governed by CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "LICENCED UNDER A Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Text is available under CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    (
        "// SPDX-License-Identifier: MIT OR GPL-2.0-or-later",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Distributed under the GPLv3.", ["GPL-3.0"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"), ["LGPL-2.1"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Affero ", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "This photograph is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "© 2021 Example Ltd. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "All rights reserved. Our story. Released under the MIT License.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (
        BSD_GRANT_CLAUSE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        textwrap.indent(
            textwrap.fill(BSD_GRANT_CLAUSE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE),
            " * ",
        ),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        MIT_GRANT_CLAUSE + "One remark. " + MIT_NOTICE_CLAUSE + WARRANTY_DISCLAIMER,
        ["MIT"],
        "permissive",
    ),
    (MIT_GRANT_CLAUSE + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE_CLAUSE + MIT_GRANT_CLAUSE, [], "unknown"),
    (
        MIT_GRANT_CLAUSE + "One remark. Another one. And a third. " + MIT_NOTICE_CLAUSE,
        [],
        "unknown",
    ),
    ("Licensed under the Example Corporation Evaluation License.", [], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("The MIT License is short. Her driving licence was under the seat.", [], "none"),
    (LONG_TEXT + "\nReleased under the MIT License.", ["MIT"], "permissive"),
]


@pytest.fixture(scope="module")
def findings(spark):
    return collect_by_doc_id(
        scan_licenses(corpus(spark, [content for content, _, _ in CASES]))
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_identifies_licenses_by_sentence_content_and_order(findings, number):
    assert (findings[number].licenses, findings[number].category) == CASES[number][1:]


def test_keyword_prefilter_misses_no_grant_wording(spark):
    verbs = [
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
        "Offered",
        "Modify it",
    ]
    grants = [
        f"{verb}{recipient} under" for verb in verbs for recipient in ("", " to you")
    ]
    grants += [
        "Licenses this file to you under",
        "Governed by",
        "SPDX-License-Identifier:",
        "License:",
        "Licence:",
    ]
    notices = [
        f"{grant} {name}."
        for grant in grants
        for name in ("CC BY-NC 4.0", "MIT", "the Example GPL")
    ]
    docs = corpus(spark, [*notices, "© 2021 Example Ltd."])
    assert collect_by_doc_id(scan_licenses(docs)) == collect_by_doc_id(
        scan_licenses(docs, replace(CATALOG, cues=[""]))
    )


def test_supports_custom_license_catalog(spark):
    rules = [LicenseRule("House", "restricted", "opening detail? closing")]
    catalog = LicenseCatalog(
        {
            "opening": "house terms begin",
            "detail": "house pets",
            "closing": "house terms end",
        },
        rules,
        ["house"],
        "$^",
    )
    docs = corpus(
        spark,
        [
            "House terms begin. No house pets! House terms end.",
            "House terms end. House terms begin.",
        ],
    )
    rows = collect_by_doc_id(scan_licenses(docs, catalog))
    assert rows[0] == (0, ["House"], "restricted", ["opening", "detail", "closing"])
    assert list(
        collect_by_doc_id(filter_by_license_category(docs, ["unknown"], catalog))
    ) == [1]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, plan_of):
    scanned_df = scan_licenses(odd_docs)
    assert not re.search("Python|Arrow|Exchange", plan_of(scanned_df))
    assert [row[1:] for row in scanned_df.collect()] == [([], "none", [])] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs).collect() == []
