"""Tests for licence detection on synthetic notices."""

import random
import re

import pytest
from pyspark.sql import functions as F

from equirank.llm import jobs
from equirank.llm.licenses import scan_licenses
from tests.llm.support import collect_sorted, make_documents, random_text
from tests.support import physical_plan

BSD_PREAMBLE = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
ENDORSEMENT_CLAUSE = """ * 4. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = "# This permission notice shall be included in all copies or substantial portions.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""
GRANTS = [
    *(
        f"is {verb} under"
        for verb in ("licensed", "released", "distributed", "published")
    ),
    *(
        "is provided under",
        "is available under",
        "is governed by",
        "is subject to the terms of",
    ),
    *(
        "licenses this file to you under",
        "may redistribute it and/or modify it under the terms of",
    ),
]

CASES = {
    "null": (None, [], "none"),
    "empty": ("", [], "none"),
    "prose": ("The commit was made at MIT. Apache 2 is a helicopter.", [], "none"),
    "mit line": (
        "Some words.\nReleased under the MIT License.\nMore.",
        ["MIT"],
        "permissive",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "gpl header": (GPL_HEADER.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    "lgpl header": (
        GPL_HEADER.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "short gpl": ("Distributed under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public Licence, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    **{
        grant: (f"It {grant} the GPL v2.", ["GPL-2.0-only"], "copyleft")
        for grant in GRANTS
    },
    "wrapped grant": (
        "// Use is\n// governed by Apache 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "everyday phrase": ("The town is governed by a council.", [], "none"),
    "other terms": (
        "This file is subject to the terms of our contract.",
        [],
        "unknown",
    ),
    "short cc": ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    "long cc": (
        "It is available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: BSD-3-Clause OR MIT\nint gpl;",
        ["BSD-3-Clause", "MIT"],
        "permissive",
    ),
    "reserved": ("All rights\nreserved.", ["All-Rights-Reserved"], "reserved"),
    "two clauses": (
        BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "three clauses": (
        BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "four clauses": (
        BSD_PREAMBLE
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ADVERTISING_CLAUSE
        + ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    "out of order": (
        BSD_PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE,
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "mit text": (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    "mit without notice": (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    "short disclaimer": (
        f'{MIT_GRANT}It is provided "as is".',
        ["MIT-0"],
        "permissive",
    ),
    "as is basis": (
        f'{MIT_GRANT}It comes on an "as is" basis.',
        ["MIT-0"],
        "permissive",
    ),
    "short endorsement": (
        BSD_PREAMBLE
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ENDORSEMENT_CLAUSE.partition(" without")[0],
        ["BSD-3-Clause"],
        "permissive",
    ),
    "unlicense in two sentences": (
        "This is free and unencumbered software. It is released into the public domain.",
        ["Unlicense"],
        "permissive",
    ),
    "altered": (
        f"{MIT_GRANT}No licence is given for evil. {MIT_NOTICE}",
        [],
        "unknown",
    ),
    "denied": ("This is not licensed under the MIT License.", [], "unknown"),
    "only named": ("The MIT License is popular.", [], "unknown"),
    "repeated and mixed": (
        "Licensed under MIT. Licensed under the GPL. Licensed under MIT.",
        ["MIT", "GPL"],
        "copyleft",
    ),
    "at the far end": (
        f"{random_text(random.Random(0), 200_000, 'abdefgh')} released into the public domain",
        ["Public-Domain"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict[str, dict]:
    docs = make_documents(spark, [text for text, _, _ in CASES.values()]).withColumn(
        "usage", F.lit(0)
    )
    return dict(
        zip(CASES, collect_sorted(scan_licenses(docs).drop("text")), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_and_usage(scanned, case):
    assert (scanned[case]["licenses"], scanned[case]["usage"]) == CASES[case][1:]


def test_sentences_are_identified_in_order(scanned):
    expected = [
        "copyright",
        "reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
        "as-is",
    ]
    assert scanned["two clauses"]["sentence_ids"] == expected
    assert scanned["altered"]["sentence_ids"] == ["mit-grant", "unknown", "mit-notice"]


def test_job_detects_all_sample_notices_without_python_udf_or_shuffle(spark, sample):
    result = jobs.document_licenses(spark, sample)
    assert not re.search("Exchange|Python", physical_plan(result))
    docs = collect_sorted(jobs.read_corpus_table(spark, sample, "documents"))
    texts = [doc["text"].lower() for doc in docs]
    expected = ["ed under " in text or "all rights reserved" in text for text in texts]
    assert [
        bool(row["licenses"]) for row in collect_sorted(result)
    ] == expected and any(expected)


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0
