"""Licence statements in made-up documents."""

from __future__ import annotations

import os

from sensorflow.llm import licenses
from sensorflow.session import read_table

STATEMENTS = [("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
              ("GPL", "Copyright 2021. This work is licensed under the GNU General Public License, version 3."),
              ("CC-BY-NC", "Licensed under CC BY-NC 4.0."), ("reserved", "All rights reserved.")]


def test_statements_are_found_and_ordinary_text_is_not(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    model = licenses.train(docs)
    rows = [(i, f"Some text.\n\n{s}\nThe other license to read.", "x") for i, (_, s) in enumerate(STATEMENTS)]
    rows += [(None, "Released under the MIT License.", "x"), (10, None, "x"), (11, "\n\n", "x"), (12, "The general public is free to walk.", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = {(r.doc_id, r.line, r.family) for r in licenses.find_licenses(frame, model).collect()}
    assert got == {(i, 3, f) for i, (f, _) in enumerate(STATEMENTS)} | {(None, 1, "MIT")}
    assert licenses.find_licenses(frame.limit(0), model).count() == 0

    known = docs.where("text rlike '(?i)licen[sc]ed?[ .]|all rights reserved'").select("doc_id").distinct().count()
    assert licenses.find_licenses(docs, model).select("doc_id").distinct().count() == known


#: Notices as they stand in source files; the names and the text around them are made up for the test.
WRAPPED = [
    """# Copyright 2020 A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    """/*
 * Some module.
 *
 * This program is free software: you can
 * redistribute it and/or modify it under
 * the terms of the GNU General
 * Public License
 */""",
    "A tool.\n\nThis work is licensed under a Creative\nCommons Attribution 4.0\nInternational License.",
    "We walked to the river and " * 30 + "came home. Released under the MIT License. " + "Then it rained on the old town. " * 30,
    "Released under\n\nthe MIT License.\n\nAll rights\n\nreserved seats",
    "Released under the MIT License.\nReleased under the MIT License. All rights reserved.",
]


def test_wrapped_statements_and_long_paragraphs(spark, data_root):
    model = licenses.train(read_table(spark, os.path.join(data_root, "sf0.001"), "documents"))
    frame = spark.createDataFrame(list(enumerate(WRAPPED)), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.family) for r in licenses.find_licenses(frame, model).collect())
    assert got == [(0, 3, "GPL"), (1, 4, "GPL"), (2, 3, "CC-BY"), (3, 1, "MIT"), (5, 1, "MIT"), (5, 2, "MIT"), (5, 2, "reserved")]


#: Statements of neighbouring families, identifiers and denials; made up for the test.
FAMILIES = {
    "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "// SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: Zlib": [],
    "License: MIT": ["MIT"],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License": ["LGPL"],
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": ["AGPL"],
    "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL"],
    "Licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL"],
    "This project is not licensed under the terms of the MIT license.": [],
    "You may not use this file except in compliance with the Apache License, Version 2.0.": ["Apache-2.0"],
    "The river is long. " * 40_000 + "Released under the MIT License.": ["MIT"],
}


def test_families_identifiers_and_denials(spark, data_root):
    model = licenses.train(read_table(spark, os.path.join(data_root, "sf0.001"), "documents"))
    frame = spark.createDataFrame(list(enumerate(FAMILIES)), "doc_id long, text string")
    found = licenses.find_licenses(frame, model).collect()
    got = [sorted(r.family for r in found if r.doc_id == i) for i in range(len(FAMILIES))]
    assert dict(zip((t[-90:] for t in FAMILIES), got)) == {t[-90:]: f for t, f in FAMILIES.items()}


def test_training_without_documents(spark):
    model = licenses.train(spark.createDataFrame([], "doc_id long, text string"))
    chances = model.chances("Released under the MIT License.")
    assert max(chances, key=chances.get) == "MIT"
