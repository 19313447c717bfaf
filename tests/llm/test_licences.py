from importlib import resources

import pytest

from tests.llm.texts import DOCUMENTS, documents, odd_documents
from usagebook.llm import licences

FOLDER = resources.files("usagebook.llm").joinpath("licence_texts")


LONG = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]


def test_long_texts_with_and_without_what_follows_the_terms(spark):
    texts = [FOLDER.joinpath(f"{name}.txt").read_text() for name in LONG]
    bare = [t.split("END OF TERMS AND CONDITIONS")[0].replace("https:", "http:") for t in texts]
    got = licences.scan_licences(documents(spark, texts + bare), licences.known_licences(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == list(enumerate(LONG + LONG))


def test_headers_and_identifiers(spark):
    gnu = ("# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.")
    texts = ['x\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance',
             gnu.format("program", ":", "General Public License", ",", "3"), gnu.format("library", ";", "Lesser General Public License", ";", "2.1"),
             "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not */",
             "// SPDX-License-Identifier: BSD-3-Clause\ncode", "SPDX-License-Identifier: LGPL-2.1-or-later", "This is free software you can use."]
    got = licences.scan_licences(documents(spark, texts), licences.known_licences(spark)).collect()
    assert sorted(map(tuple, got)) == [(0, 2, "Apache-2.0"), (1, 1, "GPL-3.0"), (2, 1, "LGPL-2.1"), (3, 1, "MPL-2.0"),
                                       (4, 1, "BSD-3-Clause"), (5, 0, "LGPL-2.1")]


@pytest.mark.parametrize("name", ["MIT", "BSD-3-Clause", "ISC"])
def test_whole_texts_in_any_form(spark, name):
    text = FOLDER.joinpath(f"{name}.txt").read_text()
    # Holders and years are made up.
    named = text.replace("<year> <copyright holders>", "1999-2004 Some Person <x@example.org>")
    forms = [named, named.upper().replace(".", " ."), named.replace("\n\n", "\n").replace(", ", ",\n"),
             "\n".join("# " + x for x in named.split("\n")), named.split("\n", 1)[1].replace("license", "licence"),
             named.replace("software", "program", 1)]
    got = {(r.doc_id, r.line, r.licence) for r in licences.scan_licences(documents(spark, forms), licences.known_licences(spark)).collect()}
    assert {g for g in got if g[1] == 0} == {(i, 0, name) for i in range(5)}


def test_notices(spark):
    texts = ["Some text.\n  released under the M.I.T licence\nReleased under the MIT Licence!\nMore.", "Licensed under CC BY-NC 4.0",
             "A text about the MIT License.", "Body.\nAll rights reserved."]
    got = licences.scan_licences(documents(spark, texts), licences.known_licences(spark)).collect()
    assert sorted(map(tuple, got)) == [(0, 3, "MIT"), (1, 0, "CC-BY-NC-4.0"), (3, 2, "all-rights-reserved")]


def test_own_reference_texts_odd_rows_and_empty_tables(spark):
    own = licences.digests_of(spark.createDataFrame([("house", "House terms\nUse it well.")], "licence string, text string"))
    got = licences.scan_licences(documents(spark, ["House  terms\n\nUse it WELL", "use it well"]), own).collect()
    assert sorted(map(tuple, got)) == [(0, 0, "house"), (0, 3, "house"), (1, 0, "house")]
    known = licences.known_licences(spark)
    assert licences.scan_licences(odd_documents(spark), known).count() == 0
    assert licences.scan_licences(spark.createDataFrame([], DOCUMENTS), known).count() == 0
