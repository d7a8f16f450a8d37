"""Licence scan: statements in made-up files, and inheritance against walking up the path."""

from __future__ import annotations

from fieldvalue.llm import licenses


def test_statements_and_inheritance(spark):
    rows = [("LICENSE", "MIT License\n\nCopyright (c) someone"), ("a.py", "x = 1"), ("sub/b.py", "no, thing"),
            ("/sub/deep/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
            ("sub/deep/c.py", None), ("sub/deep/er/d.py", ""), ("sub/deeper/e.py", "-"), ("sub/deep/own.py", "# Licensed under CC BY-NC 4.0.\nx"),
            ("spdx.c", "// SPDX-License-Identifier: Apache-2.0"), ("talk.txt", "A public license is general. The version 3 of it was 2.0."),
            (None, "x"), ("a.py", "x = 1")]
    files = spark.createDataFrame([(*r, "kept") for r in rows], "path string, text string, own string")
    out = licenses.scan_licenses(files)
    assert out.columns == [*files.columns, "licenses"]
    got = {r.path: ([s.license for s in r.licenses.own], r.licenses.from_dir, r.licenses.inherited) for r in out.collect()}
    assert got == {
        "LICENSE": (["MIT"], None, []), "a.py": ([], "", ["MIT"]), "sub/b.py": ([], "", ["MIT"]),
        "/sub/deep/COPYING.txt": (["GPL-3.0"], None, []), "sub/deep/c.py": ([], "sub/deep", ["GPL-3.0"]),
        "sub/deep/er/d.py": ([], "sub/deep", ["GPL-3.0"]), "sub/deeper/e.py": ([], "", ["MIT"]), "sub/deep/own.py": (["CC-BY-NC-4.0"], None, []),
        "spdx.c": (["Apache-2.0"], None, []), "talk.txt": ([], "", ["MIT"]), None: ([], None, [])}
    assert out.count() == len(rows)
    assert licenses.scan_licenses(files.limit(0)).collect() == []


def test_hint_terms_lose_nothing():
    found = licenses.Templates()
    hinted = {name for name, vector in found.vectors if found.hint.search(" ".join(vector))}
    assert hinted == set(licenses.NAMES)
    for name, names in licenses.NAMES.items():
        for phrase in licenses.PHRASES:
            assert [s["license"] for s in found.find(phrase.format(names[0]) + ".")] == [name]


def test_statements_among_other_words_and_over_lines():
    # Made-up files around real licence wording.
    gpl = ("/* Acme tool\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation; either version 3 of the License, or\n * (at your option) any later version.\n */")
    bsd = "Copyright (c) Acme\n\n" + (licenses.BSD_OPENING + licenses.BSD_DISCLAIMER).replace(", ", ",\n").upper()
    for text, names in [
            ("Acme is licensed under the MIT License", ["MIT"]), (gpl, ["GPL-3.0"]), (bsd, ["BSD-2-Clause"]),
            (bsd + "\n" + licenses.BSD_ENDORSEMENT, ["BSD-3-Clause"]),
            ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nEveryone may copy this text", ["GPL-2.0"]),
            ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nIt adds to version 3 of the GNU General Public License.", ["LGPL-3.0"]),
            ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0"]),
            ("You need a license to drive to MIT. The MIT License is popular among developers.", [])]:
        assert [s["license"] for s in licenses.templates().find(text)] == names, text


def test_short_and_double_statements():
    # Made-up sentences around real licence names.
    said = {"This project is MIT licensed.": ["MIT"], "License: MIT": ["MIT"], "GPLv3": ["GPL-3.0"], "License: GPL v3 or later": ["GPL-3.0"],
            "Licensed under LGPL 2.1": ["LGPL-2.1"], "Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
            "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
            "Dual licensed under MIT and GPL-3.0": ["GPL-3.0", "MIT"], "I went to MIT and liked it": [], "MIT": [],
            "The license of the car, and MIT students": [], "This code is free. GPL is a word.": []}
    found = licenses.templates()
    assert {text: [s["license"] for s in found.find(text)] for text in said} == said
