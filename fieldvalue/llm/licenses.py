"""Finds the licence of every file in a tree of files.

Lines, sentences and windows of several of them are compared with known licence statements,
notices and texts by the cosine of their TF-IDF vectors over words and word pairs. A file without a statement of its own gets the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import free_name, text_or_empty
from fieldvalue.session import ship_library

#: SPDX identifier: the names that statements use.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
PHRASES = ["{}", "Licensed under the {}", "Licensed under {}", "Released under the {}", "This work is licensed under the {}",
           "This file is licensed under the terms of the {}", "Distributed under the {}",
           "Available under the {}", "Provided under the {}"]
#: What is said of a licence by its identifier.
SHORT_PHRASES = ["{} licensed", "License: {}", "Licensed under {}", "Released under {}"]
#: What source files say in their head comments.
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
NOTICES = {
    "AGPL-3.0": GNU_NOTICE.format("GNU Affero General Public License", "3"),
    "GPL-2.0": GNU_NOTICE.format("GNU General Public License", "2"),
    "GPL-3.0": GNU_NOTICE.format("GNU General Public License", "3"),
    "LGPL-2.1": GNU_NOTICE.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_NOTICE.format("GNU Lesser General Public License", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                  "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
#: Headings of long licence texts, and how many words follow that belong to the text.
HEADINGS = {
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", 5600),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", 1600),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License", 3000),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License", 3000),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License", 3000),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", 1100),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", 3000),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", 5700),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", 4400),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", 1250),
    "MPL-2.0": ("Mozilla Public License Version 2.0", 2450),
}
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
               "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
               "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution. ")
BSD_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but "
    "not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall "
    "the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages "
    "(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence "
    "or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.")
MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
ISC_OPENING = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Licence texts that do not name themselves, whole and by their first sentences.
TEXTS = [
    ("BSD-2-Clause", BSD_OPENING + BSD_DISCLAIMER), ("BSD-3-Clause", BSD_OPENING + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("MIT", MIT_OPENING), ("ISC", ISC_OPENING),
    ("MIT", MIT_OPENING + " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, "
     "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
     "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
     "shall be included in all copies or substantial portions of the Software."),
    ("ISC", ISC_OPENING + ", provided that the above copyright notice and this permission notice appear in all copies."),
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
SIMILAR_FROM = 0.8
#: Every statement holds one of these; texts without any are not looked at further.
ANCHORS = ("licen", "permission", "redistribution", "cc by", "cc-by", "cc0", "apache-2", "bsd-2", "bsd-3", "gpl", "mpl-2")
#: Weight of a word that a statement does not have. A bare name is only a statement if little else is said.
OTHER_WORD, OTHER_WORD_BY_NAME = 0.2, 5.0
#: Lines or sentences that are compared together, and how many are looked at in one go.
WINDOWS, UNITS_AT_ONCE = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48), 512
#: Sentences and lines; the second of two licences that one sentence names stands for itself.
UNIT = re.compile(r"(?<=[.;!?])\s+|(?<=:)(?<!licen[cs]e:)(?<!identifier:)\s+|\n|"
                  r"\s+(?:or|and)\s+(?=(?:the\s+)?(?:MIT|ISC|BSD|GNU|[AL]?GPL|MPL|Apache|Mozilla|CC|Creative)\b)|,?\s+(?=at your option)", re.I)
#: Short names of the GNU licences, such as GPLv3 or "LGPL 2.1".
GNU_NAME = re.compile(r"\b([al]?gpl)(?:\s?[v-]\.?\s?|,?\s(?:version\s)?)?([23])(\.[01])?(?![\w])")
TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Words that a statement can't do without, as they say that it is one or tell licences apart.
SAYING = {"licensed", "released", "distributed", "available", "provided", "spdx-license-identifier"}
TELLING = {"general", "lesser", "affero", "mozilla", "apache", "noncommercial", "attribution-noncommercial", "attribution-sharealike"}


def _words(text: str) -> list[str]:
    low = text.lower().replace("licence", "license")
    return TERM.findall(GNU_NAME.sub(lambda m: f"{m[1]}-{m[2]}{m[3] or '.0'}", low) if "gpl" in low else low)


def _terms(words: list[str]) -> list[str]:
    """Words, and pairs of words that follow each other."""
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class Templates:
    """Licence statements as TF-IDF vectors over words and word pairs."""

    def __init__(self):
        texts = [(i, p.format(n), "name" if p == "{}" else "phrase") for i, names in NAMES.items() for n in names for p in PHRASES]
        texts += [(i, i, "name") for i in NAMES if "-" in i]
        texts += [(i, p.format(i), "phrase") for i in NAMES for p in SHORT_PHRASES]
        texts += [(i, f"SPDX-License-Identifier: {i}{end}", "phrase") for i in NAMES
                  for end in (("", "-only", "-or-later") if "GPL" in i else ("",))]
        texts += [(i, t, "phrase") for i, t in NOTICES.items()] + [(i, t, "heading") for i, (t, _) in HEADINGS.items()]
        texts += [(i, t, "text") for i, t in TEXTS]
        words = [_words(t) for _, t, _ in texts]
        bags = [dict.fromkeys(_terms(w)) for w in words]
        spread = Counter(t for bag in bags for t in bag)
        weight = {t: math.log((1 + len(bags)) / (1 + n)) + 0.2 for t, n in spread.items()}
        self.vectors = [(i, {t: weight[t] for t in bag}) for (i, _, _), bag in zip(texts, bags)]
        self.kinds = [kind for _, _, kind in texts]
        self.hint = re.compile("|".join(map(re.escape, ANCHORS)))
        self.place = {t: k for k, t in enumerate(spread)}
        self.squares = np.zeros((len(spread), len(bags)), np.float32)
        self.plain = np.zeros((len(spread), len(bags)), np.float32)  # words, without pairs
        self.needed = np.zeros((len(spread), len(bags)), np.float32)  # version, identifier and the verb of a phrase
        for k, ((name, vector), kind) in enumerate(zip(self.vectors, self.kinds)):
            version = name.rsplit("-", 1)[-1]
            must = {version, version.removesuffix(".0")} if version[0].isdigit() else set()
            for t, w in vector.items():
                self.squares[self.place[t], k] = w * w
                self.plain[self.place[t], k] = " " not in t
                self.needed[self.place[t], k] = kind != "text" and (
                    t in must | TELLING or t.startswith(name.lower()) or (kind == "phrase" and t in SAYING))
        self.norms = np.sqrt(self.squares.sum(0))
        self.sizes = np.array([len(w) for w in words])
        self.other = np.array([OTHER_WORD_BY_NAME if k == "name" else OTHER_WORD for k in self.kinds]) ** 2

    def _similar(self, units: list[list[str]]) -> list[tuple]:
        """(one unit or more, -evidence, template, first unit, end, similarity) of all windows that are similar enough."""
        has, others = np.zeros((len(units) + 1, len(self.place)), np.int32), np.zeros(len(units) + 1, np.int64)
        lengths, last = np.zeros(len(units) + 1, np.int64), []
        for row, words in enumerate(units, 1):
            for t in _terms(last + words)[len(last):]:
                if t in self.place:
                    has[row, self.place[t]] += 1
            others[row] = len({w for w in words if w not in self.place})
            lengths[row], last = len(words), words[-1:] or last
        has, others, lengths = has.cumsum(0), others.cumsum(), lengths.cumsum()
        is_word = self.plain.any(1)
        found = []
        for size in WINDOWS:
            if size > 1 and size > 2 * len(units):
                break
            first = np.arange(0, len(units), max(1, size // 4))
            end = np.minimum(first + size, len(units))
            held = (has[end] > has[first]).astype(np.float32)
            shared = held @ self.squares
            foreign = (others[end] - others[first] + held[:, is_word].sum(1))[:, None] - held @ self.plain
            score = shared / (self.norms * np.sqrt(np.maximum(shared + self.other * foreign, 1e-9)))
            good = (score >= SIMILAR_FROM) & (held @ self.needed >= self.needed.sum(0))
            if size > 1:  # words of a short statement must not come from all over a long window
                good &= (lengths[end] - lengths[first])[:, None] <= 2 * self.sizes + 10
            found += [(size > 1, -float(score[w, t] * np.sqrt(shared[w, t])), int(t), int(first[w]), int(end[w]), float(score[w, t]))
                      for w, t in zip(*np.nonzero(good))]
        return found

    def find(self, text: str) -> list[dict]:
        """The licences that a text states, best match each, by identifier."""
        low = text.lower()
        if not any(a in low for a in ANCHORS):
            return []
        units = [u for u in UNIT.split(text) if TERM.search(u)]
        words = [_words(u) for u in units]
        hinted = [self.hint.search(u.lower()) is not None for u in units]
        found = []
        for at in range(0, len(units), UNITS_AT_ONCE):
            part = slice(at, at + UNITS_AT_ONCE + WINDOWS[-1])
            if any(hinted[part]):
                found += [(wide, rank, t, a + at, b + at, score) for wide, rank, t, a, b, score in self._similar(words[part])]
        starts = np.cumsum([0, *map(len, words)])
        taken: list[tuple] = []
        for match in sorted(found):
            if all(match[4] <= m[3] or m[4] <= match[3] for m in taken):
                taken.append(match)
        # A long licence text speaks of other licences, which it does not grant.
        long = [(starts[m[3]], starts[m[3]] + HEADINGS[self.vectors[m[2]][0]][1]) for m in taken if self.kinds[m[2]] == "heading"]
        best: dict[str, dict] = {}
        for _, _, t, a, b, score in taken:
            name = self.vectors[t][0]
            inside = self.kinds[t] == "phrase" and any(first < starts[a] < end for first, end in long)
            if not inside and score > best.get(name, {"similarity": 0})["similarity"]:
                best[name] = {"license": name, "similarity": min(1.0, score), "statement": "\n".join(units[a:b]).strip()}
        return [best[name] for name in sorted(best)]


@cache
def templates() -> Templates:
    return Templates()


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", out_col: str = "licenses") -> DataFrame:
    """`files` with `out_col`: the licences, what states them, and where they come from.

    A struct of `own` (license, similarity, statement), `from_dir` and `inherited`. Files with a
    statement of their own inherit nothing. A licence file counts for its directory and all below;
    of several in one directory all licences count. Texts may be of any length. A null path is in no directory and inherits
    nothing. Null and empty texts state nothing. All columns and repeated rows of `files` stay.
    """
    ship_library(files.sparkSession)

    @F.arrow_udf("array<struct<license:string,similarity:double,statement:string>>")
    def stated(texts: pa.Array) -> pa.Array:
        return pa.array([templates().find(t.as_py()) for t in texts], pa.list_(pa.struct(
            [("license", pa.string()), ("similarity", pa.float64()), ("statement", pa.string())])))

    own, above, place, got = (free_name(files, n) for n in ("own", "above", "place", "dir_licenses"))
    path = F.regexp_replace(F.col(path_col).cast("string"), "^/+|/+(?=/)", "")
    found = files.withColumn(own, stated.asNondeterministic()(text_or_empty(text_col)))
    texts = files.filter(path.rlike(LICENSE_FILE)).select(_directory(path).alias(place), stated(text_or_empty(text_col)).alias(own))
    dirs = texts.select(place, F.explode(own).alias(own)).groupBy(place).agg(F.array_sort(F.collect_set(F.col(own)["license"])).alias(got))
    # Only directories, not files, look upwards: one row for each and every directory above it.
    here = files.select(_directory(path).alias(above)).filter(F.col(above).isNotNull()).distinct()
    parts = F.split(above, "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = here.withColumn(place, F.explode(F.array_distinct(ups))).join(dirs, place).groupBy(above).agg(
        F.max(F.struct(F.length(place).alias("n"), F.col(place).alias("dir"), F.col(got).alias("licenses"))).alias(got))
    joined = found.withColumn(above, _directory(path)).join(nearest, above, "left")
    inherits = F.size(own) == 0
    return joined.withColumn(out_col, F.struct(
        F.col(own).alias("own"), F.when(inherits, F.col(got)["dir"]).alias("from_dir"),
        F.coalesce(F.when(inherits, F.col(got)["licenses"]), F.array().cast("array<string>")).alias("inherited"))).select(*[c for c in files.columns if c != out_col], out_col)
