"""License scan of source trees: headers matched to templates, and licence files that hold for their folders.

Licence files and the comments that open a file are compared as wholes with the
full texts and usual notices of each licence and version, by the cosine of their
TF-IDF weights.  An SPDX identifier is taken as it stands.  Elsewhere, sentences
that speak of a licence are compared with short templates in the same way.
Files without a licence of their own take that of the nearest folder above them
that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS_DIR = Path(__file__).with_name("license_texts")

#: How each licence is usually declared.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License, either version 3 of the License, or any later version"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the 3-clause BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "Proprietary": ["All rights reserved."],
}
GNU_NOTICE = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the "
    "Free Software Foundation; either version {1} of the License, or (at your option) any later version."
)
GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} "
    "along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
}
#: What files say at their top.
NOTICES = {name: [GNU_NOTICE.format(*which), (GNU_NOTICE + GNU_WARRANTY).format(*which)] for name, which in GNU.items()} | {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
#: Comments of several lines, and marks before a line of one.
COMMENTS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "(*": "*)", "{-": "-}"}
MARK = re.compile(r"(?i)(?:#|//|\*|--|;|%|dnl\b|rem\b)[#/*;%!-]*\s*")
CUE = r"(?i)licen[sc]e|copying|permission is hereby|redistribution and use|rights reserved"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
LEAST = 0.6


def _terms(text: Column) -> Column:
    """Words and digits of a sentence in lower case, and its pairs of neighbours."""
    words = F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _count_terms(text: str) -> Counter[str]:
    """The terms of ``_terms``, counted."""
    words = [w for w in re.split(r"[^a-z0-9.]+|\.(?![0-9])", text.lower()) if w]
    return Counter(words) + Counter(map(" ".join, zip(words, words[1:])))


def opening_comment(text: str) -> list[str]:
    """Paragraphs of the comments before the first line of code, each joined to one line."""
    paragraphs, close = [[]], ""
    for line in map(str.strip, text.split("\n")):
        if not close:
            start = next((mark for mark in COMMENTS if line.startswith(mark)), "")
            if line and not start and not MARK.match(line):
                break
            close, line = COMMENTS.get(start, ""), line[len(start) :]
        if close and close in line:
            line, close = line[: line.index(close)], ""
        if line := MARK.sub("", line, count=1).strip():
            paragraphs[-1].append(line)
        elif paragraphs[-1]:
            paragraphs.append([])
    return [" ".join(lines) for lines in paragraphs if lines]


class Licences:
    """Full texts and notices by the weights of their terms."""

    def __init__(self) -> None:
        texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS_DIR.glob("*.txt"))]
        texts += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
        counts = [_count_terms(text) for _, text in texts]
        holders = Counter(term for own in counts for term in own)
        self.names = [name for name, _ in texts]
        self.unseen = log(1 + len(texts)) + 1
        self.rarity = {term: self.unseen - log(1 + n) for term, n in holders.items()}
        #: For each term, the templates that have it with its share of their length.
        self.shares: dict[str, list[tuple[int, float]]] = {}
        for number, own in enumerate(counts):
            length = sqrt(sum((n * self.rarity[term]) ** 2 for term, n in own.items()))
            for term, n in own.items():
                self.shares.setdefault(term, []).append((number, n * self.rarity[term] / length))

    def closest(self, text: str) -> tuple[float, str] | None:
        """Score and name of the licence whose text or notice is closest, if any is close."""
        dots, square = [0.0] * len(self.names), 0.0
        for term, n in _count_terms(text).items():
            weight = n * self.rarity.get(term, self.unseen)
            square += weight**2
            for number, share in self.shares.get(term, ()):
                dots[number] += weight * share
        score, name = max(zip(dots, self.names))
        score = round(score / sqrt(square), 9) if square else 0.0
        return (score, name) if score >= LEAST else None

    def declared(self, text: str, licence_file: bool) -> tuple[float, str] | None:
        """What a licence file is as a whole, or else what the file's identifier or opening comment declares."""
        if licence_file and (found := self.closest(text)):
            return found
        if (found := SPDX.search(text)) and found[1] not in ("NONE", "NOASSERTION"):
            return 1.0, re.sub(r"(?:-only|-or-later|\+)(?![\w.+-])", "", found[1])
        paragraphs = opening_comment(text)
        speaking = [i for i, paragraph in enumerate(paragraphs) if re.search(CUE, paragraph)]
        if not speaking:
            return None
        # A description may stand before the licence.
        parts = [" ".join(paragraphs), " ".join(paragraphs[speaking[0] :]), *(paragraphs[i] for i in speaking)]
        return max(filter(None, map(self.closest, parts)), default=None)


def declared_as_wholes(tree: DataFrame) -> DataFrame:
    """(path, score, license) of the files of ``tree`` whose whole text, opening comment or identifier declares a licence."""
    sent = tree.sparkSession.sparkContext.broadcast(Licences())

    @F.pandas_udf("score double, license string")
    def declared(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, whole in columns:
            found = [sent.value.declared(text, own) or (None, None) for text, own in zip(texts, whole)]
            yield pd.DataFrame(found, columns=["score", "license"]).astype({"score": float})

    licence_file = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    found = tree.where(F.col("text").rlike(CUE)).select("path", declared("text", licence_file).alias("found"))
    return found.select("path", "found.score", "found.license").where("license is not null")


def _template_sentences(df: DataFrame) -> DataFrame:
    rows = [(name, number, text) for name, texts in TEMPLATES.items() for number, text in enumerate(texts)]
    return df.sparkSession.createDataFrame(rows, "license string, number int, template string")


def score_sentences(sentences: DataFrame) -> DataFrame:
    """(sentence, license, score) for each of ``sentences`` (sentence, n) that is close to a template.

    ``n`` is how often the sentence occurs; a term's weight falls with the
    share of all occurrences that have it.
    """
    total = sentences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    terms = sentences.select("sentence", "n", F.explode(_terms(F.col("sentence"))).alias("term"))
    counts = terms.groupBy("sentence", "term").agg(F.count(F.lit(1)).alias("times"), F.first("n").alias("n"))
    rarity = counts.groupBy("term").agg((F.lit(log(1 + total)) - F.log1p(F.sum("n")) + 1).alias("idf"))
    weights = counts.join(rarity, "term").withColumn("weight", F.col("times") * F.col("idf"))

    own = _template_sentences(sentences).select("license", "number", F.explode(_terms(F.col("template"))).alias("term"))
    own = own.groupBy("license", "number", "term").agg(F.count(F.lit(1)).alias("of"))
    own = F.broadcast(own).join(rarity, "term", "left").fillna(log(1 + total) + 1, "idf").withColumn("other", F.col("of") * F.col("idf"))
    norms = own.groupBy("license", "number").agg(F.sqrt(F.sum(F.col("other") ** 2)).alias("other_norm"))
    lengths = weights.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weights.join(own.select("license", "number", "term", "other"), "term").groupBy("sentence", "license", "number").agg(F.sum(F.col("weight") * F.col("other")).alias("dot"))
    scored = dots.join(F.broadcast(norms), ["license", "number"]).join(lengths, "sentence")
    scored = scored.withColumn("score", F.round(F.col("dot") / F.col("norm") / F.col("other_norm"), 9)).where(F.col("score") >= LEAST)
    best = scored.groupBy("sentence").agg(F.max(F.struct("score", "license")).alias("best"))
    return best.select("sentence", "best.license", "best.score")


def scan_licenses(tree: DataFrame) -> DataFrame:
    """(path, license, score, found_in) of every file of ``tree`` (path, text).

    ``found_in`` is the file's own path, or the folder whose licence file holds
    for it.  What a file declares as a whole goes before single sentences, and
    reserved rights count only where no licence is given.  Of several
    declarations of a kind the closest to its template counts, of equal ones the
    last by name.  Files without any, also those with a null
    text, have nulls; rows with a null path are left out.
    """
    tree = tree.select("path", "text").where(F.col("path").isNotNull())
    sentences = F.filter(F.split("text", r"\n|(?<=[.!?])\s+(?=\p{Lu})"), lambda s: s.rlike(CUE))
    found = tree.select("path", F.explode(F.transform(sentences, F.trim)).alias("sentence"))
    scored = score_sentences(found.groupBy("sentence").agg(F.count(F.lit(1)).alias("n")))
    by_sentence = found.join(scored, "sentence").select("path", (F.col("license") != "Proprietary").cast("int").alias("rank"), "score", "license")
    wholes = declared_as_wholes(tree).select("path", F.lit(2).alias("rank"), "score", "license")
    declared = by_sentence.union(wholes).groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("own"))

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    holds = declared.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(F.max("own").alias("given"))
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    bare = tree.select("path").join(declared, "path", "left_anti").distinct()
    inherited = bare.select("path", F.inline(above)).join(holds, "folder").groupBy("path").agg(F.max_by(F.struct("given", "folder"), "depth").alias("near"))

    out = tree.select("path").join(declared, "path", "left").join(inherited, "path", "left")
    chosen = F.coalesce("own", "near.given")
    where = F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.folder"))
    return out.select("path", chosen["license"].alias("license"), chosen["score"].alias("score"), where.alias("found_in"))
