"""The licence of every file of a source tree.

A file states its licence in one of four ways, of which the first that it uses counts:
an SPDX line; the full text of a licence, as the whole of a licence file or the opening
comment of another; a paragraph such as a standard header; a sentence or line. All but
SPDX lines are compared with known texts or notices by the cosine of their word weights
(TF-IDF), without comment marks and copyright lines. Files that state none take over the
licence of the nearest directory above them that holds a licence file.

Everything is a DataFrame operation. Only the known texts, a fixed list, are broadcast.
Directories are resolved once each, not once per file, so a directory with a third of
all files costs no more than others.

Null and empty texts have no licence of their own. A null path has no directories.
Of equally close notices the first in the file counts, then the first by name. An SPDX expression is given as it
stands. Repeated files get a row each.
"""

from __future__ import annotations

from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.scratch import stored

#: Notices as they stand in file headers and licence files, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This source code form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Released under CC0 1.0, no rights reserved, public domain dedication",
}
_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
        "later version.")
#: Further notices, titles and standard headers. A GNU GPL without a version is any version.
NOTICES = [
    ("MIT", "MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Apache License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
#: Texts, paragraphs and lines that match are compared.
NOTICE = r"(?i)licen[cs]|copyright|spdx|public domain|\bcc[ -]?(by|0)\b"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
LEAST_COSINE = 0.75
_SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"
_MARK = r"/\*+|\*+/?|//+!?|#+!?|--+|;+|%+|<!--|\"\"\""
_COMMENT = r"(?s)^\s*(?:#![^\n]*\s+)?(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\")"
_COPYRIGHT = r"(?im)^[ \t]*(?:copyright\b(?=.*(?:\d{4}|\(c\)|\u00a9))|\(c\)|\u00a9).*$|\ball rights reserved\b\.?"


def full_texts() -> list[tuple[str, str]]:
    """The identifier and text of every licence that is known in full."""
    folder = resources.files("chainlens.llm").joinpath("licence_texts")
    return sorted((f.name.removesuffix(".txt"), f.read_text()) for f in folder.iterdir() if f.name.endswith(".txt"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"), F.lit(1))


def _plain(text: Column) -> Column:
    """Without comment marks and copyright lines."""
    return F.regexp_replace(F.regexp_replace(text, rf"(?m)^[ \t]*(?:{_MARK})|\r", ""), _COPYRIGHT, "")


def _opening_comment(text: Column) -> Column:
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(rf"^\s*(?:$|{_MARK})")), True)
    marked = F.when(code > 0, F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n")
                    ).otherwise(text)
    block = F.regexp_extract(text, _COMMENT, 1)
    return F.when(block != "", block).otherwise(marked)


def _closest(units: DataFrame, known: list[tuple[str, str]], common: float) -> DataFrame:
    """key, licence and cosine of the units that are close enough to a known text.
    units: key (unique) and unit. ``common``: the weight of words that all texts have."""
    texts = units.sparkSession.createDataFrame(
        [(k, licence, text) for k, (licence, text) in enumerate(known)], "text int, licence string, unit string")

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, F.explode(_words(F.col("unit"))).alias("word")).groupBy(*keys, "word").agg(
            F.count(F.lit(1)).alias("n"))

    words = counted(texts.withColumn("unit", _plain(F.col("unit"))), "text", "licence")
    weights = words.groupBy("word").agg((F.log((1 + len(known)) / (1 + F.count(F.lit(1)))) + common).alias("idf"))
    parts = words.join(weights, "word").withColumn("weight", F.col("n") * F.col("idf"))
    norms = parts.groupBy("text").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    # One row per word, so that a unit's words do not multiply by the texts.
    parts = (parts.join(norms, "text").groupBy("word").agg(F.first("idf").alias("idf"), F.collect_list(
        F.struct("text", "licence", (F.col("weight") / F.col("norm")).alias("part"))).alias("parts")))
    parts = units.sparkSession.createDataFrame(parts.toArrow(), parts.schema)
    # Words of no known text weigh as much as rare ones. Text -1 sums up the squares.
    rare = F.lit(float(np.log(1 + len(known)) + common))
    weighed = (counted(units, "key").join(F.broadcast(parts), "word", "left")
               .select("key", (F.col("n") * F.coalesce("idf", rare)).alias("weight"), "parts"))
    own = F.array(F.struct(F.lit(-1).alias("text"), F.lit(None).cast("string").alias("licence"), F.col("weight").alias("part")))
    return (weighed.select("key", "weight", F.explode(F.when(F.col("parts").isNull(), own).otherwise(F.concat("parts", own))).alias("p"))
            .groupBy("key", "p.text", "p.licence").agg(F.sum(F.col("weight") * F.col("p.part")).alias("dot"))
            .groupBy("key").agg(F.min(F.when(F.col("text") >= 0, F.struct((-F.col("dot")).alias("far"), "licence"))).alias("best"),
                                F.sqrt(F.max(F.when(F.col("text") < 0, F.col("dot")))).alias("size"))
            .select("key", "best.licence", F.round(-F.col("best.far") / F.col("size"), 6).alias("cosine"))
            .where(F.col("cosine") >= LEAST_COSINE))


def own_licences(files: DataFrame) -> DataFrame:
    """file, licence and cosine of the files that state one. files: file, path, text."""
    files = files.where(F.col("text").rlike(NOTICE))
    named = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    plain = _plain(F.col("text"))
    paragraphs = F.filter(F.split(plain, r"\n[ \t]*\n"), lambda x: x.rlike(NOTICE))
    sentences = F.flatten(F.transform(paragraphs, lambda x: F.split(F.regexp_replace(x, r"\s+", " "), r"(?<=[.;:]) (?=[A-Z])")))
    lines = F.filter(F.concat(sentences, F.split(plain, "\n")), lambda x: x.rlike(NOTICE))

    def units(rank: int, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(F.lit(rank).alias("rank"), F.trim(x).alias("unit")))

    whole = F.filter(F.array(F.when(named, plain).otherwise(_plain(_opening_comment(F.col("text"))))), lambda x: x.rlike(NOTICE))
    stated = (files.select("file", F.posexplode(F.concat(units(1, whole), units(2, paragraphs), units(3, F.array_distinct(lines))))
                     .alias("place", "u"))
              .select("file", "place", "u.rank", "u.unit", F.md5(F.col("u.unit").cast("binary")).alias("key")))
    stated = stored(stated, "notices")
    # The same notice stands in many files, so distinct units are compared, not files.
    found = [_closest(stated.where(rank).select("key", "unit").distinct(), known, common).withColumn("whole", F.lit(whole_))
             for rank, known, common, whole_ in (("rank = 1", full_texts(), 0.5, True),
                                                 ("rank > 1", [*TEMPLATES.items(), *NOTICES], 1.0, False))]
    matched = (stated.select("file", "place", "rank", "key", (F.col("rank") == 1).alias("whole"))
               .join(found[0].union(found[1]), ["key", "whole"]).select("file", "place", "rank", "licence", "cosine"))
    tagged = (files.select("file", F.lit(0).alias("place"), F.lit(0).alias("rank"), F.regexp_extract("text", _SPDX, 1).alias("licence"),
                           F.lit(1.0).alias("cosine")).where("licence != ''"))
    return (matched.union(tagged.select(matched.columns)).groupBy("file")
            .agg(F.min(F.struct("rank", (-F.col("cosine")).alias("far"), "place", "licence")).alias("best"))
            .select("file", "best.licence", (-F.col("best.far")).alias("cosine")))


def _above(path: Column) -> Column:
    """All directories above a file or directory, nearest first; the root is empty."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan_licences(files: DataFrame) -> DataFrame:
    """For every file: its licence or null, the cosine of its own notice, and the
    directory that it takes its licence from, null if it states one itself. files: doc_id
    (unique), path, text."""
    files = files.select(F.col("doc_id").alias("file"), "path", "text")
    own = stored(own_licences(files), "licences")
    named = files.select("file", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("directory"),
                         F.regexp_extract("path", "[^/]*$", 0).alias("name"))
    stated = named.join(own, "file", "left")
    speaks = (stated.where(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE))
              .groupBy("directory").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence"))["licence"].alias("above")))
    directories = named.where("directory is not null").select("directory").distinct()
    inherited = (directories.select(F.col("directory").alias("below"), F.posexplode(_above(F.concat("directory", F.lit("/"))))
                                    .alias("distance", "directory"))
                 .join(speaks, "directory").groupBy("below")
                 .agg(F.min(F.struct("distance", "above", "directory")).alias("nearest"))
                 .select(F.col("below").alias("directory"), "nearest.above", F.col("nearest.directory").alias("source")))
    return (stated.join(inherited, "directory", "left")
            .select(F.col("file").alias("doc_id"), "path", F.coalesce("licence", "above").alias("licence"), "cosine",
                    F.when(F.col("licence").isNull(), F.col("source")).alias("inherited_from")))
