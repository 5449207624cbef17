"""Licences of files: notices by TF-IDF cosine, and inheritance from the nearest directory.

A file's own licence is the template nearest to one of its lines, paragraphs or comments, or
to its whole text when the file is a licence file (LICENSE, COPYING and the like).  Templates
are notices, standard file headers, titles and the full texts in ``license_texts``.  Other
files take the licence of the nearest directory above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.graph import settled

# Notices, headers and titles by SPDX identifier, as they stand in source files and licence files.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *(
        (f"{name}-{version}-or-later", f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
        for name, version, title in [("GPL", "2.0", "General Public License"), ("GPL", "3.0", "General Public License"), ("LGPL", "2.1", "Lesser General Public License"), ("LGPL", "3.0", "Lesser General Public License"), ("AGPL", "3.0", "Affero General Public License")]
    ),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    *(
        (f"CC-{name}-4.0", f"Creative Commons {title} 4.0 International Public License")
        for name, title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
    ),
]
# Names such as LICENSE, LICENSE-MIT, UNLICENSE, COPYING3 and COPYING.LESSER.txt.
LICENSE_FILE = r"(?i)^(licen[cs]e|unlicen[cs]e|copying|copyright|notice)([-_.0-9][\w.-]*)?$"


# How a comment line begins, and a line that names the owner and not the licence.
COMMENT = r"[ \t]*(?:#|//|/\*|\*|--|;|%)"
# A comment with fewer characters cannot hold most of a full licence text.
LEAST_COMMENT = 200
OWNER = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©|all rights reserved)[^\n]*$"


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts that come with this package, by SPDX identifier."""
    files = sorted(resources.files("offerlake.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]


def terms(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def weigh_templates(templates: list[tuple[str, str]], texts: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """How rare each term of ``templates`` is, and the weights of all templates' and texts' terms, scaled to length one."""
    counts = [Counter(re.findall(r"[^\W_]+", text.lower())) for _, text in templates + texts]
    holding = Counter(term for count in counts[: len(templates)] for term in count)
    rarity = {term: 1 + math.log((1 + len(templates)) / (1 + n)) for term, n in holding.items()}
    unseen, vectors = 1 + math.log(1 + len(templates)), []
    for count in counts:
        weights = {term: (1 + math.log(times)) * rarity.get(term, unseen) for term, times in count.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        vectors.append({term: w / length for term, w in weights.items()})
    return rarity, vectors


def needed_terms(vectors: list[dict[str, float]], least_cosine: float) -> set[str]:
    """Terms of which every text near enough to a template has at least one.

    A text without them keeps less than ``least_cosine ** 2`` of the template's squared
    length, and so cannot reach that cosine.  Long words come first, as they are rare in prose.
    """
    needed = set()
    for vector in vectors:
        left = 1.0
        for term in sorted(vector, key=lambda t: (t not in needed, -len(t), -vector[t], t)):
            if left < least_cosine**2 - 1e-9:
                break
            needed.add(term)
            left -= vector[term] ** 2
    return needed


def mostly_known(text: Column, known: set[str], least_cosine: float) -> Column:
    """Whether enough of a text's terms are ``known`` for a template made of such terms to be near it.

    Other terms may hold ``1 - least_cosine ** 2`` of the text's squared length.  None weighs less
    than a known one that occurs as often, and ``(1 + ln(n)) ** 2`` is below ``1.48 * n``.
    """
    found, words = terms(text), F.array(*[F.lit(term) for term in sorted(known)])
    others = F.size(F.array_except(found, words))
    return others <= 1.48 * (1 / least_cosine**2 - 1) * (F.size(found) - others)


def nearest_template(units: DataFrame, templates: list[tuple[str, str]], texts: list[tuple[str, str]], least_cosine: float) -> DataFrame:
    """The template or full text with the greatest TF-IDF cosine for each (file, unit, text) row, if near enough.

    A term's weight is ``1 + ln(count)`` times ``1 + ln((1 + templates) / (1 + templates with it))``.
    Returns ``file``, ``unit``, ``license`` and ``cosine``; ties go to the first licence by name.
    """
    rarities, weights = weigh_templates(templates, texts)
    spark = units.sparkSession
    rarity = spark.createDataFrame(pa.table({"term": pa.array(rarities, pa.string()), "idf": pa.array(rarities.values(), pa.float64())}))
    rows = [(term, i, (templates + texts)[i][0], weight) for i, vector in enumerate(weights) for term, weight in vector.items()]
    kinds = {"term": pa.string(), "template": pa.int32(), "license": pa.string(), "weight": pa.float64()}
    vectors = spark.createDataFrame(pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(kinds.items())}))

    found = units.select("file", "unit", F.explode(terms(F.col("text"))).alias("term")).groupBy("file", "unit", "term").agg(F.count("*").alias("times"))
    unseen = F.lit(1.0) + F.log(F.lit(1.0 + len(templates)))
    # The templates are a short fixed list, and so are their terms.
    scored = found.join(F.broadcast(rarity), "term", "left").withColumn("own", (1 + F.log("times")) * F.coalesce("idf", unseen))
    size = scored.groupBy("file", "unit").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("size"))
    products = scored.join(F.broadcast(vectors), "term").groupBy("file", "unit", "template", "license").agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    cosine = F.col("product") / F.col("size")
    return (
        products.join(size, ["file", "unit"])
        .withColumn("cosine", F.round(cosine, 9))
        .filter(F.col("cosine") >= least_cosine)
        .groupBy("file", "unit")
        .agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "license")).alias("best"))
        .select("file", "unit", "best.license", (-F.col("best.rank")).alias("cosine"))
    )


def notice_units(files: DataFrame, wording: str, near: Callable[[Column], Column], near_full: Callable[[Column], Column]) -> DataFrame:
    """The parts of each file that may be a notice: whole licence files, comments, paragraphs and lines.

    ``wording`` is a pattern that every paragraph or line near a notice matches, as do ``near`` and,
    for comments, ``near_full``.  Paragraphs end at lines without letters or digits, at lines that
    name the owner, and where a comment begins or ends.
    """
    whole = files.filter("file.is_license").select("file", F.lit(0).alias("kind"), F.lit(0).alias("at"), "text")
    runs = F.split(F.regexp_replace("text", rf"(?m)^(?!{COMMENT})[^\n]*$", "\x01"), "\x01")
    framed = F.transform(F.split("text", r"/\*"), lambda part, k: F.when(k > 0, F.substring_index(part, "*/", 1)).otherwise(""))
    comments = (
        files.filter(F.col("text").rlike(rf"(?m)^{COMMENT}"))
        .select("file", F.lit(1).alias("kind"), F.posexplode(F.concat(runs, framed)).alias("at", "text"))
        .filter(F.char_length("text") >= LEAST_COMMENT)
        .filter(near_full(F.col("text")))
    )
    hinted = files.filter(F.col("text").rlike(wording))
    parted = F.regexp_replace("text", OWNER, "")
    parted = F.regexp_replace(parted, rf"(?m)^({COMMENT}[^\n]*\n)(?!{COMMENT})", "$1\n")
    parted = F.regexp_replace(parted, rf"(?m)^(?!{COMMENT})([^\n]*\n)(?={COMMENT})", "$1\n")
    paragraphs = hinted.select("file", F.lit(2).alias("kind"), F.posexplode(F.split(parted, r"\n[^\p{L}\p{N}\n]*\n")).alias("at", "text"))
    lines = hinted.select("file", F.lit(3).alias("kind"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
    short = paragraphs.filter(F.col("text").contains("\n")).unionByName(lines).filter(F.col("text").rlike(wording)).filter(near(F.col("text")))
    return whole.unionByName(comments).unionByName(short).select("file", F.struct("kind", "at").alias("unit"), "text")


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_cosine: float = 0.8, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Find the licence of every file.

    ``files`` has ``path`` (unique, parts separated by ``/``) and ``text``; other columns are
    ignored.  Returns ``path``, ``license`` (an SPDX identifier, or null), ``found_in``
    (``own text``, ``directory`` or ``nowhere``), ``directory`` (the one inherited from) and
    ``cosine`` (of the file's own notice).  ``templates`` are looked for in all lines and
    paragraphs, ``texts`` (by default ``full_texts()``) in comments and whole licence files.  Of
    several notices in a file the nearest counts, then the whole text, then the first.  A null or empty text has no notice; a file without a path is returned
    without a licence.
    """
    cut = F.regexp_extract("path", "^(.*)/", 1)
    files = files.select("path", "text", cut.alias("folder"), F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE).alias("is_license"))
    texts = full_texts() if texts is None else texts
    vectors = weigh_templates(templates, texts)[1]
    needed = needed_terms(vectors[: len(templates)], least_cosine)
    wording = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(needed))})(?![\p{{L}}\p{{N}}])"
    near, near_full = (partial(mostly_known, known=set().union(*some), least_cosine=least_cosine) for some in (vectors[: len(templates)], vectors))
    units = notice_units(files.select(F.struct("path", "folder", "is_license").alias("file"), "text"), wording, near, near_full)
    notices = nearest_template(units, templates, texts, least_cosine)
    own = settled(
        notices.groupBy("file").agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "unit", "license")).alias("best"))
        .select("file.*", F.col("best.license").alias("own_license"), (-F.col("best.rank")).alias("cosine"))
    )
    licensed = own.filter("is_license").groupBy("folder").agg(F.min_by("own_license", F.struct(-F.col("cosine"), "path")).alias("inherited"))

    # Each folder looks upwards once, however many files it holds.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (
        files.filter("path is not null").select("folder").distinct()
        .select(F.col("folder").alias("home"), F.posexplode(above).alias("depth", "folder"))
        .join(licensed, "folder")
        .groupBy("home")
        .agg(F.max(F.struct("depth", "folder", "inherited")).alias("nearest"))
    )
    return (
        files.select("path", "folder")
        .join(own.select("path", "own_license", "cosine"), "path", "left")
        .join(nearest, F.col("folder") == F.col("home"), "left")
        .select(
            "path",
            F.coalesce("own_license", "nearest.inherited").alias("license"),
            F.when(F.col("own_license").isNotNull(), "own text").when(F.col("nearest").isNotNull(), "directory").otherwise("nowhere").alias("found_in"),
            F.when(F.col("own_license").isNull(), F.col("nearest.folder")).alias("directory"),
            "cosine",
        )
    )
