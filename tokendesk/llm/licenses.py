"""Licence detection for trees of files: notices matched to templates, then inherited by directory.

Lines that mention licensing, alone and with the lines after them, are compared with the texts of known
notices by the cosine of their TF-IDF vectors. SPDX tags are taken at their word. A file without a notice of its own takes the licence of
the licence file in its nearest directory upwards.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokendesk.llm.license_texts import TEXTS

# Usual notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *TEXTS,
]
MENTION = r"(?i)licen[cs]e|permission is hereby granted|permission to use, copy|redistribution and use|free and unencumbered"
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
SPDX_EXPRESSION = rf"{SPDX_TAG}[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"
# Templates do not tell whether later versions are allowed as well, so names from tags do not either.
LATER_VERSIONS = r"(?:-only|-or-later|\+)(?![A-Za-z0-9.-])"
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
LEAST_COSINE = 0.7
# A notice is read as its first line alone and as so many lines.
NOTICE_LINES = (1, 3, 12, 24)


def term_weights() -> list[tuple]:
    """``(term, idf, weights)`` with the term's weight in each template's unit vector.

    The entry for the term None holds the idf of terms that no template has.
    """
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in TEMPLATES]
    having = Counter(term for count in counts for term in count)
    idf = {term: math.log((1 + len(counts)) / (1 + n)) + 1 for term, n in having.items()}
    norms = [math.sqrt(sum((n * idf[term]) ** 2 for term, n in count.items())) for count in counts]
    rows = [(term, idf[term], [c[term] * idf[term] / norm for c, norm in zip(counts, norms, strict=True)]) for term in idf]
    return [*rows, (None, math.log(1 + len(counts)) + 1, None)]


def declared_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, similarity)`` of the files with an SPDX tag or a notice close enough to a template."""
    *known, (_, unknown_idf, _) = term_weights()
    weights = files.sparkSession.createDataFrame(known, "term string, idf double, weights array<double>")
    lines = files.where(F.col("text").rlike(MENTION)).select("path", F.split("text", "\n").alias("lines"))
    notices = (
        lines.select("path", "lines", F.posexplode("lines").alias("at", "line"))
        .where(F.col("line").rlike(MENTION))
        .withColumn("size", F.explode(F.array(*map(F.lit, NOTICE_LINES))))
        .withColumn("notice", F.lower(F.array_join(F.slice("lines", F.col("at") + 1, F.col("size")), " ")))
    )
    terms = notices.select("path", "at", "size", F.explode(F.regexp_extract_all("notice", F.lit(TERM), 0)).alias("term"))
    counted = terms.groupBy("path", "at", "size", "term").count().join(F.broadcast(weights), "term", "left")
    weight = F.col("count") * F.coalesce("idf", F.lit(unknown_idf))
    dots = [F.sum(weight * F.coalesce(F.col("weights")[i], F.lit(0.0))) for i in range(len(TEMPLATES))]
    length = F.sqrt(F.sum(weight * weight))
    best = F.greatest(*[F.struct((dot / length).alias("similarity"), F.lit(name).alias("license")) for dot, (name, _) in zip(dots, TEMPLATES, strict=True)])
    matches = counted.groupBy("path", "at", "size").agg(best.alias("best")).select("path", "best")
    tag = F.explode(F.regexp_extract_all("text", F.lit(SPDX_EXPRESSION), 1))
    tags = files.where(F.col("text").contains(SPDX_TAG)).select("path", tag.alias("tag")).select(
        "path", F.struct(F.lit(1.0).alias("similarity"), F.regexp_replace("tag", LATER_VERSIONS, "").alias("license")).alias("best")
    )
    closest = matches.unionByName(tags).groupBy("path").agg(F.max("best").alias("best"))
    return closest.select("path", "best.license", "best.similarity").where(F.col("similarity") >= LEAST_COSINE)


def scan_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, similarity, inherited_from)`` for every path of ``files(path, text)``.

    ``inherited_from`` is the directory whose licence file applies, and null for a file's own notice; all
    three are null where nothing applies. Of several licence files in a directory the closest match
    counts, ties by the later name. Rows with the same path are one file; a null text has no notice;
    rows without a path have no place in a tree and are left out.
    """
    files = files.where("path is not null").select("path", "text")
    declared = declared_licenses(files)
    directory = F.regexp_extract("path", "^(.*)/", 1)
    grants = (
        declared.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
        .groupBy(directory.alias("above"))
        .agg(F.max(F.struct("similarity", "license")).alias("grant"))
    )
    placed = files.select("path", directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts)))
    ancestors = placed.select("directory").distinct().select("directory", depth.alias("depth"))
    nearest = (
        ancestors.withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
        .join(grants, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "grant"), "depth").alias("near"))
    )
    own = F.col("license").isNotNull()
    return placed.join(declared, "path", "left").join(nearest, "directory", "left").select(
        "path",
        F.coalesce("license", "near.grant.license").alias("license"),
        F.coalesce("similarity", "near.grant.similarity").alias("similarity"),
        F.when(~own, F.col("near.above")).alias("inherited_from"),
    )
