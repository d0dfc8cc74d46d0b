"""Find out under which licence the files of a tree stand.

Notices inside files and whole licence files are compared with templates by the
cosine of their TF-IDF vectors.  A file without a notice of its own inherits the
licence of the nearest folder above it that has a licence file.  Everything runs
as joins and aggregates on terms, paths and folders.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast, work_root

MIN_COSINE = 0.6
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([.-].*)?$"
# Lower-case words, version numbers and hyphenated names.
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
# A line is taken for a notice only if it has one of these words.
NOTICE = r"(?i)\b(licen[cs]ed?|copyright|spdx|rights reserved|public domain)\b"

# How a line of a comment begins, in the usual programming languages.
COMMENT = r"^\s*(#|//|/?\*|--|;|%|$)"

_GPL_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
               "License as published by the Free Software Foundation, either version {} of the License, or (at your "
               "option) any later version.")
# Templates of more words are whole licences.
WHOLE_WORDS = 100
# The notices that the licences' authors recommend, the MIT permission text, and whole licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution license, CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "Copyright. All rights reserved."),
    ("Proprietary", "All rights reserved."),
    ("GPL-3.0", _GPL_HEADER.format("program", "General", 3)),
    ("GPL-2.0", _GPL_HEADER.format("program", "General", 2)),
    ("LGPL-3.0", _GPL_HEADER.format("library", "Lesser General", 3)),
    *((path.stem, path.read_text(encoding="utf-8"))
      for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))),
)


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/", 1)


def _words(files: DataFrame) -> DataFrame:
    """Term counts of what is compared with the templates: whole licence files, and notice lines of all others, each
    by itself and with its neighbours, as a header may run over several lines.  A comment at the head of a file that has
    such a line is also compared as one, as it may hold a whole licence."""
    whole = F.rlike(F.regexp_extract("path", r"([^/]*)$", 1), F.lit(LICENCE_FILE))
    lines = F.split("text", "\n")
    block = lambda place: F.array_join(F.slice(lines, F.greatest(place, F.lit(1)), F.lit(4)), "\n")
    notices = F.filter(F.transform(lines, lambda line, place: F.when(
        F.rlike(line, F.lit(NOTICE)), F.array(line, block(place)))), lambda found: found.isNotNull())
    body = F.array_min(F.transform(lines, lambda line, place: F.when(~F.rlike(line, F.lit(COMMENT)), place)))
    header = F.array_join(F.slice(lines, F.lit(1), F.coalesce(body, F.size(lines))), "\n")
    noted = F.flatten(notices)
    compared = F.when((F.size(noted) > 0) & F.rlike(header, F.lit(NOTICE)), F.concat(noted, F.array(header))).otherwise(noted)
    units = files.select(
        "path", whole.alias("is_licence_file"),
        F.posexplode(F.when(whole, F.array("text")).otherwise(compared)).alias("unit", "text"))
    return (
        units.select("path", "is_licence_file", "unit",
                F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("path", "is_licence_file", "unit", "term").agg(F.count("*").alias("tf"))
    )


def match_templates(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``path``, ``is_licence_file``, ``licence`` and ``cosine`` of every file with text like a template.

    A term weighs more the fewer notices have it; terms that no template has
    count as the rarest.  Only the counts of the templates' own terms, about a
    hundred, come to the driver.
    """
    work_root(files.sparkSession)
    words = _words(files).checkpoint()
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    vocabulary = sorted(set().union(*counts))
    total = words.select("path", "unit").distinct().count()
    seen = dict(words.where(F.col("term").isin(vocabulary)).groupBy("term").count().collect())
    rarity = {term: math.log((total + 1) / (seen.get(term, 0) + 1)) + 1 for term in vocabulary}
    lengths = [math.sqrt(sum((n * rarity[term]) ** 2 for term, n in own.items())) for own in counts]
    weights = words.sparkSession.createDataFrame(
        [(term, rarity[term], [own[term] * rarity[term] / length for own, length in zip(counts, lengths, strict=True)])
         for term in vocabulary], "term string, rarity double, shares array<double>")

    weight = F.col("tf") * F.coalesce("rarity", F.lit(math.log(total + 1) + 1))
    products = [F.sum(weight * F.col("shares")[k]).alias(f"_{k}") for k in range(len(templates))]
    # A whole licence says more than one of its own lines, however well that matches a notice.
    cosines = []
    for k, (licence, text) in enumerate(templates):
        cosine = F.coalesce(F.col(f"_{k}") / F.col("_length"), F.lit(0.0))
        whole = (cosine >= MIN_COSINE) & F.lit(len(text.split()) > WHOLE_WORDS)
        cosines.append(F.struct(whole.alias("whole"), cosine.alias("cosine"), F.lit(licence).alias("licence")))
    return (
        words.join(F.broadcast(weights), "term", "left")
        .groupBy("path", "is_licence_file", "unit").agg(F.sqrt(F.sum(weight * weight)).alias("_length"), *products)
        .select("path", "is_licence_file", F.array_max(F.array(*cosines)).alias("best"))
        .where(F.col("best")["cosine"] >= MIN_COSINE)
        .groupBy("path", "is_licence_file").agg(F.max("best").alias("best"))
        .select("path", "is_licence_file", "best.licence", "best.cosine")
    )


def _inherited(folders: DataFrame, licence_files: DataFrame) -> DataFrame:
    """For each folder the licence of the nearest folder, itself included, that has a licence file."""
    given = licence_files.groupBy(_folder(F.col("path")).alias("above")).agg(
        F.max(F.struct("cosine", "licence")).alias("given"))
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above"))))
    return (
        folders.select("folder", above.alias("_above")).select("folder", "_above.*")
        .join(bounded_broadcast(given), "above")
        .groupBy("folder").agg(F.max(F.struct("depth", "above", "given.licence")).alias("_nearest"))
        .select("folder", F.col("_nearest.licence").alias("_inherited"), F.col("_nearest.above").alias("_above"))
    )


def scan_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add ``licence``, ``cosine`` and ``inherited_from`` to ``files``, which need ``path`` and ``text``; drop ``text``.

    A file's own notice comes before what it inherits; ``inherited_from`` is
    the folder whose licence file applies, null where the file speaks for
    itself.  Files under no licence, without text and notice above them, or
    without a path have nulls.  Rows that share a path count as one file.
    """
    results = ("licence", "cosine", "inherited_from", "text")
    found = match_templates(files, templates).checkpoint()
    own = found.groupBy(F.col("path").alias("_path")).agg(F.max(F.struct("cosine", "licence")).alias("_own"))
    rows = files.select(*[F.col(f"`{c}`") for c in files.columns if c.lower() not in results],
                        _folder(F.col("path")).alias("folder"))
    inherited = _inherited(rows.select("folder").where("folder IS NOT NULL").distinct(), found.where("is_licence_file"))
    return (
        rows.join(own, F.col("path") == F.col("_path"), "left").join(bounded_broadcast(inherited), "folder", "left")
        .withColumn("licence", F.coalesce("_own.licence", "_inherited"))
        .withColumn("cosine", F.col("_own.cosine"))
        .withColumn("inherited_from", F.when(F.col("_own").isNull(), F.col("_above")))
        .drop("folder", "_path", "_own", "_inherited", "_above")
    )
