"""Find the licence of every file, from its own text or from the directories above it.

Passages that speak of rights are compared with templates of licence notices by the cosine of
their TF-IDF vectors, which are kept sparse, as rows (statement, term, weight). A file
without a licence of its own takes that of the nearest licence file in a directory above it.
Everything is DataFrame operations. Equal passages are compared once, and paths are joined per
directory, so neither a common notice nor a full directory weighs on one task.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import small_side, stored

# Usual short notices, by licence. A licence may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("proprietary", "Copyright. All rights reserved"),
    ("proprietary", "All rights reserved"),
]
TEMPLATES = NOTICES + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES} - {"proprietary"})]
# Terms that tell a licence from others. A passage without any of them doesn't state it.
TELLING = {"Apache-2.0": ["apache", "compliance"], "MIT": ["mit", "permission"], "GPL-2.0": ["gnu", "gpl"], "GPL-3.0": ["gnu", "gpl"],
           "LGPL-2.1": ["lesser", "lgpl"], "LGPL-3.0": ["lesser", "lgpl"], "BSD-2-Clause": ["bsd"], "BSD-3-Clause": ["bsd", "redistribution"],
           "MPL-2.0": ["mozilla", "mpl"], "CC-BY-4.0": ["cc", "creative"], "CC-BY-NC-4.0": ["nc", "noncommercial"],
           "CC-BY-SA-4.0": ["sa", "sharealike"], "proprietary": ["rights"]}
# Terms of the templates that any text may have, in one language or another. All others mark a statement about rights.
EVERYDAY = set("a all any and are as attribution binary by can cc charge clause code commons copy creative either except file form "
               "forms foundation free general identifier in international is it lesser library may mit nc not obtain obtaining of or "
               "person program public published sa software source subject terms the this to under use v version with without work you".split())
MARKS = sorted({term for _, text in TEMPLATES for term in re.findall(r"[a-z]+", text.lower())} - EVERYDAY)
# The start of a word that speaks of rights, in any case: a mark, or another form of the usual ones.
STATEMENT = rf"(?i)(?<![a-z0-9])(?:licen[cs]|permi|copyright|redistribut|{'|'.join(MARKS)})"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-_.].*)?$"
TERM_BREAK = r"[^\p{L}\p{N}]+"
MIN_COSINE = 0.6


def template_vectors(templates: list[tuple[str, str]]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """The TF-IDF vector of each template at length 1, the rarity of their terms, and that of all other terms.

    Rarity is taken over the templates, so a passage gets the same licence in any set of files."""
    counts = [Counter(re.findall(r"\w+", text.lower())) for _, text in templates]
    found = Counter(term for count in counts for term in count)
    rarity = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in found.items()}
    vectors = [{term: n * rarity[term] for term, n in count.items()} for count in counts]
    return ([{term: w / math.hypot(*vector.values()) for term, w in vector.items()} for vector in vectors],
            rarity, math.log(1 + len(templates)) + 1)


def match_statements(statements: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """id, license and cosine of every statement (id, statement) that is like a template and
    has a telling term of its licence. A tie goes to the licence that is first by name."""
    spark = statements.sparkSession
    vectors, rarity, unseen = template_vectors(templates)
    rarities = spark.createDataFrame(list(rarity.items()), "term string, idf double")
    template_terms = spark.createDataFrame(
        [(k, name, term, v, term in TELLING.get(name, vector)) for k, ((name, _), vector) in enumerate(zip(templates, vectors))
         for term, v in vector.items()], "template int, license string, term string, v double, telling boolean")
    terms = F.explode(F.array_remove(F.split(F.lower("statement"), TERM_BREAK), "")).alias("term")
    # The broadcast tables hold the terms of the templates.
    weights = stored(statements.select("id", terms).groupBy("id", "term").agg(F.count("*").alias("tf"))
                     .join(F.broadcast(rarities), "term", "left")
                     .select("id", "term", (F.col("tf") * F.coalesce("idf", F.lit(unseen))).alias("w")))
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    cosines = (weights.join(F.broadcast(template_terms), "term").groupBy("id", "template", "license")
               .agg(F.sum(F.col("w") * F.col("v")).alias("product"), F.bool_or("telling").alias("telling")).where("telling")
               .join(norms, "id").withColumn("cosine", F.col("product") / F.col("norm")))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license", "cosine"))
    return (cosines.where(F.col("cosine") >= MIN_COSINE).groupBy("id").agg(best.alias("best"))
            .select("id", "best.license", "best.cosine"))


def passages(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """_row and statement: the passages of each text that may be like a template.

    A passage is a run of words across lines, at most as long as the template. It begins and
    ends with terms of the template, so that the text around a notice doesn't count. Each is
    taken at the first word in it that speaks of rights. A cosine is at most the length of the
    template's vector over the terms that both share, so no passage that is left out would match."""
    vectors, _, _ = template_vectors(templates)
    known = [({term: v * v for term, v in vector.items()}, TELLING.get(name, list(vector)), len(re.findall(r"\w+", text)))
             for (name, text), vector in zip(templates, vectors)]
    reach = max(length for _, _, length in known)
    known = files.sparkSession.createDataFrame(known, "squares map<string,double>, telling array<string>, length int").select(
        "*", F.map_keys("squares").alias("terms"))
    text = F.col("text").cast("string")
    # Generators keep the words from being split anew at each use.
    split = files.where(text.rlike(STATEMENT)).select(
        "_row", F.explode(F.array(F.array_remove(F.split(F.lower(text), TERM_BREAK), ""))).alias("words"))
    marks = split.select("_row", "words", F.explode(F.array(F.filter(
        F.transform("words", lambda word, k: F.when(word.rlike(STATEMENT), k)), lambda k: k.isNotNull()))).alias("marks"))

    def around(mark: Column, number: Column) -> Column:
        """The words that a passage with this mark, but none before it, can have."""
        after_last = F.when(number > 0, F.get("marks", number - 1) + 1).otherwise(0)
        start = F.greatest(after_last, mark - (reach - 1))
        return F.struct((mark - start).alias("mark"), F.slice("words", start + 1, mark - start + reach).alias("near"))

    def fits(part: Column) -> Column:
        shared = F.aggregate(F.array_intersect("terms", part), F.lit(0.0), lambda total, term: total + F.element_at("squares", term))
        return F.arrays_overlap(part, "telling") & (shared >= MIN_COSINE ** 2 - 1e-9)

    near = marks.select("_row", F.explode(F.transform("marks", around)).alias("at")).select("_row", "at.mark", "at.near")
    likely = near.join(F.broadcast(known), fits(F.col("near")))
    places = lambda first, last: F.filter(F.sequence(first, last), lambda k: F.array_contains("terms", F.get("near", k)))
    ends = likely.select("*", F.explode(places(F.lit(0), F.col("mark"))).alias("start")).select(
        "*", F.explode(places(F.col("mark"), F.least(F.size("near"), F.col("start") + F.col("length")) - 1)).alias("end"))
    found = ends.select("_row", "terms", "squares", "telling",
                        F.slice("near", F.col("start") + 1, F.col("end") - F.col("start") + 1).alias("part"))
    return found.where(fits(F.col("part"))).select("_row", F.array_join("part", " ").alias("statement")).distinct()


def own_licenses(files: DataFrame) -> DataFrame:
    """The licence stated most clearly in each text: _row, license and cosine."""
    found = stored(passages(files).withColumn("id", F.shiftrightunsigned(F.xxhash64("statement"), 1)))
    matched = stored(match_statements(found.select("id", "statement").dropDuplicates(["id"])))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license", "cosine"))
    return (found.select("_row", "id").join(small_side(matched), "id").groupBy("_row").agg(best.alias("best"))
            .select("_row", "best.license", "best.cosine"))


def _parent(path: str) -> Column:
    """The directory of a path, with a slash at its end; empty at the top."""
    return F.regexp_extract(path, r"^(.*/)?[^/]*$", 1)


def nearest_licenses(directories: DataFrame, licenses: DataFrame) -> DataFrame:
    """For each directory, the licence of the nearest one at or above it: directory,
    inherited and inherited_from. Both inputs have a column ``directory``."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda depth: F.concat(F.array_join(F.slice(parts, 1, depth), "/"),
                                               F.when(depth > 0, "/").otherwise("")))
    nearest = F.max_by(F.struct("license", "above"), F.length("above"))
    return (directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
            .join(small_side(licenses.withColumnRenamed("directory", "above")), "above")
            .groupBy("directory").agg(nearest.alias("nearest"))
            .select("directory", F.col("nearest.license").alias("inherited"), F.col("nearest.above").alias("inherited_from")))


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files``, of which only ``path`` and ``text`` are read.

    Returns path, license (null if none applies), cosine (of its own statement), origin
    (``own``, ``inherited`` or null) and inherited_from (the directory of the licence file,
    empty for the top). Null and empty texts state no licence. Rows without path inherit none.
    If a directory has several licence files, the clearest statement counts."""
    rows = files.select(F.col("path").cast("string").alias("path"), "text", F.xxhash64("path", "text").alias("_row"))
    own = stored(own_licenses(rows.select("_row", "text")))
    placed = stored(rows.select("path", "_row", _parent("path").alias("directory"))
                    .join(small_side(own), "_row", "left").drop("_row"))
    named = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    clearest = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license"))
    licenses = stored(placed.where(named & F.col("license").isNotNull()).groupBy("directory")
                      .agg(clearest.alias("clearest")).select("directory", "clearest.license"))
    inherited = stored(nearest_licenses(placed.where("directory IS NOT NULL").select("directory").distinct(), licenses))
    taken = F.col("license").isNull()
    return placed.join(small_side(inherited), "directory", "left").select(
        "path", F.coalesce("license", "inherited").alias("license"), "cosine",
        F.when(~taken, "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        F.when(taken, F.col("inherited_from")).alias("inherited_from"))
