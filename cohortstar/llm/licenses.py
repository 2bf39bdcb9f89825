"""Licence scan: which licence each file states, or inherits from its folders.

SPDX tags name a licence outright. Other lines, header paragraphs and whole licence
files are matched to short statements, standard headers and full licence texts by the
cosine of their TF-IDF word weights. A licence file covers its folder and all below it, up to the next one.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored

# How each licence is usually stated in file headers and short licence files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "LGPL": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL": "This work is licensed under the GNU Affero General Public License, version 3",
    "ISC": "Released under the ISC License",
    "BSD": "Redistribution and use in source and binary forms are permitted under the BSD License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0",
    "CC-BY": "Licensed under CC BY 4.0",
}
GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} General Public License as "
       "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
# Standard headers, by paragraph.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                   "the License. You may obtain a copy of the License at"),
    ("GPL", GNU.format("program", "")),
    ("LGPL", GNU.format("library", "Lesser")),
    ("AGPL", GNU.format("program", "Affero")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
] + [(name, f"This project is licensed under the {title} License - see the LICENSE file for details.") for name, title in (
    ("MIT", "MIT"), ("Apache-2.0", "Apache"), ("BSD", "BSD"), ("GPL", "GNU General Public"), ("LGPL", "GNU Lesser General Public"),
    ("AGPL", "GNU Affero General Public"), ("ISC", "ISC"), ("MPL-2.0", "Mozilla Public"))]
# Full texts; the file name up to "@" is the licence, with a version after a dot where the name leaves it out.
TEXTS = Path(__file__).parent / "license_texts"
# Families whose versions are different licences; the statement itself says which one it means.
VERSIONED = ("GPL", "LGPL", "AGPL")
VERSION = r"(?i)\b(?:version|v\.?)\s*(\d+)(\.\d+)?"
# The text of this licence is that of the plain one but for its title and a section.
AFFERO_TITLE = r"(?i)^\s*GNU AFFERO GENERAL PUBLIC LICENSE"
RESERVED = "All rights reserved"
COMMENT_MARK = r"(?m)^[ \t]*(?:/{2,}|/?\*+/?|#+|-{2,}|;+|<!--)[ \t]?"
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
STATEMENT = r"(?i)licen[sc]e|copyright|redistribut|public domain|all rights reserved"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"(?:[^a-z\-]|-(?![a-z])|(?<![a-z])-)+"), "")


def known_texts() -> list[tuple[str, str]]:
    full = [(p.name.split("@")[0], p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    families = ("GPL.", "LGPL.", "BSD.")
    return [*TEMPLATES.items(), *HEADERS, *((k.split(".")[0] if k.startswith(families) else k, text) for k, text in full)]


def statements(files: DataFrame) -> DataFrame:
    """``path, line, words``: every line and paragraph of a file that speaks of rights, and licence files whole."""
    plain = F.regexp_replace("text", COMMENT_MARK, "")
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE), F.array(plain)).otherwise(F.array().cast("array<string>"))
    units = F.filter(F.concat(F.split("text", "\n"), F.split(plain, r"\n\s*\n")), lambda x: x.rlike(STATEMENT))
    return (files.where(F.col("text").rlike(STATEMENT)).select("path", F.explode(F.array_distinct(F.concat(units, whole))).alias("line"))
            .withColumn("words", words(F.col("line"))))


def stated_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, license, score``: the best match for each file with a statement of cosine ``least`` or more.

    Licences of the GNU family carry the version that the statement names, as in "GPL-3.0".
    A file that only reserves all rights gets `RESERVED`. Inverse document frequencies count all statements of the corpus. Equal lines
    are scored once. Ties go to the first name.
    """
    # Digests stand for the texts from here on, so that a long one is not repeated for each of its words.
    found = stored(statements(files).select(
        "path", F.regexp_extract("line", SPDX, 1).alias("tag"), F.col("line").rlike(f"(?i){RESERVED}").alias("reserved"),
        F.concat(F.regexp_extract("line", VERSION, 1), F.regexp_extract("line", VERSION, 2)).alias("version"),
        F.col("line").rlike(AFFERO_TITLE).alias("affero"), F.md5("line").alias("line"), "words"), "statements")
    lines = stored(found.groupBy("line").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n")), "lines")
    total = lines.agg(F.sum("n")).first()[0] or 0
    templates = files.sparkSession.createDataFrame(
        [(i, *x) for i, x in enumerate(known_texts())], "template int, license string, text string").select(
        "template", "license", F.explode(words(F.col("text"))).alias("word")).groupBy("template", "license", "word").agg(
        F.count(F.lit(1)).alias("tf"))
    spread = lines.select("n", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.sum("n").alias("df"))
    rarity = stored(spread.select("word", (F.log((F.lit(total) + 1) / (F.col("df") + 1)) + 1).alias("idf")), "rarity")
    terms = (lines.select("line", F.explode("words").alias("word")).groupBy("line", "word").agg(F.count(F.lit(1)).alias("tf"))
             .join(rarity, "word").select("line", "word", (F.col("tf") * F.col("idf")).alias("w")))
    unseen = F.lit(total + 1.0)
    wanted = templates.join(rarity, "word", "left").select(
        "template", "license", "word", (F.col("tf") * F.coalesce("idf", F.log(unseen) + 1)).alias("v"))
    lengths = terms.groupBy("line").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("a"))
    norms = wanted.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("b"))
    # The templates are a constant of this module, so they may be sent to every task.
    products = terms.join(F.broadcast(wanted), "word").groupBy("line", "template", "license").agg(
        F.sum(F.col("w") * F.col("v")).alias("ab"))
    scored = products.join(lengths, "line").join(F.broadcast(norms), "template").withColumn(
        "score", F.round(F.col("ab") / (F.col("a") * F.col("b")), 6))
    best = stored(scored.where(F.col("score") >= least).groupBy("line").agg(
        F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("best")), "scored")
    tag = F.regexp_replace("tag", r"(?i)^(BSD|CC-BY(?:-NC|-SA)?)-\d\S*$", "$1")
    tag = F.regexp_replace(tag, r"(?i)^([AL]?GPL-\d+(?:\.\d+)?)\S*$", "$1")
    tagged = found.where("tag != ''").select("path", F.struct(F.lit(-1.0).alias("minus"), tag.alias("license")).alias("best"))
    # Zero sorts after every match, so a licence in the same file goes first.
    reserved = found.where("reserved").select(
        "path", F.struct(F.lit(0.0).alias("minus"), F.lit(RESERVED).alias("license")).alias("best"))
    family = F.when(F.col("affero") & (F.col("best.license") == "GPL"), "AGPL").otherwise(F.col("best.license"))
    version = F.when(F.col("version").contains("."), F.col("version")).otherwise(F.concat("version", F.lit(".0")))
    exact = F.when(family.isin(*VERSIONED) & (F.col("version") != ""), F.concat_ws("-", family, version)).otherwise(family)
    matched = found.select("path", "line", "version", "affero").join(best, "line").select(
        "path", F.struct("best.minus", exact.alias("license")).alias("best"))
    return matched.unionByName(tagged).unionByName(reserved).groupBy("path").agg(F.min("best").alias("best")).select(
        "path", "best.license", F.when(F.col("best.minus") == 0, 1.0).otherwise(-F.col("best.minus")).alias("score"))


def scan(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, license, basis, score, source`` for every row of ``files`` (``path, text``; paths parted by "/").

    ``basis`` is "stated" for a file that names its licence, "inherited" for one
    below a folder whose licence file does (``source`` is that file, the nearest
    one up; ties to the first name), and null where neither holds. Rows with a
    null path are kept without a licence; null and empty texts state nothing.
    """
    named = stored(stated_licenses(files, least), "licences")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    covering = stored(named.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min(F.struct(F.col("path").alias("source"), "license", "score")).alias("given")), "covering")
    # Folders are resolved once each, however many files they hold.
    folders = files.where("path is not null").select(folder.alias("own")).distinct()
    steps = F.split("own", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.struct(
        k.alias("depth"), F.array_join(F.slice(steps, 1, k), "/").alias("folder")))
    nearest = stored(folders.select("own", F.explode(above).alias("up")).select("own", "up.*").join(covering, "folder")
                     .groupBy("own").agg(F.max(F.struct("depth", "given")).alias("best")).select("own", "best.given"), "nearest")
    return (files.select("path", folder.alias("own")).join(named, "path", "left").join(nearest, "own", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"),
        F.when(F.col("license").isNotNull(), "stated").when(F.col("given").isNotNull(), "inherited").alias("basis"),
        F.coalesce("score", "given.score").alias("score"),
        F.when(F.col("license").isNull(), F.col("given.source")).alias("source")))
