"""Find the licences that files are under, from their notices or from licence files above them.

A file's text is compared with known licences from the large to the small, by
the cosine of the words' TF-IDF weights: a licence file as a whole and the
comment at the start of any other file with full licence texts and their
standard headers; what is not the wording of those, sentence by sentence with
short notices, and a sentence that matches none, line by line.  SPDX lines are read as
they stand.

A file without a notice of its own inherits: licence files such as ``LICENSE``
or ``COPYING.txt`` speak for their directory and everything below it, and the
nearest directory above a file counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table
from tessera.sources.tables import materialize

GNU = "You can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software " \
      "Foundation, either version {} of the License, or (at your option) any later version."
#: What licences are called where a text only names them.
NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License, Version 3"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("GPL-2.0", "GNU General Public License, Version 2"),
    ("GPL-3.0", "GNU General Public License, Version 3"), ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3"), ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"), ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Zlib", "zlib License"))
#: Notices by which the licences announce themselves, by SPDX expression.  Those without one speak of a licence
#: whose version stands elsewhere, so they say nothing by themselves.
NOTICES = (
    ("AGPL-3.0", GNU.format("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0 OR MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", GNU.format("General Public License", "2")),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU.format("General Public License", "3")),
    ("LGPL-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", GNU.format("Lesser General Public License", "3")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
    ("", "See the GNU General Public License for more details."),
    ("", "See the GNU Lesser General Public License for more details."),
    ("", "You should have received a copy of the GNU General Public License along with this program."),
    ("", "You should have received a copy of the GNU Lesser General Public License along with this library."),
    *NAMES,
    *((licence, f"Licensed under the {name}.") for licence, name in NAMES),
)
#: A text without any of these word stems says nothing about a licence.
STEMS = r"(?i)licen[cs]|redistribut|permission|copying"
SENTENCE_END = r"\n\s*\n|(?<=[.!?;])\s+(?=\p{Lu})"
#: What comments put before the words of a line.
COMMENT_MARK = r"(?m)^[ \t]*[#*/;%!<>|.-]+[ \t]*"
#: The comment that a text starts with: between marks, or lines that each have one.
BLOCK_COMMENT = r'^(?:#![^\n]*\n)?\s*(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?""")'
COMMENT_LINE = r"^\s*($|#|//|--|;|%)"
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([._-][^/]*)?$"
#: What parts the lines of a text, and the fields of a one-line banner.
LINE_END = r"\n|\s\|\s"
#: A sentence that denies a licence.
DENIAL = r"(?i)\b(not|never|no longer)\s+(\w+\s+)?(licen[cs]ed|released|distributed|available|covered|offered)\b"
#: The Affero licence repeats the wording of the GPL, so its title decides between them.
AFFERO_TITLE = r"(?i)^[\s\S]{0,200}GNU\s+Affero\s+General\s+Public\s+Licen[cs]e"
THRESHOLD = 0.65
#: Licence texts share much of their wording, so a whole must be nearer to one.
WHOLE_THRESHOLD = 0.75


def licence_texts() -> list[tuple[str, str]]:
    """Full licence texts and standard headers, each after its SPDX identifier."""
    return sorted((file.name.removesuffix(".txt").removesuffix(".header"), file.read_text("utf-8"))
                  for file in package_files("tessera.llm").joinpath("licence_texts").iterdir())


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def expression_licences(expression: Column) -> Column:
    """The licences of an SPDX expression, without exceptions and without ``-only``, ``-or-later`` and ``+``."""
    named = F.regexp_extract_all(F.regexp_replace(expression, r"\sWITH\s+\S+", ""), F.lit("[A-Za-z0-9][A-Za-z0-9.+-]*"),
                                 F.lit(0))
    return F.transform(F.filter(named, lambda n: ~n.isin("AND", "OR", "NONE", "NOASSERTION")),
                       lambda n: F.regexp_replace(n, r"(-only|-or-later|\+)$", ""))


def header(text: Column) -> Column:
    """The comment at the start of a text; empty if there is none."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False).cast("int")
    marked = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0))), "\n"))
    block = F.regexp_extract(text, BLOCK_COMMENT, 0)
    return F.when(block != "", block).otherwise(marked)


def matching_licences(spark: SparkSession, pieces: DataFrame, texts: DataFrame,
                      notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """``key`` and ``licence`` for those ``pieces`` (``key``, ``whole``, ``piece``) that are near enough to a known text.

    Wholes are compared with licence texts and headers, other pieces with the
    notices.  A piece gets the licence of the nearest; ties go to the first by
    name.  Words are weighed by how few texts use them, among all ``texts``
    (``text``) and the known ones.
    """
    known = spark.createDataFrame(
        [(i, *row) for i, row in enumerate([(True, *t) for t in licence_texts()] + [(False, *n) for n in notices])],
        "key int, whole boolean, licence string, piece string")
    all_texts = texts.select("text").unionByName(known.select(F.col("piece").alias("text")))
    number = all_texts.count()
    rarity = (all_texts.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term")
              .agg((F.log((number + 1) / (F.count("*") + 1)) + 1).alias("rarity")))
    rarity = materialize(spark, rarity, name="word-rarity")

    def weights(found: DataFrame, *names: str) -> DataFrame:
        return (found.select("key", *names, F.explode(words(F.col("piece"))).alias("term"))
                .groupBy("key", *names, "term").agg(F.count("*").alias("n")).join(rarity, "term")
                .select("key", *names, "term", ((F.log("n") + 1) * F.col("rarity")).alias("weight")))

    def lengths(weighed: DataFrame) -> DataFrame:
        return weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))

    ours = materialize(spark, weights(pieces, "whole"), name="licence-words")
    theirs = weights(known, "whole", "licence")
    theirs = materialize(spark, theirs.join(lengths(theirs), "key").select(
        F.col("key").alias("known"), "whole", "licence", "term", (F.col("weight") / F.col("length")).alias("share")),
        name="known-licence-words")
    least = F.when(F.col("whole"), WHOLE_THRESHOLD).otherwise(threshold)
    return (ours.join(F.broadcast(theirs), ["term", "whole"]).groupBy("key", "whole", "licence", "known")
            .agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
            .join(lengths(ours), "key").withColumn("cosine", F.col("product") / F.col("length"))
            .filter(F.col("cosine") >= least).groupBy("key")
            .agg(F.min(F.struct(-F.round("cosine", 9), "licence")).getField("licence").alias("licence")))


def own_licences(spark: SparkSession, rows: DataFrame, notices: Sequence[tuple[str, str]],
                 threshold: float) -> DataFrame:
    """``path`` and ``own``, the sorted licences that the texts of ``rows`` (``path``, ``text``) name themselves."""
    def keyed(found: DataFrame, whole: Column) -> DataFrame:
        return (found.filter(F.col("piece").rlike(STEMS))
                .withColumn("whole", whole).withColumn("key", F.sha2(F.concat(whole.cast("string"), "piece"), 256)))

    def cut(found: DataFrame, at: str) -> DataFrame:
        pieces = found.select("path", "affero", F.explode(F.split("piece", at)).alias("piece"))
        return keyed(pieces.filter(~F.col("piece").rlike(DENIAL)), F.lit(False))

    speaking = rows.filter(F.col("text").rlike(STEMS))
    spdx = speaking.select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1))).alias("licence"))
    text = F.regexp_replace("text", SPDX_LINE, "")
    start = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(header(F.col("text")))
    parts = (speaking.select("path", text.alias("text")).withColumn("start", start)
             .select("path", F.explode(F.array(
                 F.struct(F.lit(True).alias("first"), F.col("start").alias("piece")),
                 F.struct(F.lit(False).alias("first"), F.expr("substring(text, char_length(start) + 1)").alias("piece"))
             )).alias("part"))
             .select("path", "part.first", F.regexp_replace("part.piece", COMMENT_MARK, "").alias("piece"))
             .withColumn("affero", F.col("first") & F.col("piece").rlike(AFFERO_TITLE)))
    # Written, since a sentence that very many files share is joined by itself below.
    parts = materialize(spark, keyed(parts, F.col("first")), name="licence-parts")
    sentences = cut(parts, SENTENCE_END)
    pieces = parts.filter("whole").select("key", "whole", "piece")
    for smaller in (sentences, cut(sentences, LINE_END)):
        pieces = pieces.unionByName(smaller.select("key", "whole", "piece"))
    matches = materialize(spark, matching_licences(spark, pieces.dropDuplicates(["key"]), rows, notices, threshold),
                          name="licence-matches")

    # What a whole says beyond the licence text that it matched is compared as well: it may hold a second licence.
    wording = F.array_join(words(F.col("piece")), " ")
    texts = spark.createDataFrame(licence_texts(), "path string, piece string").withColumn("affero", F.lit(False))
    expected = cut(texts, SENTENCE_END).select(F.col("path").alias("licence"), wording.alias("wording")).distinct()
    compared = parts.join(matches, "key", "left")
    said = compared.select("path", "affero", "licence", F.explode(F.split("piece", SENTENCE_END)).alias("piece"))
    beyond = (keyed(said.filter(~F.col("piece").rlike(DENIAL)), F.lit(False)).withColumn("wording", wording)
              .join(F.broadcast(expected), ["licence", "wording"], "left_anti").select("path", "affero", "key", "piece")
              .join(matches, "key", "left"))
    lines = cut(beyond.filter("licence is null"), LINE_END).join(matches, "key")
    found = spdx
    for named in (compared, beyond, lines):
        titled = F.when(F.col("affero") & (F.col("licence") == "GPL-3.0"), "AGPL-3.0").otherwise(F.col("licence"))
        found = found.unionByName(named.filter("licence is not null").select("path", titled.alias("licence")))
    return (found.select("path", F.explode(expression_licences(F.col("licence"))).alias("licence"))
            .groupBy("path").agg(F.array_sort(F.collect_set("licence")).alias("own")))


def directory(path: Column) -> Column:
    """The part of a path before its last slash; empty for a file at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def ancestors(folder: Column) -> Column:
    """The directory itself and all directories above it, the top one (empty) included."""
    parts = F.filter(F.split(folder, "/"), lambda part: part != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)),
                       lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def file_licences(spark: SparkSession, files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per path: its ``licences`` and the directory they are ``inherited_from``.

    ``licences`` is a sorted array without repeats, empty when nothing is
    known.  ``inherited_from`` is null when a file names its licences itself,
    and empty for the top directory.  Rows that repeat a path are parts of one
    file.  A null text has no notice; a null path has no directories above it.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = materialize(spark, own_licences(spark, rows, notices, threshold), name="own-licences")

    spoken_for = (own.filter(F.col("path").rlike(LICENCE_FILE))
                  .select(F.array_join(F.filter(F.split(directory(F.col("path")), "/"), lambda part: part != ""),
                                       "/").alias("above"), F.explode("own").alias("licence"))
                  .groupBy("above").agg(F.array_sort(F.collect_set("licence")).alias("given")))
    paths = rows.select("path").distinct().withColumn("folder", directory(F.col("path")))
    nearest = materialize(spark, paths.filter("path is not null").select("folder").distinct()
                          .select("folder", F.explode(ancestors(F.col("folder"))).alias("above"))
                          .join(spoken_for, "above").groupBy("folder")
                          .agg(F.max(F.struct(F.char_length("above").alias("depth"), "above", "given")).alias("near")),
                          name="inherited-licences")
    inherited = F.col("own").isNull() & F.col("near").isNotNull()
    return (paths.join(own.withColumnRenamed("path", "own_path"), F.expr("path <=> own_path"), "left")
            .join(nearest, "folder", "left")
            .select(F.col("path").alias(path_col),
                    F.coalesce("own", "near.given", F.array().cast("array<string>")).alias("licences"),
                    F.when(inherited, F.col("near.above")).alias("inherited_from")))


def source_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of all source files, and where they have them from."""
    return file_licences(spark, table(spark, folder, "source_files"))
