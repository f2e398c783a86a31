"""Licence notices in documents, found by comparing passages with licence templates.

A passage is a line, or a paragraph of several lines. Passage and template become lower-case words
of letters and digits, and their distinct word bigrams are compared by the Dice coefficient
2 * shared / (passage + template). Two sets can only reach a threshold if their sizes are close, so a
passage meets only the templates whose size allows it: an equality join on the number of bigrams.

Cases: null and empty texts have no notice. Passages of one word have no bigram and never
match. Of several matching templates the most similar one counts, then the first by name. A repeated row
has its notices again. Long passages are compared like short ones.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table

SIMILAR = 0.8

# Short notices by which works state their licence, by SPDX identifier.
TEMPLATES = [
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def word_list(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b)))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Licence notices in `docs` (doc_id, text): (doc_id, passage_no, passage, licence, similarity)."""
    known = docs.sparkSession.createDataFrame(templates, "licence string, template string")
    known = known.select("licence", bigrams(word_list(F.col("template"))).alias("wanted")).withColumn("n", F.size("wanted"))
    lowest, highest = F.ceil(F.col("n") * similar / (2 - similar)), F.floor(F.col("n") * (2 - similar) / similar)
    known = known.withColumn("size", F.explode(F.sequence(lowest, highest)))
    known = known.groupBy("size").agg(F.collect_list(F.struct("licence", "wanted")).alias("candidates"))

    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    passages = docs.select("doc_id", F.posexplode(F.concat(lines, paragraphs)).alias("passage_no", "passage"))
    sized = passages.withColumn("found", bigrams(word_list(F.col("passage")))).withColumn("size", F.size("found").cast("long"))

    def likeness(candidate: Column) -> Column:
        shared = F.size(F.array_intersect(F.col("found"), candidate["wanted"]))
        return F.struct((-2 * shared / (F.col("size") + F.size(candidate["wanted"]))).alias("s"), candidate["licence"].alias("licence"))

    # The templates are a few rows of constants, whatever the documents are. Each passage meets one row of them at most.
    best = sized.join(F.broadcast(known), "size").withColumn("best", F.array_min(F.transform("candidates", likeness)))
    return best.select("doc_id", "passage_no", "passage", "best.licence", (-F.col("best.s")).alias("similarity")).where(F.col("similarity") >= similar)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan(table(spark, data_dir, "documents").select("doc_id", "text"))
