"""License notices and license texts in documents, found by their likeness to known ones.

A text is one row of words, whatever its line breaks.  Its spans are compared
with the templates by the Dice coefficient of their sets of word pairs.  Taking
in a neighbouring pair that the template has too never lowers it, so only spans
that begin where a run of such pairs begins are tried.  Where spans overlap, the
one with the most pairs in common counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents
from paddock.llm.license_texts import TEXTS

# Common notices of licenses, by SPDX identifier where one exists.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
    *TEXTS,
]

COMMON_WORDS = set("0 1 2 3 4 a all an and any are by for from in into is it not of or that the this to under v version with work you".split())


def telling_words(pairs: set[tuple[str, str]], least: float) -> set[str]:
    """Words of which every text that shares at least so many of the pairs holds one; long words first, as they are rare."""
    told, left = set(), pairs
    for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if len(left) < least:
            break
        told.add(word)
        left = {pair for pair in left if word not in pair}
    return told


def words_of(text: Column) -> Column:
    """Words in lower case and without punctuation."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda word: word != "")


def similar_spans(hits: Column, n_template: Column, threshold: float) -> Column:
    """Spans of a text that are similar to a template of n_template pairs.

    hits are the text's pairs (at, line, pair) that the template has too, in order.
    Returns common, similarity, first, last (pair numbers) and line for each span.
    """
    def from_first(first: Column, i: Column) -> Column:
        def extend(state: Column, hit: Column) -> Column:
            seen = F.array_union(state["seen"], F.array(hit["pair"]))
            repeats = state["hits"] + 1 - F.size(seen)
            similarity = 2 * F.size(seen) / (n_template + hit["at"] - first["at"] + 1 - repeats)
            span = F.struct(similarity.alias("similarity"), F.size(seen).alias("common"), hit["at"].alias("last"))
            return F.struct(seen.alias("seen"), (state["hits"] + 1).alias("hits"), F.greatest(state["best"], span).alias("best"))

        nothing = F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("common"), F.lit(0).alias("last"))
        start = F.struct(F.array().cast("array<bigint>").alias("seen"), F.lit(0).alias("hits"), nothing.alias("best"))
        within = F.slice(hits, i + 1, (n_template * 2 * (2 - threshold) / threshold).cast("int") + 1)
        best = F.aggregate(within, start, extend, lambda state: state["best"])
        return F.transform(F.array(best), lambda b: F.struct(
            b["common"].alias("common"), b["similarity"].alias("similarity"), first["at"].alias("first"), b["last"].alias("last"), first["line"].alias("line")
        ))[0]

    begins = F.filter(
        F.transform(hits, lambda hit, i: F.struct(hit.alias("hit"), i.alias("i"))),
        lambda x: (x["i"] == 0) | (F.get(hits, x["i"] - 1)["at"] < x["hit"]["at"] - 1),
    )
    return F.filter(F.transform(begins, lambda x: from_first(x["hit"], x["i"])), lambda span: span["similarity"] >= threshold)


def without_overlaps(spans: Column) -> Column:
    """Spans in descending order, without those that overlap one before them."""
    none = F.filter(spans, lambda span: F.lit(False))
    overlap = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    add = lambda kept, span: F.when(F.exists(kept, lambda other: overlap(span, other)), kept).otherwise(F.concat(kept, F.array(span)))
    return F.aggregate(F.sort_array(spans, asc=False), none, add)


def find_licenses(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """License notices and texts in (doc_id, text) rows.

    Returns doc_id, line in which the notice begins (from 0), license and
    similarity.  Null and empty texts have no notices, and exactly repeated rows
    give theirs once.
    """
    share = threshold / (2 - threshold)  # of a template's pairs that a similar span has at least
    rows, told = [], set()
    for number, (license_id, notice) in enumerate(TEMPLATES):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = set(zip(words, words[1:]))
        told |= telling_words(pairs, len(pairs) * share)
        rows += [(number, license_id, len(pairs), " ".join(pair)) for pair in pairs]
    templates = documents.sparkSession.createDataFrame(rows, "template int, license string, n_template int, words string")
    templates = templates.withColumn("pair", F.xxhash64("words")).drop("words")

    likely = documents.select("doc_id", "text").where(F.arrays_overlap(words_of(F.col("text")), F.array(*map(F.lit, sorted(told)))))
    in_line = lambda line, i: F.transform(words_of(line), lambda word: F.struct(i.alias("line"), word.alias("word")))
    words = likely.select("doc_id", F.xxhash64("text").alias("content"), F.flatten(F.transform(F.split("text", "\n"), in_line)).alias("words"))
    pair = lambda a, b: F.struct(a["line"].alias("line"), F.xxhash64(F.concat_ws(" ", a["word"], b["word"])).alias("pair"))
    pairs = words.select("doc_id", "content", F.posexplode(F.zip_with("words", F.slice("words", 2, 1 << 30), pair)).alias("at", "x"))
    hits = pairs.select("doc_id", "content", "at", "x.*").join(F.broadcast(templates), "pair")  # a few thousand constant rows
    hits = hits.groupBy("doc_id", "content", "template", "license", "n_template").agg(
        F.sort_array(F.collect_set(F.struct("at", "line", "pair"))).alias("hits")
    ).where(F.size(F.array_distinct("hits.pair")) >= F.col("n_template") * share)
    found = hits.select("doc_id", "content", "license", F.explode(similar_spans(F.col("hits"), F.col("n_template"), threshold)).alias("span"))
    notices = found.groupBy("doc_id", "content").agg(F.collect_set(F.struct("span.*", "license")).alias("spans"))
    return notices.select("doc_id", F.explode(without_overlaps(F.col("spans"))).alias("notice")).select(
        "doc_id", "notice.line", "notice.license", "notice.similarity"
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and texts of every whole document."""
    return find_licenses(read_documents(spark, tables_dir, "doc_id", "text"))
