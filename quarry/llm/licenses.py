"""Find licence statements in documents with a trained paragraph classifier.

A logistic regression over word n-grams learns licence families from the
statements below, with ordinary text as the class "none". A paragraph is
judged if it holds most words of some statement. The verdict stands if its
probability clears a limit measured on licences the model has not seen, and
if the paragraph matches a statement of that very family; otherwise the
licence is "unknown".

Few paragraphs hold a licence. One that has most words of a statement has at
least one of the statement's rarer words, so a search for those words finds
every candidate, and only candidates are split up and scored.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import text as T

NONE, UNKNOWN = "none", "unknown"

# Usual statements by licence family.
STATEMENTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "BSD": [
        "Distributed under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the LGPL.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication.",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "Licensed under a public license.",
        "Licensed under the terms of the license agreement.",
        "This software is provided under a proprietary license.",
        "Released under a custom license; see the LICENSE file for details.",
        "Use of this work is subject to the license terms of its owner.",
    ],
}
# Statements that belong to no family above; they set the probability limit.
FOREIGN = [
    "Licensed under the Eclipse Public License.",
    "This work is licensed under the Artistic License, version 2.",
    "Released under the Open Font License, version 1.1.",
    "Distributed under the Boost Software License, version 1.0.",
    "Licensed under the European Union Public Licence.",
    "This file is subject to the terms of the Common Development and Distribution License.",
]
# Ordinary sentences with words that licences use too.
ORDINARY = [
    "The version of the story that was released to the public is free of errors.",
    "You may use this file to work on the source of the problem.",
    "He worked under the terms of the agreement and kept a copy of the general notes.",
    "By then it was not as cold as its owner had said, and you can see the details without a map.",
    "The following form has its own style, as you can see by the code that is not on the list.",
    "A driving license or passport is required for this work.",
    "The apache helicopter landed with the general and the public watched.",
    "Students at MIT and other universities share their notes.",
    "The software was distributed in the second version of the program.",
    "Public transport is free under the new rules, with the usual conditions.",
    "",
]
# The share of a statement's words that a paragraph must hold.
MIN_CONTAINED = 0.7
_SPLIT = "[^a-z0-9]+"
# A line end within a sentence, with the comment sign before the next line.
_WRAPPED = r"(?<=[^\s.:;!?])[ \t]*\r?\n[ \t]*(?:(?:#|//|\*)[ \t]*)?(?=[^\s#/*])"


@dataclass(frozen=True)
class Classifier:
    """classes[k] has bias[k] and adds weights[gram][k] for each n-gram present."""

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    limit: float


def _words(text: str) -> list[str]:
    return [w for w in re.split(_SPLIT, text.lower()) if w]


def _grams(text: str) -> list[str]:
    """The distinct words, pairs and triples of a statement."""
    w = _words(text)
    return list(dict.fromkeys(" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)))


def _variants(text: str) -> list[str]:
    """A statement alone, after and before other text, and without its first or last word."""
    words = text.split()
    return [text, f"Note: {text}", f"{text} See the notice.", " ".join(words[1:]), " ".join(words[:-1])]


def rare_words() -> list[str]:
    """Words of which every candidate paragraph has at least one: from each
    statement the rarest ones, one more than a paragraph may lack."""
    ordinary = Counter(w for t in ORDINARY for w in _words(t))
    found = set()
    for statement in chain.from_iterable(STATEMENTS.values()):
        words = sorted(set(_words(statement)), key=lambda w: (w.isdigit(), ordinary[w], -len(w), w))
        found.update(words[: int((1 - MIN_CONTAINED) * len(words) + 1e-9) + 1])
    return sorted(found)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values in the program, as a plain DataFrame expression."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def train(spark: SparkSession) -> Classifier:
    """Fit the classifier on the statements and measure its limit.

    The limit lies half way between certainty and the highest probability that
    a family gets for a licence it doesn't know.
    """
    classes = [NONE, *STATEMENTS]
    rows = [{"label": classes.index(c), "grams": _grams(v)} for c, texts in STATEMENTS.items() for t in texts for v in _variants(t)]
    rows += [{"label": 0, "grams": _grams(t)} for t in ORDINARY for _ in range(3)]
    data = literal_table(spark, rows, "label: double, grams: array<string>").coalesce(1)
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2).fit(data)
    model = LogisticRegression(regParam=0.002, elasticNetParam=0.5, standardization=False, maxIter=150).fit(vocabulary.transform(data))
    matrix = model.coefficientMatrix.toArray()
    weights = {g: matrix[:, i].tolist() for i, g in enumerate(vocabulary.vocabulary) if abs(matrix[:, i]).max() > 1e-6}
    foreign = literal_table(spark, [{"grams": _grams(t)} for t in FOREIGN], "grams: array<string>")
    judged = model.transform(vocabulary.transform(foreign)).select("probability", "prediction").collect()
    highest = max((max(r.probability) for r in judged if classes[int(r.prediction)] not in (NONE, UNKNOWN)), default=0.0)
    return Classifier(classes, model.interceptVector.toArray().tolist(), weights, (1 + highest) / 2)


def _constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _judge(paragraph: Column, model: Classifier) -> Column:
    """struct(license, probability, contained) of one paragraph."""
    weights = _constant(model.weights, "map<string,array<double>>")
    known = _constant(list(model.weights), "array<string>")
    statements = _constant({c: [sorted(set(_words(t))) for t in texts] for c, texts in STATEMENTS.items()}, "map<string,array<array<string>>>")
    classes = _constant(model.classes, "array<string>")
    every = _constant([sorted(set(_words(t))) for texts in STATEMENTS.values() for t in texts], "array<array<string>>")

    def grams(words: Column) -> Column:
        joined = lambda n: F.transform(words, lambda w, i: F.concat_ws(" ", F.slice(words, i + 1, n)))
        return F.concat(words, joined(2), joined(3))

    def held(words: Column, texts: Column) -> Column:
        share = lambda t: F.size(F.array_intersect(words, t)) / F.size(t)
        return F.coalesce(F.array_max(F.transform(texts, share)), F.lit(0.0))

    def verdict(words: Column) -> Column:
        bias = _constant(model.bias, "array<double>")
        add = lambda total, gram: F.zip_with(total, weights[gram], lambda a, b: a + b)
        scores = F.aggregate(F.array_intersect(grams(words), known), bias, add)
        return T.let(scores, lambda z: T.let(F.array_max(z), lambda top: F.struct(
            F.element_at(classes, F.array_position(z, top).cast("int")).alias("family"),
            (1 / F.aggregate(z, F.lit(0.0), lambda s, x: s + F.exp(x - top))).alias("probability"),
        )))

    def checked(words: Column) -> Column:
        def decide(v: Column) -> Column:
            contained = held(words, F.try_element_at(statements, v["family"]))
            sure = (v["probability"] >= model.limit) & (contained >= MIN_CONTAINED)
            family = F.when(sure, v["family"]).otherwise(F.lit(UNKNOWN))
            return F.struct(family.alias("license"), v["probability"].alias("probability"), contained.alias("contained"))

        return F.when((held(words, every) >= MIN_CONTAINED), T.let(verdict(words), lambda v: F.when(v["family"] != NONE, T.let(v, decide))))

    return T.let(F.array_remove(F.split(F.lower(paragraph), _SPLIT), ""), checked)


def license_scan(docs: DataFrame, model: Classifier, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: (doc_id, license, statements).

    `statements` lists every licence statement as struct(paragraph, license,
    probability, contained), with the paragraph's number from 0. A paragraph is a
    line, or several if a sentence runs on over their ends. `license` is the
    first known family among them, else "unknown", or "none" without any. NULL and
    empty texts have none. Other columns are ignored.
    """
    rare = rf"(?i)\b({'|'.join(rare_words())})\b"
    text = T.text_or_empty(F.col(text_col))

    def number(p: Column, i: Column) -> Column:
        return F.when(p.rlike(rare), T.let(_judge(p, model), lambda v: F.when(v.isNotNull(), F.struct(i.alias("paragraph"), v["license"].alias("license"), v["probability"].alias("probability"), v["contained"].alias("contained")))))

    found = F.filter(F.transform(F.split(F.regexp_replace(text, _WRAPPED, " "), "\n"), number), lambda v: v.isNotNull())
    scanned = docs.select(F.col(id_col).alias("doc_id"), F.when(text.rlike(rare), found).alias("statements"))
    families = F.filter("statements", lambda s: s["license"] != UNKNOWN)
    license_ = F.when(F.size(families) > 0, F.get(families, F.lit(0))["license"]).when(F.size("statements") > 0, UNKNOWN).otherwise(NONE)
    return scanned.select("doc_id", license_.alias("license"), F.coalesce("statements", F.array().cast(scanned.schema["statements"].dataType)).alias("statements"))
