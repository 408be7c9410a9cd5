"""Find licence notices in documents and name their family, in Spark functions only.

A sparse logistic regression on runs of one to three words reads single
paragraphs. It is trained on variations of well-known notices and, for the
unknown class, on sentences that use the same words otherwise. A second
regression on held-out variations turns the lead of the best family over the
unknown class into a probability, and a prediction only stands if the paragraph
also holds enough of one of the family's notices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
VARIANTS = 24  # training variations of every notice
DROPPED = 15  # per cent of words left out of a variation
SAME_NOTICE = 0.5  # share of a notice's word pairs that a paragraph must hold

#: A text without any of these, in lower case, is no notice and is not classified.
#: A space stands for any signs between two words, such as a line end and a comment mark.
TERMS = (
    "licen", "copyright", "©", "rights reserved", "public domain", "creative commons", "cc by", "cc0", "apache", "gnu general", "gpl",
    "permission is hereby granted", "redistribut", "free software", "source code form",
)
_TERM = "|".join(TERMS).replace(" ", "[^a-z0-9]+")
_BLANK_LINES = r"\n[^\p{L}\p{N}]*\n"  # lines that hold no more than comment marks are blank too
STRETCH = 50  # words of a paragraph that are read together; every second half is read again with what follows

#: Usual notices by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "bsd": [
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL v3 license.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License, CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work has been released into the public domain.",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2020 Example Inc. All rights reserved.",
        "© The Author. All rights reserved. No part of this publication may be reproduced without permission.",
    ],
}

#: The same words in other uses.
OTHER_USES = [
    "You need a driving licence and a passport to rent the car.",
    "The committee reserved all rights to change the date of the meeting.",
    "Apache helicopters were seen over the city at night.",
    "Copyright law protects books, films and songs in most countries.",
    "The store lost its liquor license after the inspection.",
    "The warranty covers parts and labour for two years.",
    "A licensed physician must sign the form under the supervision of the clinic.",
    "She studied physics at MIT and released her first album under another name.",
    "Many famous melodies are old enough to be copied by anyone in the public domain debate.",
    "The license fee for television was raised to 4.0 per cent in version 2 of the plan.",
    "An artistic licence was taken with the facts of the general public.",
    "He read the report on copyright reform and creative work in common spaces.",
]


def _has_term(text: Column) -> Column:
    return F.lower(text).rlike(_TERM)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _passages(paragraph: Column) -> Column:
    """Words of all parts of a paragraph that may be a notice: single lines, and
    overlapping stretches that run on over line ends."""
    lines = F.transform(F.filter(F.split(paragraph, "\n"), _has_term), _words)
    words = _words(paragraph)
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - STRETCH // 2, F.lit(1)), F.lit(STRETCH // 2))
    stretches = F.transform(starts, lambda start: F.slice(words, start, STRETCH))
    return F.array_distinct(F.concat(lines, F.filter(stretches, lambda stretch: _has_term(F.array_join(stretch, " ")))))


def _runs(words: str, size: int) -> Column:
    """All runs of ``size`` words in the array column ``words``."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i + 1, size), " "))).otherwise(F.array().cast("array<string>"))


def _with_runs(paragraphs: DataFrame) -> DataFrame:
    return paragraphs.withColumn("pairs", _runs("words", 2)).withColumn("runs", F.concat("words", "pairs", _runs("words", 3)))


@dataclass
class NoticeModel:
    families: list[str]  # the last one is UNKNOWN
    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    slope: float
    offset: float

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family``, ``known`` (its probability against the unknown class) and ``confirmed`` to rows of ``words``."""
        scored = _lead(self.classifier.transform(self.vocabulary.transform(_with_runs(paragraphs))), len(self.families))
        names = F.array(*map(F.lit, self.families))
        known = 1 / (1 + F.exp(-(self.slope * F.col("lead") + self.offset)))
        notices = F.create_map(*(x for family in NOTICES for x in (F.lit(family), F.array(*(_pairs_of(n) for n in NOTICES[family])))))
        named = scored.withColumn("family", F.get(names, F.col("best"))).withColumn("known", known)
        held = F.exists(
            F.element_at(notices, F.col("family")), lambda notice: F.size(F.array_intersect(notice, F.col("pairs"))) >= SAME_NOTICE * F.size(notice)
        )
        return named.withColumn("confirmed", (F.col("known") >= 0.5) & held)


def _pairs_of(notice: str) -> Column:
    words = "".join(c if c.isascii() and c.isalnum() else " " for c in notice.lower()).split()
    return F.array(*(F.lit(f"{a} {b}") for a, b in dict.fromkeys(zip(words, words[1:], strict=False))))


def _lead(scored: DataFrame, classes: int) -> DataFrame:
    """The best family's number and its lead over the unknown class."""
    raw = vector_to_array("rawPrediction")
    families = F.slice("_raw", 1, classes - 1)
    top = scored.withColumn("_raw", raw).withColumn("_top", F.array_max(families))
    return top.withColumn("best", F.array_position(families, F.col("_top")).cast("int") - 1).withColumn("lead", F.col("_top") - F.get("_raw", F.lit(classes - 1)))


def train(spark: SparkSession) -> NoticeModel:
    """Learn from variations of NOTICES and OTHER_USES; a third of them calibrates."""
    families = [*NOTICES, UNKNOWN]
    texts = [(families.index(f), text) for f, found in NOTICES.items() for text in found] + [(len(NOTICES), text) for text in OTHER_USES]
    base = spark.createDataFrame(texts, "label int, text string").withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    varied = F.filter(_words(F.col("text")), lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, "variant"), F.lit(100)) >= DROPPED))
    rows = _with_runs(base.select("label", "variant", varied.alias("words"))).coalesce(1).cache()  # a few hundred short rows
    vocabulary = CountVectorizer(inputCol="runs", outputCol="features", binary=True, minDF=3.0).fit(rows)
    ready = vocabulary.transform(rows)
    learner = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.002, maxIter=60)
    classifier = learner.fit(ready.where("variant % 3 <> 2"))
    held_out = _lead(classifier.transform(ready.where("variant % 3 = 2")), len(families))
    leads = VectorAssembler(inputCols=["lead"], outputCol="lead_vector").transform(
        held_out.select("lead", ((F.col("label") == F.col("best")) & (F.col("label") < len(NOTICES))).cast("int").alias("right"))
    )
    calibration = LogisticRegression(featuresCol="lead_vector", labelCol="right", regParam=0.01).fit(leads)
    rows.unpersist()
    return NoticeModel(families, vocabulary, classifier, float(calibration.coefficients[0]), float(calibration.intercept))


def scan_licences(docs: DataFrame, model: NoticeModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each document, one row per input row.

    Returns ``id_col``, ``licence`` (the surest confirmed family, null if none),
    ``probability``, ``families`` (all confirmed ones, sorted) and ``n_notices``
    (confirmed paragraphs, once per family). Paragraphs end at blank lines; a notice
    may be wrapped inside one or share it with other text. Null and empty texts and
    rows without id have none; rows that repeat an id share their notices.
    """
    paragraphs = F.filter(F.split(F.col(text_col), _BLANK_LINES), _has_term)
    split = docs.where(_has_term(F.col(text_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.explode(paragraphs).alias("_text"))
    passages = split.select("_id", F.monotonically_increasing_id().alias("_paragraph"), "_text")
    confirmed = model.classify(passages.select("_id", "_paragraph", F.explode(_passages(F.col("_text"))).alias("words"))).where("confirmed")
    found = confirmed.groupBy("_id", "_paragraph", "family").agg(F.max("known").alias("known")).groupBy("_id").agg(
        F.max(F.struct(F.col("known").alias("probability"), F.col("family").alias("licence"))).alias("best"),
        F.array_sort(F.collect_set("family")).alias("families"),
        F.count("*").alias("n_notices"),
    )
    none = F.array().cast("array<string>")
    return docs.select(id_col).join(found, F.col(id_col) == F.col("_id"), "left").select(
        id_col,
        F.col("best.licence").alias("licence"),
        F.col("best.probability").alias("probability"),
        F.coalesce("families", none).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
