"""Licence notices in texts: a sparse n-gram classifier, confirmed against known notices.

Everything here runs on Spark's own functions and ML estimators, so no row leaves the JVM.

A logistic regression with an L1 penalty learns words and word pairs that tell licence families
apart.  Its examples are the notices below with words left out, and paragraphs of the corpus,
some with stray licence words mixed in, for the class of unknown text.  A temperature fitted to
examples it didn't train on makes its probabilities honest.  Each paragraph that it assigns to a
family is then compared with that family's notices, word pair by word pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.storage import kept

#: Wordings with which works state their licence, by family.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 2.1 or later.",),
    "AGPL": ("Licensed under the GNU Affero General Public License, version 3.",),
    "BSD": ("Licensed under the 3-Clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "Reserved": ("All rights reserved.", "Copyright. All rights reserved. No part of this work may be reproduced without permission."),
}
FAMILIES = ("unknown", *NOTICES)
VARIANTS = 40
#: Texts, and paragraphs of them, that serve as examples of unknown text, chosen by a hash.
UNKNOWN_TEXTS, UNKNOWN_ROWS = 1000, 2000
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0)


class Model(NamedTuple):
    """The vocabulary, the regression, and the temperature of its probabilities."""

    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    temperature: float


def words(paragraph: Column) -> Column:
    """Lower-case words of a paragraph: runs of letters and digits."""
    return F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each non-empty line of each text with its number, from 0."""
    lines = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("paragraph", "content"))
    return lines.where(F.trim("content") != "")


def _left_out(words: Column, variant: Column, percent: int) -> Column:
    return F.filter(words, lambda w, i: F.pmod(F.xxhash64(w, i, variant), F.lit(100)) < percent)


def fit(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Train on the notices and on at most ``UNKNOWN_ROWS`` paragraphs from
    ``UNKNOWN_TEXTS`` texts of ``docs``."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(float(FAMILIES.index(f)), t) for f, texts in NOTICES.items() for t in texts], "label double, content string")
    shown = notices.select("label", words(F.col("content")).alias("words"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
    positive = shown.select("label", "variant", F.when(F.col("variant") == 0, F.col("words")).otherwise(_left_out(F.col("words"), F.col("variant"), 85)).alias("words"))
    known = F.array(*(F.lit(p) for p in sorted({f"{a} {b}" for texts in NOTICES.values() for t in texts for a, b in _pairs(t) if "licen" in a + b or "rights" in a + b})))
    few = docs.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(UNKNOWN_TEXTS)
    plain = (
        paragraphs(docs.select(id_column, text_column).join(few, id_column, "left_semi"), id_column, text_column).select("id", words(F.col("content")).alias("words")).where(~F.arrays_overlap(pairs(F.col("words")), known))
        .orderBy(F.xxhash64("id", "words")).limit(UNKNOWN_ROWS).select(F.lit(0.0).alias("label"), F.pmod("id", F.lit(VARIANTS)).cast("int").alias("variant"), "words")
    )
    stray = shown.select(F.lit(0.0).alias("label"), "variant", _left_out(F.col("words"), F.col("variant"), 12).alias("words"))
    examples = kept(positive.unionByName(plain).unionByName(stray).withColumn("terms", F.concat("words", pairs(F.col("words")))), "licence_examples")
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=4000).fit(examples.where("label > 0"))
    ready = vocabulary.transform(examples).select("label", "variant", "features").coalesce(1)
    held = F.pmod("variant", F.lit(4)) == 3
    train = ready.where(~held).cache()
    regression = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.002, maxIter=40, standardization=False).fit(train)
    train.unpersist()
    z = vector_to_array("rawPrediction")
    chosen = F.element_at(z, F.col("label").cast("int") + 1)
    loss = lambda t: F.avg(F.log(_total(F.transform(z, lambda v: F.exp((v - chosen) / t)))))
    losses = regression.transform(ready.where(held)).agg(*(loss(t).alias(str(t)) for t in TEMPERATURES)).first()
    return Model(vocabulary, regression, TEMPERATURES[int(np.argmin([v if v is not None else 0.0 for v in losses]))])


def _pairs(notice: str) -> list[tuple[str, str]]:
    found = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return list(zip(found, found[1:]))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def find_licenses(docs: DataFrame, model: Model, *, min_probability: float = 0.5, min_match: float = 0.5,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence notices in ``docs``: ``id_column, paragraph`` (line number from 0), ``family``,
    ``probability``, ``match`` (the share of the closest notice's word pairs that the paragraph has)
    and ``confirmed`` (whether that is at least ``min_match``).  A paragraph counts when a family's
    probability is at least ``min_probability``.  Texts without a notice, null and empty ones have
    no rows; repeated notices each have one.  Other columns of ``docs`` are ignored."""
    lines = paragraphs(docs, id_column, text_column).select("id", "paragraph", words(F.col("content")).alias("words"))
    terms = lines.select("id", "paragraph", pairs(F.col("words")).alias("pairs"), F.concat("words", pairs(F.col("words"))).alias("terms"))
    scored = model.regression.transform(model.vocabulary.transform(terms)).where("prediction > 0")
    z = vector_to_array("rawPrediction")
    best = F.array_max(z)
    families = F.array(*map(F.lit, FAMILIES))
    found = scored.select(
        "id", "paragraph", "pairs", F.element_at(families, F.col("prediction").cast("int") + 1).alias("family"),
        (1 / _total(F.transform(z, lambda v: F.exp((v - best) / model.temperature)))).alias("probability"),
    ).where(F.col("probability") >= min_probability)
    share = lambda notice: F.size(F.array_intersect("pairs", F.array(*(F.lit(f"{a} {b}") for a, b in notice)))) / len(set(notice))
    match = F.coalesce(*(F.when(F.col("family") == f, F.greatest(*(share(_pairs(t)) for t in texts), F.lit(0.0))) for f, texts in NOTICES.items()))
    return found.select(F.col("id").alias(id_column), "paragraph", "family", "probability", match.alias("match")).withColumn("confirmed", F.col("match") >= min_match)
