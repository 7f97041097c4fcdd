"""Licence notices in documents, by a classifier of paragraphs that templates confirm.

Lines wrapped within a sentence are joined again, without comment marks, so a notice is judged as a
whole however it was set. A logistic regression on hashed words and word pairs is trained on passages of
common notices and on ordinary paragraphs of the documents. Paragraphs it takes for a notice more surely
than nearly all ordinary ones are compared with the notices of their family; those that match none are
reported as an unknown licence.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.session import materialize

NONE = "none"
_WARRANTY = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
             "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
# Usual short notices of each licence family, and the paragraphs of the texts that are given whole in source files.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            _WARRANTY,
            "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
            "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
               "You may obtain a copy of the License at:",
               'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
               "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
               "See the License for the specific language governing permissions and limitations under the License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
            "See the GNU General Public License for more details.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
             "See the GNU Lesser General Public License for more details.",
             "You should have received a copy of the GNU Lesser General Public License along with this library."],
    "BSD": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
FAMILIES = [NONE, *NOTICES]
FEATURES = 2**13
# Share of a notice's words and word pairs that a paragraph of its family holds at least, and the share from
# which a paragraph is no example of ordinary text.
CONFIRMED, ALIKE = 0.6, 0.3
# Share of ordinary paragraphs that may be taken for notices as surely as one that counts.
STRAY = 0.001
# Marks that begin a comment line, and the ends of wrapped lines: short ones that don't end a sentence.
_COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--)?[ \t]*(?:\d+\.[ \t]+)?"
_WRAPPED = r"(?m)\n(?<=^[^\n]{1,100}\n)(?<![.!?:]\n)(?=[^\n])"


def terms(text: Column) -> Column:
    """Distinct words without version numbers, and pairs of neighbours."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")
    return F.array_distinct(F.concat(words, F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph`` (its number from 0) and ``text`` of every paragraph with a letter.

    A paragraph ends at an empty line, and at the end of a line that is longer than wrapped ones or ends a sentence.
    """
    plain = F.regexp_replace(F.regexp_replace("text", _COMMENT, ""), _WRAPPED, " ")
    parts = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(plain, r"\n+")).alias("paragraph", "text"))
    return parts.where(r"text RLIKE '\\p{L}'")


def _features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(rows.withColumn("terms", terms(F.col("text"))))


def _overlap(found: Column, notice: Column) -> Column:
    return F.size(F.array_intersect(found, notice)) / F.size(notice)


def train(spark: SparkSession, ordinary: DataFrame) -> LogisticRegressionModel:
    """A classifier of the families from the notices, parts of them, and ordinary paragraphs."""
    passages = [(float(FAMILIES.index(family)), " ".join(words[a:b]), 50.0)
                for family, notices in NOTICES.items() for words in map(str.split, notices)
                for a, b in ((0, None), (0, -(len(words) // 5) or None), (len(words) // 5, None))]
    known = spark.createDataFrame(passages, "label double, text string, weight double")
    rows = known.unionByName(ordinary.select(F.lit(0.0).alias("label"), "text", F.lit(1.0).alias("weight")))
    return LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial").fit(materialize(_features(rows), "licence-training"))


def find_licenses(docs: DataFrame, sample: int = 500) -> DataFrame:
    """``doc_id, paragraph, family, certainty, overlap`` for every paragraph that is a licence notice.

    Reads ``doc_id`` and ``text``. ``family`` is ``unknown`` where no notice of the predicted family
    confirms it. The ordinary paragraphs of about ``sample`` documents serve to train; the certainty that
    counts is set by all paragraphs. Null and empty texts have no findings; repeated rows are reported each.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    notices = spark.createDataFrame([(FAMILIES.index(family), notice) for family, all_ in NOTICES.items() for notice in all_], "best int, notice string")
    held = notices.select("best", terms(F.col("notice")).alias("notice"))
    known = F.array(*[F.array(*map(F.lit, row.notice)) for row in held.collect()])

    def likest(found: Column) -> Column:
        return F.array_max(F.transform(known, lambda notice: _overlap(found, notice)))

    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31
    chosen = materialize(paragraphs(docs.where(place < min(1.0, sample / max(docs.count(), 1)))), "licence-sample")
    model = train(spark, chosen.where(likest(terms(F.col("text"))) < ALIKE))

    chances = vector_to_array("probability")
    families = F.slice(chances, 2, len(FAMILIES))
    seen = Observation()
    rows = paragraphs(docs).observe(seen, F.count("*").alias("paragraphs"))
    found = materialize(model.transform(_features(rows)).select("doc_id", "paragraph", "terms", (1 - chances[0]).alias("certainty"),
                                                                F.array_position(families, F.array_max(families)).cast("int").alias("best"))
                        .where("certainty > 0.5"), "licence-candidates")
    # The certainty that only STRAY of all ordinary paragraphs exceed. Those below 0.5 needn't be looked at for it.
    count = seen.get["paragraphs"]
    stray = found.where(likest(F.col("terms")) < ALIKE)
    among = stray.count()
    edge = stray.agg(F.percentile_approx("certainty", max(0.0, 1 - STRAY * count / among), 100_000)).first()[0] if among > STRAY * count else 0.5
    compared = (found.where(F.col("certainty") > edge).withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(held), "best")
                .groupBy("row", "doc_id", "paragraph", "best", "certainty").agg(F.max(_overlap(F.col("terms"), F.col("notice"))).alias("overlap")))
    family = F.when(F.col("overlap") >= CONFIRMED, F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.col("best"))).otherwise("unknown")
    return compared.select("doc_id", "paragraph", family.alias("family"), "certainty", "overlap")
