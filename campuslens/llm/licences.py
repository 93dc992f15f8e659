"""Find licence notices in documents with a trained classifier and confirm them against templates.

Passages are classified by sparse logistic regression over their words and
word pairs, with a class for everything that is no notice.  Every passage of the
corpus that shares some word pairs with the templates, but too few, is an example
of that class: half of them are learnt from, half are held out.  A prediction counts
if the passage shares enough word pairs with the family's template, and if it is
surer than almost all held-out passages.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table

# Notices by family, in the words in which projects state them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license.", "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v3 license.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        "FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU "
        "General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."],
    "BSD": [
        "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
        'written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
        "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
        "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
# Short notices that every family has, in several languages, and the names that stand in them.
SHORT_NOTICES = [
    "Available under {}.", "Released under the {} license.", "Released under the {}.", "{} License", "Dieses Projekt steht unter der {}-Lizenz.",
    "Veröffentlicht unter der {}-Lizenz.", "Distribué sous licence {}.", "Ce projet est sous licence {}.", "Publicado bajo la licencia {}."]
NAMES = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache 2.0"], "GPL": ["GPL", "GNU GPL v3"], "BSD": ["BSD", "BSD 3-Clause"], "MPL-2.0": ["MPL 2.0"],
    "CC-BY-NC": ["CC BY-NC 4.0"], "CC-BY-SA": ["CC BY-SA 4.0"], "CC-BY": ["CC BY 4.0"]}
TEMPLATES = {f: [*texts, *[t.format(name) for name in NAMES[f] for t in SHORT_NOTICES]] for f, texts in TEMPLATES.items()}
# Sentences that speak of licences but grant none.
OTHER_USES = [
    "You need a driving license to rent a car.", "The restaurant lost its liquor license.", "Permission to enter the building is required.",
    "The licensed premises close at ten.", "Copyright is a difficult subject.", "He renewed his fishing license last year.",
    "Er kommt mit der Bahn.", "Die Frau, der mit dem Hund geholfen wurde, steht unter der Brücke.", "All rights reserved.", "The license plate was missing.", "Ask for permission before you leave.", "A license fee is due every year.",
]
FAMILIES = ["", *TEMPLATES]

# Passages that may name a licence in words of their own are no examples of passages without a notice.
MAY_NAME_ONE = r"(?i)licen[sc]|lizenz|creative commons|\bcc[ -]by\b|\bgpl|\bgnu\b|\bmozilla\b|\bapache\b|\bbsd\b|(?-i:\bMIT\b)"
# What all passages of the corpus weigh together in training, at most.  If each weighed 1, those of a large corpus would outweigh the notices.
CORPUS_WEIGHT = 2000.0
MIN_SHARED = 0.5
_FEATURES = 1 << 14
_LINE_WORDS = 10


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("words", _words(F.col("passage"))).withColumn("pairs", _pairs(F.col("words"))).withColumn("grams", F.concat("words", "pairs"))


def passages_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and each ``passage``: a line, or a sentence of it."""
    return docs.select("doc_id", F.explode(F.split("text", r"\n+|(?<=[.!?])\s+(?=\p{Lu})")).alias("passage"))


def _template_share(passage: Column, known: list[str]) -> Column:
    """The part of a passage's word pairs that any template has.

    The arrays of one element make Spark compute words and pairs once.
    """
    pairs = F.transform(F.array(_words(passage)), lambda w: F.array_distinct(_pairs(w)))
    return F.transform(pairs, lambda p: F.size(F.filter(p, lambda x: x.isin(known))) / F.greatest(F.size(p), F.lit(1)))[0]


def _notices(spark: SparkSession) -> DataFrame:
    """Templates, also without their first or last words and in pieces as long as a line, and sentences that grant no licence."""
    notices = spark.createDataFrame([(FAMILIES.index(f), t) for f, texts in TEMPLATES.items() for t in texts]
                                    + [(0, t) for t in OTHER_USES], "label int, passage string")
    cut = notices.withColumn("w", F.split("passage", " ")).withColumn("k", F.explode(F.sequence(F.lit(-3), F.lit(3))))
    kept = F.when(F.col("k") >= 0, F.expr("slice(w, 1 + k, greatest(size(w) - k, 0))")).otherwise(F.expr("slice(w, 1, greatest(size(w) + k, 0))"))
    pieces = (notices.withColumn("w", F.split("passage", " ")).where(F.size("w") > _LINE_WORDS)
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("w") - _LINE_WORDS + 1, F.lit(3))))
              .select("label", F.array_join(F.slice("w", F.col("at"), F.lit(_LINE_WORDS)), " ").alias("passage")))
    return (cut.where("size(w) >= 4 + abs(k)").select("label", F.array_join(kept, " ").alias("passage")).union(pieces)
            .select("label", "passage", F.lit(False).alias("held_out"), F.lit(20.0).alias("weight")))


def _training(passages: DataFrame) -> DataFrame:
    """The notices, and every different one of the ``passages`` that is none, without a weight yet and half of them held out."""
    other = (passages.where(~F.col("passage").rlike(MAY_NAME_ONE)).select("passage").distinct()
             .select(F.lit(0).alias("label"), "passage", (F.xxhash64("passage") % 2 == 0).alias("held_out"), F.lit(None).cast("double").alias("weight")))
    return _notices(passages.sparkSession).union(other)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``): ``doc_id``, ``family``, ``passage``,
    ``probability`` and ``shared``, the part of its word pairs that the family's template has.

    One row for each place.  Null and empty texts have none.
    """
    spark = docs.sparkSession
    tf = HashingTF(numFeatures=_FEATURES, inputCol="grams", outputCol="features", binary=True)
    templates = _with_grams(spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "of string, passage string"))
    templates = templates.groupBy("of").agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("template"))
    known = sorted({p for r in templates.collect() for p in r.template})
    # What shares no pair with any template is neither a notice nor like one.
    passages = stored(passages_of(docs).withColumn("any_shared", _template_share(F.col("passage"), known)).where("any_shared > 0"), "licence-like")
    training = _training(passages.where(F.col("any_shared") < MIN_SHARED))
    examples = stored(tf.transform(_with_grams(training)).select(F.col("label").cast("double").alias("label"), "features", "held_out", "weight"),
                      "licence-training")
    learnt = examples.where("not held_out")
    weight = min(1.0, CORPUS_WEIGHT / max(1, learnt.where("weight is null").count()))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, weightCol="weight").fit(learnt.fillna(weight, ["weight"]))

    def classified(df: DataFrame) -> DataFrame:
        shares = vector_to_array(F.col("probability"))
        named = F.slice(shares, 2, len(TEMPLATES))
        return (model.transform(df).withColumn("best", F.array_max(named))
                .withColumn("family", F.element_at(F.array(*map(F.lit, TEMPLATES)), F.array_position(named, F.array_max(named)).cast("int"))))

    unsure = classified(examples.where("held_out")).agg(F.percentile_approx("best", 0.999, 10_000)).first()[0]
    threshold = max(0.5, unsure or 0.0)
    # What shares too little with all templates together shares too little with each, so no notice is lost here.
    candidates = tf.transform(_with_grams(passages.where(F.col("any_shared") >= MIN_SHARED)))
    pairs = F.array_distinct("pairs")
    return (classified(candidates).where(F.col("best") > threshold).join(F.broadcast(templates), F.col("family") == F.col("of"))
            .withColumn("shared", F.size(F.array_intersect(pairs, F.col("template"))) / F.greatest(F.size(pairs), F.lit(1)))
            .where(F.col("shared") >= MIN_SHARED).select("doc_id", "family", "passage", F.col("best").alias("probability"), "shared"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and licence family: how many notices it has, and how sure the surest is."""
    return (find_licences(table(spark, folder, "documents").select("doc_id", "text")).groupBy("doc_id", "family")
            .agg(F.count(F.lit(1)).alias("notices"), F.max("probability").alias("probability"), F.min("passage").alias("passage")))
