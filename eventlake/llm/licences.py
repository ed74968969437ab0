"""Licence notices in documents, in DataFrame operations and Spark's own learning library.

Every paragraph is classified by a logistic regression over its words and word pairs. Its
classes are licence families, "unknown" for other licences, and "none". Examples kept out of
the fit, among them names of licences that the fit never saw, calibrate two decisions: is
the paragraph a notice, and is it of the likeliest family or of an unknown licence. A family
is confirmed by comparing the paragraph with the family's names and passages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.licence_texts import (AMBIGUOUS, NAMES, NAMESAKES, ORDINARY, OTHER_NAMES, OTHER_PASSAGES, PASSAGES,
                                         PHRASES, REMARKS)
from eventlake.session import staged

FAMILIES = ["none", "unknown", *NAMES]
# A line of 40 characters or more that ends within a sentence goes on in the next line, if that
# begins in lower case (behind comment marks).
WRAPPED = r"\n(?<=[^\n]{39}[^\n.!?:;]\n)(?=[^\n\p{L}\p{N}]*\p{Ll})"


@dataclass(frozen=True)
class LicenceModel:
    """The classifier with its words, and slope and offset of the two calibrated decisions."""

    classifier: LogisticRegressionModel
    grams: list[str]
    notice: tuple[float, float]
    family: tuple[float, float]


def _paragraphs(text: Column) -> Column:
    return F.split(F.regexp_replace(text, WRAPPED, " "), "\n")


def _words(text: Column) -> Column:
    same = F.lower(text)
    for other in ("licence", "licencia", "lizenz"):
        same = F.replace(same, F.lit(other), F.lit("license"))
    return F.array_remove(F.split(same, r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column) -> Column:
    def grams(ws: Column) -> Column:
        return F.concat(ws, F.transform(ws, lambda w, i: F.concat_ws(" ", w, F.get(ws, i + 1))))

    # The words are bound to a variable, so that they are split once and not for every pair.
    return F.get(F.transform(F.array(words), grams), F.lit(0))


def _with_features(rows: DataFrame, grams: list[str]) -> DataFrame:
    """``rows`` with the ``features`` of their ``grams``: which of the model's they have."""
    return CountVectorizerModel.from_vocabulary(grams, "grams", "features").setBinary(True).transform(rows)


def _background(docs: DataFrame, count: int) -> list[str]:
    """The ``count`` different paragraphs that come first in hash order, none over 2,000 characters.

    Each counts once however often it occurs, so notices that many documents share are
    hardly among them.
    """
    lines = docs.select(F.explode(_paragraphs(F.col("text"))).alias("x")).where(F.length("x") <= 2000) \
        .withColumn("h", F.xxhash64("x"))
    last = lines.select("h").distinct().orderBy("h").limit(count).agg(F.max("h")).first()[0]
    return sorted(r["x"] for r in lines.where(F.col("h") <= last).select("x").distinct().collect())


def _examples() -> list[tuple[str, str, bool]]:
    """Class and text of made notices and of ordinary text, and whether the fit leaves them out."""
    rows = []
    for family, names in [*NAMES.items(), ("unknown", OTHER_NAMES)]:
        for i, name in enumerate(names):
            for j, phrase in enumerate(PHRASES):
                # Of other licences every third name is new to the fit.
                held = i % 3 == 2 if family == "unknown" else j > 0 and (i + j) % 4 == 0
                if name not in AMBIGUOUS or "icen" in phrase:
                    rows.append((family, phrase.format(name), held))
    rows += [(f, x, False) for f, texts in [*PASSAGES.items(), ("unknown", OTHER_PASSAGES)] for x in texts]
    remarks = [r.format(n) for n in NAMESAKES for r in REMARKS] + ORDINARY
    return rows + [("none", x, i % 4 == 3) for i, x in enumerate(remarks)]


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-9), F.least(p, F.lit(1 - 1e-9)))
    return F.ln(p / (1 - p))


def _calibrated(p: Column, by: tuple[float, float]) -> Column:
    return 1 / (1 + F.exp(-(by[0] * _odds(p) + by[1])))


def _calibrate(held: DataFrame, p: Column, true: Column, weight: float = 1.0) -> tuple[float, float]:
    """Slope and offset that turn ``p`` into the chance that ``true`` holds; true rows count ``weight``."""
    rows = held.select(array_to_vector(F.array(_odds(p))).alias("features"), true.cast("double").alias("label"),
                       F.when(true, weight).otherwise(1.0).alias("weight"))
    fitted = LogisticRegression(regParam=1e-3, standardization=False, weightCol="weight").fit(rows)
    return float(fitted.coefficients[0]), float(fitted.intercept)


def _scored(rows: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """``rows`` with ``some``, the raw chance of any licence, ``best``, the likeliest family, and its ``share``."""
    scored = classifier.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("p").transform(rows) \
        .withColumn("p", vector_to_array("p"))
    families = F.slice("p", 3, len(NAMES))
    some = 1 - F.get("p", F.lit(0))
    return scored.withColumns({
        "some": some, "share": F.array_max(families) / F.greatest(some, F.lit(1e-12)),
        "best": F.get(F.array(*map(F.lit, NAMES)), F.array_position(families, F.array_max(families)).cast("int") - 1)})


def fit_licences(docs: DataFrame, background: int = 2000, rate: float = 0.01) -> LicenceModel:
    """Fit on notices, ordinary text and ``background`` different paragraphs of ``docs``.

    A quarter of each is left out of the fit and calibrates its decisions. Paragraphs that
    are a known notice are left out of the background. ``rate`` is how many notices to expect
    for each other paragraph.
    """
    spark = docs.sparkSession
    made = _examples()
    plain = [("none", x, i % 4 == 3) for i, x in enumerate(_background(docs, background))]
    texts = spark.createDataFrame([(*x, True) for x in made] + [(*x, False) for x in plain],
                                  "family string, text string, held boolean, made boolean") \
        .withColumn("words", _words(F.col("text")))
    notices = texts.where("made")
    rows = notices.union(
        texts.where("not made")
        .join(F.broadcast(notices.where("family <> 'none'").select("words")), "words", "left_anti")
        .select(texts.columns))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    # Written once, as every step of the fit reads the examples again.
    rows = staged(rows.select("family", label.cast("double").alias("label"), "held", "made",
                              _grams(F.col("words")).alias("grams")), "examples").coalesce(1)
    grams = sorted(r["g"] for r in rows.where("made and not held").select(F.explode("grams").alias("g"))
                   .distinct().collect())
    features = _with_features(rows, grams)
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=80).fit(features.where("not held"))
    held = staged(_scored(features.where("held"), classifier).select("family", "some", "share", "best"), "held")
    listed = held.where("family <> 'none'")
    weight = rate * (held.count() - listed.count()) / listed.count()
    return LicenceModel(classifier, grams, _calibrate(held, F.col("some"), F.col("family") != "none", weight),
                        _calibrate(listed, F.col("share"), F.col("family") == F.col("best")))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices: doc_id, ``paragraph``, ``text``, ``family``, ``probability``, ``likeness``, ``confirmed``.

    A paragraph is a line, or several where a sentence is wrapped over lines; they are
    counted from 0. ``likeness`` is the largest share of the words and word pairs of a
    family's name or passage that the paragraph has; from a half on the family is confirmed.
    The model scores every paragraph. NULL and empty texts have no licence paragraphs.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.posexplode(_paragraphs(F.col("text"))).alias("paragraph", "text")) \
        .withColumn("grams", _grams(_words(F.col("text"))))
    notice = _calibrated(F.col("some"), model.notice)
    found = _scored(_with_features(rows, model.grams), model.classifier).withColumn("notice", notice) \
        .where((F.col("notice") >= 0.5) & (F.size("grams") > 0))
    # Written once, so that the few notices are looked at closely without another pass over all paragraphs.
    found = staged(found.select("doc_id", "paragraph", "text", "grams", "notice", "best", "share"), "notices")
    listed = _calibrated(F.col("share"), model.family)
    found = found.withColumn("listed", listed) \
        .withColumn("family", F.when(F.col("listed") >= 0.5, F.col("best")).otherwise("unknown"))
    templates = spark.createDataFrame([(f, x) for f in NAMES for x in NAMES[f] + PASSAGES[f]], "family string, x string") \
        .select("family", _grams(_words(F.col("x"))).alias("g")) \
        .groupBy("family").agg(F.collect_list("g").alias("templates"))
    likeness = F.coalesce(F.array_max(F.transform("templates", lambda g: F.size(F.array_intersect(g, F.col("grams")))
                                                  / F.size(F.array_distinct(g)))), F.lit(0.0))
    return found.join(F.broadcast(templates), "family", "left").select(
        "doc_id", "paragraph", "text", "family",
        (F.col("notice") * F.greatest(F.col("listed"), 1 - F.col("listed"))).alias("probability"),
        likeness.alias("likeness"), (likeness >= 0.5).alias("confirmed"))
