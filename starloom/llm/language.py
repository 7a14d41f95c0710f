"""Language identification in two steps.

The first step picks the language family, the second one the language within
it. Both ask linear support vector machines, one for each pair of classes, over
the letter pairs of the whole text; the class with the largest sum of margins
wins. A machine of the second step only has to tell apart two related
languages.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.sampling import held_out

#: Language codes by family; a language not named here is a family of its own.
FAMILIES: dict[str, str] = {
    **dict.fromkeys(("de", "en", "nl", "sv", "da", "no", "is"), "germanic"),
    **dict.fromkeys(("es", "fr", "it", "pt", "ro", "ca"), "romance"),
    **dict.fromkeys(("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"), "slavic"),
}
UNDETERMINED = "und"
#: Labelled documents of each language that the machines are fitted on, at most.
EXAMPLES_PER_LANGUAGE = 500

CLASSES = 64
SEGMENT = 1 << 20


@functools.cache
def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for no letter, 1 to 26 for a to z, the others for all further letters."""
    classes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if chr(point).isalpha():
            classes[point] = point - 96 if 97 <= point <= 122 else 27 + point % (CLASSES - 27)
    return classes


def letter_pairs(text: str | None) -> np.ndarray | None:
    """Weights of the pairs of neighbouring letters or word ends, of length 1; None without a letter."""
    counts = np.zeros(CLASSES * CLASSES)
    text = text or ""
    for start in range(0, len(text), SEGMENT):
        part = f" {text[start:start + SEGMENT]} ".lower()
        found = _letter_classes()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        counts += np.bincount(found[:-1] * CLASSES + found[1:], minlength=CLASSES * CLASSES)
    counts[0] = 0
    if not counts.any():
        return None
    weights = np.sqrt(counts)
    return weights / np.linalg.norm(weights)


class PairwiseVote:
    """Linear machines for all pairs of ``names``."""

    def __init__(self, names: list[str], machines: list[tuple[int, int, np.ndarray, float]]):
        self.names, self.machines = names, machines

    def __call__(self, features: np.ndarray) -> tuple[str, float]:
        """The winner, and its narrowest margin against another class."""
        total, least = np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for a, b, weights, offset in self.machines:
            margin = float(features @ weights + offset)
            for name, value in ((a, margin), (b, -margin)):
                total[name] += value
                least[name] = min(least[name], value)
        best = int(np.argmax(total))
        return self.names[best], float(least[best])


def _fit_pairs(examples: DataFrame, column: str, names: list[str]) -> PairwiseVote:
    machines = []
    for (a, first), (b, second) in itertools.combinations(enumerate(names), 2):
        rows = examples.where(F.col(column).isin(first, second)).select(
            "features", (F.col(column) == first).cast("double").alias("label"))
        model = LinearSVC(maxIter=20, regParam=1e-3, standardization=False).fit(rows)
        machines.append((a, b, model.coefficients.toArray(), model.intercept))
    return PairwiseVote(names, machines)


class LanguageModel:
    """Family first, then the language within it."""

    def __init__(self, family: PairwiseVote, within: Mapping[str, PairwiseVote]):
        self.family, self.within = family, within

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language code and confidence from 0 to 1; ``und`` and 0 for a text without a letter."""
        features = letter_pairs(text)
        if features is None or not self.family.names:
            return UNDETERMINED, 0.0
        family, margin = self.family(features)
        language, narrower = self.within[family](features)
        return language, 1 / (1 + math.exp(-max(-30.0, min(30.0, 3 * min(margin, narrower)))))


def fit_languages(docs: DataFrame, families: Mapping[str, str] = FAMILIES,
                  per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs (doc_id, text, lang)``, at most ``per_language`` rows of each language among those not held out.

    So a language is learnt however small its share of the corpus. Rows without
    a language or without a letter teach nothing. If no row teaches anything,
    every text is undetermined.
    """
    pairs = F.pandas_udf(lambda texts: texts.map(lambda text: letter_pairs(text)), "array<double>")
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # About twice the rows needed are drawn by hash before they are put in order, so no task gets a whole language.
    sizes = F.broadcast(known.groupBy("lang").count())  # one row for each language
    share = 2 * per_language / F.col("count")
    drawn = (known.select("doc_id", "lang").join(sizes, "lang")
             .where(F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share).select("doc_id", "lang").distinct())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = F.broadcast(drawn.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id", "lang"))
    # Texts without a letter go after the checkpoint; before it, Spark would test every text of the corpus for one.
    counted = known.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"]).select(
        "lang", pairs("text").alias("pairs")).checkpoint()
    examples = (counted.where(F.col("pairs").isNotNull()).select("lang", array_to_vector("pairs").alias("features"))
                .withColumn("family", F.col("lang")).replace(dict(families), subset=["family"]))
    languages = sorted(row[0] for row in examples.select("lang").distinct().collect())
    by_family: dict[str, list[str]] = {}
    for language in languages:
        by_family.setdefault(families.get(language, language), []).append(language)
    return LanguageModel(_fit_pairs(examples, "family", sorted(by_family)),
                         {family: _fit_pairs(examples, "lang", names) for family, names in by_family.items()})


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``language`` of the predicted ``lang`` and its ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    return docs.withColumn("language", predict(F.col(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each row of ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs)
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
