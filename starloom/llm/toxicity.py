"""Toxicity scores from the nearest labelled examples.

Terms are words and word beginnings; the latter put inflected forms together.
Two texts are as similar as the terms they share that stand almost only in
toxic examples, and significantly so, weigh in their TF-IDF vectors over all
terms. So a single such word says much in a short text and little in a long
one. The nearest examples vote, weighted by similarity, against the overall
share of toxic examples.

The examples lie in an inverted index cut into blocks. A block keeps the
largest weight of each term, which bounds the similarity of all its examples;
blocks that cannot hold a nearer example than those found are skipped, so the
nearest examples are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from types import MappingProxyType

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pretokens import portions
from starloom.llm.sampling import bounded_sample, held_out

#: Bounds of what is learnt: labelled examples and terms.
MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
#: The most frequent terms, weighed by how rare they are; others weigh like those of a single example.
MAX_WEIGHED = 100_000
NEIGHBOURS = 15
THRESHOLD = 0.7
BLOCK = 64

#: A term must stand in toxic examples at least this often.
TELLING_SHARE = 0.9

_WORD = re.compile(r"\w+")
BEGINNING = 5


def terms_of(text: str | None, known: Mapping[str, int] | None = None) -> dict[str, int]:
    """Counts of the words and word beginnings (written ``begin-``) of a whole text, or only of ``known`` ones."""
    words: Counter[str] = Counter()
    for part in portions(text or ""):
        words.update(_WORD.findall(part.lower()))
    found: dict[str, int] = {}
    for word, count in words.items():
        if known is None or word in known:
            found[word] = count
        if len(word) > BEGINNING:
            beginning = word[:BEGINNING] + "-"
            if known is None or beginning in known:
                found[beginning] = found.get(beginning, 0) + count
    return found


class OtherTerms:
    """Weight of a text's terms that are not compared.

    ``document_share`` has the share of examples that contain each term, and
    ``rarest`` stands for terms it lacks. ``compared`` terms weigh nothing here.
    """

    def __init__(self, document_share: Mapping[str, float], rarest: float, compared: Iterable[str]):
        self.squares = {term: (1 - math.log(share)) ** 2 for term, share in document_share.items()}
        self.squares |= dict.fromkeys(compared, 0.0)
        self.rarest = (1 - math.log(rarest)) ** 2

    def weight(self, terms: Iterable[str], counts: Iterable[int]) -> float:
        """Sum of the squared TF-IDF weights."""
        return sum((1 + math.log(count)) ** 2 * self.squares.get(term, self.rarest) for term, count in zip(terms, counts))


class ExampleIndex:
    """Block-max inverted index over labelled examples.

    ``examples`` holds (id, label, {term: count}); ``document_share`` the share
    of examples that contain each of these terms. ``others`` weighs the
    remaining terms of a text, and ``rest`` has that weight for each example.
    """

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], document_share: dict[str, float],
                 others: OtherTerms | None = None, rest: Mapping[int, float] = MappingProxyType({})):
        self.others = others
        self.terms = {term: k for k, term in enumerate(sorted(document_share))}
        self.idf = np.array([1 - math.log(document_share[term]) for term in self.terms])
        plain = [label for _, label, counts in examples if not counts]
        #: Share of toxic examples among those without any known term.
        self.base = (sum(plain) + 0.5) / (len(plain) + 1) if plain else 0.0
        vectors = [(self.vector(counts, rest.get(key, 0.0)), key, label) for key, label, counts in examples if counts]
        toxic = [np.linalg.norm(weights) for (_, weights), _, label in vectors if label]
        #: Similarity of two usual toxic texts; the overall share votes with the weight of one such neighbour.
        self.usual = float(np.median(toxic)) ** 2 if toxic else 1.0
        # Examples led by the same term share blocks, which keeps the bounds tight.
        vectors.sort(key=lambda v: (int(v[0][0][np.argmax(v[0][1])]), v[1]))
        self.ids = np.array([key for _, key, _ in vectors], np.int64)
        self.labels = np.array([label for _, _, label in vectors], np.float64)
        self.blocks = -(-len(vectors) // BLOCK)
        self.highest = np.zeros((len(self.terms), self.blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for place, ((terms, weights), _, _) in enumerate(vectors):
            for term, weight in zip(terms.tolist(), weights.tolist()):
                block, at = divmod(place, BLOCK)
                self.highest[term, block] = max(self.highest[term, block], weight)
                postings.setdefault((term, block), []).append((at, weight))
        self.postings = {key: (np.array([at for at, _ in found]), np.array([weight for _, weight in found]))
                         for key, found in postings.items()}

    def vector(self, counts: dict[str, int], rest: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their TF-IDF weights, of length 1 together with the ``rest`` of the text."""
        terms = np.array(sorted(self.terms[term] for term in counts))
        by_term = {self.terms[term]: count for term, count in counts.items()}
        weights = np.array([1 + math.log(by_term[term]) for term in terms.tolist()]) * self.idf[terms]
        return terms, weights / math.sqrt(weights @ weights + rest)

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS, rest: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the ``k`` nearest examples that share a term; ties go to the first place."""
        terms, weights = self.vector(counts, rest)
        bounds = weights @ self.highest[terms]
        places, found = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            least = found[k - 1] if len(found) >= k else 0.0
            if bounds[block] <= 0 or bounds[block] < least - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                if (term, block) in self.postings:
                    at, theirs = self.postings[term, block]
                    scores[at] += weight * theirs
            hit = np.flatnonzero(scores)
            places, found = np.r_[places, block * BLOCK + hit], np.r_[found, scores[hit]]
            best = np.lexsort((places, -found.round(12)))[:k]
            places, found = places[best], found[best]
        return places, found

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Toxicity from 0 to 1, and the ids of the examples that it rests on, the nearest first."""
        counts = terms_of(text, self.terms)
        if not counts:
            return self.base, []
        whole = terms_of(text) if self.others else {}
        places, found = self.nearest(counts, rest=self.others.weight(whole, whole.values()) if self.others else 0.0)
        votes = (found @ self.labels[places] + self.usual * self.base) / (found.sum() + self.usual)
        return float(min(1.0, votes)), self.ids[places].tolist()


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of at most ``max_examples`` labelled documents ``(doc_id, text)``, ``(doc_id, toxic)``.

    Held-out documents and NULL labels are left out; of several labels for one
    id the highest counts. Without labels every text scores 0.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = F.broadcast(bounded_sample(known, "doc_id", max_examples))
    counts = F.pandas_udf(lambda texts: texts.map(lambda text: terms_of(text)), "map<string,int>")
    examples = (docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
                .select("doc_id", "toxic", counts("text").alias("counts")).checkpoint())
    size = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not size["toxic"] or size["toxic"] == size["n"]:
        return ExampleIndex([(0, int(bool(size["toxic"])), {})] if size["n"] else [], {})
    base = size["toxic"] / size["n"]
    terms = (examples.select("toxic", F.explode(F.map_keys("counts")).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    tested = terms.where("n > 1").count()
    share = F.col("toxic") / F.col("n")
    # Log-likelihood ratio of "the term says nothing", held against the number of terms tried.
    clean = F.col("n") - F.col("toxic")
    ratio = 2 * (F.col("toxic") * F.log(share / base)
                 + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0))
    telling = (terms.where((F.col("n") > 1) & (share > TELLING_SHARE) & (ratio > 2 * math.log(100 * max(tested, 1))))
               .orderBy(ratio.desc(), "term").limit(MAX_TERMS).collect())
    document_share = {row["term"]: row["n"] / size["n"] for row in telling}
    counts_by_doc: dict[int, dict[str, int]] = {row["doc_id"]: {} for row in examples.select("doc_id").collect()}
    for doc_id, term, count in (examples.select("doc_id", F.explode("counts").alias("term", "count"))
                                .where(F.col("term").isin(list(document_share))).collect()):
        counts_by_doc[doc_id][term] = count
    toxic = {row["doc_id"] for row in examples.where("toxic = 1").select("doc_id").collect()}
    frequent = terms.select("term", "n").orderBy(F.desc("n"), "term").limit(MAX_WEIGHED).collect()
    others = OtherTerms({row["term"]: row["n"] / size["n"] for row in frequent}, 1 / size["n"], document_share)
    shared = docs.sparkSession.sparkContext.broadcast(others)
    weigh = F.pandas_udf(lambda names, numbers: pd.Series(
        [shared.value.weight(*pair) for pair in zip(names, numbers)], dtype=float), "double")
    rest = dict(examples.where(F.col("doc_id").isin([key for key, found in counts_by_doc.items() if found]))
                .select("doc_id", weigh(F.map_keys("counts"), F.map_values("counts"))).collect())
    return ExampleIndex([(key, int(key in toxic), found) for key, found in counts_by_doc.items()], document_share,
                        others, rest)


def toxicity_of(text: Column, index: ExampleIndex) -> Column:
    """Struct of the ``score`` from 0 to 1 and ``evidence``, the ids of the examples behind it."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.score(text) for text in texts]
        return pd.DataFrame({"score": [score for score, _ in found], "evidence": [ids for _, ids in found]})

    return scores(text)


def keep_civil(docs: DataFrame, examples: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, learnt from ``examples`` and their ``labels``.

    NULL and empty texts score like labelled texts without any telling term.
    Repeated rows are judged alike; all columns stay as they are.
    """
    return docs.where(toxicity_of(F.col("text"), fit_examples(examples, labels))["score"] < threshold)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    index = fit_examples(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.withColumn("toxicity", toxicity_of(F.col("text"), index)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
        F.when(F.col("toxicity.score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
        F.col("toxicity.evidence").alias("evidence"))
