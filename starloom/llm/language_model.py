"""How probable whole documents are under a language model learnt from the corpus.

Words are counted over all learning documents. A recurrent network
(:mod:`starloom.llm.recurrent`) predicts the most frequent words in their
context and, as one more word, that a rarer word comes; which one follows from
the counts. So every text has a probability, whatever words it holds.

The network learns from every learning document. A bounded number of them, read
in one task, gives all partitions a common start. Then every partition carries
on from there with all of its learning documents, and the networks are averaged,
a few at a time.

Counts of frequent words, of which there is a bounded number, travel with the
code. The rarer words of each document meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import recurrent
from starloom.llm.recurrent import END, RARE, Network
from starloom.llm.sampling import bounded_sample, held_out
from starloom.session import work_root

#: Ids of the network: its most frequent words, ``RARE`` and ``END``.
NETWORK_WORDS = 2_049
HIDDEN = 32
#: Documents of the first task that trains.
FIRST_DOCUMENTS = 2_000
RATE = 0.05
#: Words whose counts travel with the code.
FREQUENT_WORDS = 200_000
#: Distinct words held at once while counting, and words read at once while scoring.
COUNTED_AT_ONCE = 500_000
SCORED_AT_ONCE = 1_000_000
#: Networks averaged in one task.
AVERAGED_AT_ONCE = 16
#: The word that stands for the end of a text in the counts.
TEXT_END = b""


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word binary, n long)`` over all ``docs``; the empty word counts the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()),
                                              "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py()))
                counts[TEXT_END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` words reach, in steps of a twelfth of a doubling."""
    steps = (counts.groupBy(F.floor(F.log2("n") * 12).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n"))
             .orderBy(F.desc("step")).collect())
    least, words = 1 << 62, 0
    for step in steps:
        words += step["words"]
        if words > most:
            break
        least = step["n"]
    return least


def _train(docs: DataFrame, text: str, ids: dict[bytes, int], start: Network, rate: float) -> DataFrame:
    """``(trainer, words, weights)``: for each partition, ``start`` after learning from its ``docs``."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = 0
        for batch in batches:
            for texts in _blocks(value.as_py() for value in batch.column(0)):
                coded = [np.array([ids.get(word, RARE) for word in text] + [END], np.int32) for text in texts]
                recurrent.learn(start, coded, rate)
                words += sum(map(len, coded))
        if words:
            yield pa.RecordBatch.from_pydict({"trainer": [TaskContext.get().partitionId()], "words": [words],
                                              "weights": [np.concatenate([w.ravel() for w in start.weights]).tobytes()]})

    return docs.select(text).mapInArrow(train, "trainer long, words long, weights binary")


def _average(trained: DataFrame, start: Network) -> Network:
    """The mean of all trained networks, weighed by their words; ``start`` if there is none."""

    def mean(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["trainer"])
        total = sum(row["words"] for row in rows)
        weights = sum(np.frombuffer(row["weights"], np.float32).astype(float) * (row["words"] / total) for row in rows)
        return pa.table({"trainer": pa.array([rows[0]["trainer"] // AVERAGED_AT_ONCE], pa.int64()), "words": [total],
                         "weights": [weights.astype(np.float32).tobytes()]})

    trained = trained.checkpoint()
    trainers = (trained.agg(F.max("trainer")).first()[0] or 0) + 1
    while trainers > 1:
        group = F.floor(F.col("trainer") / AVERAGED_AT_ONCE)
        trained = trained.groupBy(group).applyInArrow(mean, "trainer long, words long, weights binary")
        trainers = -(-trainers // AVERAGED_AT_ONCE)
    row = trained.first()
    if row is None:
        return start
    ends = np.cumsum([w.size for w in start.weights])[:-1]
    parts = np.split(np.frombuffer(row["weights"], np.float32).copy(), ends)
    return Network([part.reshape(w.shape) for part, w in zip(parts, start.weights)], start.squares)


def _blocks(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of bounded size but for single texts beyond it."""
    block, size = [], 0
    for text in texts:
        block.append(words_of(text))
        size += len(block[-1]) + 1
        if size > SCORED_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def document_log_likelihoods(docs: DataFrame, learn: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log probability of every whole text of ``docs`` under a model of the texts of ``learn``.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, one row for each row of ``docs``:
    its words and its end, how many of these occur in ``learn``, how many tokens ``learn`` has, and the log10
    probability of the text by word counts alone and by the network. NULL and empty texts consist of their end.
    Repeated rows and NULL ids are rows like any other; further columns are left aside. With nothing to learn
    from, all words are equally likely.
    """
    work_root(docs.sparkSession)
    counts = word_counts(learn, text).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _frequent_from(counts, FREQUENT_WORDS)
    frequent = [(bytes(row["word"]), row["n"]) for row in counts.where(F.col("n") >= least).collect()]
    frequent.sort(key=lambda row: (-row[1], row[0]))
    ends = next((n for word, n in frequent if word == TEXT_END), 0)
    top = [row for row in frequent if row[0] != TEXT_END][:NETWORK_WORDS - 2]
    ids = {word: k for k, (word, _) in enumerate(top, 2)}

    seen = np.array([total - ends - sum(n for _, n in top), ends, *(n for _, n in top)])
    network = recurrent.new_network(seen, HIDDEN)
    first = bounded_sample(learn.select(doc_id, text), doc_id, FIRST_DOCUMENTS).coalesce(1)
    network = _average(_train(first, text, ids, network, RATE), network)
    network = _average(_train(learn, text, ids, network, RATE), network)
    network.squares = []

    of_all = total + 0.5 * (distinct + 1)
    of_rare = float(seen[RARE]) + 0.5 * (max(distinct - len(top) - (ends > 0), 0) + 1)
    place = {word: k for k, (word, _) in enumerate(frequent)}
    chance = np.log10((np.array([n for _, n in frequent]) + 0.5) / of_all)
    network_id = np.array([END if word == TEXT_END else ids.get(word, RARE) for word, _ in frequent], np.int32)
    # The last entries answer for words that are looked up later.
    chance, network_id = np.append(chance, 0.0), np.append(network_id, np.int32(RARE))
    within_rare = np.where(network_id == RARE, chance + np.log10(of_all / of_rare), 0.0)
    within_rare[-1] = 0.0
    last = place.get(TEXT_END, -1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _numbered(_blocks(value.as_py() for value in batch.column(1))):
                places, others = [], []
                for words in texts:
                    found = np.array([place.get(word, -1) for word in words] + [last], np.int64)
                    places.append(found)
                    others.append(list(Counter(words[k] for k in np.flatnonzero(found[:-1] < 0).tolist()).items()))
                coded = [network_id[found] for found in places]
                for codes in coded:
                    codes[-1] = END
                score = recurrent.log_likelihoods(network, coded) / np.log(10)
                score += [within_rare[found].sum() for found in places]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array([len(found) for found in places], pa.int64()),
                    pa.array([int((found >= 0).sum()) for found in places], pa.int64()),
                    pa.array([float(chance[found].sum()) for found in places]), pa.array(score),
                    pa.array(others, pa.map_(pa.binary(), pa.int64()))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    kind = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_tokens long, n_known long, base_score double, " \
           "score double, others map<binary, long>"
    scored = docs.select(doc_id, text).mapInArrow(score, kind).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    others = scored.select("_row", F.explode("others").alias("word", "_times"))
    n = F.coalesce("n", F.lit(0)) + 0.5
    looked_up = (others.join(counts.where(F.col("n") < least), "word", "left").groupBy("_row")
                 .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("_times"))).alias("_known"),
                      F.sum(F.col("_times") * F.log10(n / of_all)).alias("_base"),
                      F.sum(F.col("_times") * F.log10(n / of_rare)).alias("_score")))
    zero = F.lit(0)
    # An end that was never learnt has no place in the counts.
    end = 0.0 if last >= 0 else float(np.log10(0.5 / of_all))
    return scored.join(looked_up, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", zero) + end).alias("base_score"),
        (F.col("score") + F.coalesce("_score", zero)).alias("score"))


def _numbered(blocks: Iterator[list]) -> Iterator[tuple[int, list]]:
    """Each block with the place of its first entry."""
    at = 0
    for block in blocks:
        yield at, block
        at += len(block)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each row of ``documents``; one id in five is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept_out = held_out(F.col("doc_id"), 5)
    scores = document_log_likelihoods(docs, docs.where(~kept_out))
    return scores.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
