"""Language model scores, vector clusters and spelling groups against brute force.

All texts, words and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import centroids, language_model, recurrent, spelling

DOCS = "doc_id long, text string, word string, n long, score string"


def small_network(words: int = 150, hidden: int = 5) -> recurrent.Network:
    net = recurrent.new_network(np.arange(words), hidden)
    draw = np.random.default_rng(2)
    for k in (2, 4):
        net.weights[k] = draw.standard_normal(net.weights[k].shape) * 0.3
    net.weights = [w.astype(np.float64) for w in net.weights]
    return net


def test_network_gives_every_word_a_share():
    net = small_network()
    state = np.full((150, 5), 0.3)
    chances = np.exp(recurrent._log_chances(net, state, np.arange(150)))
    assert chances.sum() == pytest.approx(1, abs=1e-6) and (chances > 0).all()


def test_texts_score_alike_in_any_company():
    net, chance = small_network(), random.Random(4)
    texts = [np.array([chance.randrange(2, 150) for _ in range(size)] + [recurrent.END]) for size in (0, 1, 31, 32, 200, 7)]
    together = recurrent.log_likelihoods(net, texts, lanes=2)
    assert together == pytest.approx([recurrent.log_likelihoods(net, [text])[0] for text in texts], rel=1e-5)


def test_gradients_match_differences():
    net = small_network(70, 3)
    texts = [np.array([5, 66, 0, 9, 1]), np.array([68, 1]), np.array([3, 3, 1])]
    window = next(recurrent.windows(texts, 2, steps=8))
    state = np.zeros((2, 3))

    def loss() -> float:
        real = window.text >= 0
        states = recurrent._run(net, window, state).astype(float)
        return -recurrent._log_chances(net, states[real], window.follows[real]).mean()

    found, _ = recurrent.gradients(net, window, state)
    full = [np.zeros_like(w) for w in net.weights]
    for (array, place), gradient in found:
        full[array][place] += gradient
    for array, place in ((0, (5, 1)), (0, (66, 7)), (1, (2, 4)), (2, (1, 0)), (3, (0,)), (4, (2, 1, 2)), (5, (1, 4))):
        at, step = net.weights[array][place], 1e-2
        net.weights[array][place] = at + step
        more = loss()
        net.weights[array][place] = at - step
        less = loss()
        net.weights[array][place] = at
        assert full[array][place] == pytest.approx((more - less) / (2 * step), abs=2e-4)


def test_rows_are_summed_by_key_however_often_it_occurs():
    keys = np.array([7] * 30 + [3] * 9 + [5] * 8 + [0, 0, 2])
    np.random.default_rng(5).shuffle(keys)
    rows = np.random.default_rng(6).standard_normal((len(keys), 4))
    found, sums = recurrent._sums_by(keys, rows)
    assert found.tolist() == [7, 3, 5, 0, 2]
    assert sums == pytest.approx(np.array([rows[keys == key].sum(axis=0) for key in found]))


def test_network_learns_from_windows_of_rare_words_alone():
    net = recurrent.new_network(np.array([50, 1, 20]), 4)
    text = np.array([recurrent.RARE] * 100 + [recurrent.END], np.int32)
    before = recurrent.log_likelihoods(net, [text])[0]
    recurrent.learn(net, [text], 0.05)
    assert recurrent.log_likelihoods(net, [text])[0] > before


def test_the_network_learns_from_every_learning_document(spark, monkeypatch):
    learnt, train = [], language_model._train

    def watched(docs, *args):
        learnt.append({r.doc_id for r in docs.select("doc_id").collect()})
        return train(docs, *args)

    monkeypatch.setattr(language_model, "FIRST_DOCUMENTS", 5)
    monkeypatch.setattr(language_model, "_train", watched)
    docs = spark.createDataFrame([(k, "a b c", "x", 1, "x") for k in range(60)], DOCS)
    language_model.document_log_likelihoods(docs.limit(1), docs)
    assert learnt[-1] == set(range(60))



def test_word_counts_alone_match_brute_force_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 12)
    monkeypatch.setattr(language_model, "NETWORK_WORDS", 10)
    chance = random.Random(1)

    def text() -> str:
        return " ".join(f"{a} {a}s Rare{chance.randrange(60)}" for a in chance.choices("abcd", k=40))

    learn = [text() for _ in range(300)] + [None, "", "a  A a"]
    score = [text() for _ in range(20)] + [None, "", "never met", "B\tb"] + [" ".join(["a as"] * 5000)]
    as_docs = lambda texts: spark.createDataFrame([(k if k else None, t, "x", 1, "x") for k, t in enumerate(texts)], DOCS)
    out = language_model.document_log_likelihoods(as_docs(score), as_docs(learn)).collect()
    counts = Counter(word for t in learn for word in [*language_model.words_of(t), None])
    total = sum(counts.values())

    def expected(t: str | None) -> tuple:
        words = [*language_model.words_of(t), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        return len(words), sum(counts[w] > 0 for w in words), total, round(base, 4)

    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in out) == sorted(map(expected, score))
    usual = [r for r in out if r.n_tokens == 121]
    assert sum(r.score for r in usual) > 0.8 * sum(r.base_score for r in usual)
    nothing = as_docs(score).limit(0)
    assert language_model.document_log_likelihoods(nothing, as_docs(learn)).count() == 0
    assert all(r.base_score == 0 for r in language_model.document_log_likelihoods(as_docs([None, ""]), nothing).collect())


def clusters_by_hand(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centers = [v for _, v in kept[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        found = [min(range(len(centers)), key=lambda k: (distance(v, centers[k]), k)) for _, v in kept]
        if turn < rounds:
            for k in set(found):
                held = [v for (_, v), at in zip(kept, found) if at == k]
                centers[k] = [sum(column) // len(held) for column in zip(*held)]
    far = [distance(v, centers[k]) for (_, v), k in zip(kept, found)]
    return sorted((key, k, d, sum(x for x, at in zip(far, found) if at == k), sum(far),
                   hashlib.sha256(",".join(map(str, centers[k])).encode()).hexdigest())
                  for (key, _), k, d in zip(kept, found, far))


def test_clusters_match_brute_force(spark):
    chance = random.Random(6)
    rows = [(k, [chance.gauss(k % 4, 0.2) for _ in range(3)]) for k in range(200)] + [(7, [1.0, 1.0, 1.0])] * 40
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [1.0, math.nan, 2.0]), (304, [math.inf, 0.0, 0.0]), (305, [0.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    out = centroids.cluster_vectors(table, dimensions=3, clusters=5)
    assert sorted(map(tuple, out.collect())) == clusters_by_hand(rows, 5, 3)
    few = table.where("vec_id in (1, 2, 300)")
    assert sorted(map(tuple, centroids.cluster_vectors(few, dimensions=3).collect())) == clusters_by_hand(rows[1:3], 16, 3)
    assert centroids.cluster_vectors(table.limit(0), dimensions=3).count() == 0


def test_intervals_decide_only_what_is_certain(spark):
    chance = np.random.default_rng(3)
    v = np.concatenate([chance.normal(center, 4, (200, 8)) for center in (-90, 0, 90)]).astype(int)
    whole = spark.createDataFrame([(row,) for row in v.tolist()], "v array<int>")
    cells, centers = centroids.Cells(whole, 8), v[[0, 200, 400]]
    sure = centroids.surely_nearest(cells.of(v), *cells.tables(centers))
    nearest = centroids.distances(v, centers).argmin(axis=1)
    assert (sure >= 0).mean() > 0.95 and (sure[sure >= 0] == nearest[sure >= 0]).all()


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [7, 20_000])
def test_spelling_forms_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    chance = random.Random(block)
    words = {"".join(chance.choices("abé", k=chance.randint(2, 7))): chance.randint(3, 60) for _ in range(250)}
    out = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        row = out[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), forms[word], words.get(forms[word]))
    for word, row in out.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word
    assert len(out) == len(words)


def test_spelling_variants_read_whole_texts(spark):
    texts = ["Winter wintr winter,winter"] * 3 + ["ÉTAGE étage Étage étage", None, "", "a-b", "漢字winter漢字", "long " * 20_000]
    out = spelling.spelling_variants(spark.createDataFrame([(k, t, "x", 1, "x") for k, t in enumerate(texts)], DOCS))
    found = {r.word: (r.root, r.n) for r in out.collect()}
    assert found == {"winter": ("winter", 10), "wintr": ("winter", 3)}
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
