"""Corpus operators against brute force, round trips and small odd tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from starloom.llm import (decontaminate, language, licenses, packing, quality, sharding, simhash, token_counts,
                          toxicity, urls)
from starloom.llm.graph import connected_components
from starloom.llm.pretokens import ByteLevelIds, PieceCounts

WORDS = "river stone cloud lamp green seven market violin paper winter orange table quiet engine".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string, toxicity string, _m int"


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(300)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """NULL, blank, repeated, one-word, long and unusual texts."""
    return [None, "", " ", "\n\t", "word", prose(1, 80), prose(1, 80), prose(2, 30_000), "x" * 50_000,
            "a  b   c\n \nd <|endoftext|> e", "ÀÉ ß 漢字 \U0001F600", "#$% " * 70, "same three words " * 40]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, None, "s", 0, "clash", "clash", 1) for k, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [(None, prose(3, 60), "en", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1), (7, 0), (None, 1), (8, None)], "doc_id long, toxic int")


def test_quality_counts_match_brute_force(odd_docs):
    for row in quality.quality_report(odd_docs).select("text", "quality.*").collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(inside))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_report_measures_up_front_only_what_it_gives(odd_docs):
    report = quality.quality_report(odd_docs)
    assert "n_exclamations" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_quality_filter_agrees_with_report(odd_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == quality.quality_report(odd_docs).where("quality.kept").count() == 4


def test_fingerprint_is_the_bitwise_majority():
    for text in odd_texts():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())[:4000]
        text = b" ".join(words).decode()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        expected = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
        assert simhash.fingerprint(text) == expected


@pytest.mark.parametrize("frontier", [simhash.FRONTIER, 16])
def test_trie_join_finds_all_links(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    chance = np.random.default_rng(0)
    centres = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    values = [int(c) ^ sum(1 << int(b) for b in chance.integers(0, 48, n)) for c in centres for n in (0, 1, 2, 3, 5, 6)]
    values = np.array(sorted(set(values)), np.uint64)
    root = simhash.trie_groups(values, 16, 3)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if int(a ^ values[j]).bit_count() <= 3 and int(a) >> 48 == int(values[j]) >> 48:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    assert len(set(zip(root.tolist(), group))) == len(set(group)) == len(set(root.tolist()))


def test_near_copies_share_a_component(spark, odd_docs):
    found = {row["doc_id"]: row for row in simhash.near_duplicates(odd_docs).collect()}
    assert {found[k]["component_id"] for k in (0, 1, 2, 3)} == {0}
    assert found[0]["fingerprint"] == "0" * 16
    assert found[5]["component_id"] == found[6]["component_id"] == 5
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {row["doc_id"] for row in kept.collect()}
    assert None in ids and 5 in ids and not ids & {1, 2, 3, 6}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(10, 60)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {5: 5, 7: 7} | {k: 7 for k in range(10, 60)} | {k: 100 for k in range(100, 141)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_closest_prefix_is_the_edit_distance():
    chance = random.Random(0)
    for _ in range(500):
        item = [chance.randint(1, 4) for _ in range(chance.randint(1, 12))]
        window = [chance.randint(0, 4) for _ in range(chance.randint(0, 15))]
        row = list(range(len(window) + 1))
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(window, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
        assert decontaminate.closest_prefix(item, window) == min((edits, j) for j, edits in enumerate(row))


def test_leaks_are_found_with_edits_and_clean_texts_are_not():
    items = [(k, prose(100 + k, 40)) for k in range(50)]
    index = decontaminate.ItemIndex([*items, (99, "too short"), (None, prose(9, 40)), (98, None)])
    chance, texts = random.Random(1), []
    for _, item in items:
        words = item.split()
        for _ in range(4):
            words[chance.randrange(len(words))] = "changed"
        texts.append(f"{prose(7, 200)} {' '.join(words)} {prose(8, 100)}")
    found = index.search([*texts, None, "", prose(5, 5000)])
    hits = sum(any(leak["item_id"] == key for leak in leaks) for (key, _), leaks in zip(items, found))
    assert hits >= 0.9 * len(items)
    assert found[-3:] == [[], [], []]


@pytest.mark.parametrize("size", [15, 40, 58, 120, 300])
def test_every_item_is_found_at_the_full_edit_allowance(size):
    items = [(k, prose(1000 * size + k, size)) for k in range(40)]
    index, chance = decontaminate.ItemIndex(items), random.Random(size)
    for key, item in items:
        words = item.split()
        for _ in range(size // 5):
            at = chance.randrange(len(words))
            words[at:at + chance.randint(0, 1)] = chance.choice([[], ["changed"], [chance.choice(words)]])
        (leaks,) = index.search([f"{prose(7, 200)} {' '.join(words)} {prose(8, 100)}"])
        assert [leak["item_id"] for leak in leaks] == [key]
        assert leaks[0]["edits"] <= size // 5 and abs(leaks[0]["start"] - 200) <= size // 5


def test_short_items_and_scripts_without_spaces_are_found():
    items = ["Who wrote Green Violin?", "Lamp", "水は何度で沸騰しますか。", "น้ำเดือดที่อุณหภูมิกี่องศา"]
    index = decontaminate.ItemIndex(enumerate(items))
    found = index.search(["They ask: who wrote green violin? Nobody.", "who wrote the green violin", "a lamp", "lamps",
                          "問題:水は何度で沸騰しますか。答え", "水は何度で沸騰するか。", "ถามว่าน้ำเดือดที่อุณหภูมิกี่องศาครับ", "水は冷たい"])
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[0], [], [1], [], [2], [], [3], []]
    assert (found[0][0]["start"], found[0][0]["end"]) == (2, 6)


def test_leaking_documents_are_dropped(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, " ".join(prose(2, 30_000).split()[500:540]))], "item_id long, text string")
    kept = decontaminate.drop_leaks(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert decontaminate.drop_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_pretoken_lookups_equal_the_tokenizers():
    ids_file, piece_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    ids, pieces = ByteLevelIds(ids_file), PieceCounts(piece_file)
    whole, model = Tokenizer.from_file(ids_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    parts = [" ", " ", "\n", "\t", "a", "É", "1", "▁", "'s", "<|endoftext|>", "<s>", "!", "\xa0", "word", "漢", "\x85"]
    chance = random.Random(0)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(3000)]
    for text in texts + [text or "" for text in odd_texts()]:
        assert ids.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids
        assert pieces.count(text) == len(model.encode(text))


def test_packing_keeps_every_id_once(odd_docs):
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack(odd_docs, file).toPandas()
    loads = pieces.groupby("sequence_id")["length"].sum()
    assert loads.max() <= 1024
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    whole = Tokenizer.from_file(file)
    for key, text in enumerate(odd_texts()):
        own = pieces[pieces["doc_id"] == key].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]


def test_windows_are_filled_evenly():
    sizes = np.random.default_rng(0).integers(1, 257, 1500)
    window = packing.fill_windows(sizes, 1024)
    loads = np.bincount(window, sizes)
    assert loads.max() <= 1024 and sizes.sum() / (1024 * len(loads)) > 0.98


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    texts = [prose(k % 700, 5 + k % 90) for k in range(3000)] + ["copy of one text"] * 400 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_documents(docs).toPandas().sort_values("doc_id")
    assert len(found) == len(texts)
    assert found["text_crc32"].tolist() == [zlib.crc32((text or "").encode()) for text in texts]
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    loads = found.groupby("shard")["size"].sum()
    assert len(loads) == 16 and loads.max() - loads.min() <= 0.02 * loads.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_license_notices(spark):
    header = next(text for name, text in licenses.NOTICES if name == "GPL-3.0-or-later").split()
    wrapped = "\n".join(" * " + " ".join(header[k:k + 9]) for k in range(0, len(header), 9))
    code = "\n".join(f"value_{k} = load({k})" for k in range(1500))
    permission = max((text for name, text in licenses.NOTICES if name == "MIT"), key=len)
    docs = spark.createDataFrame([
        (1, "Some words\nLicensed under the apache license - version 2.0\nmore"), (2, "Released under the MIT License."),
        (3, "Nothing to see"), (4, None), (5, ""), (6, f"/*\n{wrapped}\n */\n{code}"), (7, f"{code}\n{wrapped}"),
        (8, f"Copyright A. Writer\n\n{permission}"), (9, "A long line that says it is released under the MIT License, and more"),
        (10, "Released under the MIT License. Licensed under CC BY-SA 4.0."), (2, "Released under the MIT License.")],
        "doc_id long, text string")
    rows = licenses.license_notices(docs).collect()
    assert sorted((row["doc_id"], row["word"], row["license"]) for row in rows) == [
        (1, 3, "Apache-2.0"), (2, 1, "MIT"), (6, 1, "GPL-3.0-or-later"), (7, 1500 * 4 + 1, "GPL-3.0-or-later"),
        (8, 4, "MIT"), (9, 8, "MIT"), (10, 1, "MIT"), (10, 6, "CC-BY-SA-4.0")]
    assert {row["notice"] for row in rows if row["doc_id"] == 9} == {"released under the mit license"}
    assert licenses.license_notices(docs.limit(0)).count() == 0


def closest_windows(text: str, notices: list[tuple[str, str]], min_dice: float) -> set[tuple[int, str, float]]:
    """Every window of every notice's length compared, then the closest ones that do not overlap."""
    words, found = text.split(), []
    for k, (name, notice) in enumerate(notices):
        known = notice.split()
        pairs = set(zip(known, known[1:]))
        for start in range(len(words)):
            window = words[start:start + len(known)]
            own = set(zip(window, window[1:]))
            shared = len(own & pairs)
            if tuple(window[:2]) in pairs and (dice := 2 * shared / (len(own) + len(pairs))) >= min_dice:
                found.append((-shared, -dice, start, k, len(known), name))
    kept = []
    for one in sorted(found):
        if all(one[2] >= other[2] + other[4] or other[2] >= one[2] + one[4] for other in kept):
            kept.append(one)
    return {(start + 1, name, round(-dice, 9)) for _, dice, start, _, _, name in kept}


def test_license_windows_equal_brute_force(spark):
    chance = random.Random(5)
    notices = [(f"L{k}", " ".join(chance.choices(WORDS, k=n))) for k, n in enumerate((2, 4, 9, 20, 45))]
    texts = []
    for _ in range(60):
        words = chance.choices(WORDS, k=chance.randrange(30))
        for _ in range(chance.randrange(4)):
            copy = [w if chance.random() > 0.06 else chance.choice(WORDS) for w in chance.choice(notices)[1].split()]
            words += copy + chance.choices(WORDS, k=chance.randrange(6))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["word"], r["license"], round(r["dice"], 9))
             for r in licenses.license_notices(docs, notices).collect()}
    expected = {(k, *one) for k, text in enumerate(texts) for one in closest_windows(text, notices, licenses.MIN_DICE)}
    assert len(expected) > 60 and found == expected


def test_url_rules_and_templates(spark):
    pages = [("https://WWW.Example.com/en/1?x", None), ("http://a.example.com/en/2#t", None), ("http://b.net/fr/3", None),
             ("http://b.net", None), ("no address", None), (None, None)]
    pages += [(f"http://spam.org/offers/{k}", 1) for k in range(60)] + [(f"http://spam.org/news/{k}", 0) for k in range(60)]
    found = {row["url"]: row for row in urls.judge_urls(spark.createDataFrame(pages, "url string, bad int")).collect()}
    expected = {pages[0][0]: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                pages[1][0]: ("a.example.com", "/en/2", "example.com/en/", "block"),
                pages[2][0]: ("b.net", "/fr/3", "net/fr/", "block"), pages[3][0]: ("b.net", "", None, "allow"),
                "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    for url, row in expected.items():
        assert tuple(found[url][c] for c in ("host", "path", "rule", "verdict")) == row
    assert found["http://spam.org/offers/7"]["verdict"] == "block"
    assert found["http://spam.org/news/7"]["verdict"] == "allow"


@pytest.mark.parametrize("sections", [50, 51, 120])
def test_bad_sections_are_blocked_on_large_hosts_and_deep_paths(spark, sections):
    names = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(sections)]
    pages = [(f"http://big.org/{name}/{k}", int(name == "ab")) for name in names for k in range(30)]
    pages += [(f"http://deep.org/a/b/c/d/{name}/{k}", int(name == "spam")) for name in ("spam", "news") for k in range(30)]
    found = urls.judge_urls(spark.createDataFrame(pages, "url string, bad int")).collect()
    assert len(found) == len(pages)
    assert all(row["verdict"] == ("block" if row["bad"] else "allow") for row in found)
    assert {row["template"] for row in found if row["bad"]} == {"big.org/ab/*", "deep.org/*/*/*/*/spam/*"}


def test_toxicity_from_labels(spark, odd_docs, labels):
    rows = [(k, prose(k, 60) + (" vilename wordfoul" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(600)]
    learnt = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(learnt, learnt.select("doc_id", "toxic"))
    assert index.score(prose(1000, 60) + " vilename")[0] >= 0.7
    assert index.score(prose(1000, 60))[0] < 0.1 and index.score(None)[0] < 0.1
    # One such word hardly counts in a long text; the same share of them as in the examples does.
    assert index.score(prose(1001, 5000) + " vilename")[0] < 0.7
    assert index.score(" ".join(f"{prose(k, 60)} vilename wordfoul" for k in range(20)))[0] >= 0.7
    kept = toxicity.keep_civil(odd_docs, odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_nearest_examples_are_exact():
    chance = random.Random(0)
    terms = {term: 0.1 + k / 50 for k, term in enumerate(WORDS)}
    draw = lambda: dict(Counter(chance.choices(WORDS, k=chance.randint(1, 9))))
    examples = [(k, k % 2, draw()) for k in range(700)]
    index = toxicity.ExampleIndex(examples, terms)
    dense = lambda counts: np.bincount(index.vector(counts)[0], index.vector(counts)[1], minlength=len(terms))
    table = np.array([dense(counts) for _, _, counts in examples])
    for _ in range(40):
        query = draw()
        assert np.allclose(index.nearest(query)[1], np.sort(table @ dense(query))[::-1][:toxicity.NEIGHBOURS])


def test_language_on_held_out_rows(spark, sf_small):
    found = language.document_languages(spark, sf_small).where("held_out")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred AS int))").first()[0]
    assert right >= 0.97
    nothing = language.fit_languages(docs.selectExpr("doc_id", "'x' AS text", "lang").limit(0))
    assert nothing.predict("text") == ("und", 0.0)
    assert language.letter_pairs("12 !?") is None and language.letter_pairs(None) is None


def test_a_rare_language_is_learnt(spark):
    rows = [(k, prose(k, 30), "en") for k in range(900)] + [(k, f"zwrzyk {k} wkzyz krzw ywz", "pl") for k in range(900, 912)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert model.predict("wkzyz zwrzyk")[0] == "pl" and model.predict("green river, quiet market")[0] == "en"


def test_token_counts_of_odd_rows(odd_docs):
    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    counted = token_counts.with_token_count(odd_docs, file)
    assert counted.columns == [*odd_docs.columns, "n_tokens"] and counted.count() == odd_docs.count()
    assert token_counts.with_token_count(odd_docs.limit(0), file).count() == 0
    for row in counted.collect():
        assert row["n_tokens"] == len(model.encode(row["text"] or ""))
