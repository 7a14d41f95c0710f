"""Finding benchmark items that leaked into documents, also with small edits.

Both sides are read as sequences of lower-cased words. An item of which k words
may be edited is cut into k + 1 pieces, and at least one of them survives any k
edits. So every copy is found by looking up the runs of words of a document
among the pieces. An edit also breaks at most three of an item's word triples,
which rules out most places that share a piece by chance. At the others the
item's exact edit distance to the text decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pretokens import portions

#: Share of an item's words that may be changed, left out or added.
MAX_EDITS = 0.2
#: Shorter items turn into everyday phrases when edited, so they are only found as they stand.
LEAST_EDITED = 8
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 10_000
#: Words of documents whose windows are searched at once.
WORDS_AT_ONCE = 1 << 19
#: Odd factor that spreads runs of words over 64 bits.
MIXER = 0x1E3779B97F4A7C15

LEAKS = "array<struct<item_id:long,edits:int,start:int,end:int>>"

#: Thai, Lao, Myanmar, Khmer, kana and Han, which set no spaces between words.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
             "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; each character is one in scripts without spaces."""
    return [word for part in portions(text or "") for word in _WORD.findall(part.lower())]


def closest_prefix(item: list[int], window: list[int], anywhere: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a beginning of ``window``, and how long that beginning is.

    With ``anywhere``, the words before the match don't count as edits. Bit-parallel
    dynamic programming: bit i of a column stands for the item's word i.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    rising, falling, edits = full, 0, size
    best = (size, 0)
    for length, word in enumerate(window, 1):
        equal = where[word] if word in where else 0
        stay = equal | falling
        diagonal = (((equal & rising) + rising) ^ rising) | equal
        up, down = falling | ~(diagonal | rising) & full, rising & diagonal
        edits += bool(up & last) - bool(down & last)
        up, down = (up << 1 | (not anywhere)) & full, down << 1 & full
        rising, falling = (down | ~(stay | up)) & full, up & stay
        best = min(best, (edits, length))
    return best


def closest_part(item: list[int], window: list[int]) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a part of ``window``, and where the first such part starts and ends."""
    edits, end = closest_prefix(item, window, anywhere=True)
    _, length = closest_prefix(item[::-1], window[max(0, end - len(item) - edits):end][::-1])
    return edits, end - length, end


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each ``size`` words in a row; 0 where one of them is unknown."""
    count = max(len(words) - size + 1, 0)
    numbers, known = np.zeros(count, np.int64), np.ones(count, bool)
    for k in range(size):
        numbers = numbers * MIXER + words[k:k + count]
        known &= words[k:k + count] > 0
    return numbers * known


def merged(parts: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``parts`` from start to end, with overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for low, high in sorted(parts):
        if joined and low <= joined[-1][1]:
            low, high = joined[-1][0], max(high, joined.pop()[1])
        joined.append((low, high))
    return joined


class Pieces(NamedTuple):
    """Pieces of equal length: their numbers in order, and for each the items that hold it and its place in them."""

    numbers: np.ndarray
    items: list[np.ndarray]
    offsets: list[np.ndarray]
    #: Bounds over those items: words before and after the piece's start, and triples that must be known.
    back: np.ndarray
    ahead: np.ndarray
    triples: np.ndarray


class ItemIndex:
    """Pieces of benchmark items ``(id, text)``."""

    def __init__(self, items: Iterable[tuple[int, str]], max_edits: float = MAX_EDITS):
        texts = [(key, words) for key, text in items if key is not None and (words := words_of(text))]
        vocabulary = sorted({word for _, words in texts for word in words})
        #: Words by number; 0 is any word that no item holds, and the end of a text.
        self.codes = {word: k for k, word in enumerate(vocabulary, 1)}
        self.items = [(key, [self.codes[word] for word in words]) for key, words in texts]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        self.edits = np.where(self.sizes < LEAST_EDITED, 0, max_edits * self.sizes).astype(np.int64)
        #: Triples that are left of each item after so many edits.
        self.left = self.sizes - 2 - 3 * self.edits
        self.triples = np.unique(np.concatenate(
            [np.zeros(1, np.int64), *(runs_of(np.array(words), 3) for _, words in self.items)]))
        self.pieces = self._pieces()

    def _pieces(self) -> dict[int, Pieces]:
        """Pieces by their length."""
        found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, words) in enumerate(self.items):
            parts = int(self.edits[k]) + 1
            size = len(words) // parts
            numbers = runs_of(np.array(words), size)
            for part in range(parts):
                offset = part * len(words) // parts
                found[size][int(numbers[offset])].append((k, offset))
        pieces = {}
        for size, places in found.items():
            numbers = sorted(places)
            items = [np.array([k for k, _ in places[number]]) for number in numbers]
            offsets = [np.array([offset for _, offset in places[number]]) for number in numbers]
            pieces[size] = Pieces(
                np.array(numbers, np.int64), items, offsets,
                np.array([(at + self.edits[k]).max() for k, at in zip(items, offsets)]),
                np.array([(self.sizes[k] - at + self.edits[k]).max() for k, at in zip(items, offsets)]),
                np.array([self.left[k].min() for k in items]))
        return pieces

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items found in it, each once at its closest place, in words ``start`` to ``end``."""
        found: list[list[dict]] = [[] for _ in texts]
        if not self.items:
            return found
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        for k, text in enumerate(texts):
            words = words_of(text)
            group.append((k, np.fromiter((self.codes.get(word, 0) for word in words), np.int64, len(words))))
            size += len(words)
            if size >= WORDS_AT_ONCE:
                self._search_group(group, found)
                group, size = [], 0
        if group:
            self._search_group(group, found)
        return found

    def _search_group(self, group: list[tuple[int, np.ndarray]], found: list[list[dict]]) -> None:
        text = np.concatenate([part for _, codes in group for part in (codes, [0])])
        ends = np.cumsum([len(codes) + 1 for _, codes in group]) - 1
        begins = np.r_[0, ends[:-1] + 1]
        triples = runs_of(text, 3)
        some = np.flatnonzero(triples)
        slot = np.minimum(np.searchsorted(self.triples, triples[some]), len(self.triples) - 1)
        known_triples = np.zeros(len(text) + 1, np.int64)
        known_triples[some[self.triples[slot] == triples[some]] + 1] = 1
        before = np.cumsum(known_triples)
        regions: dict[tuple[int, int], set[tuple[int, int]]] = defaultdict(set)
        for size, pieces in self.pieces.items():
            runs = runs_of(text, size)
            places = np.flatnonzero(runs)
            slots = np.minimum(np.searchsorted(pieces.numbers, runs[places]), len(pieces.numbers) - 1)
            hit = pieces.numbers[slots] == runs[places]
            places, slots = places[hit], slots[hit]
            docs = np.searchsorted(ends, places)
            low = np.maximum(places - pieces.back[slots], begins[docs])
            high = np.minimum(places + pieces.ahead[slots], ends[docs])
            near = before[high] - before[low] >= pieces.triples[slots]
            for place, slot, doc in zip(places[near].tolist(), slots[near].tolist(), docs[near].tolist()):
                items = pieces.items[slot]
                start = place - pieces.offsets[slot]
                low = np.maximum(start - self.edits[items], begins[doc])
                high = np.minimum(start + self.sizes[items] + self.edits[items], ends[doc])
                near_items = before[high] - before[low] >= self.left[items]
                for k, *region in zip(items[near_items].tolist(), low[near_items].tolist(), high[near_items].tolist()):
                    regions[doc, k].add((region[0], region[1]))
        for (doc, k), parts in sorted(regions.items()):
            best = min((edits, low + start, low + end) for low, high in merged(parts)
                       for edits, start, end in [closest_part(self.items[k][1], text[low:high].tolist())])
            if best[0] <= self.edits[k]:
                found[group[doc][0]].append({"item_id": self.items[k][0], "edits": best[0],
                                             "start": best[1] - int(begins[doc]), "end": best[2] - int(begins[doc])})


def leaks_in(text: Column, benchmark: DataFrame) -> Column:
    """Array of the items of ``benchmark (item_id, text)`` found in a text, with their edits and place.

    ``start`` and ``end`` count words, or characters in scripts without spaces.
    Every item is found of which at most a fifth of the words are changed, and
    items of fewer than eight words where they stand unchanged. NULL and empty
    texts hold none, and items with a NULL id or without words are not searched
    for. A large benchmark is searched in several passes of bounded size.
    """
    passes: list[Column] = []

    def search(items: list[tuple[int, str]]) -> None:
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex(items))
        find = F.pandas_udf(lambda texts: pd.Series(index.value.search(list(texts)), dtype=object), LEAKS)
        passes.append(find(text))

    items: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        if len(items) == ITEMS_PER_PASS:
            search(items)
            items = []
    if items or not passes:
        search(items)
    return F.concat(*passes)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns and repeated rows stay as they are."""
    return docs.where(F.size(leaks_in(F.col("text"), benchmark)) == 0)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """One row for each benchmark item found in a row of ``documents``: its edits and its place in words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return docs.select("doc_id", F.explode(leaks_in(F.col("text"), benchmark)).alias("leak")).select("doc_id", "leak.*")
