"""Groups of words that are spellings of one another.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word's *form* is its most frequent near word, if that is clearly
more frequent than the word itself; following forms leads to its *root*.

Near words are found by running down sorted lists. The edit matrix of a word
against its successor in the list is the same up to their common prefix, so
its rows are kept from one word to the next, and only the three cells around
the diagonal of a row can hold one edit or less. Where a whole row exceeds one
edit, the list is left at once up to the first word with another prefix.

One edit leaves the first or the second half of a word as it was. Words
therefore meet in lists of those with the same beginning and, read backwards,
of those with the same end. Long lists are cut into blocks, and each word is
looked up in every block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_root

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as the word.
FORM_TIMES = 2
#: Words of a list that one task holds.
BLOCK_WORDS = 20_000
COUNTED_AT_ONCE = 500_000

#: Latin-1 bytes: A-Z in lower case, other letters as they are, all else as a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Longest runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: words of at least ``least_length`` letters that occur ``least_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= least_length]
            out = pa.RecordBatch.from_pydict({"word": pa.array([word.decode("latin-1") for word in words], pa.string()),
                                              "n": pa.array([counts[word] for word in words], pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                counts.update(letter_runs(value.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def one_edit_apart(word: str, words: Sequence[str], common: Sequence[int], shared: int = 0) -> Iterator[int]:
    """Places in the sorted list ``words`` of those that differ from ``word`` by exactly one edit.

    ``common[k]`` is the length of the common prefix of ``words[k]`` and the one before it, ``common[0]`` is
    ``shared``. All words, and ``word``, begin with the same ``shared`` letters.
    """
    padded = word + "\0\0\0"
    # rows[i]: edits between the first shared + i letters of the listed word and as many letters of ``word`` less
    # one, as many, and one more.
    rows = [(1, 0, 1)]
    k, n = 0, len(words)
    while k < n:
        other = words[k]
        at = min(common[k], shared + len(rows) - 1)
        del rows[at - shared + 1:]
        less, same, more = rows[-1]
        k += 1
        for at in range(at, len(other)):
            letter = other[at]
            less = min(less + (padded[at - 1] != letter), same + 1)
            same = min(same + (padded[at] != letter), more + 1, less + 1)
            more = min(more + (padded[at + 1] != letter), same + 1)
            if less > 1 and same > 1 and more > 1:
                if k < n and common[k] > at:
                    k = bisect_left(words, other[:at + 1] + "\U0010ffff", k)
                break
            rows.append((less, same, more))
        else:
            gap = len(other) - len(word)
            if -1 <= gap <= 1 and (more, same, less)[gap + 1] == 1:
                yield k - 1


def _common_prefixes(words: Sequence[str], shared: int) -> list[int]:
    out = [shared]
    for a, b in zip(words, words[1:]):
        at, end = shared, min(len(a), len(b))
        while at < end and a[at] == b[at]:
            at += 1
        out.append(at)
    return out


def _lists(words: DataFrame) -> DataFrame:
    """Each word in the lists where its near words are: ``(list, block, listed, looked_up, spelt, n)``.

    A list holds words of one length and of one letter more that share a half. ``spelt`` is the word, or the
    word read backwards. The shorter words are looked up in every block of the list, and each word is listed
    in one of them.
    """
    size = F.length("word")
    short = F.explode(F.array(size, size - 1)).alias("short")
    sides = words.select("word", "n", short).select(
        "n", "short", F.explode(F.array(F.struct(F.lit("<").alias("side"), F.col("word").alias("spelt")),
                                        F.struct(F.lit(">").alias("side"), F.reverse("word").alias("spelt")))).alias("s"))
    half = F.when(F.col("s.side") == "<", F.floor(F.col("short") / 2)).otherwise(F.ceil(F.col("short") / 2)).cast("int")
    rows = sides.select(F.concat("s.side", "short", F.lit(" "), F.substring("s.spelt", F.lit(1), half)).alias("list"),
                        (F.length("s.spelt") == F.col("short")).alias("looked_up"), "s.spelt", "n")
    long = (rows.groupBy("list").agg(F.count("*").alias("words")).where(F.col("words") > BLOCK_WORDS)
            .select("list", F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("blocks")).checkpoint())
    rows = rows.join(long, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("spelt"), F.col("blocks")).cast("int")
    every = F.when(F.col("looked_up"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return (rows.withColumn("own", own).withColumn("block", F.explode(every))
            .select("list", "block", (F.col("block") == F.col("own")).alias("listed"), "looked_up", "spelt", "n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for the words of ``words (word, n)`` that have near words.

    ``n_near`` counts them; ``best`` holds ``minus_n`` and ``word`` of the most frequent one, the first in
    code-point order among equals. Words are distinct and have two letters or more.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for (name, _), members in groupby(rows, key=itemgetter(0, 1)):
            backwards = name[0] == ">"
            shared = len(name) - name.index(" ") - 1
            listed, queries = [], []
            for _, _, is_listed, looked_up, spelt, n in members:
                if is_listed:
                    listed.append((spelt, n))
                if looked_up:
                    queries.append((spelt, n))
            if len(listed) < 2 and len(queries) < 2 or not listed:
                continue
            spelt_words = [spelt for spelt, _ in listed]
            common = _common_prefixes(spelt_words, shared)
            for spelt, n in queries:
                for k in one_edit_apart(spelt, spelt_words, common, shared):
                    other, other_n = listed[k]
                    half = len(spelt) // 2
                    if backwards and spelt[-half:] == other[-half:]:
                        continue  # they also share the first half, where they have met
                    a, b = (spelt[::-1], other[::-1]) if backwards else (spelt, other)
                    found.append((a, -other_n, b))
                    if len(a) != len(b):
                        found.append((b, -n, a))
            if len(found) > COUNTED_AT_ONCE:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    lists = _lists(words).repartition("list", "block").sortWithinPartitions("list", "block", "spelt")
    pairs = lists.mapInArrow(look_up, "word string, minus_n long, other string")
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct("minus_n", F.col("other").alias("word"))).alias("best"))


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    words, counts, others = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(others, pa.string())], ["word", "minus_n", "other"])


def spelling_forms(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words (word, n)``, whose words are distinct.

    ``form`` is NULL for a word that no near word exceeds :data:`FORM_TIMES` times; its root is the word itself.
    """
    work_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    clear = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    formed = (words.join(near_words(words), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(clear, F.col("best.word")).alias("form"),
                      F.when(clear, -F.col("best.minus_n")).alias("form_n")).checkpoint())
    # Each round doubles the number of forms followed. Forms at least double in frequency, so there are few.
    paths = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        followed = paths.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")).checkpoint()
        paths = followed.drop("_moved")
        if not followed.where("_moved").head(1):
            break
    return formed.join(paths, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`spelling_forms` of all frequent enough words in whole texts.

    NULL and empty texts have no words; repeated rows count again; other columns are left aside.
    """
    return spelling_forms(word_counts(docs, text))
