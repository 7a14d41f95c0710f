"""Finding licence notices in documents.

A text is read as one sequence of words, so that line breaks, comment signs and
indents do not matter. Windows as long as a known notice slide over it, wherever
a word pair of that notice stands, and are compared with the notice by the Dice
coefficient of their sets of word pairs. Such a coefficient needs two sets of
similar size that share most pairs. This rules out nearly all notices for nearly
all texts before any window is looked at.

Word pairs are compared by 64-bit hash. Everything is built from Spark's own
column functions, row by row, without a shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Customary notices and permission texts by SPDX licence identifier.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF "
            "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
            "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
            "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
            "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

_FOUND = "array<struct<shared:int,dice:double,start:int,words:int,notice:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def pair_hashes(words: Column) -> Column:
    """A hash for each pair of neighbouring words, in their order."""
    return _let(words, lambda w: F.slice(F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))),
                                         1, F.greatest(F.size(w) - 1, F.lit(0))))


def _windows(pairs: Column, notice: Column, min_dice: float) -> Column:
    """The windows of a text's ``pairs`` that read like ``notice``."""
    def compared(start: Column) -> Column:
        return _let(F.slice(pairs, start + 1, notice["words"] - 1), lambda window: _let(
            F.size(F.array_intersect(window, notice["pairs"])), lambda shared: F.struct(
                shared.alias("shared"),
                (2 * shared / (F.size(F.array_distinct(window)) + F.size(notice["pairs"]))).alias("dice"),
                start.alias("start"), notice["words"].alias("words"), notice["notice"].alias("notice"))))

    starts = F.filter(F.transform(pairs, lambda pair, i: F.when(F.array_contains(notice["pairs"], pair), i)),
                      lambda start: start.isNotNull())
    return F.filter(F.transform(starts, compared), lambda window: window["dice"] >= min_dice)


def _closest(windows: Column) -> Column:
    """Windows that share no word with one that has more pairs of its notice (then: a higher coefficient)."""
    ends = lambda window: window["start"] + window["words"]
    ranked = F.array_sort(windows, lambda a, b: F.when(a["shared"] != b["shared"], b["shared"] - a["shared"])
                          .when(a["dice"] != b["dice"], F.signum(b["dice"] - a["dice"]).cast("int"))
                          .when(a["start"] != b["start"], a["start"] - b["start"])
                          .otherwise(a["notice"] - b["notice"]))
    return F.aggregate(ranked, F.array().cast(_FOUND), lambda kept, window: F.when(
        F.exists(kept, lambda other: (other["start"] < ends(window)) & (window["start"] < ends(other))), kept)
        .otherwise(F.array_append(kept, window)))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = MIN_DICE,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, word, license, dice, notice)`` for each place of a text that reads like a notice.

    ``word`` is the number of its first word, from 1, and ``notice`` the words
    found there. Of notices that overlap in a text, the one with the most word
    pairs in common is reported. NULL and blank texts hold no notice. Rows that
    repeat an id and a notice's place and words give one row. Notices need two
    words or more; the list is small enough to stand in the plan.
    """
    known = docs.sparkSession.createDataFrame(list(notices), "license string, text string").select(
        "license", F.size(words_of(F.col("text"))).alias("words"),
        F.array_distinct(pair_hashes(words_of(F.col("text")))).alias("pairs")).collect()
    # Sets of n and m pairs with Dice d share at least d / (2 - d) * n of them.
    least = [math.ceil(min_dice / (2 - min_dice) * len(row["pairs"]) - 1e-9) for row in known]
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    every = longs(sorted({pair for row in known for pair in row["pairs"]}))
    table = F.array(*(F.struct(F.lit(k).alias("notice"), F.lit(row["words"]).alias("words"),
                               F.lit(least[k]).alias("least"), longs(row["pairs"]).alias("pairs"))
                      for k, row in enumerate(known)))
    names = F.array(*(F.lit(row["license"]) for row in known))

    def likely(pairs: Column) -> Column:
        return _let(F.array_intersect(pairs, every), lambda common: F.when(
            F.size(common) >= min(least), F.filter(table, lambda notice: F.size(
                F.array_intersect(common, notice["pairs"])) >= notice["least"])))

    def found(pairs: Column) -> Column:
        return _let(likely(pairs), lambda close: F.when(F.size(close) > 0, _closest(
            F.flatten(F.transform(close, lambda notice: _windows(pairs, notice, min_dice))))))

    places = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         F.explode(_let(pair_hashes(words_of(F.col(text))), found)).alias("at"))
    return places.select(
        "doc_id", (F.col("at.start") + 1).alias("word"), F.get(names, F.col("at.notice")).alias("license"), "at.dice",
        F.array_join(F.slice(words_of(F.col("text")), F.col("at.start") + 1, F.col("at.words")), " ").alias("notice")
    ).distinct()


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the rows of ``documents``."""
    return license_notices(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
