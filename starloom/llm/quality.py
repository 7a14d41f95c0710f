"""Quality rules run as a short-circuit cascade.

A rule is a condition under which a document is rejected. Before the corpus is
read, every rule is timed on a small sample; the cascade then tries the rules
in falling order of *rejections per second*, so that cheap rules that reject
much spare the dear ones. Which documents are rejected does not depend on that
order, only the time does, and so a sample can choose it safely.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
GAP = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_EXCLAMATIONS_PER_WORD = 0.2
MAX_REPEATED_LINES = 0.5
WORD_LENGTH = (2, 20)

#: Rows on which the rules are timed.
SAMPLE_ROWS = 500

#: Measures that a report gives for every row.
REPORTED = ("n_words", "word_chars", "n_repeat_words", "lines", "n_symbols")

Measures = Mapping[str, Column]
Rule = Callable[[Measures], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side; texts without a repeated window skip the sort.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(pairs: Column) -> Column:
        same = lambda pair, other: F.coalesce(F.get(pairs, other)["h"] == pair["h"], F.lit(False))
        repeated = F.filter(pairs, lambda p, i: same(p, i + 1) | (same(p, i - 1)))
        starts = F.sort_array(F.transform(repeated, lambda p: p["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, at: F.struct((at + 3).alias("end"),
                                     (acc["n"] + at + 3 - F.greatest(acc["end"], at)).alias("n")),
            lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(pairs, covered))

    return _let(windows, count)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, each as an expression over the whole text and its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_repeat_words": _repeat_words(words).cast("long"),
        "lines": _let(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
    }


def _with_measures(text: Column, body: Callable[[Measures], Column]) -> Column:
    """``body`` over the measures of ``text`` (NULL counts as empty); what it does not reach is not computed."""
    text = F.coalesce(text, F.lit(""))
    return _let(words_of(text), lambda words: body(measures(text, words)))


def too_short(m: Measures) -> Column:
    return m["n_words"] < MIN_WORDS


def repeats_itself(m: Measures) -> Column:
    return 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]


def symbol_noise(m: Measures) -> Column:
    return m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]


def shouting(m: Measures) -> Column:
    return m["n_exclamations"] > MAX_EXCLAMATIONS_PER_WORD * m["n_words"]


def repeated_lines(m: Measures) -> Column:
    return _let(m["lines"], lambda lines: lines["repeated"] > MAX_REPEATED_LINES * lines["n"])


def odd_word_length(m: Measures) -> Column:
    return ~m["word_chars"].between(WORD_LENGTH[0] * m["n_words"], WORD_LENGTH[1] * m["n_words"])


#: The two rules that every document must pass, then the further ones.
BASE_RULES: dict[str, Rule] = {"too_short": too_short, "repeats_itself": repeats_itself}
MORE_RULES: dict[str, Rule] = {"symbol_noise": symbol_noise, "shouting": shouting,
                               "repeated_lines": repeated_lines, "odd_word_length": odd_word_length}


def rule_order(docs: DataFrame, rules: Mapping[str, Rule], text: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by falling rejections per second on the first ``sample_rows`` rows.

    Each rule runs on its own, twice: the first run compiles it, the second is
    timed. Only its yes or no for each sampled row reaches the driver.
    """
    sample = docs.select(text)

    def timed(column: Column) -> tuple[float, int]:
        probe = sample.select(column.alias("hit"))
        probe.take(sample_rows)
        began = time.perf_counter()
        hits = probe.take(sample_rows)
        return time.perf_counter() - began, sum(bool(row["hit"]) for row in hits)

    reading, _ = timed(F.length(text) < 0)
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = timed(_with_measures(F.col(text), rule))
        gain[name] = rejected / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def first_broken(rules: Mapping[str, Rule], order: list[str], m: Measures) -> Column:
    """Name of the first rule in ``order`` that rejects the row, else NULL; later rules do not run."""
    cascade = F.when(rules[order[0]](m), F.lit(order[0]))
    for name in order[1:]:
        cascade = cascade.when(rules[name](m), F.lit(name))
    return cascade


def quality_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality`` of the base counts, both verdicts and the rule that rejected.

    ``base_failed`` is the verdict of the base rules, ``kept`` that of all
    rules. ``broken_rule`` is the first broken one as the rules are listed, in
    whatever order the cascade tried them. A NULL or blank text has no words and
    fails. A column ``quality`` of ``docs`` is replaced.
    """
    order = rule_order(docs, MORE_RULES, text)
    rules = BASE_RULES | MORE_RULES
    own = max(docs.columns, key=len) + "_measures"  # a name that no column has
    measured = docs.withColumn(own, _with_measures(F.col(text), lambda m: F.struct(
        *(m[name].alias(name) for name in REPORTED))))
    # The other measures are computed where a rule asks for them.
    whole = F.coalesce(F.col(text), F.lit(""))
    m = measures(whole, words_of(whole)) | {name: F.col(own)[name] for name in REPORTED}
    base_failed = too_short(m) | repeats_itself(m)
    return measured.withColumn("quality", _let(~base_failed & first_broken(MORE_RULES, order, m).isNull(), lambda kept: F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["repeated"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"), kept.alias("kept"),
        F.when(~kept, first_broken(rules, list(rules), m)).alias("broken_rule")))).drop(own)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns and repeated rows unchanged."""
    rules = BASE_RULES | MORE_RULES
    order = rule_order(docs, rules, text)
    return docs.where(_with_measures(F.col(text), lambda m: first_broken(rules, order, m).isNull()))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for each row of ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality_report(docs).select("doc_id", "quality.*")
