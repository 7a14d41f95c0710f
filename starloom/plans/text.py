"""Text analysis of forum post titles: word frequencies, part-of-speech
annotations and proper-noun counts.

No pretrained tagging model is available to the library, so the default
tagger is a rule-based one whose lexicon is learned from the corpus itself, as
a Spark job: a capitalized token is a proper noun (NNP) unless the same word
also occurs in lower case somewhere in the corpus, in which case it is an
ordinary word capitalized at the start of a title. Closed-class words get
their usual tags from a short word list; other lower-case words are tagged by
suffix. Callers with a real model can pass it to :func:`annotate_with`, which
runs it over Arrow batches.

The output shape follows the usual annotation layout: ``pos`` is an array of
``struct<result: tag, metadata: map<string,string>>`` with the token under
``metadata['word']``, in token order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import ASCII_WHITESPACE_RUN, split_tokens
from starloom.tables import read_table

PROPER_NOUN_TAGS = ("NNP", "NNPS")

# Closed-class English words and their Penn Treebank tags.
CLOSED_CLASS = {
    "DT": ["a", "an", "the", "this", "that", "these", "those", "every", "each", "some", "any", "no"],
    "IN": ["of", "in", "on", "at", "by", "for", "with", "without", "from", "into", "over", "under",
           "after", "before", "between", "through", "during", "about", "against", "above", "below",
           "near", "since", "until", "upon", "within", "across", "behind", "beyond", "like"],
    "CC": ["and", "or", "but", "nor", "yet", "so"],
    "PRP": ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"],
    "PRP$": ["my", "your", "his", "its", "our", "their"],
    "RB": ["not", "never", "always", "again", "often", "still", "already", "soon", "now", "then",
           "here", "there", "once", "ever", "too", "very"],
    "TO": ["to"],
    "MD": ["can", "could", "will", "would", "shall", "should", "may", "might", "must"],
    "VBZ": ["is", "has", "does"],
    "VBP": ["are", "am", "have", "do"],
    "VBD": ["was", "were", "had", "did"],
    "WRB": ["when", "where", "why", "how"],
    "WP": ["who", "what", "whom"],
}

POS_TYPE = T.ArrayType(T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType()))]))


def word_counts(posts: DataFrame, col: str = "data.title") -> DataFrame:
    """Occurrences of each whitespace-separated token (case, punctuation and
    empty tokens at either end kept); NULL titles contribute nothing."""
    tokens = posts.select(F.explode(split_tokens(F.col(col), ASCII_WHITESPACE_RUN)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def _closed_class_map() -> Column:
    pairs = [x for tag, words in CLOSED_CLASS.items() for w in words for x in (F.lit(w), F.lit(tag))]
    return F.create_map(*pairs)


def _lexical_tag(word: Column, lower: Column, seen_lower: Column) -> Column:
    closed = F.try_element_at(_closed_class_map(), lower)
    capitalized = word.rlike(r"^\p{Lu}[\p{L}'\-]*$")
    return (F.when(word.rlike(r"^[0-9][0-9.,]*$"), F.lit("CD"))
            .when(capitalized & ~seen_lower, F.lit("NNP"))
            .when(closed.isNotNull(), closed)
            .when(lower.endswith("ing"), F.lit("VBG"))
            .when(lower.endswith("ed"), F.lit("VBD"))
            .when(lower.endswith("ly"), F.lit("RB"))
            .when(lower.endswith("s") & ~lower.endswith("ss"), F.lit("NNS"))
            .otherwise(F.lit("NN")))


def _bare(word: Column) -> Column:
    """A token without the punctuation around it."""
    return F.regexp_replace(word, r"^\p{P}+|\p{P}+$", "")


def tag_words(words: DataFrame) -> DataFrame:
    """``words (word, ...)``, one row per distinct token of a corpus, with its ``bare`` word and tag ``result``.

    ``bare`` is the token without the punctuation around it, and is what the
    tag describes; a token of punctuation alone is its own tag. A capitalized
    word that the corpus also writes in lower case is no name.
    """
    bare = words.withColumn("bare", _bare(F.col("word"))).withColumn("_lower", F.lower("bare"))
    seen = bare.where("bare = _lower").select("_lower").distinct().withColumn("_seen", F.lit(True))
    tag = _lexical_tag(F.col("bare"), F.col("_lower"), F.coalesce("_seen", F.lit(False)))
    return (bare.join(seen, "_lower", "left")
            .withColumn("result", F.when(F.col("bare") == "", F.col("word")).otherwise(tag)).drop("_lower", "_seen"))


def _tokens(col: str) -> Column:
    return F.filter(split_tokens(F.col(col), ASCII_WHITESPACE_RUN), lambda t: t != "")


def tag_tokens(posts: DataFrame, col: str = "data.title", key: str = "post_id") -> DataFrame:
    """One row per token of ``col``: ``key``, position ``i``, ``word`` and tag ``result``.

    Tokens are split on whitespace. Each distinct one is tagged once, against
    the corpus's own lower-case vocabulary, and joined back by word.
    """
    tokens = posts.select(key, F.posexplode(_tokens(col)).alias("i", "word"))
    tags = tag_words(tokens.select("word").distinct()).select("word", "result")
    return tokens.join(tags, "word").select(key, "i", "word", "result")


def annotate_tokens(posts: DataFrame, col: str = "data.title", key: str = "post_id") -> DataFrame:
    """Add ``pos``, the tag and word of every token of ``col``, to each post.

    Posts with a NULL or blank title get an empty array. Each post's tokens
    are gathered back in token order; a post is one group, bounded by its title.
    """
    per_post = (tag_tokens(posts, col, key).groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct("i", "result", "word"))).alias("_t"))
                .select(key, F.transform("_t", lambda t: F.struct(
                    t["result"].alias("result"),
                    F.create_map(F.lit("word"), t["word"]).alias("metadata"))).alias("pos")))
    empty = F.array().cast(POS_TYPE)
    return (posts.join(per_post, key, "left")
            .withColumn("pos", F.coalesce(F.col("pos"), empty)))


def annotate_with(posts: DataFrame, tagger: Callable[[list[str]], list[str]],
                  col: str = "data.title", key: str = "post_id") -> DataFrame:
    """Annotate with a caller's tagger (tokens in, one tag per token out), run
    over Arrow batches of posts with ``mapInPandas``."""
    src = posts.select(key, F.col(col).alias("_text"))
    schema = T.StructType([src.schema[key], T.StructField("pos", POS_TYPE)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re
        for pdf in batches:
            out = []
            for text in pdf["_text"]:
                toks = [t for t in re.split(r"[ \t\n\r\f\v]+", text or "") if t]
                tags = tagger(toks) if toks else []
                out.append([{"result": g, "metadata": {"word": w}} for w, g in zip(toks, tags)])
            yield pd.DataFrame({key: pdf[key], "pos": out})

    return posts.join(src.mapInPandas(run, schema), key, "left")


def proper_noun_counts(annotated: DataFrame) -> DataFrame:
    """Occurrences of each word tagged NNP or NNPS in annotated posts, without the punctuation around it."""
    tags = annotated.select(F.explode("pos").alias("a"))
    return (tags.where(F.col("a.result").isin(list(PROPER_NOUN_TAGS)))
            .groupBy(_bare(F.col("a.metadata")["word"]).alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def count_proper_nouns(posts: DataFrame, col: str = "data.title") -> DataFrame:
    """Occurrences of each word tagged NNP or NNPS, without the punctuation around it.

    Tokens are counted before they are tagged, so only distinct ones are
    shuffled and joined.
    """
    counted = (posts.select(F.explode(_tokens(col)).alias("word")).groupBy("word")
               .agg(F.count(F.lit(1)).alias("occurrences")))
    return (tag_words(counted).where(F.col("result").isin(list(PROPER_NOUN_TAGS)))
            .groupBy(F.col("bare").alias("word")).agg(F.sum("occurrences").alias("occurrences")))


# ---------------------------------------------------------------- jobs over a table folder

def word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(read_table(spark, root, "forum_posts"))


def annotate_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return annotate_tokens(read_table(spark, root, "forum_posts")).select(
        "post_id", F.col("data.title").alias("title"), "pos")


def proper_noun_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return count_proper_nouns(read_table(spark, root, "forum_posts"))


WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split_regex(data.title, '[ \t\n\r\f\v]+')) AS word
      FROM forum_posts WHERE data.title IS NOT NULL)
GROUP BY word
"""
