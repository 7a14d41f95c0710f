"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles, so that texts sharing most shingles differ in few bits. Fingerprints
within ``max_bits`` of each other are linked and links are followed
transitively.

The links are found exactly, by joining a binary trie of the fingerprints with
itself. Pairs of trie nodes are walked down together; each pair carries the
bits in which its two paths already differ and is dropped as soon as they
exceed the budget.

To spread the trie, a fingerprint is cut into ``max_bits + 1`` fields. Two
fingerprints within the budget agree in at least one whole field, so one trie
per field and value, holding the fingerprints that share it, loses no link.
Subtries are independent and are dealt over the cluster. A task reports, for
each fingerprint, one link that joins it to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Characters of text whose shingle hashes are held at once.
SEGMENT = 1 << 20
#: Node pairs walked at once.
FRONTIER = 1 << 18


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` set each bit, lowest bit first."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        rows = hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return counts


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over A-Z lower-cased words; 0 without words."""
    counts, total, carried = np.zeros(64, np.int64), 0, []
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    start = 0
    while start < len(data):
        end = min(start + SEGMENT, len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        words = carried + data[start:end].split()
        start = end
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            edges = np.cumsum([len(word) + 1 for word in words]).tolist()
            starts = [0, *edges[:len(words) - shingle_words]]
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter(
                (digest(joined[a:b - 1], SEED) for a, b in zip(starts, edges[shingle_words - 1:])),
                np.uint64, len(starts))
            counts += _bit_counts(hashes)
            total += len(hashes)
            carried = words[len(words) - shingle_words + 1:]
        else:
            carried = words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``_fp``; the sign bit is the fingerprint's highest bit."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("_fp", fingerprints(F.col(text)))


class _Groups:
    """Disjoint sets over positions 0..n-1, the smallest position being the root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def settle(self) -> None:
        while True:
            up = self.root[self.root]
            if np.array_equal(up, self.root):
                return
            self.root = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            self.settle()
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))


def trie_groups(values: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """For sorted distinct uint64 ``values``, the position of each one's group.

    Values are grouped when they share their ``depth`` highest bits and are
    linked, directly or through others, by at most ``max_bits`` differing bits.
    A node of the trie is a range of ``values`` that share a prefix.

    Pairs are walked in bounded portions, the deepest first. Portions found
    later skip node pairs that already lie in one group, which keeps a dense
    cluster from costing the square of its size.
    """
    n = len(values)
    groups = _Groups(n)
    if n < 2:
        return groups.root
    top = values >> np.uint64(64 - depth)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], n]
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    # A portion: bit level, ranges [a0, a1) and [b0, b1), differing bits so far.
    work = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while work:
        level, a0, a1, b0, b1, off = work.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            work.append((level, *(x[half:] for x in (a0, a1, b0, b1, off))))
            work.append((level, *(x[:half] for x in (a0, a1, b0, b1, off))))
            continue
        groups.settle()
        changes = np.r_[0, np.cumsum(groups.root[1:] != groups.root[:-1])]
        done = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (groups.root[a0] == groups.root[b0])
        a0, a1, b0, b1, off = (x[~done] for x in (a0, a1, b0, b1, off))
        while level < 64 and 0 < len(a0) <= FRONTIER:
            bit = (values >> np.uint64(63 - level)) & np.uint64(1)
            ones = np.r_[0, np.cumsum(bit, dtype=np.int64)]
            a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            own = a0 == b0
            parts = [(a0, a_mid, b0, b_mid, off), (a_mid, a1, b_mid, b1, off),
                     (a0, a_mid, b_mid, b1, off + 1), (a_mid, a1, b0, b_mid, off + 1)]
            kept = []
            for k, (w, x, y, z, o) in enumerate(parts):
                good = (w < x) & (y < z) & (o <= max_bits)
                if k < 2:
                    good &= ~own | (x - w > 1)
                elif k == 3:
                    good &= ~own
                kept.append([column[good] for column in (w, x, y, z, o)])
            a0, a1, b0, b1, off = (np.concatenate(columns) for columns in zip(*kept))
            level += 1
        if level == 64:
            groups.link(a0, b0)
        elif len(a0):
            work.append((level, a0, a1, b0, b1, off))
    groups.settle()
    return groups.root


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` fingerprints whose links join all of ``fingerprints (_fp)`` within ``max_bits``."""
    fields = max_bits + 1
    width = 64 // fields

    def turned(fp: np.ndarray, field: np.ndarray) -> np.ndarray:
        by = (field * width).astype(np.uint64)
        return np.where(by > 0, (fp << by) | (fp >> ((np.uint64(64) - by) % np.uint64(64))), fp)

    def join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            tries = rows[["field", "key"]].to_numpy()
            last = (tries == tries[-1]).all(axis=1)
            rest = rows[last]
            if not last.all():
                yield links_of(rows[~last])
        if rest is not None:
            yield links_of(rest)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for field, part in rows.groupby("field"):
            fp = part["_fp"].to_numpy().view(np.uint64)
            value = turned(fp, np.full(len(fp), field))
            order = np.argsort(value)
            root = trie_groups(value[order], width, max_bits)
            own = part["_fp"].to_numpy()[order]
            linked = root != np.arange(len(root))
            found.append(pd.DataFrame({"a": own[linked], "b": own[root[linked]]}))
        return pd.concat(found)

    spread = fingerprints.select("_fp", F.explode(F.sequence(F.lit(0), F.lit(fields - 1))).alias("field"))
    key = F.expr(f"shiftrightunsigned(shiftleft(_fp, field * {width}), {64 - width})")
    return (spread.withColumn("key", key).repartition("field", "key")
            .sortWithinPartitions("field", "key").mapInPandas(join_tries, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links. NULL, empty and
    blank texts share the fingerprint 0, which links like any other. Repeated
    rows stay. A NULL id stays NULL and never names a component unless all ids
    of the component are NULL.
    """
    prints = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")),
                              "_text", shingle_words).select("doc_id", "_fp").checkpoint()
    distinct = prints.groupBy("_fp").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(near_links(distinct.select("_fp"), max_bits))
    members = distinct.join(groups.withColumnRenamed("node", "_fp"), "_fp", "left").withColumn(
        "component", F.coalesce("component", "_fp"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.join(smallest, "component").select("_fp", "component_id")
    return prints.join(labels, "_fp").select(
        "doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the document of smallest id from each near-duplicate group.

    Rows that repeat an id are one document and stay or go together. Rows
    without an id have none to give way to and stay.
    """
    groups = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
