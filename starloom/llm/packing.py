"""Packing token ids into training windows of a fixed capacity.

Each document's ids, closed by an end id, are cut into full windows and a rest.
The rests are dealt into windows by multiway differencing (Karmarkar-Karp): a
partial partition holds one load per window; the two partitions whose loads
differ most are merged, the heaviest load of one with the lightest of the
other, until one partition is left. If its heaviest window exceeds the
capacity, the rests are dealt again into one window more.

A task packs the rows it reads, in blocks of a bounded number of ids, so
nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pretokens import byte_level_ids

CAPACITY = 1024
END_ID = 0
#: Windows that are balanced against each other.
BLOCK_WINDOWS = 256
#: Rests are cut into pieces of at most this share of a window, so that windows can be filled evenly.
PIECE_SHARE = 4

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, 0 to ``windows - 1``, of each item by multiway differencing."""
    n = len(sizes)
    if windows == 1 or not n:
        return np.zeros(n, np.int64)
    # A partition lists its used bins as (-load, name), the heaviest first. A bin is named by an item
    # or, from n on, by a merge of two bins.
    merged: list[tuple[int, int]] = []
    heap = [(-size, item, [(-size, item)]) for item, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    order = n
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        # The other's heaviest bins fill empty windows; its lightest join the lightest of the first.
        shared = max(0, len(one) + len(other) - windows)
        both = one[:len(one) - shared] + other[:len(other) - shared]
        for (load, bin_), (more, more_bin) in zip(one[len(one) - shared:], reversed(other[len(other) - shared:])):
            both.append((load + more, n + len(merged)))
            merged.append((bin_, more_bin))
        both.sort()
        spread = both[0][0] - (both[-1][0] if len(both) == windows else 0)
        heapq.heappush(heap, (spread, order, both))
        order += 1
    window = np.zeros(n + len(merged), np.int64)
    window[[bin_ for _, bin_ in heap[0][2]]] = np.arange(len(heap[0][2]))
    for k in range(len(merged) - 1, -1, -1):
        window[list(merged[k])] = window[n + k]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, no window over ``capacity`` and hardly more windows than needed."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes).max(initial=0) <= capacity:
            return window
        windows += 1


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the token ids of every text, each with its place in a training sequence.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers, ``start``
    the position in the document and ``offset`` that in the sequence. NULL and
    empty texts are the end id alone. Repeated rows are packed as often as they
    occur; a NULL id stays NULL. ``tokenizer_file`` must lie at the same path
    on every machine.
    """

    def pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_ids(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        piece = max(1, capacity // PIECE_SHARE)
        full: list[tuple] = []
        rests: list[tuple] = []
        full_ids = rest_ids = 0

        def frame(rows: list[tuple]) -> pd.DataFrame:
            found = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return found.astype({"doc_id": "Int64"})

        def packed_rests() -> pd.DataFrame:
            nonlocal sequence
            window = fill_windows(np.array([row[2] for row in rests]), capacity)
            used = np.zeros(window.max() + 1, np.int64)
            rows = []
            for row, at in zip(rests, window.tolist()):
                rows.append((*row, sequence + at, int(used[at])))
                used[at] += row[2]
            sequence += len(used)
            return frame(rows)

        for batch in batches:
            for key, body in zip(batch["doc_id"], batch["text"]):
                key = None if pd.isna(key) else int(key)
                ids = np.append(encoder.ids(body), END_ID).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    full.append((key, start, capacity, ids[start:start + capacity].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                for start in range(whole, len(ids), piece):
                    part = ids[start:start + piece]
                    rests.append((key, start, len(part), part.tobytes(), len(ids)))
                full_ids += whole
                rest_ids += len(ids) - whole
                if full_ids >= BLOCK_WINDOWS * capacity:
                    yield frame(full)
                    full, full_ids = [], 0
                if rest_ids >= BLOCK_WINDOWS * capacity:
                    yield packed_rests()
                    rests, rest_ids = [], 0
        if full:
            yield frame(full)
        if rests:
            yield packed_rests()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(pack_rows, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                     capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each row of ``documents`` lies, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file, capacity=capacity)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
