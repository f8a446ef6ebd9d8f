"""Finding benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity with it, so
whole documents can't be compared. Items are therefore partitioned by size, and
for each size the documents are cut into overlapping windows that are just
larger than the items. MinHash values of a window and an item that agree make
the item a candidate; the share of its shingles that the whole document holds
decides.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.llm.shingles import reseeded, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
CONTAINED = 0.8
# An item with 80 % of its shingles in a window agrees in none of these about once in 10,000 cases,
# a verbatim one about once in 400,000.
FUNCTIONS = 32
ITEMS_AT_ONCE = 50_000
FILTER_BITS = 20


class ItemIndex:
    """MinHash values of benchmark items by size class, and their full shingle sets.

    Class ``c`` holds items with more than ``2 ** (c - 1)`` and up to ``2 ** c``
    shingles. Its windows are three blocks of half that size, so every run of
    ``2 ** c`` shingles lies inside one.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array, length: int):
        hashes, starts = shingle_hashes(*word_hashes(texts), length)
        self.ids, self.sets, by_class = [], [], {}
        for item, start, end in zip(ids.to_pylist(), starts, starts[1:]):
            if end > start:
                shingles = np.unique(hashes[start:end])
                by_class.setdefault(max(1, math.ceil(math.log2(len(shingles)))), []).append(len(self.ids))
                self.ids.append(item)
                self.sets.append(shingles)
        self.classes = {}
        for size, items in sorted(by_class.items()):
            values = np.array([[reseeded(self.sets[i], f).min() for f in range(FUNCTIONS)] for i in items])
            order = np.argsort(values, axis=None)
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[(values >> np.uint64(64 - FILTER_BITS)).reshape(-1)] = True
            self.classes[size] = values.reshape(-1)[order], np.repeat(items, FUNCTIONS)[order], seen

    def candidates(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first shingle, last shingle) of the windows that agree with an item."""
        if not self.classes or not len(hashes):
            return []
        size = min(self.classes) - 1
        blocks = np.arange(0, len(hashes), 1 << size)
        lowest = np.array([np.minimum.reduceat(reseeded(hashes, f), blocks) for f in range(FUNCTIONS)])
        found = set()
        for wanted, (values, items, seen) in self.classes.items():
            while size < wanted - 1:
                if lowest.shape[1] % 2:
                    lowest = np.concatenate([lowest, lowest[:, -1:]], axis=1)
                lowest = np.minimum(lowest[:, ::2], lowest[:, 1::2])
                size += 1
            window = lowest.copy()
            for ahead in (1, 2):
                np.minimum(window[:, :-ahead], lowest[:, ahead:], out=window[:, :-ahead])
            function, place = np.nonzero(seen[window >> np.uint64(64 - FILTER_BITS)])
            value = window[function, place]
            first, last = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
            for at, i, j in zip(place[last > first], first[last > first], last[last > first]):
                found.update((int(item), int(at) << size, int(at + 3) << size) for item in items[i:j])
        return sorted(found)

    def search(self, texts: pa.Array, length: int, contained: float) -> dict[tuple[int, int], float]:
        """The share of the item's shingles for each text row and item that reach ``contained``."""
        hashes, starts = shingle_hashes(*word_hashes(texts), length)
        shares = {}
        # Texts lie one after another, so a window may touch several of them.
        for item, first, last in self.candidates(hashes):
            for row in range(np.searchsorted(starts, first, side="right") - 1, np.searchsorted(starts, last)):
                if row < len(texts) and (row, item) not in shares:
                    shares[row, item] = np.isin(self.sets[item], hashes[starts[row]:starts[row + 1]]).mean()
        return {pair: float(share) for pair, share in shares.items() if share >= contained}


def item_indexes(benchmark: DataFrame, length: int) -> list:
    """Indexes of all benchmark items, a bounded number in each, as broadcasts."""
    items = benchmark.select("item_id", "text").dropna()
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = ItemIndex(part["item_id"], pa.concat_arrays(part["text"].chunks or [pa.array([], pa.string())]), length)
        found.append(benchmark.sparkSession.sparkContext.broadcast(index))
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, length: int = SHINGLE_WORDS,
                         contained: float = CONTAINED) -> DataFrame:
    """The benchmark items that documents contain: doc_id, item_id and contained.

    ``contained`` is the share of the item's distinct runs of ``length`` words
    that the whole document has; pairs below the threshold are left out. An item
    with fewer words is one run, so only a document with just these words has it.
    Null and empty texts and items match nothing. Rows with the same id are
    searched one by one.
    """
    def search_in(index):
        def search(batches):
            for batch in batches:
                for part in text_slices(batch):
                    shares = index.value.search(part.column("text"), length, contained)
                    rows = pa.array([row for row, _ in shares], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(rows), pa.array([index.value.ids[i] for _, i in shares], pa.int64()),
                         pa.array(list(shares.values()), pa.float64())], names=["doc_id", "item_id", "contained"])
        return search

    read = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [read.mapInArrow(search_in(index), "doc_id long, item_id long, contained double")
             for index in item_indexes(benchmark, length)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, length: int = SHINGLE_WORDS,
                            contained: float = CONTAINED) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns kept."""
    def filter_by(index):
        def keep_clean(batches):
            for batch in batches:
                for part in text_slices(batch):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[[row for row, _ in index.value.search(part.column("text"), length, contained)]] = False
                    yield part.filter(pa.array(clean))
        return keep_clean

    for index in item_indexes(benchmark, length):
        docs = docs.mapInArrow(filter_by(index), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark table."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
