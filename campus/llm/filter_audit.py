"""How the filters of a corpus overlap, in every order in which they can run.

Documents are numbered by part and id. For each filter and part there are sorted
lists of the numbers that fail it, cut into ranges of a fixed width. What a
filter removes after others is the difference between its list and the union of
theirs. These merges run range by range, and only the sizes are added up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus.llm.shingles import text_slices
from campus.llm.tables import BROADCAST_ROWS, small_or_shuffled, with_running_total, write_table

TEXT_FILTERS = ("A", "B", "C", "D", "E")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SPACE = re.compile(rb"\s")
# Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))

# Documents in one range, which bounds every list.
RANGE = 1 << 16
BLOCK_BYTES = 1 << 20
# Groups of equal texts above this size are few enough to broadcast in any corpus.
COMMON_COPIES = 100_000


def word_counts(text: bytes) -> tuple[int, int]:
    """Words between ASCII white space, and how many of them differ.

    Long texts are read in blocks, of which only the words' hashes are kept.
    """
    if len(text) <= BLOCK_BYTES:
        words = text.split()
        return len(words), len(set(words))
    n, start, hashes = 0, 0, []
    while start < len(text):
        space = SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        words = text[start:end].split()
        n += len(words)
        hashes.append(np.unique(np.fromiter(map(hash, words), np.int64, len(words))))
        start = end
    return n, len(np.unique(np.concatenate(hashes)))


def failed_by_text(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is too short, repeats its words, shouts, or holds symbols."""
    words, different = word_counts(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return (words < LEAST_WORDS, 100 * different < LEAST_DISTINCT_PERCENT * words,
            100 * capitals > MOST_CAPITALS_PERCENT * characters, len(text.translate(None, SYMBOLS)) < len(text))


def with_first_copy(texts: DataFrame) -> DataFrame:
    """Add ``first_id``: the smallest doc_id with the same digest, null for a text that stands alone.

    Groups of copies are broadcast if their count allows it. Otherwise only the
    largest are, so that no task gets all rows of one text; the rest is shuffled.
    """
    groups = write_table(texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
                         .filter("copies > 1"), "copies")
    if groups.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(groups), "digest", "left").drop("copies")
    common, rare = groups.filter(F.col("copies") > COMMON_COPIES), groups.filter(F.col("copies") <= COMMON_COPIES)
    return (texts.join(F.broadcast(common), "digest")
            .unionByName(texts.join(F.broadcast(common), "digest", "left_anti").join(rare, "digest", "left"))
            .drop("copies"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which filters each document fails, with its part and labels.

    ``docs`` has doc_id, text and source, ``labels`` has doc_id, quality and toxic.
    Returns doc_id, part (the source; an empty string for null), one boolean for
    each of ``TEXT_FILTERS``, good and toxic. A null text counts as empty. The
    last filter fails copies of a text with a smaller doc_id; rows that share
    the smallest id all pass it, and so do rows without an id. With several
    labels for one document, one that says good or toxic is enough.
    """
    def check(batches):
        for batch in batches:
            for rows in text_slices(batch):
                texts = [text or b"" for text in rows.column("text").to_pylist()]
                failed = np.array([failed_by_text(text) for text in texts], dtype=bool)
                digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), *map(pa.array, failed.T), pa.array(digests, pa.binary())],
                    names=["doc_id", "part", *TEXT_FILTERS[:4], "digest"])

    texts = write_table(
        docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                    F.col("text").cast("binary").alias("text"))
        .mapInArrow(check, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary"),
        "text-checks")
    marked = small_or_shuffled(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        .filter("good OR toxic"))
    is_copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return (with_first_copy(texts).join(marked, "doc_id", "left")
            .select("doc_id", "part", *TEXT_FILTERS[:4], is_copy.alias(TEXT_FILTERS[4]),
                    *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))))


def failing_lists(failed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Sorted lists of document numbers for each part and range of numbers.

    ``failed`` has doc_id, part and booleans: one for each of ``filters``, good and
    toxic. Each of these becomes a list column. ``documents`` counts the range's
    documents of the part. Numbers follow part and doc_id, so a part's documents
    lie together, and no list is longer than ``RANGE``.
    """
    lists = [*filters, "good", "toxic"]
    numbered = with_running_total(
        failed.select("part", "doc_id", *lists, F.lit(1).cast("long").alias("one_"),
                      F.monotonically_increasing_id().alias("row_")),
        ["part", "doc_id", "row_"], "one_", "number_")
    return write_table(
        numbered.groupBy("part", F.floor(F.col("number_") / RANGE).alias("range"))
        .agg(F.count("*").alias("documents"),
             *(F.sort_array(F.collect_list(F.when(F.col(c), F.col("number_")))).alias(c) for c in lists)),
        "failing-lists")


def places(wanted: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` belongs in ``numbers``, and whether it stands there.

    Both are sorted. The search skips the stretches between two wanted numbers.
    """
    at = np.searchsorted(numbers, wanted)
    found = np.zeros(len(wanted), dtype=bool)
    inside = at < len(numbers)
    found[inside] = numbers[at[inside]] == wanted[inside]
    return at, found


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The numbers in either of two sorted lists, sought from the shorter one."""
    if len(a) > len(b):
        a, b = b, a
    at, found = places(a, b)
    return np.insert(b, at[~found], a[~found])


def common_size(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(places(a, b)[1]))


def overlaps(lists: Sequence[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Sizes for every set of earlier filters and every further one.

    Yields the earlier filters as bits, the further filter's number, how many
    documents the earlier ones remove, and how many the further one removes in
    addition, fails again, and loses of the good and of the toxic ones. Steps in
    which all of these are 0 are left out.
    """
    removed = [np.zeros(0, dtype=np.int64)]
    for earlier in range(1, 1 << len(lists)):
        last = earlier.bit_length() - 1
        removed.append(union(removed[earlier ^ (1 << last)], lists[last]))
    for earlier, before in enumerate(removed):
        for number, failing in enumerate(lists):
            if earlier >> number & 1 or not len(before) + len(failing):
                continue
            new = failing[~places(failing, before)[1]]
            yield (earlier, number, len(before), len(new), len(failing) - len(new),
                   common_size(new, good), common_size(new, toxic))


def audit_filters(failing: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order of ``filters``.

    ``failing`` comes from ``failing_lists``. Returns part, filter_order (the names
    joined), step (from 1) and counts of documents: kept after the step, removed
    in it, redundant (failing, but removed earlier), unique_fails (failing no
    other filter), good_lost and toxic_lost (removed here), and shapley (removed
    by the filter, summed over all orders).
    """
    sizes = ["before", "removed", "redundant", "good_lost", "toxic_lost"]

    def merge(batches):
        for batch in batches:
            rows = []
            columns = [batch.column(c) for c in (*filters, "good", "toxic")]
            for i, part in enumerate(batch.column("part").to_pylist()):
                *lists, good, toxic = (c[i].values.to_numpy() for c in columns)
                rows += [(part, *sizes_) for sizes_ in overlaps(lists, good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows) if rows else [[]] * 8, [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 5])],
                names=["part", "earlier", "filter", *sizes])

    found = (failing.mapInArrow(merge, "part string, earlier int, filter int, " + ", ".join(f"{c} long" for c in sizes))
             .groupBy("part", "earlier", "filter").agg(*(F.sum(c).alias(c) for c in sizes)))
    steps = [{"filter_order": "".join(order), "step": step + 1, "filter": filters.index(order[step]),
              "earlier": sum(1 << filters.index(name) for name in order[:step])}
             for order in permutations(filters) for step in range(len(filters))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, earlier int>>")
    planned = (failing.groupBy("part").agg(F.sum("documents").alias("documents"))
               .select("part", "documents", F.inline(steps)))
    counted = planned.join(found, ["part", "earlier", "filter"], "left").na.fill(0, sizes)
    of_filter = Window.partitionBy("part", "filter")
    return counted.select(
        "part", "filter_order", "step", (F.col("documents") - F.col("before") - F.col("removed")).alias("kept"),
        "removed", "redundant",
        F.max(F.when(F.col("step") == len(filters), F.col("removed"))).over(of_filter).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(of_filter).alias("shapley"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five text filters over all documents, by source."""
    failed = failed_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return audit_filters(failing_lists(failed, TEXT_FILTERS), TEXT_FILTERS)
