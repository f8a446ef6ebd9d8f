"""Near-duplicate documents by compressed MinHash registers.

Each text's word shingles are sketched in 128 registers of 16 bits: the leading
zeros of the bucket's lowest hash and the bits that follow. Four neighbouring
registers are a band. Documents that share a band are candidates: two texts with
a similarity of 0.8 miss each other in all 32 bands about once in 20 million
times. The registers then give an estimate of the similarity, and the full
shingle sets decide. In each band's groups, all documents are first compared with
a few centres. Those that share a band but are not connected yet are then compared
if their rarest shingles allow them to be similar.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.llm.shingles import mix, reseeded, shingle_hashes, text_slices, word_hashes
from campus.llm.tables import small_or_shuffled, with_unique_key, write_table
from campus.operators.graph import connected_components

SHINGLE_WORDS = 4
# Two documents are linked if 100 times the common shingles are at least this many times all their shingles.
SIMILAR_PERCENT = 80
REGISTERS = 128
FIRST_ROUNDS = 8
MANTISSA_BITS = 10
# The chance that two different hashes get the same register.
COLLISION = 0.18 / 2 ** MANTISSA_BITS
# An estimate this far below the threshold is over four standard deviations off.
MARGIN = 4.1 * math.sqrt(0.8 * 0.2 / REGISTERS)
EMPTY = np.iinfo(np.uint64).max
# Shingle frequencies are counted in this many buckets, which bounds what is broadcast.
FREQUENCY_BUCKETS = 1 << 20
KEYS_AT_ONCE = 1 << 18


def lowest_in_buckets(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The lowest hash in each of the buckets that a set's elements fall into.

    ``rows`` names the set of each hash. Buckets left empty are filled in further
    rounds with new hashes, and in the end each from a hash function of its own.
    So a small set fills all buckets, and two sets agree in a bucket with the
    probability of their Jaccard similarity.
    """
    lowest = np.full((n, REGISTERS), EMPTY)
    for number in range(FIRST_ROUNDS):
        drawn = reseeded(hashes, number)
        found = np.full((n, REGISTERS), EMPTY)
        np.minimum.at(found.reshape(-1), rows * REGISTERS + (drawn & np.uint64(REGISTERS - 1)).astype(np.int64),
                      drawn >> np.uint64(7))
        lowest = np.where(lowest == EMPTY, found, lowest)
        partly = (lowest == EMPTY).any(axis=1)[rows]
        hashes, rows = hashes[partly], rows[partly]
        if not len(rows):
            return lowest
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    for bucket in range(REGISTERS):
        drawn = np.minimum.reduceat(reseeded(hashes, FIRST_ROUNDS + bucket), firsts) >> np.uint64(7)
        own = rows[firsts]
        lowest[own, bucket] = np.where(lowest[own, bucket] == EMPTY, drawn, lowest[own, bucket])
    return lowest


def compress(lowest: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, in 16 bits for each register."""
    exponent = np.frexp(lowest.astype(np.float64))[1]
    shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (lowest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    return ((57 - exponent).astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype("<u2")


def shingle_sets(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's set starts."""
    hashes, starts = shingle_hashes(*word_hashes(batch.column("text")), length)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(starts))
    for start, end in zip(starts, starts[1:]):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=batch.num_rows))])


def sketch(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a key of the whole set (two longs) and 32 bands of four registers."""
    def sketch_batches(batches):
        for batch in batches:
            for part in text_slices(batch):
                hashes, starts = shingle_sets(part, length)
                sizes = np.diff(starts)
                rows = np.repeat(np.arange(part.num_rows), sizes)
                bands = compress(lowest_in_buckets(hashes, rows, part.num_rows)).view("<i8")
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (hashes, mix(hashes))]
                keys = [pa.array((x[starts[1:]] - x[starts[:-1]]).view(np.int64)) for x in sums]
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes.astype(np.int64)), *keys,
                     pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)))],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>")


def register_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of the sets behind each row of ``a`` and ``b``."""
    return (np.count_nonzero(a == b, axis=1) / REGISTERS - COLLISION) / (1 - COLLISION)


def centre_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs of a document (a) and a centre (b) that share a band.

    The centres of each band's groups are the smallest and the largest id and one
    picked by hash. These pairs connect most of a large group of near copies, and
    their number grows in proportion to it. ``unconnected_pairs`` finds the rest.
    Two documents make one pair at most, also if each is a centre of the other.
    """
    bands = sketches.select("doc_id", F.posexplode("bands").alias("band", "registers"))
    centres = (bands.groupBy("band", "registers")
               .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                    F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("picked"))
               .filter(F.col("first") != F.col("last")))
    return (bands.join(centres, ["band", "registers"])
            .select("doc_id", F.explode(F.array_distinct(F.array("first", "last", "picked"))).alias("centre"))
            .filter(F.col("doc_id") != F.col("centre"))
            .groupBy(F.least("doc_id", "centre").alias("low"), F.greatest("doc_id", "centre").alias("high"))
            .agg(F.min("centre").alias("b"))
            .select(F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("a"), "b"))


def similar_by_registers(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop pairs whose registers rule out that the sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("bands").alias(f"bands_{side}")), side)

    def estimate(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(c).flatten().to_numpy().view("<u2").reshape(-1, REGISTERS)
                    for c in ("bands_a", "bands_b"))
            yield batch.select(["a", "b"]).filter(
                pa.array(register_similarity(a, b) >= SIMILAR_PERCENT / 100 - MARGIN))

    return pairs.select("a", "b", "bands_a", "bands_b").mapInArrow(estimate, "a long, b long")


def open_documents(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """doc_id and component of the documents that share a band with another component.

    ``components`` has id and component; other documents are alone.
    """
    members = write_table(
        sketches.join(components, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"),
                F.posexplode("bands").alias("band", "registers")), "members")
    # The centres have covered all pairs of groups of three.
    groups = small_or_shuffled(
        members.groupBy("band", "registers")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("n > 3 AND low < high").select("band", "registers"))
    return members.join(groups, ["band", "registers"], "left_semi").select("doc_id", "component").distinct()


def collect_sets(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The shingle sets of the documents in ``chosen``, with its other columns."""
    kept = [c for c in chosen.columns if c != "doc_id"]

    def collect(batches):
        for batch in batches:
            for part in text_slices(batch):
                hashes, starts = shingle_sets(part, length)
                sets = pa.array([hashes[i:j].tobytes() for i, j in zip(starts, starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", *kept)), sets],
                                                 names=["doc_id", *kept, "shingles"])

    schema = ", ".join(f"{c} long" for c in ("doc_id", *kept)) + ", shingles binary"
    return write_table(docs.select(F.col("doc_id").cast("long"), "text").join(small_or_shuffled(chosen), "doc_id")
                       .select("doc_id", *kept, "text").mapInArrow(collect, schema), "shingle-sets")


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How many of ``sets`` hold a shingle, counted by hash in a fixed number of buckets."""
    def count(batches):
        totals = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                # A set holds each shingle once, but two of them may share a bucket.
                np.add.at(totals, frequency_buckets(np.frombuffer(shingles.as_buffer(), dtype="<u8")), 1)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    counts = (sets.select("shingles").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
    totals[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return totals


def frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def unconnected_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar enough.

    ``sets`` has doc_id, component and shingles. Each set is sorted by the frequency of
    its shingles, rarest first. The first shingle that two similar sets share must
    have enough others behind it in both, so only the rarest ones of each set are
    keys. Text that many documents share comes last and makes no pairs. In each
    key's group, the members outside its largest component are compared with all.
    """
    frequency = sets.sparkSession.sparkContext.broadcast(count_shingles(sets))

    def rarest(batches):
        for batch in batches:
            found, size = [], 0
            for doc_id, component, shingles in zip(*(batch.column(c) for c in ("doc_id", "component", "shingles"))):
                shingles = np.frombuffer(shingles.as_buffer(), dtype="<u8")
                n = len(shingles)
                # A similar set has at least ``percent`` of this one's shingles.
                keys = n - -(-percent * n // 100) + 1
                order = np.lexsort((shingles, frequency.value[frequency_buckets(shingles)]))[:keys]
                about = np.array([[doc_id.as_py()], [component.as_py()], [n]])
                found.append(np.vstack([np.repeat(about, keys, axis=1), shingles[order].view(np.int64), n - np.arange(keys)]))
                size += keys
                if size > KEYS_AT_ONCE:
                    yield key_batch(found)
                    found, size = [], 0
            if found:
                yield key_batch(found)

    def key_batch(found):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)],
                                          names=["doc_id", "component", "n", "shingle", "behind"])

    def enough(behind, *sizes):
        return (100 + percent) * F.col(behind) >= percent * sum(map(F.col, sizes))

    keys = write_table(sets.mapInArrow(rarest, "doc_id long, component long, n long, shingle long, behind long"), "keys")
    shared = (keys.groupBy("shingle")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
              .filter("low < high").select("shingle", "least"))
    keys = write_table(keys.join(shared, "shingle").filter(enough("behind", "n", "least")).drop("least"), "shared-keys")
    largest = (keys.groupBy("shingle", "component").agg(F.count("*").alias("members")).groupBy("shingle")
               .agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("components"))
               .filter("components > 1").select("shingle", "largest"))
    outside = (keys.join(largest, "shingle").filter("component != largest")
               .select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "n", "behind"))))
    return (keys.join(outside, "shingle")
            .filter((F.col("component") != F.col("other_component")) & enough("behind", "n", "other_n")
                    & enough("other_behind", "n", "other_n"))
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def verify(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype="<u8") for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(verify, "a long, b long")


def connecting_links(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same documents.

    ``links`` has documents (a) with their centres (b), a few for each band at most.
    A document keeps the link to its smallest centre, and its other centres are
    linked to that one. A large group shares its centres, so about one link is left
    for each of its documents.
    """
    return (links.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("centres"))
            .select(F.col("least").alias("a"), F.explode(F.array_append("centres", F.col("a"))).alias("b"))
            .filter("a != b").distinct())


def linked_components(links: DataFrame) -> DataFrame:
    """The component of each document that has a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def group_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` has doc_id (unique) and text. Returns doc_id, n_shingles (distinct
    runs of ``length`` words; a shorter text is one run), component_id (the
    smallest doc_id that can be reached over links) and kept, true for that
    document. Texts without words are linked with nothing, as are rows without
    an id, which are kept. Equal shingle sets are compared once, so copies cost
    no pairs.
    """
    sketches = write_table(sketch(docs, length), "sketches")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["n_shingles", "key_1", "key_2"]
    classes = write_table(filled.groupBy(*key).agg(F.min("doc_id").alias("first_copy"),
                                                   F.first("bands").alias("bands")), "classes")
    distinct = classes.select(F.col("first_copy").alias("doc_id"), "bands")
    pairs = write_table(similar_by_registers(centre_pairs(distinct), distinct), "pairs")
    paired = collect_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), length)
    links = write_table(connecting_links(verified_links(pairs, paired, percent)), "links")
    still_open = collect_sets(docs, open_documents(distinct, linked_components(links)), length)
    more = write_table(unconnected_pairs(still_open, percent), "more-pairs")
    components = linked_components(links.unionByName(
        write_table(verified_links(more, still_open, percent), "more-links")))
    of_class = (classes.join(components, F.col("first_copy") == F.col("id"), "left")
                .select(*(F.col(c).alias(f"class_{c}") for c in key),
                        F.coalesce("component", "first_copy").alias("component_id")))
    same = [F.col(c) == F.col(f"class_{c}") for c in key]
    return (sketches.drop("bands").join(of_class, [*same, F.col("n_shingles") > 0, F.col("doc_id").isNotNull()], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each_group(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without those that ``groups`` doesn't keep, all columns unchanged.

    ``key`` names the column of ``docs`` that ``groups`` has as doc_id.
    """
    left_out = small_or_shuffled(groups.filter("NOT kept").select(F.col("doc_id").alias("left_out_id")).distinct())
    return docs.join(left_out, docs[key] == left_out["left_out_id"], "left_anti")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, all columns unchanged.

    Each row is a document of its own, also if its id is null or repeated. Texts
    without words all stay.
    """
    keyed, key = with_unique_key(docs)
    groups = group_near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    return one_of_each_group(keyed, groups, key).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
