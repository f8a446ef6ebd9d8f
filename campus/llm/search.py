"""Exact top-k search by distributed histogram selection.

Vectors are packed into blocks, and every block of queries meets every block
of candidates once in each pass. Candidate blocks lie in regions, and a query
block is copied once for each region, not for each candidate block, so copies
stay few when the table grows. The first passes only count scores: their
histograms, added up over all blocks, locate each query's k-th best score to
within one bin, and each pass splits that bin further until it is a single
score. The last pass returns the candidates that reach it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus.llm.tables import write_table

SCALE = 256
TOP = 5
QUERY_STEP = 50
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
REGION_BLOCKS = 64
BIN_BITS = 12


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component; other rows are left out.

    A vector takes part if it has components and all of them are finite.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select("vec_id", F.size("embedding").alias("width"),
                    F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("vector")))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point where that is exact too."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    bound = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    for kind, exact_below in ((np.float32, 2 ** 24), (np.float64, 2 ** 53)):
        if bound < exact_below:
            return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)
    return a @ b.T


def best_places(scores: np.ndarray, k: int, lowest: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` best scores and all that equal the last of them."""
    least = np.full((len(scores), 1), lowest + 1)
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k, None])
    return np.nonzero(scores >= least)


def scored_pairs(batches):
    """For each pair of blocks: the queries' ids and floors, the candidates' ids and the scores.

    A query's own row and scores below its floor hold the lowest long.
    """
    lowest = np.iinfo(np.int64).min
    for batch in batches:
        for i in range(batch.num_rows):
            queries, candidates = batch.column("queries")[i].values, batch.column("candidates")[i].values
            ids, others = queries.field("vec_id").to_numpy(), candidates.field("vec_id").to_numpy()
            floors = queries.field("floor").to_numpy()
            scores = inner_products(matrix(queries.field("vector")), matrix(candidates.field("vector")))
            scores[(ids[:, None] == others[None, :]) | (scores < floors[:, None])] = lowest
            yield ids, others, scores, lowest


def top_k_search(vectors: DataFrame, is_query, k: int = TOP) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query row.

    ``vectors`` has vec_id (unique) and vector (array of longs) from
    ``whole_vectors``; ``is_query`` selects the queries. Candidates are all
    other rows of the same width. Returns query_id, rank, vec_id and score; ties
    go to the smaller vec_id, and a query with fewer candidates gets them all.
    An empty table gives an empty result.
    """
    vectors = write_table(vectors.withColumn("is_query", is_query), "vectors")
    rows, queries, widest, largest = vectors.agg(
        F.count("*"), F.count_if("is_query"), F.max("width"),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    if not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    query_blocks, candidate_blocks = math.ceil(queries / QUERY_BLOCK), math.ceil(rows / CANDIDATE_BLOCK)
    # Few enough regions for few copies of the queries, but work for every core.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    regions = min(candidate_blocks, max(4 * cores, math.ceil(candidate_blocks / REGION_BLOCKS)))
    narrow = next(kind for kind, bits in (("short", 15), ("int", 31), ("long", 64)) if largest < 2 ** bits)
    vectors = vectors.withColumn("vector", F.col("vector").cast(f"array<{narrow}>"))

    def block_of(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    candidates = write_table(
        vectors.groupBy("width", block_of(candidate_blocks).alias("candidate_block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("candidates"))
        .select("width", (F.col("candidate_block") % regions).alias("region"), "candidates"), "candidates")

    def pairs(floors: DataFrame) -> DataFrame:
        packed = (floors.groupBy("width", block_of(query_blocks).alias("query_block"))
                  .agg(F.collect_list(F.struct("vec_id", "floor", "vector")).alias("queries"))
                  .withColumn("region", F.explode(F.sequence(F.lit(0), F.lit(regions - 1)))))
        # Spark takes the copied blocks for as small as one copy, and would broadcast them all.
        return packed.hint("merge").join(candidates, ["width", "region"]).select("queries", "candidates")

    def count_bins(shift):
        def count(batches):
            for ids, _, scores, lowest in scored_pairs(batches):
                # Bins below a block's own k-th score can't hold the k-th score of all blocks.
                query, column = best_places(scores, k, lowest)
                found, n = np.unique(np.stack([ids[query], scores[query, column] >> shift]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0]), pa.array(found[1]), pa.array(n.astype(np.int64))], names=["vec_id", "bin", "n"])
        return count

    def best_rows(batches):
        for ids, others, scores, lowest in scored_pairs(batches):
            query, column = best_places(scores, k, lowest)
            order = np.lexsort((others[column], -scores[query, column], query))
            query, column = query[order], column[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, column = query[first], column[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(others[column]), pa.array(scores[query, column])],
                names=["query_id", "vec_id", "score"])

    # Every score lies within this many bits.
    bits = max(1, math.ceil(math.log2(max(2, widest * largest * largest + 1))) + 1)
    floors = vectors.filter("is_query").select("vec_id", "width", "vector", F.lit(-2 ** 63 + 1).alias("floor"))
    for shift in range(max(0, bits - BIN_BITS), -BIN_BITS, -BIN_BITS):
        shift = max(0, shift)
        counts = (pairs(floors).mapInArrow(count_bins(shift), "vec_id long, bin long, n long")
                  .groupBy("vec_id", "bin").agg(F.sum("n").alias("n")))
        from_top = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("so_far", F.sum("n").over(from_top)).filter(F.col("so_far") >= k)
                   .groupBy("vec_id").agg(F.shiftleft(F.max("bin"), shift).alias("reached")))
        floors = write_table(floors.join(reached, "vec_id", "left").select(
            "vec_id", "width", "vector", F.coalesce("reached", "floor").alias("floor")), "floors")
        if shift == 0:
            break
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(floors).mapInArrow(best_rows, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best matches of every 50th embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k_search(vectors, F.col("vec_id") % QUERY_STEP == 0)
