import math
import random

from pyspark.sql import functions as F

from campus.llm.search import top_k_search, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_results_equal_a_full_sort(spark):
    rng = random.Random(11)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)], "x") for i in range(300)]
    rows += [(i, [0.5] * 8, "x") for i in range(300, 400)]
    rows += [(400, None, "x"), (401, [None] + [1.0] * 7, "x"), (402, [math.nan] * 8, "x"), (403, [math.inf] * 8, "x"),
             (404, [], "x"), (405, [0.25, 0.5], "x"), (410, [1.0, 1.0], "x"), (420, [3e4] * 8, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in top_k_search(whole_vectors(frame), F.col("vec_id") % 10 == 0, k=4)
           .orderBy("query_id", "rank").collect()]
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in frame.collect()
             if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for query in (q for q in exact if q % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), i) for i, v in exact.items()
                        if i != query and len(v) == len(exact[query]))[:4]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert got == sorted(want)


def test_no_queries_and_no_rows(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, [1.0], "x")], SCHEMA))
    assert top_k_search(vectors, F.col("vec_id") == 2).count() == 0
    assert top_k_search(vectors, F.col("vec_id") == 1).count() == 0
    assert top_k_search(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_of_query_blocks_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([(i, [i / 50, 0.5], "x") for i in range(50)], SCHEMA)
    top_k_search(whole_vectors(frame), F.col("vec_id") % 10 == 0).explain()
    assert "Broadcast" not in capsys.readouterr().out
