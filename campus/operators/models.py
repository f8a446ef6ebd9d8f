"""Statistical models fitted with Spark: additive grade effects, a probation
risk classifier, student segments and course recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from campus.session import stored_step


def ridge_effects(rows: DataFrame, tolerance: float = 1e-7, max_rounds: int = 500):
    """Fit q ~ m + a[student] + b[course] by ridge regression.

    Minimises sum (q - m - a_s - b_c)^2 + sum a_s^2 + sum b_c^2 (m free).
    For fixed (m, b) the best student effect has the closed form
    a_s = sum over the student's rows of (q - m - b_c) / (n_s + 1), so the
    student block is eliminated exactly and the remaining symmetric
    positive-definite system in theta = (m, b) (its Schur complement),

        (G - Z' W Z) theta = (sum q, Q_c) - Z' W Q_s,

    is solved by conjugate gradients with a diagonal (Jacobi)
    preconditioner. Here Z holds k_sc, the rows of student s in course c,
    W = diag(1 / (n_s + 1)) and G the row counts.

    Everything runs on the (student, course) table of k_sc and point sums,
    built once with map-side partial aggregation: repeated rows collapse
    before the shuffle, and no student has more entries than there are
    courses. That table is partitioned by student and kept; a product with
    the matrix is one pass over it: the course vector is broadcast (one
    value per course), each student's weighted sum is a window on the
    student partitioning, and only per-course partial sums are shuffled. The course vectors
    are written once a round, so lineage stays one round deep. Stops
    when the residual norm falls below ``tolerance`` times its start.
    Returns (m, courses with n, q_sum and the effect b).
    """
    pairs = (rows.groupBy("student_id", "course_id")
             .agg(F.count(F.lit(1)).cast("double").alias("k"), F.sum("q").alias("qk"))
             .repartition("student_id").persist())
    per_student = Window.partitionBy("student_id")
    weight = 1.0 / (F.sum("k").over(per_student) + 1)

    def z_w_z(joined: DataFrame, student_sum) -> DataFrame:
        """Per course: sum over students of k_sc * W_s * (student_sum)_s."""
        v = student_sum.over(per_student) * weight
        return joined.withColumn("v", v).groupBy("course_id").agg(F.sum(F.col("k") * F.col("v")).alias("zv"))

    def times_matrix_part(head: float, vector: DataFrame) -> DataFrame:
        joined = pairs.join(F.broadcast(vector), "course_id")
        return z_w_z(joined, F.sum(F.col("k") * (F.lit(head) + F.col("p"))))

    per = pairs.groupBy("student_id").agg(F.sum("k").alias("ns"), F.sum("qk").alias("qs"))
    head = per.agg(F.sum("ns").alias("n"), F.sum(F.col("ns") * F.col("ns") / (F.col("ns") + 1)).alias("nnw"),
                   F.sum("qs").alias("q")).first()
    total_rows, d_m = head["n"], head["n"] - head["nnw"]
    diag = (pairs.withColumn("w", weight).groupBy("course_id")
            .agg(F.sum(F.col("k") * F.col("k") * F.col("w")).alias("kkw")))
    rhs = z_w_z(pairs, F.sum("qk"))
    state = (pairs.groupBy("course_id").agg(F.sum("k").alias("n"), F.sum("qk").alias("q_sum"))
             .join(rhs, "course_id").join(diag, "course_id")
             .select("course_id", "n", "q_sum", (F.col("n") + 1 - F.col("kkw")).alias("d"),
                     F.lit(0.0).alias("x"), (F.col("q_sum") - F.col("zv")).alias("r")))
    state = stored_step(state.withColumn("p", F.col("r") / F.col("d")), "course-vectors")
    start = state.agg(F.sum(F.col("r") * F.col("r")).alias("rr"),
                      F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz")).first()
    rhs_total = rhs.agg(F.sum("zv")).first()[0]
    x_m, r_m = 0.0, head["q"] - rhs_total
    p_m = r_m / d_m
    rz = r_m * r_m / d_m + start["rz"]
    rr0 = rr = r_m * r_m + start["rr"]
    rounds = 0
    while rr > (tolerance ** 2) * rr0:
        if rounds >= max_rounds:
            raise RuntimeError(f"course effects did not converge within {max_rounds} rounds")
        rounds += 1
        zv = times_matrix_part(p_m, state.select("course_id", "p"))
        step = stored_step(state.join(zv, "course_id").withColumn(
            "ap", F.col("n") * F.lit(p_m) + (F.col("n") + 1) * F.col("p") - F.col("zv")), "course-vectors")
        agg = step.agg(F.sum(F.col("n") * F.col("p")).alias("np"), F.sum("zv").alias("zv"),
                       F.sum(F.col("p") * F.col("ap")).alias("pap")).first()
        ap_m = total_rows * p_m + agg["np"] - agg["zv"]
        alpha = rz / (p_m * ap_m + agg["pap"])
        x_m += alpha * p_m
        r_m -= alpha * ap_m
        moved = step.select("course_id", "n", "q_sum", "d",
                            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                            (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"), "p")
        sums = moved.agg(F.sum(F.col("r") * F.col("r")).alias("rr"),
                         F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz")).first()
        rz_new = r_m * r_m / d_m + sums["rz"]
        rr = r_m * r_m + sums["rr"]
        beta = rz_new / rz
        p_m = r_m / d_m + beta * p_m
        state = moved.withColumn("p", F.col("r") / F.col("d") + F.lit(beta) * F.col("p"))
        rz = rz_new
    pairs.unpersist()
    return x_m, state.select("course_id", F.col("n").cast("bigint").alias("n"), "q_sum",
                             F.col("x").alias("b"))


def shrunk_effects(train: DataFrame, student_prior: float = 3.0, course_prior: float = 10.0):
    """One-pass additive effects for prediction: the global mean, each
    student's mean deviation shrunk toward 0 by ``student_prior`` pseudo-rows,
    and each course's mean deviation after the student effect, shrunk by
    ``course_prior``."""
    m = train.agg(F.avg("q")).first()[0]
    students = train.groupBy("student_id").agg(
        (F.sum(F.col("q") - F.lit(m)) / (F.count(F.lit(1)) + student_prior)).alias("a"))
    with_a = train.join(students, "student_id")
    courses = with_a.groupBy("course_id").agg(
        (F.sum(F.col("q") - F.lit(m) - F.col("a")) / (F.count(F.lit(1)) + course_prior)).alias("b"))
    return m, students, courses
