"""Sketches, samples, graph components and models against exact or
brute-force versions on the sf0.01 tables."""

import math
import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from campus.functions.grades import is_graded
from campus.operators.graph import connected_components
from campus.plans import activity, estimates
from campus.plans.common import current, with_grades, with_terms
from campus.sources.tables import Tables


@pytest.fixture(scope="module")
def tb(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_within_tolerance(spark, tb):
    est = {(r.year, r.semester, r.department_id): r.students_estimate
           for r in estimates.approx_distinct_students_by_term(spark, tb).collect()}
    rows = with_terms(current(tb), tb, columns=("year", "semester"))
    rows = (rows.join(tb.courses.select("course_id", "subject_id"), "course_id", "left")
            .join(tb.subjects.select("subject_id", "department_id"), "subject_id", "left"))
    exact = {(r.year, r.semester, r.department_id): r.n for r in
             rows.groupBy("year", "semester", "department_id").agg(F.count_distinct("student_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        limit = 0.03 * n if n >= 1000 else 30
        assert abs(est[key] - n) <= limit, key


def test_approx_percentiles_within_rank_tolerance(spark, tb):
    rows = with_grades(current(tb), tb).filter(is_graded(F.col("grade_id")))
    rows = rows.join(tb.students.select("student_id", "program_id"), "student_id").filter(F.col("program_id").isNotNull())
    gpas = rows.groupBy("program_id", "student_id").agg(F.avg("quality_point").alias("g")).toPandas()
    got = estimates.approx_gpa_percentiles(spark, tb).toPandas().set_index("program_id")
    for pid, grp in gpas.groupby("program_id"):
        values = np.sort(grp.g.values)
        n = len(values)
        assert got.loc[pid, "students"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = int(math.ceil(q * n))
            lo, hi = max(exact_rank - 1 - int(0.01 * n) - 1, 0), min(exact_rank - 1 + int(0.01 * n) + 1, n - 1)
            window = values[lo:hi + 1]
            assert np.any(np.abs(window - got.loc[pid, col]) <= 0.02 * np.abs(window) + 1e-12), (pid, col)


def test_popular_courses_match_exact_counts(spark, tb):
    got = estimates.approx_popular_courses(spark, tb, k=20).toPandas()
    counts = (with_terms(current(tb), tb, columns=("year",)).groupBy("year", "course_id")
              .agg(F.count(F.lit(1)).alias("n")).toPandas())
    for year, grp in counts.groupby("year"):
        kth = sorted(grp.n, reverse=True)[min(19, len(grp) - 1)]
        mine = got[got.year == year]
        assert len(mine) == min(20, len(grp))
        exact = grp.set_index("course_id").n
        for _, r in mine.iterrows():
            assert exact[r.course_id] >= 0.9 * kth
            assert abs(r.enrollments_estimate - exact[r.course_id]) <= 0.02 * exact[r.course_id]
        missing = set(exact[exact > 1.1 * kth].index) - set(mine.course_id)
        assert not missing


def test_sample_is_repeatable_and_near_fraction(spark, tb):
    a = sorted(map(tuple, estimates.sampled_pass_rate(spark, tb, fraction=0.2, seed=3).collect()))
    b = sorted(map(tuple, estimates.sampled_pass_rate(spark, tb, fraction=0.2, seed=3).collect()))
    assert a == b
    total = sum(r[1] for r in a)
    graded = with_grades(current(tb), tb).filter(is_graded(F.col("grade_id"))).join(
        tb.courses.select("course_id", "subject_id"), "course_id").join(
        tb.subjects.filter(F.col("department_id").isNotNull()).select("subject_id"), "subject_id").count()
    assert abs(total - 0.2 * graded) <= 0.1 * 0.2 * graded


def test_components_match_union_find(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (7, 6), (6, 8), (8, 9)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 6, 10: 10}


def test_components_of_a_long_chain_need_few_rounds(spark):
    ids = list(range(3000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = connected_components(spark.range(3001), edges, max_rounds=20)
    assert {(r.component, r["count"]) for r in labels.groupBy("component").count().collect()} == {(0, 3000), (3000, 1)}


def _exact_ridge(pdf):
    """Exact minimiser via the Schur complement on (m, course effects)."""
    s_idx, s_keys = pdf.student_id.factorize()
    c_idx, c_keys = pdf.course_id.factorize()
    ns, nc, q = len(s_keys), len(c_keys), pdf.q.values
    z = np.zeros((ns, nc + 1))
    np.add.at(z, (s_idx, 0), 1.0)
    np.add.at(z, (s_idx, 1 + c_idx), 1.0)
    qs = np.bincount(s_idx, q, ns)
    n_c = np.bincount(c_idx, minlength=nc).astype(float)
    g = np.zeros((nc + 1, nc + 1))
    g[0, 0], g[0, 1:], g[1:, 0] = len(q), n_c, n_c
    g[1:, 1:] = np.diag(n_c + 1.0)
    w = 1.0 / (z[:, 0] + 1.0)
    theta = np.linalg.solve(g - z.T @ (z * w[:, None]),
                            np.r_[q.sum(), np.bincount(c_idx, q, nc)] - z.T @ (w * qs))
    return dict(zip(c_keys, -theta[1:]))


def test_activity_totals_agree(spark, tb):
    heads = activity.offering_headcount(spark, tb).agg(F.sum("students")).first()[0]
    assert heads == current(tb).count()
